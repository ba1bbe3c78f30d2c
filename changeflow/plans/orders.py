"""Jobs over the primary-key orders table, fed by the ``order_writes`` batches.

``order_writes`` holds one row per written order row; ``batch_id`` is the
commit batch and ``write_id`` rises in write order, so the current version of
an order is its write with the greatest (batch_id, write_id).  Jobs that need
the table itself load the batches into a :class:`KeyedTable` in a fresh run
folder and read it back; jobs that only need the current rows read the same
rule straight off the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.changelog import versions_as_changelog
from changeflow.operators.incremental import IncrementalSummary, old_and_new_versions
from changeflow.operators.keyed_table import KeyedTable, stream_changes
from changeflow.operators.latest import latest_per_key
from changeflow.operators.layout import count_above, stored_bucket, write_bucketed
from changeflow.operators.materialized import DailySummary
from changeflow.operators.pairs import counted_together
from changeflow.operators.summaries import amount_stats, order_totals
from changeflow.sources import fs
from changeflow.sources.literal import coerce_rows
from changeflow.sources.replay import LogReplay, arrival_groups_by_range
from changeflow.sources.tables import ORDER_WRITES, read_table
from changeflow.streaming.refresh import RefreshSink
from changeflow.streaming.runner import batches_into, run_available
from changeflow.workspace import new_run_dir

ORDER_COLUMNS = ["order_id", "user_id", "product_id", "order_time", "amount"]
ORDER_KEY = ["order_id"]
WRITE_ORDER = ["batch_id", "write_id"]


def current_orders(writes: DataFrame) -> DataFrame:
    """Per order_id the write with the highest batch_id, then write_id."""
    return latest_per_key(writes, ORDER_KEY, WRITE_ORDER, payload=ORDER_COLUMNS[1:] + WRITE_ORDER)


def orders_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed orders table at ``path``: key order_id, versions ordered by (batch_id, write_id)."""
    schema = T.StructType([f for f in ORDER_WRITES.fields if f.name != "write_id"] + [ORDER_WRITES["write_id"]])
    return KeyedTable.create(spark, path, schema, ORDER_KEY, WRITE_ORDER)


def load_orders(spark: SparkSession, data_dir: str, job: str) -> KeyedTable:
    """Upsert every order_writes batch into a new keyed orders table, one committed batch each."""
    table = orders_table(spark, f"{new_run_dir(spark, job)}/orders")
    table.write_batches(read_table(spark, data_dir, "order_writes"), "batch_id")
    return table


# --------------------------------------------------------------------- jobs
def pk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order batch as a committed keyed-table batch and read the table back."""
    return load_orders(spark, data_dir, "pk_upsert").snapshot().select(*ORDER_COLUMNS)


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the keyed orders table, read once as a batch query."""
    return load_orders(spark, data_dir, "snapshot_scan").snapshot().select(*ORDER_COLUMNS)


def snapshot_at_position(spark: SparkSession, data_dir: str, as_of_batch: int = 731) -> DataFrame:
    """The keyed orders table as it stood after committed batch ``as_of_batch``."""
    table = load_orders(spark, data_dir, "snapshot_at_position")
    return table.snapshot(as_of=as_of_batch).select(*ORDER_COLUMNS)


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count, total and mean of current orders, largest total first.

    Loads the order batches into the keyed table, reads its snapshot and
    aggregates; a null user_id is its own group.
    """
    current = load_orders(spark, data_dir, "user_order_summary").snapshot(columns=["user_id", "amount"])
    return order_totals(current, ["user_id"], with_mean=True).orderBy(F.desc_nulls_last("total_amount"))


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, exact sum, mean and maximum of the amount over the current orders."""
    writes = read_table(spark, data_dir, "order_writes")
    return amount_stats(latest_per_key(writes, ORDER_KEY, WRITE_ORDER, payload=["amount"]))


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current orders, globally sorted by order_id."""
    return current_orders(read_table(spark, data_dir, "order_writes")).select(*ORDER_COLUMNS).orderBy("order_id")


def add_column(spark: SparkSession, data_dir: str, change_after_batch: int = 731) -> DataFrame:
    """Add ``write_batch INT`` to the orders table after batch ``change_after_batch``.

    Earlier batches are written with the five order columns; the table then
    gains the nullable column and later batches carry their batch id in it.
    Old files read the new column as null.
    """
    writes = read_table(spark, data_dir, "order_writes")
    table = orders_table(spark, f"{new_run_dir(spark, 'add_column')}/orders")
    table.write_batches(writes.where(F.col("batch_id") <= change_after_batch), "batch_id")
    table.add_column("write_batch", T.IntegerType())
    later = writes.where(F.col("batch_id") > change_after_batch).withColumn("write_batch", F.col("batch_id").cast("int"))
    table.write_batches(later, "batch_id")
    return table.snapshot().select(*ORDER_COLUMNS, "write_batch")


def changelog_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every written row as a ``+I`` change, uncollapsed, read back as a stream of new commits.

    The batches are written in two commits; a streaming reader of the
    table's commits delivers each written row once, in batch order.
    """
    writes = read_table(spark, data_dir, "order_writes")
    run = new_run_dir(spark, "changelog_passthrough")
    table = orders_table(spark, f"{run}/orders")
    lo, hi = (int(x) for x in writes.agg(F.min("batch_id"), F.max("batch_id")).first())
    middle = (lo + hi) // 2
    out = f"{run}/changelog"

    def keep(batch: DataFrame, batch_id: int) -> None:
        fs.write_once(batch.select(F.lit("+I").alias("row_kind"), "batch_id", "write_id", *ORDER_COLUMNS), f"{out}/part={batch_id}")

    table.write_batches(writes.where(F.col("batch_id") <= middle), "batch_id")
    run_available(stream_changes(table), f"{run}/checkpoint", foreach_batch=keep)
    table.write_batches(writes.where(F.col("batch_id") > middle), "batch_id")
    run_available(stream_changes(table), f"{run}/checkpoint", foreach_batch=keep)
    schema = T.StructType([T.StructField("row_kind", T.StringType())] + [ORDER_WRITES[c] for c in ("batch_id", "write_id", *ORDER_COLUMNS)])
    return fs.read_committed(spark, out, schema, "part").select("row_kind", "batch_id", "write_id", *ORDER_COLUMNS)


def changelog_scan(spark: SparkSession, data_dir: str, start_batch: int = 731) -> DataFrame:
    """The table's rows at ``start_batch`` as ``+I``, then each later write with its old row.

    One pass over the table's batches, partitioned by order_id: ``lag`` gives
    the previous version of each write and ``lead`` finds the version
    standing at the start batch.  A later write becomes ``-U`` (old version)
    and ``+U`` (new), or ``+I`` when the order had no version before it.
    """
    table = load_orders(spark, data_dir, "changelog_scan")
    return versions_as_changelog(
        table.changes(), ORDER_KEY, WRITE_ORDER, ORDER_COLUMNS[1:], "batch_id", start_batch, "write_id"
    )


def materialized_daily_summary(spark: SparkSession, data_dir: str, groups: int = 4) -> DataFrame:
    """Order count and total per day, kept in a day-partitioned table by incremental refresh.

    Order batches stream in (in batch_id order, two runs with a restart);
    every trigger writes its batch to the keyed orders table and refreshes
    only the days it touched.  The stored table is then read.
    """
    writes = read_table(spark, data_dir, "order_writes")
    run = new_run_dir(spark, "materialized_daily_summary")
    table = orders_table(spark, f"{run}/orders")
    summary = DailySummary(spark, f"{run}/orders_summary", table)
    lo, hi = (int(x) for x in writes.agg(F.min("batch_id"), F.max("batch_id")).first())
    replay = LogReplay(spark, writes, ORDER_WRITES, run, groups, group=arrival_groups_by_range("batch_id", lo, hi, groups))
    replay.run_with_restart(batches_into(RefreshSink(table, summary)))
    return summary.read()


def bucketed_write(spark: SparkSession, data_dir: str, buckets: int = 4) -> DataFrame:
    """Write the order rows into hash buckets on order_id and read back each row's bucket."""
    writes = read_table(spark, data_dir, "order_writes")
    path = f"{new_run_dir(spark, 'bucketed_write')}/orders"
    name = write_bucketed(writes, path, "order_id", buckets)
    return spark.table(name).select("write_id", "order_id", stored_bucket().alias("bucket"))


def filtered_count_on_buckets(rows: DataFrame, key: str, bound: int, buckets: int = 4) -> DataFrame:
    """Write ``rows`` as one committed batch in ``buckets`` buckets on ``key``; count keys above ``bound``."""
    spark = rows.sparkSession
    name = write_bucketed(rows, f"{new_run_dir(spark, 'range_filter_count')}/perf_table", key, buckets)
    return count_above(spark.table(name), key, bound)


def load_literal_orders(literals: DataFrame, values: str = "values") -> DataFrame:
    """Apply literal order rows as inserts into a keyed orders table and read it back.

    ``literals`` holds ``batch_id``, ``write_id`` and ``values``, an array of
    the five order columns' literal texts.  Each batch_id is one committed
    insert, applied in order; within an insert the higher write_id wins.
    """
    spark = literals.sparkSession
    schema = T.StructType([ORDER_WRITES[c] for c in ORDER_COLUMNS])
    rows = coerce_rows(literals, values, schema, keep=("batch_id", "write_id"))
    table = orders_table(spark, f"{new_run_dir(spark, 'insert_values')}/orders")
    table.write_batches(rows, "batch_id")
    return table.snapshot().select(*ORDER_COLUMNS)


def stream_order_summary(spark: SparkSession, data_dir: str, groups: int = 4) -> DataFrame:
    """Per-user count and total of current orders, kept by a stream of order batches.

    order_writes arrives as files in batch_id order; each micro-batch is
    written to the keyed orders table and the summary applies the replaced
    versions as retractions and the new ones as additions.  The stream stops
    halfway and resumes from its checkpoint.
    """
    writes = read_table(spark, data_dir, "order_writes")
    run = new_run_dir(spark, "stream_order_summary")
    table = orders_table(spark, f"{run}/orders")
    summary = IncrementalSummary(spark, f"{run}/user_summary", "user_id", T.LongType())

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = [hi for _, hi in table.commits() if hi < batch_id]
        prev = max(earlier) if earlier else None
        table.write_batch(batch, batch_id)
        keys = table.changes(after=batch_id - 1, upto=batch_id).select("order_id").distinct().persist()
        old, new = old_and_new_versions(table, keys, prev, batch_id, ["user_id", "amount"])
        summary.apply(old, new, F.col("user_id"), "amount", batch_id)
        keys.unpersist()
        table.compact()

    lo, hi = (int(x) for x in writes.agg(F.min("batch_id"), F.max("batch_id")).first())
    group = arrival_groups_by_range("batch_id", lo, hi, groups)
    replay = LogReplay(spark, writes, ORDER_WRITES, run, groups, group=group)
    replay.run_with_restart(batches_into(apply))
    return summary.read()


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two products, how many users have current orders for both, and how alike their buyers are."""
    orders = current_orders(read_table(spark, data_dir, "order_writes"))
    pairs = counted_together(orders, "user_id", "product_id")
    either = F.col("n_a") + F.col("n_b") - F.col("both")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("both").alias("users_both"),
        F.col("n_a").alias("users_a"),
        F.col("n_b").alias("users_b"),
        (F.col("both") / either).alias("similarity"),
    )


# ------------------------------------------------- reference SQL (DuckDB)
# Each statement restates a job's result over the raw ``order_writes`` table,
# for tests that compare the Spark job with an independent engine.

_CURRENT_ORDERS = """
WITH cur AS (
  SELECT * FROM order_writes
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, write_id DESC) = 1
)"""

# Mean of a DECIMAL(10,2) column rounded half-up to 6 places, in exact integer arithmetic.
_MEAN_6 = """CAST(CAST(sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) * 10000 + count(amount))
      // (2 * count(amount))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6))"""

CURRENT_ORDERS_SQL = _CURRENT_ORDERS + """
SELECT order_id, user_id, product_id, order_time, amount FROM cur"""

ORDERS_AS_OF_BATCH_731_SQL = """
SELECT order_id, user_id, product_id, order_time, amount FROM order_writes
WHERE batch_id <= 731
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, write_id DESC) = 1"""

USER_ORDER_TOTALS_SQL = _CURRENT_ORDERS + f"""
SELECT user_id, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       {_MEAN_6} AS avg_amount
FROM cur GROUP BY user_id ORDER BY total_amount DESC NULLS LAST"""

ORDER_AMOUNT_STATS_SQL = _CURRENT_ORDERS + f"""
SELECT count(*) AS total_orders, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       {_MEAN_6} AS avg_amount, max(amount) AS max_amount
FROM cur"""

CURRENT_ORDERS_BY_ID_SQL = CURRENT_ORDERS_SQL + " ORDER BY order_id"

CURRENT_ORDERS_WITH_WRITE_BATCH_SQL = _CURRENT_ORDERS + """
SELECT order_id, user_id, product_id, order_time, amount,
       CAST(CASE WHEN batch_id > 731 THEN batch_id END AS INTEGER) AS write_batch
FROM cur"""

WRITTEN_ROWS_SQL = """
SELECT '+I' AS row_kind, batch_id, write_id, order_id, user_id, product_id, order_time, amount
FROM order_writes"""

ORDER_CHANGELOG_FROM_BATCH_731_SQL = """
WITH w AS (
  SELECT *, row_number() OVER o AS rn, lead(batch_id) OVER o AS next_batch,
         lag(user_id) OVER o AS p_user, lag(product_id) OVER o AS p_product,
         lag(order_time) OVER o AS p_time, lag(amount) OVER o AS p_amount
  FROM order_writes WINDOW o AS (PARTITION BY order_id ORDER BY batch_id, write_id)
)
SELECT * FROM (
  SELECT '+I' AS row_kind, CAST(NULL AS BIGINT) AS seq, order_id, user_id, product_id, order_time, amount
  FROM w WHERE batch_id <= 731 AND (next_batch IS NULL OR next_batch > 731)
  UNION ALL
  SELECT '-U', write_id, order_id, p_user, p_product, p_time, p_amount FROM w WHERE batch_id > 731 AND rn > 1
  UNION ALL
  SELECT '+U', write_id, order_id, user_id, product_id, order_time, amount FROM w WHERE batch_id > 731 AND rn > 1
  UNION ALL
  SELECT '+I', write_id, order_id, user_id, product_id, order_time, amount FROM w WHERE batch_id > 731 AND rn = 1
)"""

DAILY_ORDER_TOTALS_SQL = _CURRENT_ORDERS + """
SELECT strftime(order_time, '%Y-%m-%d') AS ds, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM cur GROUP BY ds"""

USER_LIVE_ORDER_TOTALS_SQL = _CURRENT_ORDERS + """
SELECT user_id, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM cur GROUP BY user_id"""

PRODUCT_PAIRS_SQL = """
WITH cur AS (SELECT * FROM order_writes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, write_id DESC) = 1),
b AS (SELECT DISTINCT user_id, product_id FROM cur WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, p.n AS users_both, na.n AS users_a, nb.n AS users_b, p.n / (na.n + nb.n - p.n) AS similarity
FROM p JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = b"""
