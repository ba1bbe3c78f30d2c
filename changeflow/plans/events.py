"""Jobs over partial aggregates loaded into a sum-on-key event table (``event_loads``).

Each load carries event counts per (user_id, event_date, event_type); the
fact table adds them up per key across loads, repeated rows and negative
corrections included.  Keys compare exactly: case and spaces in the event
type matter, and a null event type is its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.history import versions_as_of
from changeflow.operators.keyed_table import SumTable
from changeflow.sources.tables import read_table
from changeflow.workspace import new_run_dir

EVENT_KEY = ["user_id", "event_date", "event_type"]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
    ]
)


def fold_loads(loads: DataFrame) -> DataFrame:
    """Per load and key: the sum of event counts (a null count adds 0)."""
    return loads.groupBy("load_id", *EVENT_KEY).agg(
        F.sum(F.coalesce(F.col("event_count"), F.lit(0))).cast("long").alias("event_count")
    )


def aggregate_key_merge(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    """Fold each load into per-key sums and merge the loads into the stored fact table.

    The loads arrive in ``rounds`` consecutive ranges, each committed to the
    table; the table is compacted and read back, summed per key.
    """
    loads = read_table(spark, data_dir, "event_loads")
    folded = fold_loads(loads)
    table = SumTable.create(spark, f"{new_run_dir(spark, 'aggregate_key_merge')}/fact_user_events", FACT_SCHEMA, EVENT_KEY)
    lo, hi = (int(x) for x in loads.agg(F.min("load_id"), F.max("load_id")).first())
    step = max(1, (hi - lo + rounds) // rounds)
    start = lo
    while start <= hi:
        end = min(hi, start + step - 1)
        table.write_batches(folded.where(F.col("load_id").between(start, end)), "load_id")
        start = end + 1
    table.compact(min_files=2, max_files=10)
    return table.snapshot().select(*EVENT_KEY, "event_count")


def approx_daily_active_users(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per event day from mergeable HLL sketches.

    Each task sketches its own rows of a day before the sketches meet;
    ``lg_k`` = 14 keeps the relative standard error near 0.8%.
    """
    loads = read_table(spark, data_dir, "event_loads")
    return loads.groupBy("event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("est_users")
    )


def user_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and events per day and event type, split by the users' active flag on that day.

    Loads are summed per user, day and type before they meet the users, so a user with many loads is one row
    a day and type, and repeated ids among the users never multiply events.
    """
    counted = F.sum(F.coalesce("event_count", F.lit(0))).alias("event_count")
    facts = read_table(spark, data_dir, "event_loads").groupBy(*EVENT_KEY).agg(counted)
    statements = read_table(spark, data_dir, "user_rows").where("id IS NOT NULL")
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("stmt_time").cast("timestamp_ntz")))
    versions = statements.select(F.col("id").alias("user_id"), day.alias("event_date"), "stmt_id", "is_active")
    flags = versions_as_of(facts, versions, "user_id", "event_date", "stmt_id", ["is_active"])
    return (
        facts.join(flags, ["user_id", "event_date"])
        .groupBy("event_date", "event_type", "is_active")
        .agg(F.count("user_id").alias("users"), F.sum("event_count").alias("event_count"))
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each week's newcomers are active again, by weeks since their first active week.

    A user is active in a week if one of their summed counts in it is above zero, so a corrected event
    does not count.  A user's weeks fit one row, whatever the number of their events.
    """
    counted = F.sum(F.coalesce("event_count", F.lit(0))).alias("event_count")
    facts = read_table(spark, data_dir, "event_loads").groupBy(*EVENT_KEY).agg(counted).where("event_count > 0")
    weeks = facts.groupBy("user_id").agg(F.collect_set(F.trunc("event_date", "week")).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    users = active.groupBy("cohort_week", later).agg(F.count("*").alias("users"))
    size = users.where("weeks_after = 0").select("cohort_week", F.col("users").alias("cohort_users"))
    return users.join(size, "cohort_week").select(
        "cohort_week", "weeks_after", "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("retention")
    )


# ------------------------------------------------- reference SQL (DuckDB)

EVENT_COUNTS_PER_KEY_SQL = """
SELECT user_id, event_date, event_type, CAST(sum(coalesce(event_count, 0)) AS BIGINT) AS event_count
FROM event_loads GROUP BY user_id, event_date, event_type"""

DAILY_ACTIVITY_BY_FLAG_SQL = """
WITH fact AS (
  SELECT f.*, (SELECT max({'s': stmt_id, 'a': is_active}) FROM user_rows u
               WHERE u.id = f.user_id AND CAST(u.stmt_time AT TIME ZONE 'UTC' AS DATE) <= f.event_date) AS v
  FROM event_loads f
)
SELECT event_date, event_type, v.a AS is_active, count(DISTINCT user_id) AS users,
       CAST(sum(coalesce(event_count, 0)) AS BIGINT) AS event_count
FROM fact GROUP BY 1, 2, 3"""

WEEKLY_RETENTION_SQL = """
WITH fact AS (SELECT user_id, event_date, event_type FROM event_loads GROUP BY ALL HAVING sum(coalesce(event_count, 0)) > 0),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM fact),
since AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM active),
size AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM since GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS users, cohort_users,
       count(*) / cohort_users AS retention
FROM since JOIN size USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""
