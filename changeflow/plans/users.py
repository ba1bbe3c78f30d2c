"""Jobs over insert statements for the users table (``user_rows``).

Each row is one ``INSERT INTO users (<given>) VALUES (...)``.  The target
table's rules: ``id`` auto-increments when absent; ``username`` and
``email`` are required, at most 255 characters; ``is_active`` defaults to
1; ``created_at`` and ``updated_at`` default to the statement time, and
``updated_at`` moves when a stored value changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import load_rules as rules
from changeflow.operators.ordering import last_set_before
from changeflow.sources.datagen import users_for
from changeflow.sources.tables import read_table
from changeflow.workspace import new_run_dir

USER_COLUMNS = ["id", "username", "email", "birthdate", "is_active", "created_at", "updated_at"]
VALUE_COLUMNS = ["username", "email", "birthdate", "is_active"]
TEXT_LIMIT = 255
SOURCE_ZONE = "Asia/Shanghai"


def _stmts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_rows")


def table_defaults() -> dict:
    """Defaults of the users table for columns a statement leaves out."""
    return {
        "is_active": F.lit(1).cast("tinyint"),
        "created_at": F.col("stmt_time"),
        "updated_at": F.col("stmt_time"),
    }


def field_checks() -> list:
    """Per-row rules, in the order they are reported."""
    return [
        ("username_null", F.col("username").isNull()),
        ("email_null", F.col("email").isNull()),
        ("username_too_long", rules.too_long("username", TEXT_LIMIT)),
        ("email_too_long", rules.too_long("email", TEXT_LIMIT)),
    ]


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement with the columns it leaves out filled by the table defaults."""
    filled = rules.with_defaults(_stmts(spark, data_dir), table_defaults())
    return filled.select("stmt_id", *USER_COLUMNS)


def auto_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements keep their id; the others get rising ids above every id given."""
    return rules.assign_missing_ids(_stmts(spark, data_dir), "id", "stmt_id").select("stmt_id", "id")


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split statements into valid and rejected rows, each rejection with its first failing rule.

    A repeated id within one batch rejects every statement carrying it.
    The verdicts are written once, valid and rejected rows to separate folders, and read back.
    """
    stmts = _stmts(spark, data_dir)
    repeated = (
        stmts.where(F.col("id").isNotNull())
        .groupBy("batch_id", "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("batch_id", "id", F.lit(True).alias("_repeated"))
    )
    flagged = _with_id_facts(stmts, repeated, ["batch_id", "id"])
    checks = field_checks() + [("duplicate_id", F.coalesce(F.col("_repeated"), F.lit(False)))]
    judged = flagged.select("stmt_id", rules.first_failure(checks).alias("reason")).withColumn("valid", F.col("reason").isNull())
    target = f"{new_run_dir(spark, 'constraint_check')}/verdicts"
    judged.write.partitionBy("valid").parquet(target)
    return spark.read.schema("stmt_id long, reason string, valid boolean").parquet(target).select("stmt_id", "valid", "reason")


def _with_id_facts(stmts: DataFrame, facts: DataFrame, on: list[str]) -> DataFrame:
    """``stmts`` with the columns of ``facts``; statements without an id have none and stay out of the join's shuffle."""
    named = stmts.where(F.col("id").isNotNull()).join(facts, on, "left")
    return named.unionByName(stmts.where(F.col("id").isNull()), allowMissingColumns=True)


def user_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load statements into the users table under all its rules.

    Every statement is judged once; rejected ones go to a quarantine folder with their reason;
    accepted rows are appended per statement batch.  A given id already
    taken by an earlier accepted statement is rejected; statements without
    an id get ids above every id given.
    """
    stmts = rules.with_defaults(_stmts(spark, data_dir), table_defaults())
    checked = stmts.withColumn("reason", rules.first_failure(field_checks()))
    holders = (
        checked.where(F.col("id").isNotNull() & F.col("reason").isNull())
        .groupBy("id")
        .agg(F.min("stmt_id").alias("_holder"))
    )
    with_holder = _with_id_facts(checked, holders, ["id"])
    taken = F.col("_holder").isNotNull() & F.col("reason").isNull() & (F.col("stmt_id") != F.col("_holder"))
    judged = with_holder.withColumn("reason", F.when(taken, F.lit("duplicate_id")).otherwise(F.col("reason")))
    run = new_run_dir(spark, "user_table_load")
    rejected = F.col("reason").isNotNull().alias("rejected")
    judged.select("stmt_id", "batch_id", "reason", *USER_COLUMNS, rejected).write.partitionBy("rejected").parquet(f"{run}/judged")
    top = stmts.agg(F.max("id")).first()[0]
    accepted = spark.read.schema(judged.select("stmt_id", "batch_id", *USER_COLUMNS, rejected).schema).parquet(f"{run}/judged").where("NOT rejected")
    with_ids = accepted.where(F.col("id").isNotNull()).unionByName(
        rules.dense_sequence(accepted.where(F.col("id").isNull()), "stmt_id")
        .withColumn("id", (F.lit(int(top) if top is not None else 0) + F.col("_seq")).cast("long"))
        .drop("_seq")
    )
    (
        with_ids.select(*USER_COLUMNS, "batch_id")
        .repartitionByRange("batch_id", "id")
        .write.mode("append")
        .partitionBy("batch_id")
        .parquet(f"{run}/users")
    )
    return spark.read.parquet(f"{run}/users").select(*USER_COLUMNS)


def touch_on_update(spark: SparkSession, data_dir: str, bucket_rows: int = 1 << 16) -> DataFrame:
    """Apply upserts by id: created_at stays, updated_at moves only on a real change.

    Per id, in statement order, each of username, email, birthdate and
    is_active keeps its last given value (is_active 1 if the creating
    statement left it out).  A later statement changes the row when any
    value it gives differs from the stored one (null against a value
    differs); updated_at is then its statement time.  The stored value
    before each statement comes from a bucketed scan, so an id with very
    many statements is spread over many tasks; the final row per id is an
    aggregation.
    """
    stmts = _stmts(spark, data_dir).where(F.col("id").isNotNull())
    firsts = stmts.groupBy("id").agg(F.min("stmt_id").alias("_first_stmt"))
    staged = stmts.join(firsts, "id").withColumn("_first", F.col("stmt_id") == F.col("_first_stmt"))
    # A given value as a struct, so an explicit null differs from "not given".
    gave = {c: F.when(rules.given(c), F.struct(F.col(c).alias("v"))) for c in VALUE_COLUMNS}
    gave["is_active"] = gave["is_active"].when(
        F.col("_first"), F.struct(F.lit(1).cast("tinyint").alias("v"))
    )
    bucket = F.floor(F.col("stmt_id") / F.lit(bucket_rows))
    scanned = last_set_before(staged, ["id"], "stmt_id", gave, bucket).select(
        "*", *[g.alias(f"_g_{c}") for c, g in gave.items()]
    )
    changed = None
    for c in VALUE_COLUMNS:
        g = F.col(f"_g_{c}")
        diff = g.isNotNull() & ~g["v"].eqNullSafe(F.col(f"_before_{c}")["v"])
        changed = diff if changed is None else changed | diff
    stamped = scanned.withColumn("_changed", ~F.col("_first") & changed)
    created = F.when(rules.given("created_at"), F.col("created_at")).otherwise(F.col("stmt_time"))
    first_updated = F.when(rules.given("updated_at"), F.col("updated_at")).otherwise(F.col("stmt_time"))
    last_value = {
        c: F.max_by(F.col(f"_g_{c}")["v"], F.when(F.col(f"_g_{c}").isNotNull(), F.col("stmt_id"))) for c in VALUE_COLUMNS
    }
    return stamped.groupBy("id").agg(
        *[last_value[c].alias(c) for c in VALUE_COLUMNS],
        F.max_by(created, F.when(F.col("_first"), F.col("stmt_id"))).alias("created_at"),
        F.coalesce(
            F.max_by(F.col("stmt_time"), F.when(F.col("_changed"), F.col("stmt_id"))),
            F.max_by(first_updated, F.when(F.col("_first"), F.col("stmt_id"))),
        ).alias("updated_at"),
    ).select(*USER_COLUMNS)


def time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement times as epoch ms, Asia/Shanghai wall clock (ms) and local date; birthdates as epoch days."""
    stmts = _stmts(spark, data_dir)
    local = rules.local_wall_clock_millis(F.col("stmt_time"), SOURCE_ZONE)
    return stmts.select(
        "stmt_id",
        F.unix_millis("stmt_time").alias("stmt_ms"),
        local.alias("stmt_local"),
        local.cast("date").alias("stmt_date"),
        F.unix_date("birthdate").alias("birth_days"),
    )


def datagen_users(spark: SparkSession, data_dir: str, base_ms: int = 1772323200000, seed: int = 42) -> DataFrame:
    """One synthetic user per statement id: stamped name, matching email, the run date, a random flag."""
    return users_for(_stmts(spark, data_dir), "stmt_id", base_ms, seed)


def duplicate_key_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append statements to a dimension that keeps repeated ids, files clustered by id."""
    stmts = _stmts(spark, data_dir)
    rows = stmts.select(
        "id", "username", "email", "birthdate", "is_active",
        rules.utc_wall_clock(F.col("created_at")).alias("created_at"),
        rules.utc_wall_clock(F.col("updated_at")).alias("updated_at"),
    )
    target = f"{new_run_dir(spark, 'duplicate_key_append')}/dim_users"
    append_clustered(rows, target, "id")
    return spark.read.parquet(target)


def append_clustered(rows: DataFrame, target: str, key: str) -> None:
    """Append ``rows`` to ``target`` with each file sorted by ``key``; earlier rows stay.

    The ranges go on through the other columns, so rows that share a key, or have none, spread over files.
    """
    others = [c for c in rows.columns if c != key]
    rows.repartitionByRange(key, *others).sortWithinPartitions(key).write.mode("append").parquet(target)


# ------------------------------------------------- reference SQL (DuckDB)
# Each statement restates a job's result over the raw ``user_rows`` table.

STATEMENTS_WITH_DEFAULTS_SQL = """
SELECT stmt_id, id, username, email, birthdate,
       CASE WHEN list_contains(given, 'is_active') THEN is_active ELSE CAST(1 AS TINYINT) END AS is_active,
       CASE WHEN list_contains(given, 'created_at') THEN created_at ELSE stmt_time END AS created_at,
       CASE WHEN list_contains(given, 'updated_at') THEN updated_at ELSE stmt_time END AS updated_at
FROM user_rows"""

STATEMENT_IDS_SQL = """
SELECT stmt_id, coalesce(id, (SELECT max(id) FROM user_rows)
       + row_number() OVER (PARTITION BY id IS NULL ORDER BY stmt_id)) AS id
FROM user_rows"""

STATEMENT_VERDICTS_SQL = """
WITH r AS (
  SELECT stmt_id, CASE
    WHEN username IS NULL THEN 'username_null'
    WHEN email IS NULL THEN 'email_null'
    WHEN length(username) > 255 THEN 'username_too_long'
    WHEN length(email) > 255 THEN 'email_too_long'
    WHEN id IS NOT NULL AND count(*) OVER (PARTITION BY batch_id, id) > 1 THEN 'duplicate_id' END AS reason
  FROM user_rows)
SELECT stmt_id, reason IS NULL AS valid, reason FROM r"""

STATEMENT_TIMES_SQL = """
SELECT stmt_id, epoch_us(stmt_time) // 1000 AS stmt_ms,
       timezone('Asia/Shanghai', date_trunc('millisecond', stmt_time)) AS stmt_local,
       CAST(timezone('Asia/Shanghai', stmt_time) AS DATE) AS stmt_date,
       CAST(birthdate - DATE '1970-01-01' AS INTEGER) AS birth_days
FROM user_rows"""

DIMENSION_ROWS_SQL = """
SELECT id, username, email, birthdate, is_active,
       CAST(timezone('UTC', created_at) AS TIMESTAMP) AS created_at,
       CAST(timezone('UTC', updated_at) AS TIMESTAMP) AS updated_at
FROM user_rows"""

LOADED_USERS_SQL = """
WITH d AS (
  SELECT *, CASE WHEN list_contains(given, 'is_active') THEN is_active ELSE CAST(1 AS TINYINT) END AS act,
         CASE WHEN list_contains(given, 'created_at') THEN created_at ELSE stmt_time END AS cat,
         CASE WHEN list_contains(given, 'updated_at') THEN updated_at ELSE stmt_time END AS uat,
         username IS NULL OR email IS NULL OR length(username) > 255 OR length(email) > 255 AS bad
  FROM user_rows
), ok AS (
  SELECT * FROM d WHERE NOT bad
  QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY stmt_id) = 1
)
SELECT coalesce(id, (SELECT max(id) FROM user_rows) + row_number() OVER (PARTITION BY id IS NULL ORDER BY stmt_id)) AS id,
       username, email, birthdate, act AS is_active, cat AS created_at, uat AS updated_at
FROM ok"""
