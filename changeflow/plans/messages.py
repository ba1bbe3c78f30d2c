"""Jobs over the user topic as a consumer reads it (``user_messages``).

Records carry Kafka's columns and a flat JSON user change as ``value``.  The
topic is dirty: redelivered copies, truncated JSON, records without an id,
and one user's records spread over both partitions.  The cache jobs stream
the records (replayed as arriving files, with a stop and restart) into the
``ods_users`` hash; the other jobs are batch views of the same topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import wire
from changeflow.operators.ordering import inversions_per_group
from changeflow.sources.replay import LogReplay
from changeflow.sources.tables import USER_MESSAGES, read_table
from changeflow.sources import fs
from changeflow.streaming.cache import CacheSink, hash_store, read_quarantine, run_cache_load, with_parsed
from changeflow.streaming.runner import batches_into
from changeflow.workspace import new_run_dir

RECORD_ID = ["topic", "partition", "offset"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_messages")


def _replay(spark: SparkSession, data_dir: str, job: str, groups: int = 4) -> LogReplay:
    return LogReplay(spark, _messages(spark, data_dir), USER_MESSAGES, new_run_dir(spark, job), groups)


# ------------------------------------------------------------ batch views
def json_key_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache field ``user_<id>`` per record (null for bad records), value unchanged."""
    return _messages(spark, data_dir).select(*RECORD_ID, wire.cache_field(F.col("value")).alias("field"), "value")


def json_decode_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sixteen-field records from the topic's JSON objects."""
    return wire.decode(_messages(spark, data_dir), "value", keep=tuple(RECORD_ID))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot become cache entries, with the first matching reason.

    Runs the cache job with a quarantine folder and reads the folder back;
    good records flow on into the hash.
    """
    replay = _replay(spark, data_dir, "message_quarantine")
    sink = CacheSink(hash_store(spark, f"{replay.run}/hash"), quarantine_dir=f"{replay.run}/quarantine")
    replay.run_with_restart(batches_into(sink))
    return read_quarantine(spark, f"{replay.run}/quarantine").select(*RECORD_ID, "reason", "value")


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct value: its first arrival and how many copies arrived."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (
        _messages(spark, data_dir)
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            "value",
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
            F.col("_first.timestamp").alias("timestamp"),
            "copies",
        )
    )


def topic_reorder_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose messages arrived in another order than their changes were logged.

    Per id, each distinct message's arrival is its earliest (timestamp,
    partition, offset) and its log position (file number, pos, row); the
    inverted pairs are counted without enumerating pairs.
    """
    v = F.col("_v")
    good = with_parsed(_messages(spark, data_dir)).where(F.col("reason").isNull())
    per_value = good.groupBy(wire.id_of(v).alias("id"), "value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("arrival"),
        F.first(wire.log_position_of(v)).alias("pos"),
    )
    pos = F.col("pos")
    counted = inversions_per_group(
        per_value,
        ["id"],
        [pos["file_no"], pos["pos"], pos["row"]],
        [F.col("arrival")],
    )
    return counted.where(F.col("inversions") > 0).select(
        "id", F.col("items").cast("long").alias("messages"), "inversions"
    )


# ------------------------------------------------------------ stream jobs
def topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic from the earliest offset; every record once across a restart."""
    replay = _replay(spark, data_dir, "topic_consume")
    out = f"{replay.run}/consumed"

    def keep(batch: DataFrame, batch_id: int) -> None:
        fs.write_once(
            batch.select(*RECORD_ID, "timestamp", F.col("value").cast("string").alias("value")),
            f"{out}/batch={batch_id}",
        )

    replay.run_with_restart(batches_into(keep))
    schema = T.StructType([USER_MESSAGES[c] for c in (*RECORD_ID, "timestamp", "value")])
    return fs.read_committed(spark, out, schema, "batch").select(*RECORD_ID, "timestamp", "value")


def _cache_run(spark: SparkSession, data_dir: str, job: str, **options) -> DataFrame:
    replay = _replay(spark, data_dir, job)
    store = hash_store(spark, f"{replay.run}/hash")
    replay.run_with_restart(batches_into(CacheSink(store, **options)))
    return store.read()


def topic_cache_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache job: latest message per user in ``ods_users``, bad records quarantined.

    Runs the job's entry point (topic stream, hash, quarantine and
    checkpoint locations) twice over the topic, stopping in between.
    """
    replay = _replay(spark, data_dir, "topic_cache_load")
    hash_dir, quarantine_dir = f"{replay.run}/hash", f"{replay.run}/quarantine"

    def load(stream: DataFrame, checkpoint: str) -> None:
        run_cache_load(spark, stream, hash_dir, checkpoint, quarantine_dir=quarantine_dir)

    replay.run_with_restart(load)
    return hash_store(spark, hash_dir).read()


def kv_hash_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash after the whole stream: one write per field per micro-batch, deletes kept."""
    return _cache_run(spark, data_dir, "kv_hash_sink")


def kv_hash_remove_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash when a winning delete removes its field."""
    return _cache_run(spark, data_dir, "kv_hash_remove_deletes", on_delete="remove")


# ------------------------------------------------- reference SQL (DuckDB)
# Each statement restates a job's result over the raw ``user_messages`` table.

_GOOD = """json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value -> '$.id') <> 'NULL'"""

CACHE_FIELDS_SQL = f"""
SELECT topic, "partition", "offset", CASE WHEN {_GOOD} THEN 'user_' || (value ->> '$.id') END AS field, value
FROM user_messages"""

DECODED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", value ->> '$.op' AS op, TRY_CAST(value ->> '$.ts_ms' AS BIGINT) AS ts_ms,
       TRY_CAST(value ->> '$.id' AS BIGINT) AS id, value ->> '$.username' AS username, value ->> '$.email' AS email,
       CAST(DATE '1970-01-01' + TRY_CAST(value ->> '$.birthdate' AS INTEGER) AS DATE) AS birthdate,
       TRY_CAST(value ->> '$.is_active' AS SMALLINT) AS is_active, value ->> '$.version' AS version,
       value ->> '$.connector' AS connector, value ->> '$.name' AS name,
       TRY_CAST(value ->> '$.server_id' AS BIGINT) AS server_id, value ->> '$.file' AS file,
       TRY_CAST(value ->> '$.pos' AS BIGINT) AS pos, TRY_CAST(value ->> '$.row' AS INTEGER) AS "row",
       value ->> '$.db' AS db, value ->> '$.table' AS "table"
FROM user_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'"""

QUARANTINED_RECORDS_SQL = """
SELECT * FROM (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed_json'
              WHEN (value -> '$.id') IS NULL THEN 'missing_id'
              WHEN json_type(value -> '$.id') = 'NULL' THEN 'null_id' END AS reason,
         value
  FROM user_messages) WHERE reason IS NOT NULL"""

FIRST_ARRIVAL_PER_VALUE_SQL = """
SELECT value, first.p AS "partition", first.o AS "offset", first.t AS "timestamp", copies FROM (
  SELECT value, min({'t': "timestamp", 'p': "partition", 'o': "offset"}) AS first, count(*) AS copies
  FROM user_messages WHERE value IS NOT NULL GROUP BY value)"""

CONSUMED_RECORDS_SQL = """
SELECT topic, "partition", "offset", "timestamp", value FROM user_messages"""

_LATEST_PER_FIELD = f"""
WITH g AS (
  SELECT value, 'user_' || (value ->> '$.id') AS field, value ->> '$.op' AS op,
         TRY_CAST(string_split(value ->> '$.file', '.')[-1] AS BIGINT) AS fno,
         TRY_CAST(value ->> '$.pos' AS BIGINT) AS pos, TRY_CAST(value ->> '$.row' AS BIGINT) AS rw
  FROM user_messages WHERE {_GOOD}
), w AS (
  SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY field ORDER BY fno DESC, pos DESC, rw DESC, value DESC) = 1
)"""

LATEST_MESSAGE_PER_FIELD_SQL = _LATEST_PER_FIELD + """
SELECT 'ods_users' AS hash_name, field, value FROM w"""

LATEST_LIVE_MESSAGE_PER_FIELD_SQL = _LATEST_PER_FIELD + """
SELECT 'ods_users' AS hash_name, field, value FROM w WHERE op IS DISTINCT FROM 'd'"""

REORDERED_USERS_SQL = f"""
WITH v AS (
  SELECT value ->> '$.id' AS id, value,
         min({{'t': "timestamp", 'p': "partition", 'o': "offset"}}) AS arrival,
         TRY_CAST(string_split(value ->> '$.file', '.')[-1] AS BIGINT) AS fno,
         TRY_CAST(value ->> '$.pos' AS BIGINT) AS pos, TRY_CAST(value ->> '$.row' AS BIGINT) AS rw
  FROM user_messages WHERE {_GOOD} GROUP BY ALL
), pairs AS (
  SELECT a.id, count(*) AS inversions FROM v a JOIN v b ON a.id = b.id
  WHERE (a.fno, a.pos, a.rw) < (b.fno, b.pos, b.rw) AND a.arrival > b.arrival GROUP BY a.id
)
SELECT p.id, (SELECT count(*) FROM v WHERE v.id = p.id) AS messages, p.inversions FROM pairs p"""
