"""Jobs over the captured change log of the users tables (``user_log``).

The capture side flattens each envelope into a flat record, renders it in
wire form, encodes it as one JSON message and publishes it to the user
topic; the cache side (see :mod:`changeflow.plans.messages`) keeps the last
message per user.  ``cdc_to_cache`` runs both end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import wire
from changeflow.functions.envelope import (
    ORIGIN_FIELDS,
    USER_ENVELOPE,
    USER_IMAGE,
    epoch_millis_to_ntz,
    flatten,
    from_tables,
    log_position,
    row_image,
)
from changeflow.operators.erasure import without_deleted
from changeflow.operators.history import ordered_images, version_spans
from changeflow.operators.latest import latest_per_key
from changeflow.sources import topic
from changeflow.sources.replay import LogReplay
from changeflow.sources.tables import read_table
from changeflow.streaming.cache import CacheSink, hash_store
from changeflow.streaming.capture import CaptureSink, encode_changes, read_console, run_capture
from changeflow.streaming.mirror import MirrorSink, mirror_table
from changeflow.streaming.runner import batches_into, run_available
from changeflow.workspace import new_run_dir

USER_FIELDS = USER_IMAGE.fieldNames()
USERS_TABLE = ["ods.users"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_log")


def _replay(spark: SparkSession, data_dir: str, job: str, groups: int = 4) -> LogReplay:
    return LogReplay(spark, _log(spark, data_dir), USER_ENVELOPE, new_run_dir(spark, job), groups)


# ------------------------------------------------------------- transforms
def cdc_image_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image each change stands for (before for deletes), with op, ts_ms and log position."""
    img = row_image()
    src = F.col("source")
    return _log(spark, data_dir).select(
        "op",
        "ts_ms",
        *[img[f].alias(f) for f in USER_FIELDS],
        src["file"].alias("file"),
        src["pos"].alias("pos"),
        src["row"].alias("row"),
    )


def cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed flat row per envelope: op, ts_ms, five image fields, nine origin fields."""
    return flatten(_log(spark, data_dir), USER_FIELDS, ORIGIN_FIELDS)


def wire_stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat rows in wire form: every field as text except ts_ms."""
    return wire.stringify(flatten(_log(spark, data_dir), USER_FIELDS, ORIGIN_FIELDS))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One compact sixteen-key JSON message per envelope."""
    return encode_changes(_log(spark, data_dir)).select("value")


# ------------------------------------------------------------ capture jobs
def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every encoded change to the Login-User topic keyed by user id, then read the topic."""
    run = new_run_dir(spark, "topic_publish")
    encoded = encode_changes(_log(spark, data_dir))
    topic.publish(encoded, f"{run}/topic", "Login-User", 0, partitions=2)
    return topic.read_topic(spark, f"{run}/topic").select("topic", "key", "value")


def user_cdc_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture job: stream ods.users envelopes, publish each distinct change once, with a console copy.

    The job stops halfway and resumes from its checkpoint; the topic is read back.
    """
    replay = _replay(spark, data_dir, "user_cdc_publish")
    topic_dir, console_dir = f"{replay.run}/topic", f"{replay.run}/console"

    def capture(stream: DataFrame, checkpoint: str) -> None:
        run_capture(spark, stream, topic_dir, checkpoint, console_dir=console_dir, tables=USERS_TABLE, dedup=True)

    replay.run_with_restart(capture)
    return topic.read_topic(spark, topic_dir).select("key", "value")


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One encoded stream sent to the topic and to a labelled console; both read back."""
    replay = _replay(spark, data_dir, "stream_fanout")
    sink = CaptureSink(f"{replay.run}/topic", None, console_dir=f"{replay.run}/console")
    replay.run_with_restart(batches_into(sink))
    sent = topic.read_topic(spark, f"{replay.run}/topic").select(F.lit("topic").alias("sink"), "value")
    printed = read_console(spark, f"{replay.run}/console").select(F.lit("console").alias("sink"), "value")
    return sent.unionByName(printed)


def user_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a lake users table equal to ods.users from its streamed changes."""
    replay = _replay(spark, data_dir, "user_mirror")
    table = mirror_table(spark, f"{replay.run}/users", USER_IMAGE, ["id"])
    replay.run_with_restart(batches_into(MirrorSink(table, USERS_TABLE, USER_FIELDS)))
    return table.snapshot().select(
        "id", "username", "email", F.date_from_unix_date("birthdate").alias("birthdate"), "is_active"
    )


def cdc_to_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both jobs end to end: capture to the topic folder, then the topic into the ods_users hash.

    Each stage is a streaming query with its own checkpoint; each stops
    halfway and resumes, so either can restart without loss or double writes.
    """
    replay = _replay(spark, data_dir, "cdc_to_cache")
    topic_dir = f"{replay.run}/topic"
    capture = CaptureSink(topic_dir, USERS_TABLE, drop_missing_image=True)
    store = hash_store(spark, f"{replay.run}/hash")
    cache = CacheSink(store, reads_first=True)

    def both(stream: DataFrame, checkpoint: str) -> None:
        run_available(stream, f"{checkpoint}/capture", foreach_batch=capture)
        run_available(topic.stream_topic(spark, topic_dir), f"{checkpoint}/cache", foreach_batch=cache)

    replay.run_with_restart(both)
    return store.read()


def user_history(spark: SparkSession, data_dir: str, ranges: int | None = None) -> DataFrame:
    """Every version of each user of ods.users with the time span in which it held."""
    committed = F.when(F.col("source")["ts_ms"] != 0, epoch_millis_to_ntz(F.col("source")["ts_ms"]))
    changes, order = ordered_images(from_tables(_log(spark, data_dir), USERS_TABLE), USER_FIELDS, committed)
    spans = version_spans(changes, "id", order, USER_FIELDS[1:], "_deleted", "_time", ranges)
    return spans.withColumn("birthdate", F.date_from_unix_date("birthdate"))


def deleted_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the change log without names, emails and birthdates of users deleted at the source, and reads it back.

    Only the cleaned log is written.
    """
    path = new_run_dir(spark, "deleted_user_erasure")
    cleaned = without_deleted(_log(spark, data_dir), "id", ["username", "email", "birthdate"])
    cleaned.write.parquet(path)
    return spark.read.schema(cleaned.schema).parquet(path)


def user_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that the warehouse or the source lacks, or whose values differ, with the names of the differing columns."""
    compared = ["username", "email", "birthdate", "is_active"]
    img = row_image()
    changes = from_tables(_log(spark, data_dir), USERS_TABLE).select("op", "source", *[img[f].alias(f) for f in USER_FIELDS])
    last = latest_per_key(changes.where("id IS NOT NULL"), ["id"], [log_position(), "op"], ["op", *compared])
    source = last.where("op <> 'd'").select("id", F.struct(*compared).alias("s"))
    rows = read_table(spark, data_dir, "user_rows").where("id IS NOT NULL").withColumn("birthdate", F.unix_date("birthdate"))
    warehouse = latest_per_key(rows, ["id"], ["stmt_id"], compared).select("id", F.struct(*compared).alias("w"))
    differs = [F.when(~F.col("s")[c].eqNullSafe(F.col("w")[c]), F.lit(c)) for c in compared]
    one_side = F.when(F.col("w").isNull(), "only_source").when(F.col("s").isNull(), "only_warehouse")
    both = source.join(warehouse, "id", "full").select(
        "id",
        F.coalesce(one_side, F.lit("different")).alias("status"),
        F.when(one_side.isNull(), F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>")).alias("differing"),
    )
    return both.where((F.col("status") != "different") | (F.size("differing") > 0))


# ------------------------------------------------- reference SQL (DuckDB)
# Each statement restates a job's result over the raw ``user_log`` table.

_IMG = """CASE WHEN op = 'd' THEN "before" ELSE "after" END"""

USER_CHANGE_IMAGES_SQL = f"""
SELECT op, ts_ms, ({_IMG}).id AS id, ({_IMG}).username AS username, ({_IMG}).email AS email,
       ({_IMG}).birthdate AS birthdate, ({_IMG}).is_active AS is_active,
       source.file AS file, source.pos AS pos, source."row" AS "row"
FROM user_log"""

FLAT_USER_CHANGES_SQL = f"""
SELECT op, ts_ms, ({_IMG}).id AS id, ({_IMG}).username AS username, ({_IMG}).email AS email,
       ({_IMG}).birthdate AS birthdate, ({_IMG}).is_active AS is_active,
       source.version AS version, source.connector AS connector, source.name AS name,
       source.server_id AS server_id, source.file AS file, source.pos AS pos, source."row" AS "row",
       source.db AS db, source."table" AS "table"
FROM user_log"""

WIRE_USER_CHANGES_SQL = f"""
SELECT op, ts_ms, CAST(id AS VARCHAR) AS id, username, email, CAST(birthdate AS VARCHAR) AS birthdate,
       CAST(is_active AS VARCHAR) AS is_active, version, connector, name, CAST(server_id AS VARCHAR) AS server_id,
       file, CAST(pos AS VARCHAR) AS pos, CAST("row" AS VARCHAR) AS "row", db, "table"
FROM ({FLAT_USER_CHANGES_SQL})"""

_LIVE_USERS = f"""
WITH ch AS (SELECT DISTINCT * FROM user_log WHERE source.db = 'ods' AND source."table" = 'users'),
img AS (
  SELECT {_IMG} AS i, op, CASE WHEN op = 'r' THEN 0 ELSE 1 END AS phase,
         TRY_CAST(string_split(source.file, '.')[-1] AS BIGINT) AS fno, source.pos AS pos, source."row" AS rw
  FROM ch
), win AS (
  SELECT * FROM img WHERE i IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY phase DESC, fno DESC, pos DESC, rw DESC) = 1
)"""

LIVE_USERS_SQL = _LIVE_USERS + """
SELECT i.id, i.username, i.email, CAST(DATE '1970-01-01' + i.birthdate AS DATE) AS birthdate, i.is_active
FROM win WHERE op <> 'd'"""

ENCODED_USER_CHANGES_SQL = f"""
SELECT CAST(json_object('op', op, 'ts_ms', ts_ms, 'id', id, 'username', username, 'email', email,
       'birthdate', birthdate, 'is_active', is_active, 'version', version, 'connector', connector,
       'name', name, 'server_id', server_id, 'file', file, 'pos', pos, 'row', "row", 'db', db,
       'table', "table") AS VARCHAR) AS value
FROM ({WIRE_USER_CHANGES_SQL})"""

PUBLISHED_USER_CHANGES_SQL = f"""
SELECT 'Login-User' AS topic, id AS key, CAST(json_object('op', op, 'ts_ms', ts_ms, 'id', id, 'username', username,
       'email', email, 'birthdate', birthdate, 'is_active', is_active, 'version', version, 'connector', connector,
       'name', name, 'server_id', server_id, 'file', file, 'pos', pos, 'row', "row", 'db', db,
       'table', "table") AS VARCHAR) AS value
FROM ({WIRE_USER_CHANGES_SQL})"""

_MESSAGE = """CAST(json_object('op', op, 'ts_ms', ts_ms, 'id', CAST(i.id AS VARCHAR), 'username', i.username,
       'email', i.email, 'birthdate', CAST(i.birthdate AS VARCHAR), 'is_active', CAST(i.is_active AS VARCHAR),
       'version', source.version, 'connector', source.connector, 'name', source.name,
       'server_id', CAST(source.server_id AS VARCHAR), 'file', source.file, 'pos', CAST(source.pos AS VARCHAR),
       'row', CAST(source."row" AS VARCHAR), 'db', source.db, 'table', source."table") AS VARCHAR)"""

_ODS_USER_CHANGES = f"""
WITH ch AS (SELECT DISTINCT * FROM user_log WHERE source.db = 'ods' AND source."table" = 'users'),
m AS (SELECT *, {_IMG} AS i FROM ch)"""

DISTINCT_ODS_USER_MESSAGES_SQL = _ODS_USER_CHANGES + f"""
SELECT CAST(i.id AS VARCHAR) AS key, {_MESSAGE} AS value FROM m"""

FANNED_OUT_MESSAGES_SQL = f"""
WITH m AS (SELECT *, {_IMG} AS i FROM user_log)
SELECT 'topic' AS sink, {_MESSAGE} AS value FROM m
UNION ALL
SELECT 'console' AS sink, 'MySQL CDC Output> ' || {_MESSAGE} AS value FROM m"""

LATEST_MESSAGE_PER_USER_SQL = _ODS_USER_CHANGES + f"""
SELECT 'ods_users' AS hash_name, 'user_' || CAST(i.id AS VARCHAR) AS field, {_MESSAGE} AS value
FROM m WHERE i IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY i.id
  ORDER BY CASE WHEN op = 'r' THEN 0 ELSE 1 END DESC,
           TRY_CAST(string_split(source.file, '.')[-1] AS BIGINT) DESC, source.pos DESC, source."row" DESC,
           {_MESSAGE} DESC) = 1"""

USER_VERSION_SPANS_SQL = f"""
WITH ch AS (SELECT DISTINCT * FROM user_log WHERE source.db = 'ods' AND source."table" = 'users'),
img AS (
  SELECT {_IMG} AS i, op, CASE WHEN source.ts_ms <> 0 THEN make_timestamp(source.ts_ms * 1000) END AS held_from,
         row_number() OVER (PARTITION BY ({_IMG}).id ORDER BY CASE WHEN op = 'r' THEN 0 ELSE 1 END,
           TRY_CAST(string_split(source.file, '.')[-1] AS BIGINT) NULLS FIRST, source.pos NULLS FIRST,
           source."row" NULLS FIRST, op) AS n
  FROM ch WHERE {_IMG} IS NOT NULL
), seen AS (
  SELECT *, lag(op) OVER w AS last_op, lag(i) OVER w AS last FROM img WINDOW w AS (PARTITION BY i.id ORDER BY n)
), ev AS (
  SELECT *, op <> 'd' AND (last_op IS NULL OR last_op = 'd' OR last.username IS DISTINCT FROM i.username
    OR last.email IS DISTINCT FROM i.email OR last.birthdate IS DISTINCT FROM i.birthdate
    OR last.is_active IS DISTINCT FROM i.is_active) AS starts
  FROM seen
), span AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER w AS version_no, lead(held_from) OVER w AS held_to, lead(n) OVER w AS next_n
  FROM ev WHERE starts OR op = 'd' WINDOW w AS (PARTITION BY i.id ORDER BY n)
)
SELECT i.id, CAST(version_no AS BIGINT) AS version_no, i.username, i.email,
       CAST(DATE '1970-01-01' + i.birthdate AS DATE) AS birthdate, i.is_active, held_from AS valid_from,
       held_to AS valid_to, next_n IS NULL AS is_current
FROM span WHERE starts"""

LOG_WITHOUT_DELETED_USERS_SQL = f"""
WITH last AS (
  SELECT source.db AS db, source."table" AS tab, ({_IMG}).id AS id,
         arg_max(op, {{'r': op <> 'r', 'f': TRY_CAST(regexp_extract(source.file, '[^.]*$') AS BIGINT), 'p': source.pos, 'w': source."row", 'o': op}}) AS op
  FROM user_log WHERE ({_IMG}).id IS NOT NULL GROUP BY 1, 2, 3
),
gone AS (SELECT {{'d': db, 't': tab, 'i': id}} AS k FROM last WHERE op = 'd'),
m AS (
  SELECT *, {{'d': source.db, 't': source."table", 'i': before.id}} IN (SELECT k FROM gone) AS b,
         {{'d': source.db, 't': source."table", 'i': after.id}} IN (SELECT k FROM gone) AS a
  FROM user_log
)
SELECT op, ts_ms,
       CASE WHEN before IS NULL OR NOT b THEN before ELSE {{'id': before.id, 'username': NULL, 'email': NULL, 'birthdate': NULL, 'is_active': before.is_active}} END AS before,
       CASE WHEN after IS NULL OR NOT a THEN after ELSE {{'id': after.id, 'username': NULL, 'email': NULL, 'birthdate': NULL, 'is_active': after.is_active}} END AS after,
       source
FROM m"""

USERS_THAT_DIFFER_SQL = _LIVE_USERS + """
, s AS (SELECT i.id AS id, i AS v FROM win WHERE op <> 'd'),
w AS (SELECT * FROM user_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY stmt_id DESC) = 1),
d AS (
  SELECT coalesce(s.id, w.id) AS id, CASE WHEN w.id IS NULL THEN 'only_source' WHEN s.id IS NULL THEN 'only_warehouse' ELSE 'different' END AS status,
         list_filter([CASE WHEN v.username IS DISTINCT FROM w.username THEN 'username' END, CASE WHEN v.email IS DISTINCT FROM w.email THEN 'email' END,
                      CASE WHEN v.birthdate IS DISTINCT FROM w.birthdate - DATE '1970-01-01' THEN 'birthdate' END,
                      CASE WHEN v.is_active IS DISTINCT FROM w.is_active THEN 'is_active' END], lambda x: x IS NOT NULL) AS cols
  FROM s FULL JOIN w ON s.id = w.id
)
SELECT id, status, CASE WHEN status = 'different' THEN cols ELSE [] END AS differing FROM d WHERE status <> 'different' OR len(cols) > 0"""
