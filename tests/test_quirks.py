"""Edge cases of captured changes and topics, one test each, pinning how the library handles them."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changeflow.functions import wire
from changeflow.functions.envelope import USER_ENVELOPE, USER_IMAGE, flatten
from changeflow.sources import topic
from changeflow.sources.kv_hash import HashStore
from changeflow.streaming.cache import POSITION, cache_entries
from changeflow.streaming.capture import encode_changes
from changeflow.workspace import new_run_dir


def _source(pos=4, file="mysql-bin.000001"):
    return ("1.9", "mysql", "src", 1, "false", "ods", "users", 5400, file, pos, 0)


def _user_changes(spark):
    # Made-up user changes for the test: nulls, a pre-1970 birthdate, quotes and non-ASCII text.
    rows = [
        ("c", 1, None, (1, 'O"Neil \\ é', "a@x", None, None), _source(10)),
        ("u", 2, (1, "a", "a@x", 7305, 1), (1, "b", "b@x", -1, 0), _source(904)),
        ("d", 3, (1, "b", "b@x", -1, 0), None, _source(1004)),
    ]
    return spark.createDataFrame(rows, USER_ENVELOPE)


def test_null_fields_become_json_null(spark):
    msgs = [json.loads(r["value"]) for r in encode_changes(_user_changes(spark)).collect()]
    assert msgs[0]["birthdate"] is None and msgs[0]["is_active"] is None
    assert list(msgs[0]) == wire.MESSAGE_KEYS
    assert msgs[0]["username"] == 'O"Neil \\ é'


def test_birthdate_is_epoch_day_text(spark):
    flat = wire.stringify(flatten(_user_changes(spark), USER_IMAGE.fieldNames()))
    got = [r["birthdate"] for r in flat.collect()]
    assert got == [None, "-1", "-1"]
    back = spark.createDataFrame([("7305",)], "t string").select(F.date_from_unix_date(F.col("t").cast("int"))).first()[0]
    assert str(back) == "1990-01-01"


def test_delete_uses_the_old_image(spark):
    flat = flatten(_user_changes(spark), USER_IMAGE.fieldNames()).collect()
    assert flat[2]["op"] == "d" and flat[2]["username"] == "b"


def test_one_key_one_partition(spark):
    folder = f"{new_run_dir(spark, 'test')}/topic"
    records = spark.createDataFrame([(str(i % 7), f"m{i}") for i in range(200)], "key string, value string")
    topic.publish(records, folder, "Login-User", 0, partitions=2)
    topic.publish(records, folder, "Login-User", 1, partitions=2)
    parts = {}
    for r in topic.read_topic(spark, folder).collect():
        assert parts.setdefault(r["key"], r["partition"]) == r["partition"]


def test_republishing_a_batch_does_not_repeat_records(spark):
    folder = f"{new_run_dir(spark, 'test')}/topic"
    records = spark.createDataFrame([("1", "a"), ("2", "b")], "key string, value string")
    topic.publish(records, folder, "Login-User", 0)
    topic.publish(records, folder, "Login-User", 0)
    assert topic.read_topic(spark, folder).count() == 2


def test_winner_is_chosen_by_log_position_not_arrival(spark):
    msgs = encode_changes(_user_changes(spark)).select("value")
    # The delete (pos 1004) must beat the update (pos 904) whatever the arrival order.
    entries = cache_entries(msgs)
    store = HashStore(spark, f"{new_run_dir(spark, 'test')}/hash", POSITION)
    for i, op in enumerate(["d", "u", "c"]):
        store.write(entries.where(F.col("op") == op).drop("op"), i)
    (row,) = store.read().collect()
    assert json.loads(row["value"])["op"] == "d"


def test_bad_messages_are_set_aside_not_fatal(spark):
    # Made-up broken topic values for the test.
    df = spark.createDataFrame([('{"id":',), ('{"x":1}',), ('{"id":null}',)], "value string")
    assert [r[0] for r in df.select(wire.problem(F.col("value"))).collect()] == ["malformed_json", "missing_id", "null_id"]
    assert cache_entries(df).count() == 0
