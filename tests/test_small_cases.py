"""Small literal cases: inserted rows, decimal aggregates, an added column, a filtered count, five orders, one message."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import wire
from changeflow.functions.envelope import  USER_ENVELOPE, flatten
from changeflow.operators.keyed_table import KeyedTable
from changeflow.operators.layout import count_above, write_bucketed
from changeflow.operators.summaries import amount_stats, day_string, order_totals
from changeflow.plans.orders import ORDER_COLUMNS, orders_table
from changeflow.sources.literal import coerce_rows
from changeflow.workspace import new_run_dir


def test_insert_three_rows_counts_three(spark):
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("create_time", T.TimestampNTZType()),
        ]
    )
    rows = spark.sql(
        """VALUES (1, 'Alice', 25, 95.5, TIMESTAMP_NTZ'2024-01-01 10:00:00'),
                  (2, 'Bob', 30, 88.0, TIMESTAMP_NTZ'2024-01-01 11:00:00'),
                  (3, 'Charlie', 35, 92.5, TIMESTAMP_NTZ'2024-01-01 12:00:00') AS t(id, name, age, score, create_time)"""
    )
    table = KeyedTable.create(spark, f"{new_run_dir(spark, 'test')}/test_table", schema, ["id"])
    table.write_batch(rows, 0)
    assert table.snapshot().count() == 3


def test_batch_aggregates(spark):
    rows = spark.sql(
        """SELECT id, name, CAST(amount AS DECIMAL(10,2)) AS amount FROM VALUES
           (1, 'Product A', 100.50), (2, 'Product B', 200.75), (3, 'Product C', 150.25), (4, 'Product D', 300.00)
           AS t(id, name, amount)"""
    )
    got = amount_stats(rows).first()
    assert got["total_orders"] == 4
    assert got["total_amount"] == Decimal("751.50")
    assert got["avg_amount"] == Decimal("187.875000")
    assert got["max_amount"] == Decimal("300.00")


def test_added_column_reads_null_for_old_rows(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    table = KeyedTable.create(spark, f"{new_run_dir(spark, 'test')}/evolution_table", schema, ["id"])
    table.write_batch(spark.sql("VALUES (1, 'Initial') AS t(id, name)"), 0)
    table.add_column("age", T.IntegerType())
    table.write_batch(spark.sql("VALUES (2, 'Updated', 25) AS t(id, name, age)"), 1)
    got = [tuple(r) for r in table.snapshot().orderBy("id").collect()]
    assert got == [(1, "Initial", None), (2, "Updated", 25)]


def test_filtered_count_over_buckets(spark):
    rows = spark.range(1, 1001).select(
        F.col("id"),
        F.concat(F.lit("data_"), F.col("id").cast("string")).alias("data"),
        F.expr("TIMESTAMP_NTZ'2024-01-01 10:00:00'").alias("timestamp_col"),
    )
    name = write_bucketed(rows, f"{new_run_dir(spark, 'test')}/perf_table", "id", 4)
    assert count_above(spark.table(name), "id", 500).first()["cnt"] == 500


FIVE_ORDERS = [
    ["1001", "101", "201", "'2024-01-15 10:30:00'", "99.99"],
    ["1002", "102", "202", "'2024-01-15 11:15:00'", "149.50"],
    ["1003", "101", "203", "'2024-01-15 12:00:00'", "79.99"],
    ["1004", "103", "201", "'2024-01-15 13:45:00'", "199.99"],
    ["1005", "102", "204", "'2024-01-15 14:30:00'", "299.99"],
]


def _five_orders(spark):
    tuples = [(0, i + 1, row) for i, row in enumerate(FIVE_ORDERS)]
    literals = spark.createDataFrame(tuples, "batch_id long, write_id long, values array<string>")
    schema = T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("order_time", T.TimestampNTZType()),
            T.StructField("amount", T.DecimalType(10, 2)),
        ]
    )
    rows = coerce_rows(literals, "values", schema, keep=("batch_id", "write_id"))
    table = orders_table(spark, f"{new_run_dir(spark, 'test')}/orders")
    table.write_batches(rows, "batch_id")
    return table.snapshot().select(*ORDER_COLUMNS)


def test_literal_orders_load_with_types(spark):
    current = _five_orders(spark)
    first = current.where("order_id = 1001").first()
    assert first["order_time"] == dt.datetime(2024, 1, 15, 10, 30)
    assert first["amount"] == Decimal("99.99")
    assert current.count() == 5


def test_user_order_summary_example(spark):
    current = _five_orders(spark)
    got = [tuple(r) for r in order_totals(current, ["user_id"], with_mean=True).orderBy(F.desc("total_amount")).collect()]
    assert got == [
        (102, 2, Decimal("449.49"), Decimal("224.745000")),
        (103, 1, Decimal("199.99"), Decimal("199.990000")),
        (101, 2, Decimal("179.98"), Decimal("89.990000")),
    ]


def test_daily_summary_example(spark):
    current = _five_orders(spark).withColumn("ds", day_string("order_time"))
    got = [tuple(r) for r in order_totals(current, ["ds"]).collect()]
    assert got == [("2024-01-15", 5, Decimal("829.46"))]


def test_flat_message_matches_the_documented_shape(spark):
    # A made-up change of the documented sample user, for the test.
    env = spark.createDataFrame(
        [
            (
                "c", 1704067200000, None, (1, "test_user1", "test1@example.com", 7305, 1),
                ("1.0", "mysql", "source", 0, "false", "ods", "users", 1, "mysql-bin.000001", 4, 0),
            )
        ],
        USER_ENVELOPE,
    )
    flat = wire.stringify(flatten(env, ["id", "username", "email", "birthdate", "is_active"]))
    msg = flat.select(wire.encode(flat)).first()[0]
    assert msg == (
        '{"op":"c","ts_ms":1704067200000,"id":"1","username":"test_user1","email":"test1@example.com",'
        '"birthdate":"7305","is_active":"1","version":"1.0","connector":"mysql","name":"source",'
        '"server_id":"1","file":"mysql-bin.000001","pos":"4","row":"0","db":"ods","table":"users"}'
    )
    assert list(json.loads(msg)) == wire.MESSAGE_KEYS
    field = env.select(wire.cache_field(F.lit(msg))).first()[0]
    assert field == "user_1"
