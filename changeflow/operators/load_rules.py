"""Row rules of a relational target table, applied to insert statements in bulk.

Each statement row names the columns it gives (``given``); a column not
given takes the table default, a given null stays null.  The rules mirror a
users table: required and length-limited text, a primary key, an
auto-increment id and an ``updated_at`` that moves only on a real change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def given(column: str, given_col: str = "given") -> Column:
    """True when the statement names ``column``."""
    return F.coalesce(F.array_contains(F.col(given_col), F.lit(column)), F.lit(False))


def with_defaults(stmts: DataFrame, defaults: dict[str, Column], given_col: str = "given") -> DataFrame:
    """Fill each column in ``defaults`` whose name the statement does not give; explicit nulls stay."""
    out = stmts
    for column, default in defaults.items():
        out = out.withColumn(column, F.when(given(column, given_col), F.col(column)).otherwise(default))
    return out


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first failing check, or null when all pass."""
    reason = None
    for name, failed in reversed(list(checks)):
        reason = F.when(failed, F.lit(name)).otherwise(reason if reason is not None else F.lit(None).cast("string"))
    return reason


def too_long(column: str, limit: int) -> Column:
    """More than ``limit`` characters (Unicode code points, nothing trimmed)."""
    return F.char_length(F.col(column)) > F.lit(limit)


def dense_sequence(rows: DataFrame, order: str, target_rows_per_range: int = 1 << 16, max_ranges: int = 100_000) -> DataFrame:
    """Add ``_seq`` = 1, 2, ... to ``rows`` in ``order`` (a unique, non-null long column).

    No window spans the whole table: the ordering values are cut into
    ranges of bounded width, rows are counted per range, the (bounded, at
    most ``max_ranges``) table of range offsets is broadcast, and a
    ``row_number`` inside each range adds the local position.
    """
    bounds = rows.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if bounds[2] == 0:
        return rows.withColumn("_seq", F.lit(None).cast("long"))
    lo, hi = int(bounds[0]), int(bounds[1])
    span = hi - lo + 1
    width = max(target_rows_per_range, -(-span // max_ranges))
    ranged = rows.withColumn("_range", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long"))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    local = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn("_seq", F.col("_before") + local)
        .drop("_range", "_before")
    )


def assign_missing_ids(stmts: DataFrame, id_col: str, order: str) -> DataFrame:
    """Rows with a null ``id_col`` get M+1, M+2, ... in ``order``; M is the largest id present."""
    top = stmts.agg(F.max(id_col)).first()[0]
    base = int(top) if top is not None else 0
    missing = dense_sequence(stmts.where(F.col(id_col).isNull()), order)
    filled = missing.withColumn(id_col, (F.lit(base) + F.col("_seq")).cast("long")).drop("_seq")
    return stmts.where(F.col(id_col).isNotNull()).unionByName(filled)


def utc_wall_clock(ts: Column) -> Column:
    """An instant as its UTC wall-clock ``TIMESTAMP_NTZ``, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def local_wall_clock_millis(ts: Column, zone: str) -> Column:
    """An instant as wall-clock time in ``zone`` without time zone, cut to whole milliseconds."""
    utc = F.timestamp_add("MILLISECOND", F.unix_millis(ts), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
