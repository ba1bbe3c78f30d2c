"""Literal rows of ``INSERT ... VALUES`` statements, coerced to a table's types.

A literal row arrives as an array of value texts in column order: numbers
as written, quoted text (``'...'``, with ``''`` for a quote), or ``NULL``.
Each text is coerced to its column's type the way SQL does for typed
literals, so ``'2024-01-15 10:30:00.000000'`` becomes a ``TIMESTAMP_NTZ``
and ``99.99`` a ``DECIMAL(10,2)`` exact to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_value(text: Column, data_type: T.DataType) -> Column:
    """One literal text as a value of ``data_type``; ``NULL`` gives null."""
    trimmed = F.trim(text)
    quoted = trimmed.startswith("'") & trimmed.endswith("'") & (F.length(trimmed) >= 2)
    body = F.when(quoted, F.regexp_replace(trimmed.substr(F.lit(2), F.length(trimmed) - 2), "''", "'")).otherwise(trimmed)
    is_null = F.upper(trimmed) == F.lit("NULL")
    return F.when(is_null | text.isNull(), F.lit(None).cast(data_type)).otherwise(body.cast(data_type))


def coerce_rows(df: DataFrame, values: str, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows from an array column of literal texts, one element per ``schema`` field."""
    return df.select(
        *keep,
        *[literal_value(F.col(values)[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
    )
