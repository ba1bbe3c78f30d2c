"""Replayable synthetic data: random words and users from a seed.

Every generated value is a hash of (seed, row number), so a rerun, a
replayed micro-batch or a different partitioning gives the same rows; no
random state lives in tasks.  ``rate_words`` does the same over Spark's
``rate`` source for an unbounded stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _digest(seed: int, n: Column, salt: str = "") -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), n.cast("string")))


def random_word(n: Column, seed: int, length: int = 1) -> Column:
    """A word of ``length`` lower-case hex characters drawn from (seed, n)."""
    if not 1 <= length <= 32:
        raise ValueError("length must be between 1 and 32")
    return F.substring(_digest(seed, n, "word"), 1, length)


def random_bit(n: Column, seed: int, salt: str = "bit") -> Column:
    """0 or 1 drawn from (seed, n), as a tiny int."""
    return (F.conv(F.substring(_digest(seed, n, salt), 1, 8), 16, 10).cast("long") % 2).cast("tinyint")


def words_for(ids: DataFrame, id_col: str, seed: int = 42, length: int = 1) -> DataFrame:
    """One random word per id."""
    return ids.select(F.col(id_col).alias("id"), random_word(F.col(id_col), seed, length).alias("word"))


def rate_words(spark: SparkSession, rows_per_second: int, seed: int = 42, length: int = 1) -> DataFrame:
    """An unbounded stream of random words; replayed offsets give the same words."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(F.col("value").alias("id"), random_word(F.col("value"), seed, length).alias("word"), "timestamp")


def users_for(ids: DataFrame, id_col: str, base_ms: int, seed: int = 42) -> DataFrame:
    """Synthetic users: ``user_<base_ms + i>``, a matching email, the UTC date of base_ms, a random flag."""
    i = F.col(id_col)
    name = F.concat(F.lit("user_"), (F.lit(base_ms) + i).cast("string"))
    return ids.select(
        i.alias("i"),
        name.alias("username"),
        F.concat(name, F.lit("@example.com")).alias("email"),
        F.date_from_unix_date(F.floor(F.lit(base_ms) / F.lit(86400000)).cast("int")).alias("birthdate"),
        random_bit(i, seed, "active").alias("is_active"),
    )
