"""Primary-key tables on plain Parquet.

A keyed table keeps one live row per key.  Writes arrive as numbered
*batches*; each write job stores its rows in one commit folder
``commits/commit=<lo>-<hi>`` (the range of batch ids it holds) and every row
carries its batch id in ``_batch``.  A commit becomes visible when Spark's
``_SUCCESS`` marker exists, so readers never see a half-written job, and a
batch that is already committed is skipped on replay.  The range only names the
commit: which batches it holds is decided by its rows, so a batch that arrives
after later ones is taken like any other.  Rows carry a
``_deleted`` flag (delete tombstones) and the table's sequence columns; a
snapshot read keeps, per key, the row with the greatest sequence and drops
tombstones *after* choosing the winner.

The commits double as the table's changelog: nothing is collapsed on write,
so a range of batches reads back exactly the rows written in it.

Compaction folds the files of some commits into ``compacted/run=<n>``: the
latest row per key, tombstones kept, so an older change that arrives late
cannot revive a deleted key.  Runs gather in levels, and a full level folds into
one run of the next, so a row is rewritten once a level and never with the whole
table.  Each run lists the commits that it covers.  Snapshot reads take the
largest runs and every commit that none of them covers.

Layout::

    <path>/_meta/v<n>.json                              key, sequence and schema versions
    <path>/commits/commit=<lo>-<hi>/attempt=<a>/...     one committed write job each
    <path>/compacted/run=<n>/attempt=<a>/...            merged state of the commits in covers.json

Each write goes to a fresh ``attempt`` folder and counts once its
``_SUCCESS`` marker exists; nothing is overwritten or deleted, and a failed
attempt is simply ignored.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.latest import latest_per_key
from changeflow.sources import fs

DELETED = "_deleted"
BATCH = "_batch"


@dataclass(frozen=True)
class Compaction:
    """Merged commits: their folder, the commits that went into it, and how often their rows were merged."""

    folder: str
    covers: frozenset[tuple[int, int]]
    level: int

    @property
    def upto(self) -> int:
        return max(hi for _, hi in self.covers)


class KeyedTable:
    """A primary-key table stored as committed Parquet batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        versions = fs.glob_names(spark, f"{self.path}/_meta/v*.json")
        if not versions:
            raise FileNotFoundError(f"no keyed table at {self.path}")
        meta = json.loads(fs.read_text(spark, versions[-1]))
        self.key: list[str] = meta["key"]
        self.sequence: list[str] = meta["sequence"]
        self.schema: T.StructType = T.StructType.fromJson(meta["schema"])

    # ------------------------------------------------------------------ setup
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: Sequence[str],
        sequence: Sequence[str] = (BATCH,),
    ) -> "KeyedTable":
        """Create the table, or open it when it already exists.

        ``sequence`` orders versions of one key; ``_batch`` (the batch id the
        row was written in) may be part of it.
        """
        path = path.rstrip("/")
        if not fs.glob_names(spark, f"{path}/_meta/v*.json"):
            meta = {"key": list(key), "sequence": list(sequence), "schema": json.loads(schema.json())}
            fs.mkdirs(spark, f"{path}/commits")
            fs.write_text(spark, f"{path}/_meta/v{1:06d}.json", json.dumps(meta))
        return cls(spark, path)

    def _save_meta(self) -> None:
        """Record a new schema version; earlier versions stay as they were."""
        meta = {"key": self.key, "sequence": self.sequence, "schema": json.loads(self.schema.json())}
        version = len(fs.glob_names(self.spark, f"{self.path}/_meta/v*.json")) + 1
        fs.write_text(self.spark, f"{self.path}/_meta/v{version:06d}.json", json.dumps(meta))

    def add_column(self, name: str, data_type: T.DataType) -> None:
        """Add a nullable column.  Rows written earlier read it as null."""
        if name in self.schema.fieldNames():
            return
        self.schema = T.StructType(self.schema.fields + [T.StructField(name, data_type, True)])
        self._save_meta()

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(
            self.schema.fields
            + [T.StructField(BATCH, T.LongType()), T.StructField(DELETED, T.BooleanType())]
        )

    # ---------------------------------------------------------------- commits
    def commits(self) -> list[tuple[int, int]]:
        """Committed batch-id ranges ``(lo, hi)``, ascending."""
        markers = fs.glob_names(self.spark, f"{self.path}/commits/commit=*/attempt=*/_SUCCESS")
        out = set()
        for m in markers:
            lo, hi = m.rsplit("/", 3)[-3].split("=", 1)[1].split("-")
            out.add((int(lo), int(hi)))
        return sorted(out)

    def is_committed(self, batch_id: int) -> bool:
        around = [(lo, hi) for lo, hi in self.commits() if lo <= batch_id <= hi]
        if any(batch_id in ends for ends in around):
            return True
        return bool(around) and not self._read_commits(around).where(F.col(BATCH) == batch_id).isEmpty()

    def last_batch(self) -> int | None:
        c = self.commits()
        return max(hi for _, hi in c) if c else None

    def _compacted(self) -> list[Compaction]:
        """Compaction runs, oldest first."""
        markers = fs.glob_names(self.spark, f"{self.path}/compacted/run=*/attempt=*/_SUCCESS")
        runs = []
        for marker in markers:
            folder = marker.rsplit("/", 2)[0]
            run = json.loads(fs.read_text(self.spark, f"{folder}/covers.json"))
            runs.append(Compaction(marker.rsplit("/", 1)[0], frozenset(map(tuple, run["covers"])), run["level"]))
        return runs

    def _standing(self, upto: int | None = None) -> tuple[list[Compaction], list[tuple[int, int]]]:
        """The runs without batches above ``upto`` that no later one includes, oldest first, and the commits outside them."""
        runs, covered = [], set()
        for run in reversed(self._compacted()):
            if (upto is None or run.upto <= upto) and not run.covers <= covered:
                runs.append(run)
                covered |= run.covers
        return runs[::-1], [c for c in self.commits() if c not in covered]

    # ----------------------------------------------------------------- writes
    def _stored_rows(self, df: DataFrame, deleted: Column | None, batch: Column | None = None) -> DataFrame:
        cols = [] if batch is None else [batch.cast("long").alias(BATCH)]
        for field in self.schema.fields:
            if field.name in df.columns:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        flag = F.coalesce(deleted, F.lit(False)) if deleted is not None else F.lit(False)
        return df.select(*cols, flag.alias(DELETED))

    def _commit(self, rows: DataFrame, lo: int, hi: int) -> None:
        fs.write_once(rows.select(*self.stored_schema.fieldNames()), f"{self.path}/commits/commit={lo}-{hi}")

    def write_batch(self, df: DataFrame, batch_id: int, deleted: Column | None = None) -> bool:
        """Write ``df`` as batch ``batch_id``; returns False when it was already committed.

        ``deleted`` marks tombstone rows (their non-key values are kept but
        never shown).  A failed earlier attempt at the same id is overwritten.
        """
        if self.is_committed(batch_id):
            return False
        rows = self._stored_rows(df, deleted).withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        self._commit(rows, batch_id, batch_id)
        return True

    def write_batches(self, df: DataFrame, batch_col: str, deleted: Column | None = None) -> tuple[int, int] | None:
        """Load many batches in one job: each ``batch_col`` value is one batch.

        Rows of batches that are already committed are skipped.  The rest are
        range-partitioned by (batch, key), so a large batch spreads over several
        tasks, small batches share one, and files come out sorted by batch for
        pushed-down batch filters.  Spark sizes the partitions by their data.
        Returns the range of the batches written.
        """
        rows = self._stored_rows(df, deleted, F.col(batch_col))
        bounds = rows.agg(F.min(BATCH), F.max(BATCH)).first()
        if bounds[0] is None:
            return None
        around = [(lo, hi) for lo, hi in self.commits() if lo <= bounds[1] and hi >= bounds[0]]
        if around:
            ends = self.spark.createDataFrame([(e,) for c in around for e in c], f"{BATCH} long")
            done = self._read_commits(around).select(BATCH).union(ends).distinct()
            rows = rows.join(done, BATCH, "left_anti")
            bounds = rows.agg(F.min(BATCH), F.max(BATCH)).first()
            if bounds[0] is None:
                return None
        lo, hi = int(bounds[0]), int(bounds[1])
        self._commit(rows.repartitionByRange(F.col(BATCH), *[F.col(k) for k in self.key]), lo, hi)
        return lo, hi

    # ------------------------------------------------------------------ reads
    def _read_commits(self, ranges: list[tuple[int, int]]) -> DataFrame:
        """Rows of the given commits.

        The ``commits`` folder is read as one partitioned dataset and pruned
        to the wanted commit folders by a partition filter, so listing stays
        a single pass however many commits there are.
        """
        if not ranges:
            return self.spark.createDataFrame([], self.stored_schema)
        rows = fs.read_committed(self.spark, f"{self.path}/commits", self.stored_schema, "commit")
        names = [f"{lo}-{hi}" for lo, hi in ranges]
        return rows.where(F.col("commit").isin(names)).drop("commit")

    def _state(self, base_upto: int | None, upto: int | None) -> DataFrame:
        """Rows that merge to the table's state after batch ``upto``.

        They are the compacted runs without batches above ``base_upto`` and the rows of
        all commits that these do not cover.
        """
        runs, outside = self._standing(base_upto)
        rows = self._read_commits([c for c in outside if upto is None or c[0] <= upto])
        if upto is not None:
            rows = rows.where(F.col(BATCH) <= upto)
        return self._read_compacted(runs).unionByName(rows) if runs else rows

    def _read_compacted(self, runs: list[Compaction]) -> DataFrame:
        return self.spark.read.schema(self.stored_schema).parquet(*[run.folder for run in runs])

    def changes(self, after: int | None = None, upto: int | None = None) -> DataFrame:
        """Rows as written in batches ``after < id <= upto``, tombstones included."""
        ranges = [
            (lo, hi)
            for lo, hi in self.commits()
            if (after is None or hi > after) and (upto is None or lo <= upto)
        ]
        rows = self._read_commits(ranges)
        if after is not None:
            rows = rows.where(F.col(BATCH) > after)
        if upto is not None:
            rows = rows.where(F.col(BATCH) <= upto)
        return rows

    def _merge(self, rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        payload = None
        if columns is not None:
            payload = [c for c in columns if c not in self.key] + [DELETED]
        return latest_per_key(rows, self.key, [F.col(c) for c in self.sequence], payload=payload)

    def merged(
        self, as_of: int | None = None, keys: DataFrame | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Latest row per key, tombstones still in, over committed batches up to ``as_of``.

        With ``keys`` only those keys are merged: their rows are picked out
        by a semi-join before the aggregation, so the work follows the
        number of keys asked for, not the table size.  With ``columns`` only
        those columns (besides the key) are carried, so the scan reads no
        others.
        """
        rows = self._state(as_of, as_of)
        if keys is not None:
            rows = self.of_keys(rows, keys)
        return self._merge(rows, columns)

    def rows_for_keys(self, keys: DataFrame, before: int | None, upto: int) -> DataFrame:
        """Stored rows of the given keys up to batch ``upto``, from a compacted state no newer than ``before``."""
        rows = self.changes(upto=upto) if before is None else self._state(before, upto)
        return self.of_keys(rows, keys)

    def of_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """The stored ``rows`` whose key is among ``keys``."""
        cond = None
        for k in self.key:
            c = rows[k].eqNullSafe(keys[k])
            cond = c if cond is None else cond & c
        return rows.join(keys, cond, "left_semi")

    def snapshot(
        self, as_of: int | None = None, internal: bool = False, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """The live rows after batch ``as_of`` (default: all committed batches).

        ``columns`` limits the result (and the scan) to the key and those columns.
        """
        live = self.merged(as_of, columns=columns).where(~F.col(DELETED))
        if internal:
            return live
        wanted = self.schema.fieldNames() if columns is None else [*self.key, *[c for c in columns if c not in self.key]]
        return live.select(*wanted)

    # ------------------------------------------------------------- compaction
    def compact(self, min_files: int = 5, max_files: int = 10) -> int:
        """Fold gathered files into compacted runs; returns the number of runs written.

        Commits are folded once they hold ``min_files`` data files, at most
        ``max_files`` at a time; a commit stays whole, so one with more files is
        folded alone.  ``max_files`` runs of a level fold into one of the next.
        Tombstones are kept, so late older changes still lose to a compacted delete.
        """
        written = 0
        while True:
            runs, pending = self._standing()
            full = [level for level, n in Counter(run.level for run in runs).items() if n >= max(max_files, 2)]
            if full:
                take = [run for run in runs if run.level == min(full)]
                self._fold(self._read_compacted(take), frozenset().union(*[run.covers for run in take]), min(full) + 1)
            else:
                files = self._data_files(pending)
                if not pending or sum(files.values()) < min_files:
                    return written
                sums = list(accumulate(files[c] for c in pending))
                commits = pending[: max(1, sum(n <= max_files for n in sums))]
                self._fold(self._read_commits(commits), frozenset(commits), 1)
            written += 1

    def _fold(self, rows: DataFrame, covers: frozenset[tuple[int, int]], level: int) -> None:
        """Write the merged ``rows`` of the commits ``covers`` as the next run."""
        number = len(fs.glob_names(self.spark, f"{self.path}/compacted/run=*")) + 1
        folder = f"{self.path}/compacted/run={number:08d}"
        fs.write_text(self.spark, f"{folder}/covers.json", json.dumps({"level": level, "covers": sorted(covers)}))
        merged = self._merge(rows).repartition(*[F.col(k) for k in self.key]).sortWithinPartitions(*self.key)
        fs.write_once(merged.select(*self.stored_schema.fieldNames()), folder)

    def _data_files(self, commits: list[tuple[int, int]]) -> Counter:
        """Number of data files in each of the given commits."""
        names = ",".join(f"{lo}-{hi}" for lo, hi in commits)
        files = fs.glob_names(self.spark, f"{self.path}/commits/commit={{{names}}}/attempt=*/part-*")
        return Counter(tuple(int(n) for n in f.rsplit("/", 3)[-3].split("=", 1)[1].split("-")) for f in files)

    def pending_commits(self) -> int:
        """Commits a snapshot read opens besides the compacted runs."""
        return len(self._standing()[1])


class SumTable(KeyedTable):
    """A sum-on-key table: rows with equal keys fold by adding their measures.

    Loads are committed like keyed-table batches; reads and compaction add
    the measure columns per key instead of keeping the latest row, so folding
    per-load sums and folding all rows at once give the same table.
    """

    @classmethod
    def create(cls, spark, path, schema, key, sequence=(BATCH,)):
        return super().create(spark, path, schema, key, sequence)

    @property
    def measures(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.key and f.name != BATCH]

    def _merge(self, rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        return rows.groupBy(*self.key).agg(
            *[F.sum(m).cast(self.schema[m].dataType).alias(m) for m in self.measures],
            F.max(BATCH).alias(BATCH),
            F.lit(False).alias(DELETED),
        )


def stream_changes(table: KeyedTable, files_per_trigger: int | None = None) -> DataFrame:
    """The table's written rows as a stream: each new commit's files become micro-batches.

    Rows keep their ``_batch`` and ``_deleted`` columns, so a consumer can
    replay the changelog in batch order.
    """
    schema = T.StructType(
        table.stored_schema.fields
        + [T.StructField("commit", T.StringType()), T.StructField("attempt", T.StringType())]
    )
    reader = table.spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{table.path}/commits").drop("commit", "attempt")
