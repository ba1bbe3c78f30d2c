"""Packing: places token sequences of documents into fixed-length training sequences.

Each task packs its documents as they come and keeps a fixed number of windows open.  A
piece goes to the open window that it fills best; if it fits in none, the fullest window is
closed and a new one opened.  Windows still open when a task ends are merged afterwards,
in groups of bounded size.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import spans
from changeflow.llm.storage import whole_texts, written
from changeflow.llm.tokens import text_encoder, with_end

CAPACITY = 2048
OPEN_WINDOWS = 64
#: Left-over windows merged in one task.
MERGED_AT_ONCE = 4096

_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, left_open long"


class Windows:
    """A fixed number of open windows; ``place`` returns the window and the offset a piece gets."""

    def __init__(self, capacity: int, most_open: int, first_id: int):
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.open: dict[int, int] = {}

    def place(self, length: int) -> tuple[int, int]:
        room = self.capacity - length
        best = max((w for w, used in self.open.items() if used <= room), key=self.open.__getitem__, default=None)
        if best is None:
            if len(self.open) >= self.most_open:
                del self.open[max(self.open, key=self.open.__getitem__)]
            best, self.next_id = self.next_id, self.next_id + 1
            self.open[best] = 0
        offset = self.open[best]
        self.open[best] += length
        if self.open[best] == self.capacity:
            del self.open[best]
        return best, offset


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    open_windows: int = OPEN_WINDOWS,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    Every whole text is encoded and ``end_id`` appended; a null or empty text is that id alone.
    Documents of more than ``capacity`` ids are cut into full pieces and a rest, others stay whole.
    ``ids`` are little-endian unsigned 32-bit integers.  The pieces of a sequence lie from offset 0
    without gaps; what is left up to ``capacity`` is padding.  Repeated rows and ids are packed as
    separate documents, other columns are ignored, and an empty table gives no pieces.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        windows = Windows(capacity, open_windows, TaskContext.get().partitionId() << 36)
        schema = pa.schema([(f.split()[0], pa.binary() if f.endswith("binary") else pa.int64()) for f in _PIECES.split(", ")])
        for batch in batches:
            for chunk in spans.chunks(batch.column("text")):
                ids, bounds = with_end(*encoder.encode(chunk), end_id)
                raw = ids.astype("<u4").tobytes()
                doc_ids = batch.column("id").slice(chunk.first, chunk.last - chunk.first).to_pylist()
                rows = []
                for doc, first, last in zip(doc_ids, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    for at in range(first, last, capacity):
                        to = min(at + capacity, last)
                        rows.append((doc, at - first, to - at, last - first, raw[4 * at : 4 * to], *windows.place(to - at), None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
        if windows.open:
            nothing = [None] * len(windows.open)
            columns = [*[nothing] * 5, list(windows.open), nothing, list(windows.open.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema, strict=True)], schema=schema)

    source = whole_texts(docs, id_col, text_col)
    placed = written(source.mapInArrow(place, _PIECES), "packed-pieces", compression="zstd")
    moved = written(_merged(placed.where("left_open IS NOT NULL"), capacity, open_windows), "merged-windows")
    pieces = placed.where("left_open IS NULL").drop("left_open")
    return pieces.join(moved, pieces.sequence_id == moved.window, "left").select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def _merged(left: DataFrame, capacity: int, open_windows: int) -> DataFrame:
    """For each left-over window the one it is moved into, and by how far."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((-n, w) for b in batches for w, n in zip(*(b.column(c).to_pylist() for c in ("sequence_id", "left_open")), strict=True))
        windows = Windows(capacity, max(open_windows, len(rows)), 0)
        names: dict[int, int] = {}
        out = []
        for n, w in rows:
            into, shift = windows.place(-n)
            out.append((w, names.setdefault(into, w), shift))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["window", "into", "shift"])

    groups = max(1, math.ceil(left.count() / MERGED_AT_ONCE))
    return left.select("sequence_id", "left_open").repartition(groups, "sequence_id").mapInArrow(merge, "window long, into long, shift long")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Packs all documents into sequences of 2,048 ids and returns each piece with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
