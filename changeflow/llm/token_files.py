"""Token files: ids of whole texts in a compact binary form, in ascending id order.

A token file is a Parquet folder whose rows are blocks of whole documents.  Each block
ranks its token ids by frequency and stores the ranks, lowest first, in one to four bytes.
The byte counts stand apart in control bytes, four ranks to a byte, so a reader finds every
value by table lookup and no value has to be parsed before the next.  A block carries its own
ranking, so it can be written in one pass and read alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import spans
from changeflow.llm.storage import whole_texts
from changeflow.llm.tokens import text_encoder, with_end
from changeflow.workspace import new_run_dir

#: Ids in a block; a longer document makes a longer block.
BLOCK_TOKENS = 1 << 20

BLOCKS = (
    "shard int, tokens_before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "ids_by_rank binary, control binary, data binary"
)

#: Bytes of each of the four values that a control byte stands for.
_WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def compress(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by falling frequency, control bytes, data bytes) of unsigned 32-bit ids."""
    distinct, code, count = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank_of = np.empty(len(order), np.uint32)
    rank_of[order] = np.arange(len(order), dtype=np.uint32)
    ranks = rank_of[code].astype("<u4")
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    fours = np.zeros((len(ranks) + 3) // 4 * 4, np.uint8)
    fours[: len(extra)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def expand(ids_by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`compress` was given."""
    width = _WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    start = np.cumsum(width) - width
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    ranks = raw[start].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(width > k)
        ranks[longer] |= raw[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ids_by_rank, "<u4")[ranks]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every whole text and writes the ids, ``end_id`` after each document, to ``path``.

    Documents go out in ascending order of ``id_col`` (a long); null ids come first, rows of one id
    in any order.  A null or empty text has only the end id.  Other columns are ignored, and an
    empty table gives token files without blocks.  Texts are dealt out by ranges of id and a hash
    of the text, so rows that repeat one id spread over tasks.
    """
    ordered = (
        whole_texts(docs, id_col, text_col)
        .repartitionByRange("id", F.xxhash64("text"))
        .sortWithinPartitions("id")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, sizes, held = [], [], []

        def block() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            by_rank, control, data = compress(tokens)
            row = [shard, before, len(tokens), pa.concat_arrays(ids).to_pylist(), np.concatenate(sizes).tolist(), by_rank, control, data]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            names = [field.split()[0] for field in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)], names)

        for batch in batches:
            for chunk in spans.chunks(batch.column("text")):
                tokens, bounds = with_end(*encoder.encode(chunk), end_id)
                ids.append(batch.column("id").slice(chunk.first, chunk.last - chunk.first))
                sizes.append(np.diff(bounds))
                held.append(tokens)
                if sum(map(len, held)) >= BLOCK_TOKENS:
                    yield block()
                    before += sum(map(len, held))
                    ids, sizes, held = [], [], []
        if held:
            yield block()

    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian unsigned 32-bit)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each writing task.
    totals = sorted((r.shard, r.n) for r in blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect())
    ends = np.cumsum([n for _, n in totals], dtype=np.int64)
    shard_start = {shard: int(end - n) for (shard, n), end in zip(totals, ends, strict=True)}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                n = row["n_tokens"].as_py()
                ids = expand(row["ids_by_rank"].as_py(), row["control"].as_py(), row["data"].as_py(), n)
                sizes = row["doc_tokens"].values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        row["doc_ids"].values,
                        pa.array(bounds[:-1] + shard_start[row["shard"].as_py()] + row["tokens_before"].as_py()),
                        pa.array(sizes),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token files, reads them back, and returns each document's place and checksum."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
