"""Benchmark decontamination: finds passages of evaluation texts inside training documents.

Each shard of the corpus is indexed once and all phrases of the benchmark are then
searched in the index (see :mod:`changeflow.llm.fm_index`).  A phrase cannot span a word
that no benchmark text has, so only runs of benchmark words that are as long as the
shortest phrase enter the index.  Neither documents nor hits leave their task, so documents
that share a passage cost no more than others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import spans
from changeflow.llm.fm_index import FMIndex
from changeflow.llm.storage import whole_texts, written

WINDOW = 10
#: Benchmark words searched in one pass over the corpus; a larger benchmark takes several passes.
WORDS_PER_PASS = 2_000_000

#: Letters, digits and everything outside ASCII.
IN_WORD = ~spans.byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_HITS = "doc_id long, n_words long, item_ids array<long>, spans array<struct<first: long, last: long>>"
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


@dataclass
class Phrases:
    """Distinct windows of benchmark words as rows of word numbers (from 1), and the items of each."""

    known: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    first_item: np.ndarray


def phrases_of(item_ids: list, texts: list, window: int) -> Phrases:
    found, owners, hashes = [], [], []
    for chunk in spans.chunks(pa.array(texts, pa.string())):
        w = spans.words(chunk, IN_WORD, spans.LOWER)
        hashes += [w.hash[a:b] for a, b in zip(w.per_text[:-1], w.per_text[1:], strict=True)]
    known = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
    for item, h in zip(item_ids, hashes, strict=True):
        number = np.searchsorted(known, h) + 1
        if len(number) >= window:
            rows = np.lib.stride_tricks.sliding_window_view(number, window)
        else:
            rows = np.pad(number, (0, window - len(number)))[None, :] if len(number) else np.zeros((0, window), np.int64)
        found.append(rows)
        owners += [item] * len(rows)
    rows, code = np.unique(np.concatenate([*found, np.zeros((0, window), np.int64)]), axis=0, return_inverse=True)
    order = np.argsort(code.reshape(-1), kind="stable")
    return Phrases(known, rows, (rows > 0).sum(axis=1), np.array(owners, np.int64)[order], np.searchsorted(code.reshape(-1)[order], np.arange(len(rows) + 1)))


def _passes(benchmark: DataFrame, words_per_pass: int) -> Iterator[tuple[list, list]]:
    """The benchmark's items (ids, texts) in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in benchmark.toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text) // 2 + 1  # a word and the space after it
        if size >= words_per_pass:
            yield ids, texts
            ids, texts, size = [], [], 0
    if texts:
        yield ids, texts


def _search(chunk: spans.Chunk, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first word of each text, phrase, first and last word of each hit), words counted through the chunk."""
    w = spans.words(chunk, IN_WORD, spans.LOWER)
    at = np.searchsorted(phrases.known, w.hash)
    at[at == len(phrases.known)] = 0
    number = np.where(phrases.known[at] == w.hash, at + 1, 0) if len(phrases.known) else np.zeros(len(at), np.int64)
    # Runs of benchmark words inside one text.
    starts = np.zeros(len(number) + 1, bool)
    starts[w.per_text] = True
    edge = np.flatnonzero((number[1:] > 0) != (number[:-1] > 0)) + 1 if len(number) else np.zeros(0, np.int64)
    starts[edge] = True
    first = np.flatnonzero(starts[:-1])
    last = np.append(first[1:], len(number))
    keep = (last - first >= phrases.lengths.min(initial=WINDOW)) & (number[first] > 0) if len(first) else np.zeros(0, bool)
    first, size = first[keep], (last - first)[keep]
    # The runs one after another, with a separator after each.
    begin = np.cumsum(size + 1) - size - 1
    word = np.arange(int((size + 1).sum())) + np.repeat(first - begin, size + 1)
    text = np.append(number, 0)[word]
    text[begin + size] = 0
    phrase, position = FMIndex(text, len(phrases.known)).find(phrases.rows, phrases.lengths)
    hit = word[position]
    return w.per_text, phrase, hit, hit + phrases.lengths[phrase] - 1


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, words_per_pass: int = WORDS_PER_PASS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_words, item_ids, spans.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  A benchmark
    item (item_id, text) gives each run of ``window`` consecutive words as a phrase, or all its
    words if it has fewer.  ``item_ids`` are the distinct items with a phrase in the document and
    ``spans`` the merged word positions (from 0, last included) that phrases cover.  Null and empty
    texts have no words and match nothing; repeated rows are searched each by itself; other columns
    are ignored.  A benchmark within ``words_per_pass`` words takes one pass; for a larger one the texts
    are stored once with a number for each row, by which the results of the passes are put together.
    """
    source = whole_texts(docs, id_col, text_col)
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL AND item_id IS NOT NULL")
    passes = _passes(items, words_per_pass)
    block, following = next(passes, ([], [])), next(passes, None)
    if following is None:
        return _hits(source, phrases_of(*block, window), _HITS)
    source = written(source.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    found = written(_hits(source, phrases_of(*block, window), f"{_HITS}, row long"), "passages")
    for block in chain([following], passes):
        part = _hits(source, phrases_of(*block, window), f"{_HITS}, row long").where(F.size("spans") > 0)
        found = found.unionByName(written(part, "passages"))
    whole = found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
    )
    return whole.drop("row").mapInArrow(_merge_spans, _HITS)


def _hits(source: DataFrame, phrases: Phrases, schema: str) -> DataFrame:
    """Searches the texts of ``source`` for the phrases; a column ``row`` is kept if the schema has it."""
    shared = source.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            for chunk in spans.chunks(batch.column("text")):
                per_text, phrase, first, last = _search(chunk, phrases)
                own = batch.slice(chunk.first, chunk.last - chunk.first)
                found = _rows(own.column("id"), per_text, phrase, first, last, phrases)
                yield found.append_column("row", own.column("row")) if "row" in own.schema.names else found

    return source.mapInArrow(search, schema)


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the sorted spans of each row where they overlap or touch."""
    for batch in batches:
        column = batch.column("spans")
        each, size = column.flatten(), column.value_lengths().to_numpy()
        first, last = (each.field(name).to_numpy() for name in ("first", "last"))
        # Positions are moved apart by row, so that one running maximum serves all rows.
        base = np.repeat(np.arange(len(batch), dtype=np.int64) << 40, size)
        end = np.maximum.accumulate(last + base)
        begins = np.append(True, (first + base)[1:] > end[:-1] + 1)[: len(end)]
        start = np.flatnonzero(begins)
        stop = np.append(start[1:], len(end))[: len(start)] - 1
        bounds = np.searchsorted(start, np.append(0, np.cumsum(size)))
        structs = pa.StructArray.from_arrays([pa.array(first[start]), pa.array((end - base)[stop])], names=["first", "last"])
        merged = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs).cast(_SPANS)
        yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "n_words", "item_ids"]).columns, merged], ["doc_id", "n_words", "item_ids", "spans"])


def _rows(ids: pa.Array, per_text: np.ndarray, phrase: np.ndarray, first: np.ndarray, last: np.ndarray, phrases: Phrases) -> pa.RecordBatch:
    n, total = len(per_text) - 1, int(per_text[-1])
    change = np.bincount(first, minlength=total + 1) - np.bincount(last + 1, minlength=total + 1)
    hit = np.concatenate([[False], np.cumsum(change)[:total] > 0, [False]])
    edge = hit[1:] != hit[:-1]
    inner = hit[1:] & hit[:-1]
    edge[per_text[1:-1]] |= inner[per_text[1:-1]]  # a span ends with its text
    begin = np.flatnonzero(edge[:-1] & hit[1:-1]) if total else np.zeros(0, np.int64)
    end = np.flatnonzero(edge[1:] & hit[1:-1]) if total else begin
    owner = np.searchsorted(per_text, begin, side="right") - 1
    span_bounds = np.searchsorted(owner, np.arange(n + 1))
    base = per_text[owner]
    structs = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], names=["first", "last"])
    # Items of every hit, once for each text.
    count = phrases.first_item[phrase + 1] - phrases.first_item[phrase]
    item = phrases.items[np.arange(count.sum()) + np.repeat(phrases.first_item[phrase] - np.cumsum(count) + count, count)]
    doc = np.repeat(np.searchsorted(per_text, first, side="right") - 1, count)
    pairs = np.unique(np.stack([doc, item], axis=1), axis=0) if len(item) else np.zeros((0, 2), np.int64)
    item_bounds = np.searchsorted(pairs[:, 0], np.arange(n + 1))
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(np.diff(per_text).astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(item_bounds, pa.int32()), pa.array(pairs[:, 1], pa.int64())),
            pa.ListArray.from_arrays(pa.array(span_bounds, pa.int32()), structs).cast(_SPANS),
        ],
        ["doc_id", "n_words", "item_ids", "spans"],
    )


def cut_words(text: str, covered: list) -> str:
    """The text without its words from ``first`` to ``last`` of each span, and what stands between them."""
    words, parts, end = [m.span() for m in re.finditer(_WORD, text)], [], 0
    for first, last in covered:
        parts.append(text[end : words[first][0]])
        end = words[last][1]
    return "".join([*parts, text[end:]])


def without_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with all benchmark passages cut out of their texts; those with no other words are dropped.

    Texts that were cut are searched again, as the words around a passage can make up another one.
    """
    cut = F.udf(cut_words, "string")
    left = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    clean = None
    while True:
        found = find_passages(left, benchmark, id_col="_row", text_col=text_col).where(F.size("spans") > 0)
        hit = written(found.select(F.col("doc_id").alias("_row"), F.col("spans").alias("_spans")), "passages")
        free = left.join(hit, "_row", "left_anti").select(docs.columns)
        clean = free if clean is None else clean.unionByName(free)
        if hit.isEmpty():
            return clean
        rest = left.join(hit, "_row").withColumn(text_col, cut(text_col, "_spans")).drop("_spans")
        left = written(rest.where(F.col(text_col).rlike(_WORD)), "cut-documents")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document how many of its words lie in benchmark passages, and a digest of the items found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
