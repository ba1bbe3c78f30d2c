"""Ranked full-text search: inverted indexes of document shards, searched by Block-Max MaxScore.

A shard lists, for every term, the documents that hold it, in compressed blocks.  A block states its
greatest count and its shortest document, which bound what it can add to a score.  Lists whose bounds together
stay below the tenth best score so far are non-essential: no document of theirs alone can enter the result.
Candidates come from the other lists, and the non-essential ones are only looked up for candidates that their
blocks' bounds leave a chance; the remaining blocks are never decompressed.
"""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm import spans
from changeflow.llm.storage import whole_texts, written

#: ASCII letters and digits and every non-ASCII character make terms.
IN_TERM = spans.byte_table((48, 57), (65, 90), (97, 122), (128, 255))
#: Bytes of text a shard holds, unless a single document is longer.
SHARD_BYTES = 16 << 20
BLOCK = 128
#: Distinct terms of the queries that one pass over the index looks for; more queries take more passes.
TERMS_PER_PASS = 500_000
#: Stands for a missing document id; such documents come last among equal scores.
NO_ID = np.iinfo(np.int64).max

_SHARDS = "documents long, terms long, dictionary binary, postings binary"
_HITS = "query int, doc_id long, score long"


# ------------------------------------------------------------------ index
class ByteColumns:
    """Numbers in blocks, of which each keeps only as many bytes a number as its greatest one needs."""

    @staticmethod
    def pack(values: np.ndarray, sizes: np.ndarray, name: str) -> dict[str, np.ndarray]:
        """Arrays to store under names that start with ``name``; ``sizes`` are the blocks' lengths."""
        starts = np.cumsum(sizes) - sizes
        greatest = np.maximum.reduceat(values, starts) if len(sizes) else values
        width = sum((greatest >> np.uint32(8 * i) > 0).astype(np.uint8) for i in range(4))
        columns = {f"{name}{i}": (values >> np.uint32(8 * i)).astype(np.uint8)[np.repeat(width > i, sizes)] for i in range(4)}
        return {f"{name}_width": width} | columns

    def __init__(self, arrays: dict[str, np.ndarray], sizes: np.ndarray, name: str):
        self.sizes, self.width = sizes, arrays[f"{name}_width"]
        self.columns = [arrays[f"{name}{i}"] for i in range(4)]
        self.starts = [np.cumsum(sizes * (self.width > i)) - sizes * (self.width > i) for i in range(4)]

    def unpack(self, blocks: np.ndarray) -> np.ndarray:
        """The numbers of the given blocks, one block after the other."""
        sizes = self.sizes[blocks]
        out = np.zeros(int(sizes.sum()), np.uint32)
        for i in range(int(self.width[blocks].max(initial=0))):
            has = self.width[blocks] > i
            out[np.repeat(has, sizes)] |= self.columns[i][_ranges(self.starts[i][blocks[has]], sizes[has])].astype(np.uint32) << np.uint32(8 * i)
        return out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, joined."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _stored(arrays: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _loaded(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def _shard(ids: list[np.ndarray], lengths: list[np.ndarray], terms: list[np.ndarray]) -> tuple:
    """A row of the index: documents by their ids and numbers of terms, and the terms of all of them in order."""
    doc_ids, length, term = np.concatenate(ids), np.concatenate(lengths), np.concatenate(terms)
    doc = np.repeat(np.arange(len(length), dtype=np.uint32), length)
    order = np.argsort(term, kind="stable")
    term, doc = term[order], doc[order]
    first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])))
    count = np.diff(np.append(first, len(term))).astype(np.uint32)
    term, doc = term[first], doc[first]
    lists = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
    size = np.diff(np.append(lists, len(term)))
    blocks = -(-size // BLOCK)
    start = np.repeat(lists, blocks) + BLOCK * _ranges(np.zeros(len(blocks), np.int64), blocks)
    sizes = np.diff(np.append(start, len(term)))
    gap = np.append(np.uint32(0), np.diff(doc))
    gap[start] = 0
    postings = {
        "doc_id": doc_ids,
        "length": length.astype(np.uint32),
        "blocks": blocks.astype(np.uint32),
        "first": doc[start],
        "size": sizes.astype(np.uint8),
        "most": np.maximum.reduceat(count, start),
        "shortest": np.minimum.reduceat(length[doc], start).astype(np.uint32),
    }
    postings |= ByteColumns.pack(gap, sizes, "gap") | ByteColumns.pack(count - np.uint32(1), sizes, "count")
    return len(doc_ids), int(length.sum()), _stored({"term": term[lists], "documents": size}), _stored(postings)


def index_documents(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """An index of ``docs`` (doc_id, text), one row a shard, written to the shared folder.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case, told apart by 64-bit
    hashes.  Documents without terms, and so null texts, are left out.  Repeated rows are documents of their
    own, and other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, terms, held = [], [], [], 0
        schema = pa.schema([("documents", pa.int64()), ("terms", pa.int64()), ("dictionary", pa.binary()), ("postings", pa.binary())])
        for batch in batches:
            doc_id = batch.column("id").fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
            for chunk in spans.chunks(batch.column("text"), min(shard_bytes, spans.CHUNK_BYTES)):
                found = spans.words(chunk, IN_TERM, spans.LOWER)
                length = np.diff(found.per_text)
                if length.any():
                    ids.append(doc_id[chunk.first : chunk.last][length > 0])
                    lengths.append(length[length > 0])
                    terms.append(found.hash)
                    held += len(chunk.data)
                if held >= shard_bytes:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, _shard(ids, lengths, terms), strict=True))], schema)
                    ids, lengths, terms, held = [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, _shard(ids, lengths, terms), strict=True))], schema)

    shards = whole_texts(docs, "doc_id", "text").mapInArrow(build, _SHARDS)
    # Rows are megabytes long, so pages and row groups are cut after each.
    return written(shards, "search-index", **{"parquet.block.size.row.check.min": "1", "parquet.page.size.row.check.min": "1"})


# ----------------------------------------------------------------- search
@dataclass(frozen=True)
class Corpus:
    """Documents with terms and terms with repeats, over all shards."""

    documents: int
    terms: int

    def weight(self, holding: int) -> int:
        """Weight of a term that ``holding`` documents have."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def damping(self, length: np.ndarray) -> np.ndarray:
        """How much documents of the given lengths damp counts; 100 at the mean length."""
        return 25 + 75 * length.astype(np.int64) * self.documents // self.terms

    def worth(self, count: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Share, in millionths, of its weight that a term adds for ``count`` occurrences in a document."""
        count = count.astype(np.int64)
        return 1_000_000_000 * count // (1000 * count + 8 * damping)


class Shard:
    """A shard's postings, ready for searches."""

    def __init__(self, dictionary: bytes, postings: bytes, corpus: Corpus):
        self.term = _loaded(dictionary)["term"]
        arrays = _loaded(postings)
        self.corpus, self.doc_id = corpus, arrays["doc_id"]
        self.damping = corpus.damping(arrays["length"])
        self.last = np.cumsum(arrays["blocks"], dtype=np.int64)
        self.begin = self.last - arrays["blocks"]
        self.first, sizes = arrays["first"].astype(np.int64), arrays["size"].astype(np.int64)
        self.sizes = sizes
        self.gaps, self.counts = ByteColumns(arrays, sizes, "gap"), ByteColumns(arrays, sizes, "count")
        self.bound = corpus.worth(arrays["most"], corpus.damping(arrays["shortest"]))

    def lists(self, terms: np.ndarray) -> np.ndarray:
        """Place of each term in the dictionary, or -1."""
        at = np.minimum(np.searchsorted(self.term, terms), len(self.term) - 1)
        return np.where(self.term[at] == terms, at, -1)

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document numbers and what the term is worth in them, for the given blocks of a list."""
        sizes = self.sizes[blocks]
        gaps = np.cumsum(self.gaps.unpack(blocks), dtype=np.int64)
        begin = np.cumsum(sizes) - sizes
        doc = gaps + np.repeat(self.first[blocks] - gaps[begin], sizes)
        return doc, self.corpus.worth(self.counts.unpack(blocks) + np.uint32(1), self.damping[doc])

    def best(self, lists: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that may be among the ``k`` best, given that ``k`` others reach ``floor``.

        ``lists`` are the places of the query's terms, and ``weights`` what each adds at most, in millionths.
        """
        bounds = weights * np.array([self.bound[self.begin[t] : self.last[t]].max() for t in lists], np.int64)
        order = np.argsort(-bounds, kind="stable")
        lists, weights, bounds = lists[order], weights[order], bounds[order]
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # what a list and those after it add at most
        scores = np.zeros(len(self.doc_id), np.int64)
        essential = 0
        while essential < len(lists) and rest[essential] >= floor:
            doc, worth = self.postings(np.arange(self.begin[lists[essential]], self.last[lists[essential]]))
            scores[doc] += weights[essential] * worth
            essential += 1
            floor = max(floor, _kth(scores, k))
        found = np.flatnonzero(scores)
        for i in range(essential, len(lists)):
            found = found[scores[found] + rest[i] >= floor]
            if not len(found):
                break
            blocks = np.arange(self.begin[lists[i]], self.last[lists[i]])
            inside = np.searchsorted(self.first[blocks], found, side="right") - 1
            most = np.where(inside >= 0, weights[i] * self.bound[blocks[inside]], 0)
            hopeful = scores[found] + most + rest[i + 1] >= floor
            found, inside = found[hopeful], inside[hopeful]
            needed = np.unique(inside[inside >= 0])
            if len(needed):
                doc, worth = self.postings(blocks[needed])
                scores[doc] += np.where(np.isin(doc, found), weights[i] * worth, 0)
                floor = max(floor, _kth(scores[found], k))
        found = found[scores[found] >= max(floor, 1)]
        return self.doc_id[found], scores[found]


def _kth(scores: np.ndarray, k: int) -> int:
    """The ``k``-th greatest score, 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _merged(one: tuple, other: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of two results (ids, scores), equal scores by id."""
    ids, scores = np.concatenate([one[0], other[0]]), np.concatenate([one[1], other[1]])
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def _query_terms(text: str | None) -> Counter:
    """Hashes of a query's terms and how often each occurs."""
    counts: Counter = Counter()
    for chunk in spans.chunks(pa.array([text], pa.string())):
        counts.update(spans.words(chunk, IN_TERM, spans.LOWER).hash.tolist())
    return counts


def _passes(queries: DataFrame, id_col: str, text_col: str, most_terms: int) -> Iterator[tuple[list, list[Counter]]]:
    """The queries in blocks of bounded size: their ids, and their terms."""
    ids, terms, held = [], [], 0
    for row in queries.select(id_col, text_col).toLocalIterator():
        counts = _query_terms(row[1])
        if ids and held + len(counts) >= most_terms:
            yield ids, terms
            ids, terms, held = [], [], 0
        ids.append(row[0])
        terms.append(counts)
        held += len(counts) + 1
    if ids:
        yield ids, terms


def _documents_holding(index: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How many documents hold each of the wanted terms; only dictionaries are read."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for data in batch.column("dictionary"):
                dictionary = _loaded(data.as_py())
                _, mine, theirs = np.intersect1d(wanted, dictionary["term"], assume_unique=True, return_indices=True)
                total[mine] += dictionary["documents"][theirs]
        has = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(has), pa.array(total[has])], ["term", "documents"])

    counts = index.select("dictionary").mapInArrow(look_up, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    return {int(wanted[term]): holding for term, holding in counts.collect()}  # no longer than the queries of a pass


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text", terms_per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """The ``k`` best documents of an index for each query: query id, rank (int, from 1), doc_id, score (long).

    Equal scores go by document id.  Documents without any of the terms are no results, so a null or blank query
    has none.  Each row of ``queries`` is a query of its own, also when its id is null or repeats.
    """
    spark = index.sparkSession
    documents, terms = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    corpus, results = Corpus(documents, terms), []
    for ids, counts in _passes(queries, id_col, text_col, terms_per_pass) if documents else ():
        holding = _documents_holding(index, np.array(sorted(set().union(*counts)), np.uint64))
        asked = []
        for query in counts:
            weight = {t: n * corpus.weight(holding[t]) for t, n in query.items() if t in holding}
            weight = {t: w for t, w in weight.items() if w}
            asked.append((np.array(list(weight), np.uint64), np.array(list(weight.values()), np.int64)))
        shared = spark.sparkContext.broadcast(asked)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64))
            best = [nothing] * len(shared.value)
            for batch in batches:
                for dictionary, postings in zip(batch.column("dictionary"), batch.column("postings"), strict=True):
                    shard = Shard(dictionary.as_py(), postings.as_py(), corpus)
                    for q, (terms, weights) in enumerate(shared.value):
                        places = shard.lists(terms)
                        held = places >= 0
                        if held.any():
                            floor = int(best[q][1][-1]) if len(best[q][1]) == k else 0
                            best[q] = _merged(best[q], shard.best(places[held], weights[held], k, floor), k)
            query = np.repeat(np.arange(len(best), dtype=np.int32), [len(b[0]) for b in best])
            found = [np.concatenate(part) if best else nothing[0] for part in zip(*best, strict=True)] or list(nothing)
            yield pa.RecordBatch.from_arrays([pa.array(query), *map(pa.array, found)], ["query", "doc_id", "score"])

        hits = index.select("dictionary", "postings").mapInArrow(find, _HITS)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, `{id_col}` {queries.schema[id_col].dataType.simpleString()}")
        ranked = hits.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "query")
        results.append(ranked.select(id_col, "rank", F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id")).alias("doc_id"), "score"))
    out = f"`{id_col}` {queries.schema[id_col].dataType.simpleString()}, rank int, doc_id long, score long"
    found = results[0] if results else spark.createDataFrame([], out)
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark text best."""
    return search(index_documents(spark.read.parquet(f"{data_dir}/documents.parquet")), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


#: The same by DuckDB over the tables ``documents`` and ``benchmark``, scoring every document that shares a term.
BEST_DOCUMENTS_PER_ITEM_SQL = r"""
WITH doc AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), item AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), size AS (SELECT doc_id, count(*) AS n FROM doc GROUP BY 1),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM size),
tf AS (SELECT doc_id, term, count(*) AS tf FROM doc GROUP BY ALL),
weight AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM tf, corpus GROUP BY 1),
damped AS (SELECT doc_id, 25 + (75 * n * docs) // terms AS m FROM size, corpus),
asked AS (SELECT item_id, term, count(*) AS times FROM item GROUP BY ALL),
scored AS (
  SELECT item_id, doc_id, CAST(sum(times * w * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS BIGINT) AS score
  FROM asked JOIN tf USING (term) JOIN weight USING (term) JOIN damped USING (doc_id) GROUP BY ALL
), ranked AS (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
  FROM scored WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10"""
