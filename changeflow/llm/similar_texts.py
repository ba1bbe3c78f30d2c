"""Finds all documents whose sets of word shingles have a Jaccard similarity above a threshold.

The shingles of a document are dealt into cells by hash, and each cell keeps the XOR of its
shingles.  A shingle that only one of two documents has changes one cell, so the number of
differing cells is at most the number of such shingles, which the threshold bounds.  Two
similar documents therefore agree in at least one cell among a known number of their
cells, and a join on these finds every similar pair.  A second XOR sketch of single bits
discards most pairs that agree by chance: its Hamming distance never exceeds the symmetric
difference.  What remains is compared shingle by shingle.

Sizes of similar documents differ by a bounded factor, so cells are laid out for bands of
sizes, and a document near the edge of a band also enters the band below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import spans
from changeflow.llm.components import components
from changeflow.llm.storage import whole_texts, written

WORDS = 5
#: Similarity as a fraction of whole numbers, so that a pair exactly on the threshold is decided exactly.
SIMILARITY = (80, 100)
#: Longs of the bit sketch.
SKETCH = 16
#: Orders in which the sets of a cell are read.
ORDERS = 8
#: Sets of one cell that a task compares with as many others.
BLOCK = 4096
#: Up to this many sets to compare are named to every task; beyond, they are found by a join.
NAMED_SETS = 2_000_000

#: Cells that more sets than this, and more than one set in so many, have are compared last.
COMMON, COMMON_SHARE = 32, 10_000
#: Cells a task counts before it reports.
_COUNTED_AT_ONCE = 4_000_000

#: Shingle hashes keep 52 bits, so that a text's number in its chunk fits above them.
_HASH_BITS = 52
#: Documents below this size get a cell for every shingle.
_SMALL = 16
#: Cells of a band, relative to its smallest size.
_CELLS = 0.65


def shingle_sets(chunk: spans.Chunk, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes, ascending in each text; bounds of each text) of a chunk."""
    w = spans.words(chunk, spans.NOT_BLANK, spans.LOWER)
    n, size = len(w.hash), np.diff(w.per_text)
    h = np.zeros(n, np.uint64)
    for k in range(n_words):  # a text with fewer words is one shingle of what it has
        h[: n - k] += spans.mix(w.hash[k:] + np.uint64(k)) if k < n else np.uint64(0)
    text = np.repeat(np.arange(len(size)), size)
    left = w.per_text[1:][text] - np.arange(n)
    short = np.flatnonzero((size > 0) & (size < n_words))
    for t in short:
        a, b = w.per_text[t], w.per_text[t + 1]
        h[a] = np.sum(spans.mix(w.hash[a:b] + np.arange(b - a, dtype=np.uint64))) + np.uint64(b - a)
    keep = left >= n_words
    keep[w.per_text[short]] = True
    key = (text[keep].astype(np.uint64) << np.uint64(_HASH_BITS)) | (spans.mix(h[keep]) >> np.uint64(64 - _HASH_BITS))
    key = np.sort(key)
    if len(key):
        key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    bounds = np.searchsorted(key, np.arange(len(size) + 1).astype(np.uint64) << np.uint64(_HASH_BITS))
    return key & np.uint64((1 << _HASH_BITS) - 1), bounds


def _chunks(texts: pa.Array) -> Iterator[spans.Chunk]:
    """Chunks of fewer than 4,096 texts, whose numbers fit above the hashes."""
    for first in range(0, len(texts), 4095):
        for chunk in spans.chunks(texts.slice(first, 4095)):
            yield spans.Chunk(chunk.first + first, chunk.last + first, chunk.data, chunk.bounds)


def _set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set; equal sets have equal keys.  An empty set has key 0."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spans.mix(hashes + np.uint64(1)))])
    size = np.diff(bounds).astype(np.uint64)
    return np.where(size > 0, spans.mix(sums[bounds[1:]] - sums[bounds[:-1]] + size), 0).astype(np.uint64)


def _sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A bit sketch for each set: every shingle flips one bit."""
    n, bits = len(bounds) - 1, SKETCH * 64
    owner = np.repeat(np.arange(n), np.diff(bounds))
    flips = np.bincount(owner * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=n * bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.int64).reshape(n, SKETCH)


def _most_different(size: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Most shingles by which a set of this size and a similar one can differ."""
    part, whole = similarity
    return size * (whole - part) // part


def all_cells(
    hashes: np.ndarray, bounds: np.ndarray, similarity: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Sets laid out for each band they enter: (set number, band) of each layout, and (layout, (key, shingles)) of its filled cells."""
    size = np.diff(bounds)
    differ = _most_different(size, similarity)
    band = np.frexp(np.maximum(size, 1))[1] - 1
    lower = (size * similarity[0] < similarity[1] << band) & (size > 1)
    owner = np.concatenate([np.flatnonzero(differ > 0), np.flatnonzero(lower & (differ > 0))])
    band = np.concatenate([band[differ > 0], band[lower & (differ > 0)] - 1])
    cells = np.where(1 << band < _SMALL, 1 << 40, (_CELLS * (1 << band)).astype(np.int64))
    return owner, band, *_cells(hashes, bounds, owner, band, cells)


def cell_keys(hashes: np.ndarray, bounds: np.ndarray, similarity: tuple[int, int], common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set number, key of a cell): enough cells of each set that similar sets share at least one.

    ``common`` holds, in order, keys that many sets have; they are taken last.
    """
    owner, band, every, keys = all_cells(hashes, bounds, similarity)
    differ = _most_different(np.diff(bounds), similarity)
    taken, keys, few = _least_shared(every, keys, differ[owner], common)
    # Where a set fills fewer cells than it may differ in, its shingles are keys as well.
    again, more = _cells(hashes, bounds, owner[few], band[few] + 64, np.full(len(few), 1 << 40))
    return np.concatenate([owner[taken], owner[few][again]]), np.concatenate([keys, more[0]])


def _cells(hashes: np.ndarray, bounds: np.ndarray, owner: np.ndarray, band: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """(row of ``owner``, (key, shingles in the cell)) of every filled cell."""
    size = (bounds[1:] - bounds[:-1])[owner]
    row = np.repeat(np.arange(len(owner)), size)
    h = hashes[np.arange(len(row)) + np.repeat(bounds[:-1][owner] - np.cumsum(size) + size, size)]
    single = cells[row] > 1 << 32
    deal = spans.mix(h + np.uint64(0x51ED))
    cell = np.where(single, h, ((deal >> np.uint64(32)) * cells[row].astype(np.uint64)) >> np.uint64(32))
    # Rows are in order already; cells of one row are put in order by one sort of both.
    width = np.uint64(_HASH_BITS)
    order = np.lexsort((cell, row)) if len(owner) >= 4096 else np.argsort((row.astype(np.uint64) << width) | cell, kind="stable")
    row, cell, h = row[order], cell[order], h[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (cell[1:] != cell[:-1])])) if len(row) else np.zeros(0, np.int64)
    xor = np.bitwise_xor.reduceat(spans.mix(h + np.uint64(3)), first) if len(first) else np.zeros(0, np.uint64)
    count = np.diff(np.append(first, len(row)))
    row, cell = row[first], cell[first]
    return row, (spans.mix(xor + spans.mix(cell + (band[row].astype(np.uint64) << np.uint64(54)))), count)


def _least_shared(
    row: np.ndarray, keys: tuple[np.ndarray, np.ndarray], differ: np.ndarray, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row one cell more than it may differ in, and the rows that have too few.

    All sets take their cells in the same order, or similar ones could miss each other: common cells
    last, and before them those of most shingles first, which agree by chance or by a shared passage least often.
    """
    key, count = keys
    order = np.lexsort((key, np.where(_among(key, common), 1, -count), row))
    filled = np.bincount(row, minlength=len(differ))
    place = np.arange(len(row)) - np.repeat(np.cumsum(filled) - filled, filled)
    taken = order[place <= differ[row[order]]]
    return row[taken], key[taken], np.flatnonzero(filled <= differ)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is in an ascending array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _described(source: DataFrame, n_words: int) -> DataFrame:
    """id, size and key of every document's set, and its bit sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch.column("text")):
                hashes, bounds = shingle_sets(chunk, n_words)
                n = chunk.last - chunk.first
                sketch = pa.ListArray.from_arrays(np.arange(0, n * SKETCH + 1, SKETCH, dtype=np.int32), _sketches(hashes, bounds).reshape(-1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(chunk.first, n), pa.array(np.diff(bounds)), pa.array(_set_keys(hashes, bounds).view(np.int64)), sketch],
                    ["id", "size", "key", "sketch"],
                )

    return source.mapInArrow(describe, "id long, size long, key long, sketch array<long>")


def _common_cells(source: DataFrame, n_words: int, similarity: tuple[int, int], n_sets: int) -> np.ndarray:
    """Keys of cells that more than ``COMMON`` sets and one set in ``COMMON_SHARE`` have, in order.

    A passage or line that many documents share fills the same cells in all of them.  Every task counts
    its own cells and reports those it meets again; a share of all sets bounds how many keys there can be.
    They only change which cells are compared first, never which documents are found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            key = np.concatenate(held)
            held.clear()
            key.sort()  # in place, and only repeated keys are copied: a worker holds millions of them
            same = np.concatenate([[False], key[1:] == key[:-1], [False]])
            first, last = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:])
            return pa.RecordBatch.from_arrays([pa.array(key[first].view(np.int64)), pa.array(last - first + 1)], ["cell", "times"])

        for batch in batches:
            for chunk in _chunks(batch.column("text")):
                hashes, bounds, _ = _distinct_sets(*shingle_sets(chunk, n_words))
                held.append(all_cells(hashes, bounds, similarity)[3][0])
                size += len(held[-1])
                if size > _COUNTED_AT_ONCE:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()

    total = source.mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times"))
    rows = total.where(F.col("times") > max(COMMON, n_sets // COMMON_SHARE)).select("cell").toPandas()
    return np.sort(rows["cell"].to_numpy(np.int64).view(np.uint64))


def _distinct_sets(hashes: np.ndarray, bounds: np.ndarray, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sets of a chunk without repeats and those ``seen`` before, and their keys."""
    keys = _set_keys(hashes, bounds)
    fresh = np.unique(keys, return_index=True)[1]
    fresh = np.sort(fresh if seen is None else fresh[~_among(keys[fresh], seen)])
    size = np.diff(bounds)[fresh]
    take = np.arange(size.sum()) + np.repeat(bounds[:-1][fresh] - np.cumsum(size) + size, size)
    return hashes[take], np.concatenate([[0], np.cumsum(size)]), keys[fresh]


def _dealt(source: DataFrame, n_words: int, similarity: tuple[int, int], common: np.ndarray) -> DataFrame:
    """(cell, key): the cells by which a set can be found.  A task gives those of repeated texts once."""
    last = source.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for chunk in _chunks(batch.column("text")):
                hashes, bounds, keys = _distinct_sets(*shingle_sets(chunk, n_words), seen)
                seen = np.union1d(seen, keys)
                owner, cell = cell_keys(hashes, bounds, similarity, last.value)
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(keys[owner].view(np.int64))], ["cell", "key"])

    return source.mapInArrow(deal, "cell long, key long")


def _shared(cells: DataFrame) -> DataFrame:
    """(cell, key, first) of the cells that two or more sets have; ``first`` is one of them, the same for all.

    Each task reads its cells in order and remembers only the current one.  Sets come in one of ``ORDERS``
    orders, so that a large group of similar sets is compared with several of its members.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_before, key_before, first_before, told = None, None, None, True
        for batch in batches:
            cell, key = (batch.column(c).to_numpy() for c in ("cell", "key"))
            if not len(cell):
                continue
            new = np.concatenate([[cell[0] != cell_before], cell[1:] != cell[:-1]])
            distinct = new | np.concatenate([[key[0] != key_before], key[1:] != key[:-1]])
            cell, key, new = cell[distinct], key[distinct], new[distinct]
            if not len(cell):
                continue
            head = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            first = np.where(head >= 0, key[head], first_before if first_before is not None else 0)
            follows = ~new
            used = follows.copy()
            used[:-1] |= new[:-1] & follows[1:]
            rows = [cell[used], key[used], first[used]]
            if follows[0] and not told:  # the cell's first row stood at the end of the batch before
                rows = [np.concatenate([[v], r]) for v, r in zip((cell_before, first_before, first_before), rows, strict=True)]
            cell_before, key_before, first_before = cell[-1], key[-1], first[-1]
            told = bool(follows[-1])
            yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], ["cell", "key", "first"])

    order = F.xxhash64("key", F.pmod("cell", F.lit(ORDERS)))
    return cells.repartition("cell").sortWithinPartitions("cell", order, "key").mapInArrow(runs, "cell long, key long, first long")


def _may_link(similarity: tuple[int, int]) -> Column:
    """Whether sizes and bit sketches of a pair allow the similarity."""
    part, whole = similarity
    flipped = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    total = F.col("size_a") + F.col("size_b")
    return (
        (F.least("size_a", "size_b") * whole >= F.greatest("size_a", "size_b") * part)
        & (flipped * (part + whole) <= total * (whole - part))
    )


def _verified(pairs: DataFrame, sets: DataFrame, source: DataFrame, n_words: int, similarity: tuple[int, int]) -> DataFrame:
    """Those of the pairs (a, b) of set keys that are similar, by comparing their shingles."""
    side = lambda s: sets.select(F.col("key").alias(s), F.col("size").alias(f"size_{s}"), F.col("sketch").alias(f"sketch_{s}"), F.col("id").alias(f"id_{s}"))
    likely = written(pairs.join(side("a"), "a").join(side("b"), "b").where(_may_link(similarity)).select("a", "b", "id_a", "id_b"), "likely-pairs")
    wanted = likely.select(F.explode(F.array(F.struct(F.col("a").alias("key"), F.col("id_a").alias("id")), F.struct(F.col("b").alias("key"), F.col("id_b").alias("id")))).alias("w"))
    wanted = written(wanted.select("w.key", "w.id").distinct(), "compared-sets")
    hashes = _hashes(source, wanted, n_words)
    part, whole = similarity
    both = F.size(F.array_intersect("hashes_a", "hashes_b"))
    union = F.size("hashes_a") + F.size("hashes_b") - both
    return (
        likely.select("a", "b")
        .join(hashes.select(F.col("key").alias("b"), F.col("hashes").alias("hashes_b")), "b")
        .join(hashes.select(F.col("key").alias("a"), F.col("hashes").alias("hashes_a")), "a")
        .where(both * whole >= union * part)
        .select("a", "b")
    )


def _hashes(source: DataFrame, wanted: DataFrame, n_words: int) -> DataFrame:
    """(key, hashes) of the wanted sets (key, id), each from the document with that id."""
    named = None
    if wanted.count() <= NAMED_SETS:
        rows = wanted.toPandas()
        named = source.sparkSession.sparkContext.broadcast(np.sort(rows["key"].to_numpy(np.int64)))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch.column("text")):
                hashes, bounds = shingle_sets(chunk, n_words)
                keys = _set_keys(hashes, bounds).view(np.int64)
                take = np.flatnonzero(np.isin(keys, named.value, kind="sort") if named else keys != 0)
                lists = [hashes[bounds[t] : bounds[t + 1]].view(np.int64) for t in take.tolist()]
                if lists:
                    ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
                    ids = batch.column("id").slice(chunk.first, chunk.last - chunk.first).take(pa.array(take))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(keys[take]), pa.ListArray.from_arrays(ends, np.concatenate(lists))], ["id", "key", "hashes"])

    found = source.mapInArrow(collect, "id long, key long, hashes array<long>")
    return found.join(wanted, (found.key == wanted.key) & found.id.eqNullSafe(wanted.id), "left_semi").select("key", "hashes")


def similar_groups(
    docs: DataFrame, n_words: int = WORDS, similarity: tuple[int, int] = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A-Z is lower-cased, words are what blanks part, and a document's set holds its distinct runs of
    ``n_words`` words, or all its words as one run if it has fewer.  Two documents link when their sets'
    intersection is at least ``similarity`` of their union; ``component_id`` is the smallest id that
    links reach.  Null, empty and blank texts have no shingles and link with nothing.  Rows that repeat
    an id are compared each by its own text, and other columns are ignored.
    """
    source = whole_texts(docs, id_col, text_col)
    described = written(_described(source, n_words), "shingle-sets")
    # Copies share a set, which is compared once.  Every later step works on distinct sets.
    lowest = described.where("size > 0").groupBy("key").agg(F.min_by(F.struct("id", "size", "sketch"), F.coalesce("id", F.lit(-(1 << 63)))).alias("s"))
    sets = written(lowest.select("key", "s.*"), "distinct-sets")
    common = _common_cells(source, n_words, similarity, sets.count())
    cells = written(_shared(_dealt(source, n_words, similarity, common)), "shared-cells")
    links = written(
        _verified(cells.where("key <> first").select(F.col("first").alias("a"), F.col("key").alias("b")).distinct(), sets, source, n_words, similarity), "similar-sets"
    )
    # Sets of one cell that the links do not yet connect can still be similar to each other.
    links = links.union(_verified(_unconnected(cells, components(links), sets, similarity), sets, source, n_words, similarity))
    group = components(links).select(F.col("node").alias("key"), F.col("component").alias("group"))
    grouped = sets.select("key", "id").join(group, "key", "left").withColumn("group", F.coalesce("group", "key"))
    named = grouped.join(grouped.groupBy("group").agg(F.min("id").alias("component_id")), "group").select("key", "component_id")
    return described.join(named, "key", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def _unconnected(cells: DataFrame, group: DataFrame, sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Pairs of sets that share a cell but no component and may be similar, without those of a cell's ``first``.

    The sets of a cell are compared by their sketches inside a task, which returns only what may link.  A
    cell of many sets is cut into blocks, and each pair of blocks is a piece of work of its own.
    """
    labelled = cells.join(group, F.col("key") == F.col("node"), "left").select("cell", "key", "first", F.coalesce("component", "key").alias("component"))
    several = labelled.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    several = several.where("low <> high AND n > 2").select("cell", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    mine = F.pmod(F.xxhash64("key"), "blocks")
    rows = (
        labelled.where("key <> first")
        .join(several, "cell")
        .join(sets.select("key", "size", "sketch"), "key")
        .withColumns({"mine": mine, "other": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))})
        .select("cell", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine", "key", "component", "size", "sketch")
    )
    part, whole = similarity

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for low, high, mine, key, component, size, sketch in _runs(batches):
            found = []
            for i in range(len(key)):
                if mine[i] != low:
                    continue
                rest = np.arange(i + 1, len(key)) if low == high else np.flatnonzero(mine == high)
                rest = rest[component[rest] != component[i]]
                total = size[rest] + size[i]
                flipped = np.bitwise_count(sketch[rest] ^ sketch[i]).sum(axis=1, dtype=np.int64)
                smaller, larger = np.minimum(size[rest], size[i]), np.maximum(size[rest], size[i])
                rest = rest[(flipped * (part + whole) <= total * (whole - part)) & (smaller * whole >= larger * part)]
                found += [(min(key[i], k), max(key[i], k)) for k in key[rest]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    work = rows.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    return work.mapInArrow(compare, "a long, b long").distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(low, high, mine, key, component, size, sketch) of every run of rows with equal cell, low and high."""
    names, held = ["cell", "low", "high", "mine", "key", "component", "size"], None
    for batch in _and_end(batches):
        if batch is not None:
            columns = [batch.column(n).to_numpy() for n in names]
            columns.append(batch.column("sketch").flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH))
            held = columns if held is None else [np.concatenate(c) for c in zip(held, columns, strict=True)]
        if held is None or not len(held[0]):
            continue
        change = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0) | (np.diff(held[2]) != 0)) + 1
        bounds = [0, *change.tolist(), *([len(held[0])] if batch is None else [])]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a > 1:
                yield held[1][a], held[2][a], *(c[a:b] for c in held[3:])
        held = [c[bounds[-1] :] for c in held]


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups all documents by shingle similarity of 0.8 and more."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
