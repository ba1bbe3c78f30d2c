"""Finds near-duplicate embeddings by a search graph.

Vectors are dealt to the nearest of a set of centres, those between centres to several, so
that shards overlap.  Centres within reach of each other share one shard, so that a large group of
near copies stays together; pairs of its blocks are then searched one by one.  In each shard a flat
graph is built: every vector keeps edges to close vectors, pruned so that no edge leads where a
kept one already leads, and to a few far ones.  A vector's lists from all its shards are united.
Each vector is then searched from its shard's medoid, greedily until it is found, and onwards
through everything within reach.  Matches are verified in double precision.  An audit compares a sample of vectors with all others, and a
recall below the goal makes the search wider.  If that does not help, every vector enters all
shards that can hold a match and is compared with all vectors there, which misses nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import components
from changeflow.llm.storage import written

COSINE = 0.93
#: Vectors around one centre, vectors that centres are fitted on, and the most centres.
SHARD, FITTED, CENTRES = 1_000, 50_000, 4_096
#: A vector also enters the shards of up to so many more centres whose cosine is within this margin of the nearest.
OVERLAP, MARGIN = 2, 0.15
#: A larger shard is searched in pairs of blocks of this size.
BLOCK = 4_096
#: Edges of a vector in one shard, and how much shorter a way round must be to replace an edge.
DEGREE, DETOUR = 24, 1.2
#: Audited vectors, the recall to reach, and the search widths tried for it.
AUDITED, RECALL, WIDTHS = 256, 0.9, (32, 128, 512)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def build_graph(vectors: np.ndarray, degree: int = DEGREE) -> list[np.ndarray]:
    """Robustly pruned neighbour lists of unit vectors, with the edges of both directions."""
    n = len(vectors)
    near, rng = min(2 * degree, n - 1), np.random.default_rng(0)
    lists: list[list[np.ndarray]] = [[] for _ in range(n)]
    for begin in range(0, n, 512):
        own = np.arange(begin, min(begin + 512, n))
        similar = vectors[own] @ vectors.T
        similar[np.arange(len(own)), own] = -2
        close = np.argpartition(-similar, near - 1, axis=1)[:, :near] if near else np.zeros((len(own), 0), np.int64)
        candidates = np.concatenate([close, rng.integers(n, size=(len(own), degree))], axis=1)
        to_own = np.take_along_axis(similar, candidates, axis=1)
        order = np.argsort(-to_own, axis=1)
        candidates, to_own = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(to_own, order, axis=1)
        alive, rows = to_own > -2, np.arange(len(own))
        for _ in range(degree):
            pick = alive.argmax(axis=1)
            some = alive[rows, pick]
            if not some.any():
                break
            chosen = candidates[rows, pick]
            for i in np.flatnonzero(some):
                lists[own[i]].append(chosen[i])
                if len(lists[chosen[i]]) < 2 * degree:  # one vector near to all others must not collect them all
                    lists[chosen[i]].append(own[i])
            # Squared distances of unit vectors are 2 - 2 cosine.
            detour = np.einsum("ikd,id->ik", vectors[candidates], vectors[chosen])
            alive &= (DETOUR**2 * (1 - detour) > 1 - to_own) & some[:, None]
            alive[rows, pick] = False
    return [np.unique(np.array(x, np.int64)) for x in lists]


def range_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, reach: float, width: int) -> Iterator[np.ndarray]:
    """Cosines of the queries with all vectors, in blocks of queries; -2 for vectors that the search did not meet.

    ``edges`` has a row of neighbours for each vector, padded with its own number.  The search starts at the
    vector nearest to the mean, opens what is among the ``width`` best so far, and goes on through everything
    a little beyond ``reach``.  If that is so much that its edges outnumber the vectors, all vectors are compared.
    """
    n = len(vectors)
    medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
    at_once = 8
    for begin in range(0, len(queries), 256):
        own = queries[begin : begin + 256]
        similar = np.full((len(own), n), -2, np.float32)
        similar[:, medoid] = vectors[own] @ vectors[medoid]
        waiting = np.full((len(own), n), -2, np.float32)
        waiting[:, medoid] = similar[:, medoid]
        best = np.full((len(own), width), -2, np.float32)
        best[:, 0] = similar[:, medoid]
        live, passed = np.arange(len(own)), np.zeros(len(own), np.int64)
        while len(live):
            take = min(at_once, n)
            opened = np.argpartition(-waiting[live], take - 1, axis=1)[:, :take]
            value = np.take_along_axis(waiting[live], opened, axis=1)
            bar = np.minimum(best[live].min(axis=1), reach - 0.1)[:, None]
            useful = (value >= bar) & (value > -2)
            going = useful.any(axis=1)
            live, opened, useful = live[going], opened[going], useful[going]
            if not len(live):
                break
            passed[live] += (useful & (value[going] >= reach - 0.1)).sum(axis=1)
            crowded = passed[live] * edges.shape[1] > n
            if crowded.any():
                similar[live[crowded]] = vectors[own[live[crowded]]] @ vectors.T
                live, opened, useful = live[~crowded], opened[~crowded], useful[~crowded]
                if not len(live):
                    break
            waiting[live[:, None], opened] = np.where(useful, -2, waiting[live[:, None], opened])
            following = np.where(useful[:, :, None], edges[opened], opened[:, :1, None]).reshape(len(live), -1)
            new = similar[live[:, None], following] == -2
            value = np.where(new, np.einsum("ikd,id->ik", vectors[following], vectors[own[live]]), -2)
            q, k = np.nonzero(new)
            similar[live[q], following[q, k]] = value[q, k]
            waiting[live[q], following[q, k]] = value[q, k]
            # One vector may follow from several; in the list of the best it only makes the search a little narrower.
            best[live] = -np.partition(-np.concatenate([best[live], value], axis=1), width - 1, axis=1)[:, :width]
        yield similar


def compare_all(vectors: np.ndarray, queries: np.ndarray) -> Iterator[np.ndarray]:
    """Cosines of the queries with all vectors, in blocks of queries."""
    for begin in range(0, len(queries), 256):
        yield vectors[queries[begin : begin + 256]] @ vectors.T


def groups_of(linked: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row in ``order`` that it connects to."""
    group = np.full(len(linked), -1)
    for first in order:
        ahead = np.array([first]) if group[first] < 0 else order[:0]
        while len(ahead):
            group[ahead] = first
            ahead = np.flatnonzero(linked[ahead].any(axis=0) & (group < 0))
    return group


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _fit_centres(distinct: DataFrame, cosine: float) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """Centres of every space (label and length) of more than one shard, by a few rounds of k-means on a bounded sample.

    With them comes the place of each shard's first centre: those that a chain of cosines of ``cosine`` or more
    connects stand together and make one shard.
    """
    sizes = distinct.groupBy("label", "length").count().where(F.col("count") > SHARD)
    spaces = {(r["label"], r["length"]): r["count"] for r in sizes.orderBy(F.desc("count")).limit(CENTRES // 2).collect()}
    total = sum(spaces.values())
    if not total:
        return {}
    chosen = distinct.join(sizes, ["label", "length"]).where(F.pmod("node", F.lit(1 << 30)) < int((1 << 30) * min(1.0, FITTED / total)))
    sample = chosen.select("label", "length", "vector").toArrow().combine_chunks()
    keys = list(zip(sample["label"].to_pylist(), sample["length"].to_pylist(), strict=True))
    centres = {}
    for space, size in spaces.items():
        rows = pa.array([i for i, k in enumerate(keys) if k == space], pa.int64())
        if not len(rows):
            continue
        own = unit_rows(_vectors(sample["vector"].combine_chunks().take(rows)))
        count = min(len(own), math.ceil(size / SHARD), max(2, CENTRES * size // total))
        middle = own[np.random.default_rng(0).permutation(len(own))[:count]]
        for _ in range(8):
            nearest = np.concatenate([(own[i : i + 4096] @ middle.T).argmax(axis=1) for i in range(0, len(own), 4096)])
            sums = np.zeros_like(middle)
            np.add.at(sums, nearest, own)
            empty = np.einsum("ij,ij->i", sums, sums) < 1e-12
            sums[empty] = middle[empty]
            middle = unit_rows(sums)
        group = groups_of(middle @ middle.T >= cosine, np.arange(len(middle)))
        order = np.argsort(group, kind="stable")
        centres[space] = middle[order], np.unique(group[order], return_index=True)[1]
    return centres


def _shards_of(own: np.ndarray, centres: np.ndarray, first: np.ndarray, reach: float | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, shard, home) of unit vectors: the nearest shards, or with ``reach`` all that can hold a vector of that cosine.

    If u is nearest to centre a and v to centre b, then u(a - b) is at most (u - v)(a - b), and so at most |u - v||a - b|.
    """
    near = own @ centres.T
    value = np.maximum.reduceat(near, first, axis=1)
    home = value.argmax(axis=1)
    if reach is None:
        order = np.argsort(-value, axis=1)[:, : 1 + OVERLAP]
        value = np.take_along_axis(value, order, axis=1)
        q, k = np.nonzero(value >= value[:, :1] - MARGIN)
        return q, order[q, k], k == 0
    nearest = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres[nearest] @ centres.T))
    possible = near.max(axis=1)[:, None] - near <= math.sqrt(2 - 2 * reach) * apart + 1e-6
    q, shard = np.nonzero(np.logical_or.reduceat(possible, first, axis=1))
    return q, shard, shard == home[q]


def _sharded(distinct: DataFrame, centres: dict[tuple, tuple[np.ndarray, np.ndarray]], reach: float | None = None) -> DataFrame:
    """Each vector once for every shard it enters; ``home`` marks the shard where it is searched."""
    shared = distinct.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shards, homes = [], [], []
            spaces: dict[tuple, list[int]] = {}
            for i, space in enumerate(zip(batch.column("label").to_pylist(), batch.column("length").to_pylist(), strict=True)):
                spaces.setdefault(space, []).append(i)
            for space, places in spaces.items():
                own = np.array(places)
                if space not in shared.value:
                    rows, shards, homes = [*rows, own], [*shards, np.zeros(len(own), np.int64)], [*homes, np.ones(len(own), bool)]
                    continue
                for some in np.split(own, range(1024, len(own), 1024)):
                    q, shard, home = _shards_of(unit_rows(_vectors(batch.column("vector").take(pa.array(some)))), *shared.value[space], reach)
                    rows, shards, homes = [*rows, some[q]], [*shards, shard], [*homes, home]
            if rows:
                part = batch.select(["node", "label", "length", "copies", "vector"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.concatenate(shards)), pa.array(np.concatenate(homes))], [*part.schema.names, "shard", "home"])

    schema = "node long, label string, length int, copies long, vector array<float>, shard long, home boolean"
    placed = written(distinct.select("node", "label", "length", "copies", "vector").mapInArrow(assign, schema), "vector-shards")
    keys = ["label", "length", "shard"]
    blocks = placed.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), "blocks")
    return (
        placed.join(blocks, keys)
        .withColumns({"mine": mine, "other": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))})
        .withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})
        .drop("other", "blocks")
    )


_GROUP = ["label", "length", "shard", "low", "high"]


def _graph(members: DataFrame) -> DataFrame:
    """(node, neighbours): the united lists of every vector."""

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table["node"].to_numpy()
        lists = build_graph(unit_rows(_vectors(table["vector"].combine_chunks())).astype(np.float32))
        ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
        return pa.table({"node": nodes, "neighbours": pa.ListArray.from_arrays(ends, nodes[np.concatenate([*lists, np.zeros(0, np.int64)])])})

    lists = members.groupBy(*_GROUP).applyInArrow(build, "node long, neighbours array<long>")
    return written(lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")), "vector-graph")


def _edges(nodes: np.ndarray, lists: pa.Array) -> np.ndarray:
    """A row of neighbours for each node by their places, padded with its own."""
    owner = np.repeat(np.arange(len(nodes)), lists.value_lengths().fill_null(0).to_numpy())
    order = np.argsort(nodes)
    target = order[np.minimum(np.searchsorted(nodes[order], lists.flatten().to_numpy()), len(nodes) - 1)]
    here = nodes[target] == lists.flatten().to_numpy()  # neighbours of other shards are not at hand
    owner, target = owner[here], target[here]
    size = np.bincount(owner, minlength=len(nodes))
    edges = np.repeat(np.arange(len(nodes))[:, None], max(1, size.max(initial=0)), axis=1)
    edges[owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)] = target
    return edges


def _found(members: DataFrame, cosine: float, graph: DataFrame | None = None, width: int = 0) -> DataFrame:
    """(node, links, root) for every searched vector and shard: vectors linked, copies included, and the smallest node they connect to there.

    Without a graph all vectors of a shard are compared.
    """

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, copies, mine = (table[c].to_numpy() for c in ("node", "copies", "mine"))
        home = table["home"].to_numpy(zero_copy_only=False)
        exact = unit_rows(_vectors(table["vector"].combine_chunks()))
        queries, short = np.flatnonzero(home), exact.astype(np.float32)
        if "neighbours" in table.column_names:
            blocks = range_search(short, _edges(nodes, table["neighbours"].combine_chunks()), queries, cosine - 1e-4, width)
        else:
            blocks = compare_all(short, queries)
        # A large group of near copies has too many links for a list of them.
        linked, begin = np.zeros((len(nodes), len(nodes)), bool), 0
        for similar in blocks:
            own = queries[begin : begin + len(similar)]
            begin += len(similar)
            hit = similar >= cosine
            q, v = np.nonzero(np.abs(similar - cosine) <= 1e-4)
            for i in range(0, len(q), 65536):
                a, b = q[i : i + 65536], v[i : i + 65536]
                hit[a, b] = np.einsum("ij,ij->i", exact[own[a]], exact[b]) >= cosine
            linked[own] = hit
        np.fill_diagonal(linked, False)
        if table["low"][0].as_py() != table["high"][0].as_py():
            linked &= mine[:, None] != mine
        # A link that only one of two vectors found counts for both, if the other is searched here.
        linked |= linked.T & home[:, None]
        links = np.concatenate([linked[i : i + 512] @ copies for i in range(0, len(nodes), 512)])
        shown = np.flatnonzero(home | linked.any(axis=0))
        root = nodes[groups_of(linked | linked.T, np.argsort(nodes))]
        return pa.table({"node": nodes[shown], "links": links[shown], "root": root[shown]})

    searched = members if graph is None else members.join(graph, "node")
    return searched.groupBy(*_GROUP).applyInArrow(search, "node long, links long, root long")


def recall(distinct: DataFrame, found: DataFrame, cosine: float = COSINE, audited: int = AUDITED) -> float:
    """Share of the links of about ``audited`` vectors, chosen by hash, that were found; all vectors are compared with them."""
    n = distinct.count()
    chosen = distinct.where(F.pmod("node", F.lit(1 << 30)) < int((1 << 30) * min(1.0, audited / max(n, 1))))
    queries = distinct.sparkSession.sparkContext.broadcast(
        [(r.node, (r.label, r.length), unit_rows(np.array([r.vector], np.float64))[0]) for r in chosen.collect()]
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, copies = batch.column("node").to_numpy(), batch.column("copies").to_numpy()
            space = list(zip(batch.column("label").to_pylist(), batch.column("length").to_pylist(), strict=True))
            for key in set(space):
                own = np.array([i for i, s in enumerate(space) if s == key])
                vectors = unit_rows(_vectors(batch.column("vector").take(pa.array(own))))
                asked = [(node, v) for node, s, v in queries.value if s == key]
                if asked:
                    linked = (np.stack([v for _, v in asked]) @ vectors.T >= cosine) & (np.array([n for n, _ in asked])[:, None] != nodes[own])
                    yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in asked], pa.int64()), pa.array(linked @ copies[own], pa.int64())], ["node", "there"])

    there = distinct.select("node", "label", "length", "copies", "vector").mapInArrow(compare, "node long, there long").groupBy("node").agg(F.sum("there").alias("there"))
    both = there.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    row = both.agg(F.sum("there"), F.sum(F.least("there", F.coalesce("links", F.lit(0))))).first()
    return row[1] / row[0] if row[0] else 1.0


def near_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Two vectors link when their labels are equal and not null, their lengths are equal, and their cosine is at
    least ``cosine``.  ``component_id`` is the smallest id that links reach, ``kept`` is true for that vector.
    Vectors that are null, empty, all zero or hold a null or non-finite number link with nothing, nor do those
    without a label.  Equal vectors are indexed once and count each for itself, also when their id repeats.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    some = F.exists(vector_col, lambda x: x != 0)
    usable = F.coalesce(finite & some & F.col(label_col).isNotNull(), F.lit(False))
    vector = F.col(vector_col).cast("array<float>")
    node: Column = F.when(usable, F.xxhash64(F.col(label_col).cast("string"), vector))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"), node.alias("node"))
    copies = rows.where("node IS NOT NULL").groupBy("node", "label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = written(copies.withColumn("length", F.size("vector")), "distinct-vectors")
    centres = _fit_centres(distinct, cosine)
    members = written(_sharded(distinct, centres), "shard-members")
    graph = _graph(members)
    for width in WIDTHS:
        found = written(_found(members, cosine, graph, width), "found-links")
        if recall(distinct, found, cosine) >= RECALL:
            break
    else:
        found = written(_found(_sharded(distinct, centres, cosine), cosine), "found-links")
    group = components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("component", "group")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.select("node", "first_id", "copies").join(links, "node", "left").join(group, "node", "left").withColumn("group", F.coalesce("group", "node"))
    named = known.join(known.groupBy("group").agg(F.min("first_id").alias("component_id")), "group").select("node", "component_id", "copies", "links")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups all embeddings of equal label by a cosine of 0.93 and more."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
