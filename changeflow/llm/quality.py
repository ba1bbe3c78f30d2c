"""Quality scores learned from preferences: each good document should beat each bad one.

A Bradley-Terry model gives a document a strength, here a weighted sum of measures of its
text, and the chance that one document is preferred to another is the logistic function of
the difference of their strengths.  The weights are fitted on all pairs of a good and a bad
labelled document, counted by levels of strength, so that the work grows with the documents.
A quantile of the labelled strengths, at the share of bad documents, is the bar that a
document has to clear.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import spans
from changeflow.llm.storage import whole_texts, written

#: The score of a document exactly on the bar.
BAR = 0.3

_CLASSES = {
    "upper": spans.byte_table((65, 90)),
    "digit": spans.byte_table((48, 57)),
    "mark": spans.byte_table((33, 47), (58, 64), (91, 96), (123, 126)),
    "line": spans.byte_table((10, 10)),
    "letter": spans.byte_table((65, 90), (97, 122), (0x80, 0xFF)),
}
MEASURES = [*_CLASSES, "repeated", "distinct", "lone_marks", "word_length", "length"]


def measure(chunk: spans.Chunk) -> np.ndarray:
    """A row of measures for each text; an empty text has only zeros."""
    w = spans.words(chunk, spans.NOT_BLANK, spans.LOWER)
    n_words, n_bytes = np.diff(w.per_text), np.diff(chunk.bounds)

    def share(flags: np.ndarray, bounds: np.ndarray, calm: int) -> np.ndarray:
        """Share of true flags, kept low in very short texts, where one mark would weigh much."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / (np.diff(bounds) + calm)

    columns = [share(table[chunk.data], chunk.bounds, 30) for table in _CLASSES.values()]
    again = np.zeros(len(w.hash), bool)
    again[1:] = w.hash[1:] == w.hash[:-1]
    again[w.per_text[:-1][n_words > 0]] = False
    text = np.repeat(np.arange(len(n_words)), n_words)
    order = np.lexsort((w.hash, text))
    new = np.ones(len(order), bool)
    new[1:] = (w.hash[order][1:] != w.hash[order][:-1]) | (text[order][1:] != text[order][:-1])
    lettered = np.concatenate([[0], np.cumsum(_CLASSES["letter"][chunk.data] | _CLASSES["digit"][chunk.data])])
    lone = lettered[w.end] == lettered[w.start]
    distinct = np.bincount(text[order][new], minlength=len(n_words)) / np.sqrt(np.maximum(n_words, 1)) / np.sqrt(np.maximum(n_words, 20))
    columns += [share(again, w.per_text, 5), distinct, share(lone, w.per_text, 5), np.minimum(n_bytes / np.maximum(n_words, 1), 40), np.log1p(n_words)]
    return np.stack(columns, axis=1)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``measures`` of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column("text")):
                rows = measure(chunk)
                ends = np.arange(0, rows.size + 1, len(MEASURES), dtype=np.int32)
                ids = batch.column("id").slice(chunk.first, chunk.last - chunk.first)
                yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, rows.reshape(-1))], ["doc_id", "measures"])

    source = whole_texts(docs, id_col, text_col)
    return source.mapInArrow(run, "doc_id long, measures array<double>")


@dataclass
class PreferenceModel:
    """Strength is ``weights`` times the measures; ``bar`` is the strength that parts good from bad."""

    weights: list[float]
    bar: float


def fit_quality(measures: DataFrame, labels: DataFrame, label_col: str = "quality") -> PreferenceModel:
    """Learns from all measured documents (doc_id, measures) that ``labels`` (doc_id, label 0 or 1) marks.

    Every good document is compared with every bad one.  Without either, all documents pass alike.
    Rows with nulls are left out.
    """
    marked = labels.select("doc_id", F.col(label_col).alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    rows = written(measures.join(marked, "doc_id").select(F.col("label").cast("long"), "measures"), "labelled-measures")
    good, bad = (rows.where(f"label = {label}").count() for label in (1, 0))
    if not good or not bad:
        return PreferenceModel([0.0] * len(MEASURES), 0.0)
    spread = rows.select(F.posexplode("measures")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    _, mean, scale = np.array(spread, float).T
    scale[scale < 1e-9] = np.inf
    weights = (_preferences(rows, mean, scale) / scale).tolist()
    return PreferenceModel(weights, _between(rows.select(_strength(weights).alias("strength")), bad))


def _preferences(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of the scaled measures under which good rows (label, measures) beat bad ones best.

    Newton's method on the logistic loss of all pairs; each step reads the rows once.
    """
    w = np.zeros(len(MEASURES))
    for _ in range(30):
        (n, x, xx), (m, y, yy) = _levels(rows, w, mean, scale)
        lost = 1 / (1 + np.exp(np.clip((x @ w / n)[:, None] - y @ w / m, -500, 500)))
        pairs = n.sum() * m.sum()
        gradient = ridge * w - (x.T @ (lost @ m) - y.T @ (lost.T @ n)) / pairs
        lost *= 1 - lost
        mixed = x.T @ lost @ y
        curve = (np.tensordot(lost @ m, xx, 1) + np.tensordot(lost.T @ n, yy, 1) - mixed - mixed.T) / pairs + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    return w


def _levels(rows: DataFrame, w: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For good and for bad rows: how many are at each level of strength, and sums of their scaled measures and of products of two.

    Pairs of levels stand for all pairs of rows.  A level spans 1/16, and more only far from the mean strength.
    """
    one, other = np.triu_indices(len(w) + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (batch.column("measures").flatten().to_numpy().reshape(-1, len(w)) - mean) / scale
            level = np.floor(np.arcsinh(x @ w / 8) * 128).astype(np.int64) * 2 + batch.column("label").to_numpy()
            order = np.argsort(level, kind="stable")
            level, x = level[order], np.insert(x[order], 0, 1, axis=1)
            first = np.flatnonzero(np.diff(level, prepend=level[:1] - 1))
            sums = np.add.reduceat(x[:, one] * x[:, other], first) if len(first) else np.zeros((0, len(one)))
            columns = [np.repeat(level[first], len(one)), np.tile(np.arange(len(one)), len(first)), sums.reshape(-1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["level", "place", "total"])

    added = rows.mapInArrow(add, "level long, place long, total double").groupBy("level", "place").agg(F.sum("total").alias("total"))
    table = added.toPandas().pivot(index="level", columns="place", values="total")
    both = []
    for label in (1, 0):
        sums = table[table.index % 2 == label].to_numpy()
        products = np.zeros((len(sums), len(w) + 1, len(w) + 1))
        products[:, one, other] = products[:, other, one] = sums
        both.append((products[:, 0, 0], products[:, 0, 1:], products[:, 1:, 1:]))
    return both


def _between(strengths: DataFrame, place: int, ranges: int = 4096) -> float:
    """Middle between the strengths at ``place``, counted from 1, and after it in ascending order.

    Counts of ever narrower ranges find the exact value without sorting.
    """
    s = F.col("strength")
    low, high = strengths.agg(F.min(s), F.max(s)).first()
    below = 0
    while low < high:
        part = F.floor((s - low) / (high - low) * ranges).alias("part")
        counts = strengths.where(s.between(low, high)).groupBy(part).agg(F.count("*").alias("n"), F.min(s), F.max(s))
        for _, n, low, high in counts.orderBy("part").collect():
            if below + n >= place:
                break
            below += n
    up_to, after = strengths.agg(F.count_if(s <= low), F.min(F.when(s > low, s))).first()
    return low if up_to > place or after is None else (low + after) / 2


def _strength(weights: list[float]) -> Column:
    """Sum of the weighted ``measures``."""
    return F.aggregate(F.zip_with("measures", F.array(*map(F.lit, weights)), lambda m, w: m * w), F.lit(0.0), lambda a, b: a + b)


def scored(measures: DataFrame, model: PreferenceModel) -> DataFrame:
    """doc_id, score, predicted: ``score`` rises with the strength, is 0.3 on the bar, and ``predicted`` is 1 from there on."""
    above = _strength(model.weights) - F.lit(model.bar) + F.lit(float(np.log(BAR / (1 - BAR))))
    score = 1 / (1 + F.exp(-above))
    return measures.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= BAR).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores all documents by a model of four fifths of the labels; ``held_out`` marks the other documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    measures = written(measured(spark.read.parquet(f"{sf_dir}/documents.parquet")), "text-measures")
    model = fit_quality(measures, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return scored(measures, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
