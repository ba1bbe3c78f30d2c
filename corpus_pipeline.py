"""Turns raw documents into packed training sequences: filters, removes near copies and benchmark passages, packs.

``STAGES`` lists the steps in order.  Each takes the documents that the step before kept
and returns the documents that it keeps, with all their columns; the last returns the
packed pieces.  ``run`` writes every step's result before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.decontamination import without_passages
from changeflow.llm.language import UNDETERMINED, fit_languages, identify
from changeflow.llm.packing import pack
from changeflow.llm.quality import fit_quality, measured, scored
from changeflow.llm.similar_texts import similar_groups
from changeflow.llm.storage import written

#: A text whose best language has less of the evidence is taken for no language.
LEAST_EVIDENCE = 0.4


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among the rejected; only ids are exchanged while these are few."""
    return docs.join(written(rejected.select("doc_id").distinct(), "rejected-documents"), "doc_id", "left_anti").select(docs.columns)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Documents under ids of their own: rows without doc_id or with one that repeats get new ids below all others.

    Stages drop documents by id, so a shared one would take other texts along.
    """
    shared = written(docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return docs
    lowest = docs.agg(F.least(F.min("doc_id"), F.lit(0))).first()[0]
    same = docs["doc_id"].eqNullSafe(shared["doc_id"])
    renamed = docs.join(shared, same, "left_semi").withColumn("doc_id", (F.lit(lowest - 1) - F.monotonically_increasing_id()).cast("long"))
    return docs.join(shared, same, "left_anti").unionByName(written(renamed, "renamed-documents"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model, learned from the labelled ones, places below its bar."""
    measures = written(measured(docs), "text-measures")
    model = fit_quality(measures, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, scored(measures, model).where("predicted = 0"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those that speak for no language more than for the others."""
    found = identify(docs, fit_languages(docs))
    return _without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_EVIDENCE)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar texts, and one row of each id that repeats."""
    groups = written(similar_groups(docs), "similar-groups")
    kept = _without(docs, groups.where("doc_id <> component_id"))
    repeated = written(groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-ids")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of the benchmark out of the documents and keeps the rest of their texts."""
    rest = without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of 2,048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = with_own_ids(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
