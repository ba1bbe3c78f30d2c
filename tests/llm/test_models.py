"""Language and quality models judge texts they were not fitted on."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from changeflow.llm.language import UNDETERMINED, fit_languages, identify
from changeflow.llm.quality import MEASURES, fit_quality, measured, scored

#: Made-up languages: each builds its words from syllables of its own.
SYLLABLES = {"aa": ["ka", "ro", "mi", "te"], "bb": ["schu", "ber", "lich", "ung"], "cc": ["éa", "ção", "nho", "ã"]}


def speech(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 6))) for _ in range(n))


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    rng = random.Random(1)
    rows = [(i, speech(rng, lang, 30), lang) for i in range(60) for lang in SYLLABLES]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, speech(rng, lang, 6).upper(), lang) for i, lang in enumerate([*SYLLABLES] * 10)]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()}
    assert all(got[i].lang_pred == lang and 0.4 < got[i].score <= 1 for i, _, lang in new)
    odd = {r.doc_id: r for r in identify(odd_docs, model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == UNDETERMINED} == {3, 4, 5, 10}
    assert identify(no_docs, model).count() == 0
    unlabelled = identify(odd_docs, fit_languages(no_docs)).collect()
    assert {(r.lang_pred, r.score) for r in unlabelled} == {(UNDETERMINED, 0.0)}


def test_quality_parts_shouting_and_repeats_from_prose(spark, odd_docs, no_docs):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(200):
        text = speech(rng, "aa", 40).capitalize() + "."
        good = i % 4 > 0
        if not good:
            text = text.upper() + "!!!" if i % 8 else " ".join([text.split()[0]] * 40)
        rows.append((i, text))
        labels.append((i, int(good)))
    measures = measured(spark.createDataFrame(rows, "doc_id long, text string"))
    labelled = spark.createDataFrame(labels, "doc_id long, quality int")
    model = fit_quality(measures, labelled.where("doc_id % 5 <> 0"))
    got = {r.doc_id: r for r in scored(measures, model).collect()}
    held_out = [(i, good) for i, good in labels if i % 5 == 0]
    assert sum(got[i].predicted == good for i, good in held_out) >= len(held_out) - 1
    assert all(0 <= r.score <= 1 for r in scored(measured(odd_docs), model).collect())
    assert scored(measured(no_docs), model).count() == 0
    assert {r.predicted for r in scored(measures, fit_quality(measures, labelled.limit(0))).collect()} == {1}


def test_quality_learns_from_every_labelled_pair(spark):
    noise = [F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)) / 1000 for k in range(len(MEASURES))]
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.array(*noise).alias("measures"))
    labels = rows.selectExpr("doc_id", "int(measures[0] + measures[1] + measures[2] > 1.2) AS quality")
    for n in (600, 30_000):
        model = fit_quality(rows, labels.where(f"doc_id < {n}"))
        table = rows.join(labels, "doc_id").where(f"doc_id < {n}").toPandas()
        x, good = np.array(table["measures"].tolist()), table["quality"].to_numpy() == 1
        strength = np.sort(x @ model.weights)
        bad = int((~good).sum())
        assert abs(model.bar - strength[bad - 1 : bad + 1].mean()) < 1e-9
        if n == 600:  # the loss of all pairs is flat at the weights
            scale = x.std(axis=0)
            apart = ((x[good][:, None] - x[~good]) / scale).reshape(-1, len(MEASURES))
            w = np.array(model.weights) * scale
            assert np.abs(1e-3 * w - apart.T @ (1 / (1 + np.exp(apart @ w))) / len(apart)).max() < 2e-4
