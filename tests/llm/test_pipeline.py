"""The pipeline loses no text to another one that shares its id."""

from __future__ import annotations

from corpus_pipeline import keep_one_of_each_group, with_own_ids


def test_texts_under_shared_ids_stay(spark):
    texts = ["one two three four five six", "red green blue black white grey", "a b c d e f g", "h i j k l m n", "o p q r s t u", "v w x y z"]
    rows = list(zip([1, 2, 2, None, None, -7], texts, strict=True)) + [(9, texts[0])]
    docs = with_own_ids(spark.createDataFrame(rows, "doc_id long, text string"))
    ids = [r.doc_id for r in docs.collect()]
    assert len(set(ids)) == 7 and None not in ids and {1, 9, -7} < set(ids)
    assert sorted(r.text for r in keep_one_of_each_group(spark, docs, "").collect()) == sorted(texts)


def test_other_documents_keep_their_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert sorted(with_own_ids(docs).collect()) == [(1, "a"), (2, None)]
