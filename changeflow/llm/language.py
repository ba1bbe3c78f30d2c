"""Language identification: known words first, ever shorter character n-grams for the rest.

The model holds, for each language, log frequencies of words and of n-grams inside words.
A known word votes with its own frequencies.  An unseen word is looked up by its n-grams of
the greatest length of which any is known, so a made-up or misspelt word still counts for
the language that it looks like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import spans
from changeflow.llm.storage import limit_batches, whole_texts

#: Labelled documents of one language that a model is fitted on.
TRAINING_DOCUMENTS = 5_000
#: Words and n-grams that a model keeps, the most frequent first.
FEATURES = 150_000
LONGEST = 5
#: The language of a text without letters.
UNDETERMINED = "und"

_IN_WORD = spans.byte_table((97, 122), (0x80, 0xFF))
_ASCII_LETTERS = spans.byte_table((97, 122))


@dataclass
class LanguageModel:
    """``features`` are ascending hashes of words and n-grams; ``logs`` has a row of log frequencies for each."""

    languages: list[str]
    features: np.ndarray
    logs: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether each is known, its row in ``logs``)."""
        if not len(self.features):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        row = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        return self.features[row] == hashes, row


class _Letters:
    """The words of a chunk of lower-cased texts and their character n-grams."""

    def __init__(self, chunk: spans.Chunk):
        self.words = spans.words(chunk, _IN_WORD)
        self.sums = spans.prefix_sums(chunk.data)
        self.begins = (chunk.data & 0xC0) != 0x80

    def grams(self, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``word``, hash) of all n-grams of the given words."""
        start, end = self.words.start[word], self.words.end[word]
        size = end - start
        owner = np.repeat(np.arange(len(word)), size)
        at = np.arange(len(owner)) + np.repeat(start - np.cumsum(size) + size, size)
        first = self.begins[at]
        owner, at = owner[first], at[first]
        if len(at) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        # A character ends where the next begins, or with its word.
        after = np.append(at[1:], 0)
        last = np.append(owner[1:] != owner[:-1], True)
        after[last] = end[owner[last]]
        whole = owner[: len(owner) - n + 1] == owner[n - 1 :]
        begin, stop = at[: len(at) - n + 1][whole], after[n - 1 :][whole]
        return owner[: len(owner) - n + 1][whole], spans.span_hashes(self.sums, begin, stop) + np.uint64(n)


def _lower_chunks(texts: pa.Array, most_bytes: int = spans.CHUNK_BYTES) -> Iterator[spans.Chunk]:
    return spans.chunks(pc.utf8_lower(texts), most_bytes)


def fit_languages(
    docs: DataFrame, most_documents: int = TRAINING_DOCUMENTS, most_features: int = FEATURES, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Learns from the rows of ``docs`` that have a text and a language.

    At most about ``most_documents`` texts of each language are used, chosen by a hash.  Without such
    rows the model knows no language, and every text is undetermined.
    """
    limit_batches(docs.sparkSession)
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, most_documents / sizes[lang]))]) if languages else None
    if share is None:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((0, 0)))
    draw = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.where(draw < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for chunk in _lower_chunks(batch.column("text"), spans.CHUNK_BYTES // 8):  # every letter begins several n-grams
                letters = _Letters(chunk)
                text = np.repeat(np.arange(chunk.last - chunk.first), np.diff(letters.words.per_text))
                every = np.arange(len(text))
                parts = [(np.zeros(len(every), np.int64), every, letters.words.hash)]
                parts += [(np.full(len(g[0]), n), *g) for n in range(1, LONGEST + 1) for g in [letters.grams(every, n)]]
                kind, owner, h = (np.concatenate(c) for c in zip(*parts, strict=True))
                rows = pd.DataFrame({"kind": kind, "lang": number[chunk.first : chunk.last][text[owner]], "feature": h.view(np.int64)})
                yield pa.RecordBatch.from_pandas(rows.value_counts().rename("n").reset_index(), preserve_index=False)

    counts = sample.mapInArrow(count, "kind long, lang long, feature long, n long").groupBy("kind", "feature", "lang").agg(F.sum("n").alias("n"))
    per_language = F.map_from_entries(F.collect_list(F.struct("lang", "n")))  # one entry for each language
    kept = counts.groupBy("kind", "feature").agg(F.sum("n").alias("total"), per_language.alias("by_lang")).where("total > 1")
    columns = [F.coalesce(F.col("by_lang")[i], F.lit(0)).alias(f"n{i}") for i in range(len(languages))]
    table = kept.orderBy(F.desc("total"), "kind", "feature").limit(most_features).select("kind", "feature", *columns).toPandas()
    seen = table[[f"n{i}" for i in range(len(languages))]].to_numpy(float)
    kind = table["kind"].to_numpy(np.int64)
    logs = np.zeros_like(seen)
    for k in np.unique(kind):  # frequencies among features of one kind
        own = seen[kind == k] + 0.5
        logs[kind == k] = np.log(own / own.sum(axis=0))
    logs -= logs.mean(axis=1, keepdims=True)
    features = table["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    return LanguageModel(languages, features[order], logs[order])


def _votes(chunk: spans.Chunk, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """(summed log frequencies, number of words that voted) of each text."""
    letters = _Letters(chunk)
    code, distinct = pd.factorize(letters.words.hash)
    sample = np.zeros(len(distinct), np.int64)
    sample[code] = np.arange(len(code))
    known, row = model.look_up(distinct)
    votes = np.zeros((len(distinct), len(model.languages)))
    votes[known] = model.logs[row[known]]
    voted, unseen = known.copy(), np.flatnonzero(~known)
    for n in range(LONGEST, 0, -1):
        owner, h = letters.grams(sample[unseen], n)
        found, row = model.look_up(h)
        owner, row = owner[found], row[found]
        times = np.bincount(owner, minlength=len(unseen))
        for i in range(len(model.languages)):
            total = np.bincount(owner, model.logs[row, i], minlength=len(unseen))
            votes[unseen, i] = total / np.maximum(times, 1)
        voted[unseen[times > 0]] = True
        unseen = unseen[times == 0]
    bounds = letters.words.per_text
    sums = np.concatenate([np.zeros((1, votes.shape[1])), np.cumsum(votes[code], axis=0)])
    number = np.concatenate([[0], np.cumsum(voted[code])])
    return sums[bounds[1:]] - sums[bounds[:-1]], number[bounds[1:]] - number[bounds[:-1]]


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score.

    ``score`` is the share of the best language in the text's evidence, from 0 to 1; it comes near 1 after
    a few words of one language and stays lower where languages mix.  Null and empty texts and those
    without a letter are ``und`` with score 0.  Ties go to the language first in order.  Rows are
    judged one by one, so repeats agree, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for chunk in _lower_chunks(batch.column("text")):
                votes, words = _votes(chunk, model)
                letter = np.concatenate([[0], np.cumsum(_ASCII_LETTERS[chunk.data])])[chunk.bounds]
                lettered = letter[1:] > letter[:-1]
                for t in np.flatnonzero(~lettered & (np.diff(chunk.bounds) > 0)):
                    text = chunk.data[chunk.bounds[t] : chunk.bounds[t + 1]].tobytes().decode()
                    lettered[t] = any(map(str.isalpha, text))
                best, score = np.full(len(words), len(model.languages)), np.zeros(len(words))
                if model.languages:
                    evidence = votes / np.sqrt(np.maximum(words, 1))[:, None]
                    weight = np.exp(evidence - evidence.max(axis=1, keepdims=True))
                    best = np.where(lettered, votes.argmax(axis=1), best)
                    score = np.where(lettered, 1 / weight.sum(axis=1), 0.0)
                ids = batch.column("id").slice(chunk.first, chunk.last - chunk.first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    source = whole_texts(docs, id_col, text_col)
    return source.mapInArrow(judge, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicts the language of all documents by a model of three quarters of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~F.coalesce(held_out("doc_id"), F.lit(False))))
    return identify(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
