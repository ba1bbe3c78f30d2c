"""Similar texts and benchmark passages agree with plain comparisons of all documents."""

from __future__ import annotations

import random
import re

from changeflow.llm.components import components
from changeflow.llm.decontamination import find_passages, without_passages
from changeflow.llm.similar_texts import similar_groups


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    """(doc_id, set size, smallest linked id) of every row, by comparing all pairs."""
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group, strict=True)), key=str)


def edited_copies():
    """Made-up texts with copies from untouched to well below the threshold, in one large and some small groups."""
    rng, rows = random.Random(5), []
    for size, copies in ((160, 150), (40, 12), (12, 10), (8, 8), (700, 4)):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(copies):
            own = list(words)
            for _ in range(rng.randrange(size // 20 + 2)):
                own[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(own)))
    shared = [f"s{i}" for i in range(50)]
    rows += [(len(rows) + i, " ".join(shared + [f"u{rng.randrange(10**6)}" for _ in range(30)])) for i in range(60)]
    rng.shuffle(rows)
    return rows


def found(docs):
    return sorted((tuple(r) for r in similar_groups(docs).collect()), key=str)


def test_similar_groups_equal_the_comparison_of_all_pairs(spark):
    rows = edited_copies()
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == groups(rows)


def test_similar_groups_of_odd_rows(odd_docs, no_docs):
    assert found(odd_docs) == groups([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert found(no_docs) == []


def test_components_join_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 100), (7, 7), (None, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), 100: 90, 90: 90}


def passages(text, items, window=10):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words, hit, seen = re.findall(pattern, lower(text)), set(), set()
    for item, phrase in items:
        own = re.findall(pattern, lower(phrase))
        for k in range(max(1, len(own) - window + 1)) if own else ():
            part = own[k : k + window]
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    seen.add(item)
    return len(words), sorted(seen), hit


def test_passages_equal_a_plain_search(spark, odd_docs, no_docs):
    items = [
        (1, "quick brown fox jumps over the lazy dog again and again"),
        (2, "One, two!"),
        (3, "words of its own"),
        (4, None),
        (5, "..."),
        (6, "w1x1 w2x2 w3x3 w4x4 w5x5 w6x6 w7x0 w8x1 w9x2 w10x3 w11x4 w12x5"),
        (7, "one two"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_passages(odd_docs, benchmark).collect()
    got = sorted(((r.doc_id, r.n_words, r.item_ids, {w for s in r.spans for w in range(s.first, s.last + 1)}) for r in rows), key=str)
    assert got == sorted(((r.doc_id, *passages(r.text, items)) for r in odd_docs.collect()), key=str)
    assert find_passages(no_docs, benchmark).count() == 0
    assert all(not r.spans for r in find_passages(odd_docs, benchmark.limit(0)).collect())


def test_a_benchmark_of_several_passes_gives_the_same_single_rows(spark, odd_docs):
    words = [f"w{i % 613}x{i % 7}" for i in range(60)]
    items = [(1, "quick brown fox jumps over the lazy dog again and again"), (2, "one two"), (3, "lazy dog again and again today")]
    items += [(4, " ".join(words[:20])), (5, " ".join(words[15:30])), (6, " ".join(words[30:45])), (4, " ".join(words[48:60]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once, often = (sorted(map(str, find_passages(odd_docs, benchmark, words_per_pass=n).collect())) for n in (1000, 5))
    assert len(once) == odd_docs.count()
    assert often == once


def test_only_the_passages_are_cut_out_of_a_text(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j"), (2, "été deux")], "item_id long, text string")
    rows = [
        (1, "Before, it. A b c d e f g h i j! And after."),
        (None, "été DEUX"),
        (None, "No passage: a b c."),
        (2, "x a b c été deux d e f g h i j y"),
        (3, None),
    ]
    got = without_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "Before, it. ! And after."), rows[2], (2, "x  y"), rows[4]], key=str)
