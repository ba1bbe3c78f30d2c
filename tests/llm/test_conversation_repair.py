"""Repairs equal those of a search over all edit sequences, also when conversations are cut into segments."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from changeflow.llm import conversation_repair
from changeflow.llm.conversation_repair import Edits, precedes, repair_conversations, repair_report, turns_sha256

TURNS = "conv_id long, turn long, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, audit and repaired turns of (role, text, fault), always going on from the cheapest and least edits."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, out
        named = [x for x in FOLLOWS[last] if x in NAMES]
        for x in named:
            heapq.heappush(heap, (cost + 5, audit + "I", i, x, (*out, f"{NAMES[x]}:")))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if fault in ("", "truncated"):
                stay = cost + 5 * (fault == "truncated")
                for x in named:
                    heapq.heappush(heap, (stay + 1, audit + "R", i + 1, x, (*out, f"{NAMES[x]}:{text}")))
                if role and role[0] in FOLLOWS[last]:
                    heapq.heappush(heap, (stay, audit + "K", i + 1, role[0], (*out, f"{role}:{text}")))


def plain_report(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    report = {}
    for conv_id, turns in conversations.items():
        seen, judged = set(), []
        for *_, role, text in sorted(turns):
            words = re.sub(r"[\x20\x09-\x0D]", "", text)
            fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
        known = {turn for has, turn, *_ in turns if has}
        initials = [role[:1] for role, *_ in judged]
        cost, audit, out = cheapest(judged)
        report[conv_id] = (
            max(known) - min(known) + 1 - len(known) if known else 0,
            *[sum(f == fault for *_, f in judged) for fault in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
            cost,
            audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest(),
        )
    return report


def made_up_turns():
    """Made-up conversations with every fault, of which one is long and some turns have no number, role or text."""
    rng, rows = random.Random(8), []
    for conv_id in [*range(60), None]:
        for turn in range(300 if conv_id == 7 else rng.randrange(1, 14)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]) if rng.random() < 0.5 else ["user", "assistant"][turn % 2]
            text = rng.choice([f"Words {rng.randrange(99)}.", f"words {rng.randrange(99)}", "Yes.", " \n", "", None, "Why? "])
            rows.append((conv_id, None if rng.random() < 0.05 else turn + (rng.random() < 0.1), role, text))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("most_turns", [3, 2048])
def test_repairs_equal_a_search_over_all_edits(spark, most_turns):
    rows = made_up_turns()
    report, repaired = repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5), most_turns)
    digests = {r.conv_id: r.sha256 for r in turns_sha256(repaired).collect()}
    nothing = hashlib.sha256().hexdigest()
    assert {r.conv_id: (*r[1:], digests.get(r.conv_id, nothing)) for r in report.collect()} == plain_report(rows)


def test_conversations_without_turns_and_other_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", 5, 6)], TURNS + ", no long, place int")
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    rows = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert rows[1][:-1] == (0, 0, 0, 0, 0, 2, "D") and rows[2] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert repair_report(turns.limit(0), ids.limit(0)).collect() == []


@pytest.mark.parametrize("collide", [False, True])
def test_edit_sequences_compare_like_their_texts(monkeypatch, collide):
    """Also when every hash is the same, as only a chance collision would make them."""
    if collide:
        monkeypatch.setattr(conversation_repair, "_hashed", lambda value, text: 0)
    rng, nodes = random.Random(1), [(Edits(), "")]
    for _ in range(400):
        node, text = rng.choice(nodes[-20:])
        piece = "".join(rng.choices("DK", [1, 6], k=rng.choice([1, 1, 4])))
        nodes.append((Edits(node, piece), text + piece))
    for _ in range(3000):
        (a, one), (b, other) = rng.choice(nodes), rng.choice(nodes)
        assert precedes(a, b) == (one < other)
