"""Repairs the order of turns in conversations by the cheapest edits, and states these edits as an audit.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in turn.  Dynamic
programming keeps, for each place in that pattern, the cheapest edits that lead there.  Edit sequences are
linked nodes that share their beginnings.  Ties go to the sequence that is least as ASCII text: binary
lifting finds the hash of any beginning, a search over these the longest common one, and the texts themselves
confirm it.

Conversations are cut into segments of bounded length.  Each segment is solved on its own for every place in
the pattern that it may start from, and the same programming then joins the segments of a conversation, so
the turns of a very long one spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.storage import limit_batches, written

#: Turns a segment holds at most.
SEGMENT_TURNS = 2048

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added where a truncated turn stays.
TRUNCATED_COST = 5
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"

#: Places in the pattern: before everything, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

_WHITE = " \t\n\x0b\f\r"


# ---------------------------------------------------------- edit sequences
class Edits:
    """An edit sequence: its last piece, linked to the sequence before it."""

    __slots__ = ("before", "piece", "length", "hash", "lifts")

    def __init__(self, before: Edits | None = None, piece: str = ""):
        self.before, self.piece = before, piece
        self.length = len(piece) + (before.length if before else 0)
        self.hash = _hashed(before.hash if before else 0, piece)
        self.lifts = [before] if before else []  # the sequences 1, 2, 4, ... nodes before this one
        while self.lifts and len(self.lifts[-1].lifts) >= len(self.lifts):
            self.lifts.append(self.lifts[-1].lifts[len(self.lifts) - 1])

    def beginning(self, length: int) -> int:
        """Hash of the first ``length`` edits."""
        node = self
        for k in reversed(range(len(node.lifts))):
            if k < len(node.lifts) and node.lifts[k].length >= length:
                node = node.lifts[k]
        if node.length == length:
            return node.hash
        return _hashed(node.before.hash, node.piece[: length - node.before.length])

    def pieces(self) -> list[str]:
        out, node = [], self
        while node.before:
            out.append(node.piece)
            node = node.before
        return out[::-1]


def _hashed(value: int, text: str) -> int:
    for sign in text:
        value = (value * 1_000_003 + ord(sign)) % ((1 << 61) - 1)
    return value


def _after_shared(a: Edits, b: Edits) -> tuple[str, str, int]:
    """What follows the last node that both sequences share, in each, and the length up to there."""
    one, other = [], []
    while a is not b:
        if b.length > a.length or (b.length == a.length and len(b.lifts) > len(a.lifts)):
            other.append(b.piece)
            b = b.before
        else:
            one.append(a.piece)
            a = a.before
    return "".join(reversed(one)), "".join(reversed(other)), a.length


def precedes(a: Edits, b: Edits) -> bool:
    """Whether ``a`` is less than ``b`` as text."""
    if a.before is b.before:
        return a.piece < b.piece
    low, high = 0, min(a.length, b.length)
    while low < high:
        middle = (low + high + 1) // 2
        if a.beginning(middle) == b.beginning(middle):
            low = middle
        else:
            high = middle - 1
    one, other, shared = _after_shared(a, b)
    same = low - shared
    if same < 0 or one[:same] != other[:same]:  # two beginnings had the same hash by chance
        same = len(commonprefix([one, other]))
    return one[same : same + 1] < other[same : same + 1]


# ------------------------------------------------------ dynamic programming
Heads = dict[int, tuple[int, Edits]]


def _offer(heads: Heads, place: int, cost: int, before: Edits, piece: str) -> None:
    """Takes a way to ``place`` if it is cheaper than the one known, or as cheap and less as text."""
    known = heads.get(place)
    if known is None or cost < known[0]:
        heads[place] = cost, Edits(before, piece)
    elif cost == known[0]:
        edits = Edits(before, piece)
        if precedes(edits, known[1]):
            heads[place] = cost, edits


def _expected(place: int) -> int:
    """The kind of turn that comes next, a system turn aside."""
    return ASSISTANT if place == USER else USER


def with_inserts(heads: Heads) -> Heads:
    """Also the ways that end in inserted turns; more than two in a row are never the cheapest."""
    heads = dict(heads)
    for place in (START, SYSTEM, ASSISTANT, USER):
        if place in heads:
            cost, edits = heads[place]
            _offer(heads, _expected(place), cost + COST[INSERT], edits, INSERT)
    return heads


def after_turn(heads: Heads, initial: str, fault: str) -> Heads:
    """The cheapest ways once one more turn, given by its role's initial and its fault, is edited."""
    out: Heads = {}
    for place, (cost, edits) in with_inserts(heads).items():
        _offer(out, place, cost + COST[DELETE], edits, DELETE)
        if fault in (BLANK, DUPLICATE):
            continue
        stay = cost + (TRUNCATED_COST if fault == TRUNCATED else 0)
        if (place, initial) in STEPS:
            _offer(out, STEPS[place, initial], stay + COST[KEEP], edits, KEEP)
        _offer(out, _expected(place), stay + COST[REROLE], edits, REROLE)
    return out


def segment_ways(initials: str, faults: str, entries: Iterable[int]) -> list[dict]:
    """For each entry and exit of a segment, the cheapest edits of its turns."""
    ways = []
    for entry in entries:
        heads: Heads = {entry: (0, Edits())}
        for initial, fault in zip(initials, faults, strict=True):
            heads = after_turn(heads, initial, fault)
        ways += [{"entry": entry, "exit": to, "cost": cost, "edits": "".join(e.pieces())} for to, (cost, e) in heads.items()]
    return ways


def joined_ways(segments: list[list[dict]]) -> tuple[int, list[str]]:
    """Cost and edits, segment by segment, of a conversation given by the ways through its segments."""
    heads: Heads = {START: (0, Edits())}
    for ways in segments:
        out: Heads = {}
        for way in ways:
            if way["entry"] in heads:
                cost, edits = heads[way["entry"]]
                _offer(out, way["exit"], cost + way["cost"], edits, way["edits"])
        heads = out
    complete: Heads = {}
    for place, (cost, edits) in with_inserts(heads).items():
        if place in (START, ASSISTANT):
            _offer(complete, 0, cost, edits, "")
    cost, edits = complete[0]
    pieces = edits.pieces()
    return cost, [*pieces[: len(segments) - 1], "".join(pieces[len(segments) - 1 :])]


# -------------------------------------------------------------- on tables
def _judged(turns: DataFrame) -> DataFrame:
    """Turns in order with ``no``, which rises by one from turn to turn of a task, the role's initial and the first fault."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    key = F.sha2(F.concat(F.char_length("role"), F.lit(":"), "role", "text"), 256)
    copy = F.row_number().over(Window.partitionBy("conv_id", "_said").orderBy("turn"))
    words = F.rtrim("text", F.lit(_WHITE))
    fault = (
        F.when(words == "", BLANK)
        .when(F.col("_copy") > 1, DUPLICATE)
        .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    ordered = (
        said.withColumn("_said", key)
        .withColumn("_copy", copy)
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text", "_copy")
    )
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    return ordered.select(
        F.monotonically_increasing_id().alias("no"), "conv_id", "turn", "role", "text", initial.alias("initial"), fault.alias("fault")
    )


_WAYS = "array<struct<entry:int,exit:int,cost:bigint,edits:string>>"
_SEGMENT = "no long, first_turn long, last_turn long, turns long, initials string, faults string"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, most: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(df_schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df_schema)


def _segments(judged: DataFrame, most_turns: int) -> DataFrame:
    """Segments of conversations, with the cheapest edits for each way through them."""
    spark, conv = judged.sparkSession, judged.schema["conv_id"].dataType.simpleString()
    empty = spark.createDataFrame([], f"conv_id {conv}, {_SEGMENT}, ways {_WAYS}")
    schema = _arrow(empty.schema)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[tuple[bool, list[dict]]]:
            """Turns of one conversation that follow each other, and whether they are known to be its first."""
            run, begins = [], False
            for row in _rows(batches):
                follows = bool(run) and row["no"] == run[-1]["no"] + 1
                same = follows and row["conv_id"] == run[-1]["conv_id"]
                if run and (not same or len(run) == most_turns):
                    yield begins, run
                    run, begins = [], follows and not same
                run.append(row)
            if run:
                yield begins, run

        def solved() -> Iterator[dict]:
            for begins, run in runs():
                initials, faults = ("".join(r[c] for r in run) for c in ("initial", "fault"))
                known = [r["turn"] for r in run if r["turn"] is not None]
                yield {
                    "conv_id": run[0]["conv_id"],
                    "no": run[0]["no"],
                    "first_turn": known[0] if known else None,
                    "last_turn": known[-1] if known else None,
                    "turns": len(set(known)),
                    "initials": initials,
                    "faults": faults,
                    "ways": segment_ways(initials, faults, [START] if begins else range(4)),
                }

        yield from _batches(solved(), schema)

    return judged.select("no", "conv_id", "turn", "initial", "fault").mapInArrow(solve, empty.schema)


def _joined(segments: DataFrame) -> DataFrame:
    """Every segment with the edits chosen for it, and all counts of the conversation at its last segment."""
    spark, conv = segments.sparkSession, segments.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    empty = spark.createDataFrame([], f"conv_id {conv}, no long, initials string, entry int, edits string, {counts}, audit string")
    schema = _arrow(empty.schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen() -> Iterator[dict]:
            for conv_id, group in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                parts = list(group)
                cost, pieces = joined_ways([p["ways"] for p in parts])
                place = START
                for part, piece in zip(parts, pieces, strict=True):
                    row = {"conv_id": conv_id, "no": part["no"], "initials": part["initials"], "entry": place, "edits": piece}
                    if part is parts[-1]:
                        row |= _conversation_counts(parts) | {"cost": cost, "audit": "".join(pieces)}
                    else:
                        place = next(w["exit"] for w in part["ways"] if (w["entry"], w["edits"]) == (place, piece))
                    yield row

        yield from _batches(chosen(), schema)

    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "no").mapInArrow(join, empty.schema)


def _conversation_counts(parts: list[dict]) -> dict[str, int]:
    initials, faults = ("".join(p[c] for p in parts) for c in ("initials", "faults"))
    known = [p for p in parts if p["first_turn"] is not None]
    turns = sum(p["turns"] for p in known) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(known, known[1:], strict=False))
    return {
        "gaps": known[-1]["last_turn"] - known[0]["first_turn"] + 1 - turns if known else 0,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
    }


def _edited_turns(joined: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns that the chosen edits leave: conv_id, no, place, edit, role, text, in order of ``no`` and ``place``."""
    spark, conv = joined.sparkSession, joined.schema["conv_id"].dataType.simpleString()
    empty = spark.createDataFrame([], f"conv_id {conv}, segment long, place int, edit string, new_role string, no long")
    schema = _arrow(empty.schema)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def steps() -> Iterator[dict]:
            for row in _rows(batches):
                at, turn = row["entry"], 0
                for i, edit in enumerate(row["edits"]):
                    step = {"conv_id": row["conv_id"], "segment": row["no"], "place": i, "edit": edit}
                    if edit != INSERT:
                        step["no"] = row["no"] + turn
                        initial = row["initials"][turn]
                        turn += 1
                    if edit == DELETE:
                        continue
                    at = STEPS[at, initial] if edit == KEEP else _expected(at)
                    yield step | ({} if edit == KEEP else {"new_role": ROLES[at]})

        yield from _batches(steps(), schema, 10_000)

    steps = joined.select("conv_id", "no", "initials", "entry", "edits").mapInArrow(walk, empty.schema)
    return steps.join(judged.select("no", "role", "text"), "no", "left").select(
        "conv_id",
        F.col("segment").alias("no"),
        "place",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def repair_conversations(turns: DataFrame, most_turns: int = SEGMENT_TURNS) -> tuple[DataFrame, DataFrame]:
    """A report on the conversations of ``turns`` (conv_id, turn, role, text), and their repaired turns.

    The report has one row per conversation: missing turn numbers (``gaps``), turns by their first fault
    (``blank``, ``duplicate`` of an earlier one, ``truncated`` before its last stop), pairs of neighbours
    that break the order (``illegal``), the ``cost`` of the cheapest repair and its ``audit``: K keep, R change the role,
    D delete and I insert an empty turn.  Repaired turns (conv_id, no, place, edit, role, text) go by ``no``, then ``place``.

    Turns without number come first; equal numbers go by role and text, and repeated rows are duplicates.  A null role or
    text is empty, rows without conv_id form one conversation, other columns are ignored, and an empty table gives no rows.
    """
    limit_batches(turns.sparkSession)
    judged = written(_judged(turns), "judged-turns")
    joined = written(_joined(_segments(judged, most_turns)), "chosen-edits")
    return joined.where("audit IS NOT NULL").select("conv_id", *_COUNTS, "audit"), _edited_turns(joined, judged)


def turns_sha256(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of repaired turns, written ``role:text`` and joined by line feeds; texts pass through and are not gathered."""
    conv = turns.schema["conv_id"].dataType.simpleString()
    empty = turns.sparkSession.createDataFrame([], f"conv_id {conv}, sha256 string")
    schema = _arrow(empty.schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[dict]:
            for conv_id, lines in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                total = hashlib.sha256(next(lines)["line"].encode())
                for line in lines:
                    total.update(b"\n" + line["line"].encode())
                yield {"conv_id": conv_id, "sha256": total.hexdigest()}

        yield from _batches(digests(), schema)

    lines = turns.select("conv_id", "no", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "no", "place").mapInArrow(digest, empty.schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: the report of its repair, and a checksum of the repaired turns.

    A conversation without turns has zeros, an empty audit and the checksum of an empty text.
    """
    report, repaired = repair_conversations(turns)
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"])
    ids, digests = conversations.select("conv_id").distinct(), turns_sha256(repaired)
    none: Column = F.lit(hashlib.sha256().hexdigest())
    return (
        ids.join(report, same(ids, report), "left")
        .drop(report["conv_id"])
        .join(digests, same(ids, digests), "left")
        .select(
            ids["conv_id"],
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _COUNTS],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", none).alias("repaired_sha256"),
        )
    )
