"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their scores.

Everything is built from Spark's own functions.  A text is split at a pattern and the matches are
taken out by the same pattern; the lengths of both, in turn, give the position of every match, and the
pieces between them its context.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spans with a lower score are not reported.
LEAST_SCORE = 0.5
#: What a fitting word nearby adds to the score, and how many characters before and after a span count as near.
CONTEXT_SCORE = 0.3
CONTEXT_BEFORE, CONTEXT_AFTER = 60, 30

SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


@dataclass(frozen=True)
class Detector:
    """Finds one kind of personal data.

    ``hint`` is a quick pattern that occurs in every document with such data; only these are searched.
    ``pattern`` proposes texts, leftmost first and without overlaps, and ``confirm`` drops some of them.
    ``score`` is that of a confirmed text; a match of ``words`` in the lower-case text nearby raises it.
    Patterns repeat groups possessively (``++``), since other repeated groups overflow the stack on long texts.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    words: str


def _digits(text: Column) -> Column:
    return F.translate(text, "+ ().-", "")


def _has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda text: F.length(_digits(text)).between(least, most)


def _is_card(text: Column) -> Column:
    return _has_digits(13, 19)(text) & F.call_function("luhn_check", _digits(text))


def _is_iban(text: Column) -> Column:
    """Whether the account number, its first four signs moved to the end and A-Z read as 10 to 35, leaves 1 modulo 97."""
    signs = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(signs, F.lit(5)), F.left(signs, F.lit(4)))
    rest = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda r, c: F.when(c.between("A", "Z"), (r * 100 + F.ascii(c) - 55) % 97).when(c != "", (r * 10 + F.ascii(c) - 48) % 97).otherwise(r),
    )
    return rest == 1


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Kinds whose spans are always reported once confirmed.
BASE_DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: F.lit(True),
        0.7,
        "mail|contact|write to",
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"),
        0.6,
        r"\bip\b|address|host|server|login",
    ),
    Detector("card", "[0-9](?:[ -]?[0-9]){12}", "[0-9](?:[ -]?[0-9])++", _is_card, 0.7, "card|visa|credit|payment"),
    Detector("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _has_digits(9, 15), 0.7, "phone|call|mobile|fax|tel"),
)

#: Account numbers have a checksum; the others are reported only beside a word that names them.
MORE_DETECTORS = (
    Detector(
        "iban",
        "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4} ?[0-9]{4}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){1,6}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        _is_iban,
        0.7,
        "iban|account|bank",
    ),
    Detector(
        "social_security",
        "[0-9]-[0-9]{2}-[0-9]{4}",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda text: ~text.rlike("^(?:000|666|9)|-00-|-0000"),
        0.3,
        r"social security|\bssn\b",
    ),
    Detector(
        "local_phone",
        r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
        r"(?<![0-9+().-]|[0-9+().-] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        lambda text: F.lit(True),
        0.3,
        r"phone|\bcall\b|mobile|\bfax\b|\btel\b",
    ),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _sums_before(sizes: Column) -> Column:
    """For each element of a short array, the sum of those before it."""
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("sums"))
    step = lambda s, n: F.struct((s["sum"] + n).alias("sum"), F.array_append(s["sums"], s["sum"]).alias("sums"))
    return F.aggregate(sizes, start, step, lambda s: s["sums"])


def _starts(sizes: Column) -> Column:
    """:func:`_sums_before` of an array of any length.

    Appending copies an array, so sums are taken in blocks of about the square root of its length.
    """

    def in_blocks(block: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / block)), lambda i: F.slice(sizes, i * block + 1, block))
        totals = lambda parts: F.transform(parts, lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda s, n: s + n))
        joined = lambda parts: F.zip_with(
            parts, _sums_before(totals(parts)), lambda part, offset: F.transform(_sums_before(part), lambda s: s + offset)
        )
        return F.flatten(_let(blocks, joined))

    return _let(F.ceil(F.sqrt(F.size(sizes))), in_blocks)


def detected(text: Column, detector: Detector) -> Column:
    """Spans of one kind in ``text``, by start: positions in code points, the end exclusive."""

    def spans(parts: Column) -> Column:
        found, between = parts["found"], parts["between"]
        sizes = F.transform(found, lambda m, i: (F.char_length(F.get(between, i)) + F.char_length(m)).cast("long"))

        def located(starts: Column) -> Column:
            def span(m: Column, i: Column) -> Column:
                before, after = F.get(between, i), F.get(between, i + 1)
                start = F.get(starts, i) + F.char_length(before)
                near = F.lower(F.concat(F.right(before, F.lit(CONTEXT_BEFORE)), F.lit("\n"), F.left(after, F.lit(CONTEXT_AFTER))))
                score = F.lit(detector.score) + F.when(near.rlike(detector.words), CONTEXT_SCORE).otherwise(0.0)
                confirmed = F.struct(
                    F.lit(detector.kind).alias("kind"), start.alias("start"), (start + F.char_length(m)).alias("end"), score.alias("score")
                )
                return F.when(detector.confirm(m), confirmed)

            return F.filter(F.transform(found, span), lambda s: s["score"] >= LEAST_SCORE)

        return F.when(F.size(found) > 0, _let(_let(sizes, _starts), located))

    pattern = F.lit(detector.pattern)
    parts = F.struct(F.regexp_extract_all(text, pattern, 0).alias("found"), F.split(text, pattern, -1).alias("between"))
    return F.coalesce(F.when(text.rlike(detector.hint), _let(parts, spans)), F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, detectors: tuple[Detector, ...] = BASE_DETECTORS + MORE_DETECTORS) -> DataFrame:
    """(doc_id, spans) of every document of ``docs`` (doc_id, text).

    ``spans`` holds (kind, start, end, score), by detector and then by start.  Spans of different kinds may
    overlap.  A null text is empty and has no spans, repeated rows and rows without doc_id stay, other columns
    are ignored, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.concat(*[detected(text, d) for d in detectors]).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of spans of each base kind in every document, a checksum of these spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = [d.kind for d in BASE_DETECTORS]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
