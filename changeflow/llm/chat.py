"""Chat formatting: conversations as training text with a loss mask, by a declarative template.

A finite-state machine over the roles checks the order of turns.  Each turn becomes segments
of text with a flag that says whether a model is trained on them.  Control strings inside
texts are escaped, so a text can never open or close a turn, and the original can be read
back.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: State after a conversation that breaks the order of turns.
BROKEN = "broken"


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the roles that are trained on, and the allowed steps (state, role) -> state.

    ``begin`` and ``end`` must start with ``<|``; that pair of signs is what gets escaped in texts.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    start: str = "start"
    steps: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "system",
            ("start", "user"): "user",
            ("system", "user"): "user",
            ("user", "assistant"): "assistant",
            ("assistant", "user"): "user",
        }
    )


def escaped(text: Column) -> Column:
    """Puts one more backslash between ``<`` and ``|``, so ``<|`` does not occur."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_line(role: Column) -> Column:
    """A role on one line: backslashes doubled and line feeds written as a backslash and n."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_of(line: Column) -> Column:
    """The role that :func:`_role_line` wrote."""
    halves = F.split(unescaped(line), r"\\\\")  # doubled backslashes part what may hold a written line feed
    return F.array_join(F.transform(halves, lambda h: F.replace(h, F.lit("\\n"), F.lit("\n"))), "\\")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, in_order, segments.

    ``segments`` are (text, loss) in reading order; joined they are the formatted conversation.
    Turns go by ``turn``, equal ones by role and text, and repeated rows stay.  A null text or role
    is empty.  ``in_order`` is false when the roles leave the template's steps; such a conversation is
    formatted all the same.  Rows without conv_id form one conversation, other columns are ignored, and an
    empty table gives no rows.  A conversation is one training example and has to fit one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    steps = F.create_map(*[F.lit(x) for (state, role), to in template.steps.items() for x in (f"{state}\n{role}", to)])
    state = F.aggregate(
        "turns", F.lit(template.start), lambda s, t: F.coalesce(F.try_element_at(steps, F.concat_ws("\n", s, t["role"])), F.lit(BROKEN))
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    plain = F.lit(False)
    parts = F.transform(
        "turns",
        lambda t: F.array(
            segment(F.concat(F.lit(template.begin), _role_line(t["role"]), F.lit("\n")), plain),
            segment(escaped(t["text"]), t["role"].isin(*template.trained)),
            segment(F.lit(template.end + "\n"), plain),
        ),
    )
    return grouped.select("conv_id", (state != BROKEN).alias("in_order"), F.flatten(parts).alias("segments"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    quoted = "".join(f"[{c}]" if c in "|.*+?()[]{}^$" and c not in "^[]" else "\\" + c if c in "^[]\\" else c for c in template.begin)
    pieces = F.slice(F.split(formatted, quoted), 2, 1 << 30)
    closing = len(template.end) + 1
    return F.transform(
        pieces,
        lambda p: F.struct(
            _role_of(F.substring_index(p, "\n", 1)).alias("role"),
            unescaped(F.substr(p, F.instr(p, "\n") + 1, F.char_length(p) - F.instr(p, "\n") - closing)).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Formats conversations, reads the output back, and returns sizes and checksums of its turns and trained texts."""
    out = format_conversations(turns, template)
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    out = out.select("conv_id", "in_order", formatted.alias("formatted"), trained.alias("trained"))
    out = out.select("*", read_turns(F.col("formatted"), template).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
