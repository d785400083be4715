"""Chat transcripts as training text, with the parts a model learns from marked.

A template says how each role's turns are written and whether their text is
learned from.  A finite-state machine over the roles checks the order of turns
while the segments are written.  Marks of the template inside a turn's own text
are escaped, so formatted text can always be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Turn:
    """How a role's turns are written: opening mark, text, closing mark."""

    opening: str
    closing: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """Marks per role and the roles that may follow each other.

    ``follows`` maps a state (the role before, or "start") to the roles that may come
    next; a conversation may end after any role in ``ends``.  Other roles are
    written with the ``other`` marks, their name between ``name_opening`` and
    ``other.opening``; they never pass the order check.
    Marks start with a character that is not the escape character, differ from
    each other, and none contains another.
    """

    turns: dict[str, Turn] = field(
        default_factory=lambda: {
            "system": Turn("<<SYS>>", "<</SYS>>"),
            "user": Turn("[INST]", "[/INST]"),
            "assistant": Turn("<s>", "</s>", learned=True),
        }
    )
    name_opening: str = "[ROLE]"
    other: Turn = Turn("[TURN]", "[/TURN]")
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    ends: tuple[str, ...] = ("assistant",)

    def marks(self) -> list[str]:
        return [self.name_opening] + [m for t in [*self.turns.values(), self.other] for m in (t.opening, t.closing)]


DEFAULT = Template()


def _escaper(template: Template) -> re.Pattern:
    return re.compile("|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in template.marks()))


def escape(text: str, marks: re.Pattern) -> str:
    """Double the escape character, then put one after the first character of each mark."""
    return marks.sub(lambda m: m[0] + ESCAPE, text.replace(ESCAPE, ESCAPE * 2))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def segments(turns: Iterable[tuple[str, str]], template: Template = DEFAULT) -> tuple[list[tuple[str, bool]], int]:
    """Segments ``(text, learned)`` of a conversation, and the number of the first turn
    out of order (-1 if none; the number of turns if the conversation ends too early)."""
    marks, out, state, broken, n = _escaper(template), [], "start", -1, 0
    for n, (role, text) in enumerate(turns, 1):
        if broken < 0 and role not in template.follows.get(state, ()):
            broken = n - 1
        state = role
        turn = template.turns.get(role)
        if turn is None:
            turn = template.other
            out.append((template.name_opening + escape(role, marks), False))
        out += [(turn.opening, False), (escape(text, marks), turn.learned), (turn.closing, False)]
    if broken < 0 and state not in template.ends:
        broken = n
    return out, broken


def read_back(formatted: str, template: Template = DEFAULT) -> list[tuple[str, str]]:
    """The turns ``(role, text)`` of a formatted conversation."""
    openings = {turn.opening: (role, turn) for role, turn in template.turns.items()}
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith(template.name_opening, at):
            start = at + len(template.name_opening)
            at = formatted.index(template.other.opening, start)
            role, turn = unescape(formatted[start:at]), template.other
        else:
            role, turn = next(found for mark, found in openings.items() if formatted.startswith(mark, at))
        start = at + len(turn.opening)
        end = formatted.index(turn.closing, start)
        turns.append((role, unescape(formatted[start:end])))
        at = end + len(turn.closing)
    return turns


def format_conversations(
    rows: DataFrame,
    template: Template = DEFAULT,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One formatted text per conversation, with its learned spans.

    Turns are ordered by number (null last), then role and text; repeated rows
    are repeated turns, a null role or text counts as empty, and rows without a
    conversation id form one conversation.  A conversation out of order is
    still written in full.

    Returns ``conv_id, formatted, learned`` (array of ``start, length`` in code
    points), ``valid`` and ``first_fault`` (number of the first turn out of
    order, null if valid).  An empty table gives no rows.
    """
    turns = rows.groupBy(F.col(conversation).alias("conv_id")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col(turn).isNull().alias("last"),
                    F.col(turn).alias("turn"),
                    F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, conversation_turns in zip(batch["conv_id"], batch["turns"]):
                parts, fault = segments([(t["role"], t["text"]) for t in conversation_turns], template)
                spans, at = [], 0
                for part, learned in parts:
                    if learned:
                        spans.append({"start": at, "length": len(part)})
                    at += len(part)
                out.append((conv_id, "".join(p for p, _ in parts), spans, fault < 0, fault if fault >= 0 else None))
            result = pd.DataFrame(out, columns=["conv_id", "formatted", "learned", "valid", "first_fault"])
            yield result.astype({"conv_id": batch["conv_id"].dtype, "first_fault": "Int32"})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInPandas(
        write,
        f"conv_id {kind}, formatted string, learned array<struct<start: bigint, length: bigint>>, "
        "valid boolean, first_fault int",
    )
