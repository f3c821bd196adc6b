"""Chat formatting: turns of a conversation as one training text with a loss mask.

A template states the marks around each turn, the roles whose text the
model learns from and the order in which roles may follow each other.
Control strings inside texts are broken up by an escape that can be undone,
so a text can never forge a turn and the original is always recoverable.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import text_or_empty

ESCAPE = "\\"
ESCAPED_ESCAPE, BREAK = ESCAPE + "-", ESCAPE + "+"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around turns, roles under the loss, and the finite-state machine over roles.

    ``follows`` maps a state (the previous role, ``""`` at the start) to the
    roles that may come next; ``final`` holds the roles a conversation may
    end with.  Every mark starts with a character that no mark has further
    on, and no mark holds the escape's characters, so marks can't overlap
    and an escaped text never contains one.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        firsts = {m[:1] for m in self.marks}
        if len(set(self.marks)) < 3 or any(len(m) < 2 or firsts & set(m[1:]) or set(m) & set(ESCAPED_ESCAPE + BREAK) for m in self.marks):
            raise ValueError("marks need two or more characters, a first character found nowhere else, and no escape characters")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.turn, self.text, self.end


def escape_text(text: Column, template: ChatTemplate) -> Column:
    """Double the escape character's meaning, then break every control string after its first character."""
    starts = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in template.marks)
    safe = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPED_ESCAPE))
    return F.regexp_replace(safe, f"({starts})", "$1" + BREAK.replace("\\", "\\\\"))


def unescape_text(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(BREAK), F.lit("")), F.lit(ESCAPED_ESCAPE), F.lit(ESCAPE))


def first_bad_turn(turns: Column, template: ChatTemplate) -> Column:
    """Run the role machine over sorted turns: position of the first turn out of order, null if none.

    A conversation that stops in a state that isn't final is reported at
    the position after its last turn.
    """
    allowed = F.array(*[F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles])
    ended = F.array(*[F.lit(r) for r in template.final])
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))

    def step(acc: Column, turn: Column) -> Column:
        fits = F.array_contains(allowed, F.concat(acc["state"], F.lit("\n"), turn["role"]))
        return F.struct(turn["role"].alias("state"), (acc["at"] + 1).alias("at"),
                        F.coalesce(acc["bad"], F.when(~fits, acc["at"])).alias("bad"))

    return F.aggregate(turns, start, step, lambda acc: F.coalesce(
        acc["bad"], F.when(~F.array_contains(ended, acc["state"]), acc["at"])))


def format_conversations(rows: DataFrame, template: ChatTemplate | None = None, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One training text per conversation, with the parts that carry loss.

    Returns ``conv_id``, ``formatted``, ``segments`` (the text in order as
    ``text`` and ``loss`` parts, which concatenate to ``formatted``) and
    ``first_bad_turn`` (null where roles follow the template's order).
    Conversations out of order are formatted too, so that the caller
    decides what to do with them.

    Turns are sorted by turn number, a missing one first, then by role and
    text; repeated rows each count as a turn.  A missing role or text is
    empty.  Rows without an id form one conversation.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    template = template or ChatTemplate()
    role, text = text_or_empty(F.col(role_col).cast("string")), text_or_empty(F.col(text_col).cast("string"))
    # Escaping happens before the shuffle, row by row; a conversation's turns meet only to be joined.
    turns = rows.select(F.col(id_col).alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
        F.concat(F.lit(template.turn), escape_text(role, template), F.lit(template.text)).alias("head"),
        escape_text(text, template).alias("body")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    in_loss = F.array(*[F.lit(r) for r in template.loss_roles])
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(t["head"].alias("text"), F.lit(False).alias("loss")),
        F.struct(t["body"].alias("text"), F.array_contains(in_loss, t["role"]).alias("loss")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))))
    return (grouped.select("conv_id", segments.alias("segments"), first_bad_turn(F.col("turns"), template).alias("first_bad_turn"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "segments", "first_bad_turn"))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted text as ``role`` and ``text``, unescaped."""
    template = template or ChatTemplate()
    parts = F.split(formatted, re.escape(template.end), -1)
    turns = F.slice(parts, 1, F.size(parts) - 1)
    middle = F.lit(template.text)
    return F.transform(turns, lambda t: F.struct(
        unescape_text(F.substr(F.substring_index(t, template.text, 1), F.lit(len(template.turn) + 1))).alias("role"),
        unescape_text(F.substr(t, F.position(middle, t) + F.lit(len(template.text)))).alias("text")))


def conversation_digests(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format conversations and describe each result as read back from it.

    ``turns_sha256`` covers role and text of every turn, a line feed after
    each; ``loss_chars`` and ``loss_sha256`` cover the unescaped text under
    the loss.
    """
    done = format_conversations(rows, template)
    turns = read_turns(F.col("formatted"), template)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape_text(s["text"])), "")
    return (done.withColumn("turns", turns).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "first_bad_turn"))
