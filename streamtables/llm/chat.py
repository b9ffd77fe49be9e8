"""Format conversations for training, with a loss mask, and read the format back."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles are trained on, and which role may follow which.

    A turn is ``start``, the role, ``middle``, the text, ``end``.  Inside roles and texts,
    these marks and the ``reserved`` strings are broken up by a backslash after their first
    character, and backslashes are doubled, so that no text can pose as a mark and every
    text can be read back.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    trained: tuple[str, ...] = ("assistant",)
    #: For each state, the states that a role leads to; "" is the state before the first turn.
    moves: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        marks = sorted({self.start, self.middle, self.end, *self.reserved}, key=len, reverse=True)
        pattern = "|".join(f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})" for m in marks)
        return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), pattern, r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the roles through the template's state machine; false once no move fits."""
    stuck = F.lit("!")

    def step(state: Column, role: Column) -> Column:
        out = stuck
        for source, targets in template.moves.items():
            out = F.when((state == source) & role.isin(*targets), role).otherwise(out)
        return out

    return F.aggregate(roles, F.lit(""), step, lambda state: state.isin(*template.final))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``formatted`` and ``valid``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns stand in the order of ``turn`` (null first; equal numbers by role, then text;
    repeated rows stay).  Null roles and texts count as empty.  ``segments`` holds the
    formatted text in pieces, each with its ``loss`` flag: only texts of trained roles have
    it.  ``valid`` says whether the order of roles fits the template; conversations that
    don't fit are formatted as well.  An empty table gives an empty result.
    """
    template = template or ChatTemplate()
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(template.start), template.escape(t["role"]), F.lit(template.middle)).alias("text"), F.lit(False).alias("loss")),
            F.struct(template.escape(t["text"]).alias("text"), t["role"].isin(*template.trained).alias("loss")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
        )

    return talks.select(
        "conv_id",
        F.flatten(F.transform("turns", pieces)).alias("segments"),
        valid_order(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    template = template or ChatTemplate()
    parts = F.split(formatted, re.escape(template.end))

    def turn(part: Column) -> Column:
        sides = F.split(F.substring(part, len(template.start) + 1, 2**31 - 1), re.escape(template.middle))
        return F.struct(template.unescape(sides[0]).alias("role"), template.unescape(sides[1]).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_loss_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """All text under the loss mask, as it stood in the conversation."""
    template = template or ChatTemplate()
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: template.unescape(s["text"])), "")
