"""Chat formatting: conversations as one text each, with a loss flag per segment.

A declarative template names the markers around a turn, the roles that are
learnt from, and the turn order as a finite-state machine over roles.  A turn
becomes three segments: its opening marker, its text and its closing marker;
only texts of learnt roles carry the loss flag.

Control strings inside a text are broken up by a backslash after their first
character, and backslashes are doubled, so the formatted text can be read back
exactly and no text can pose as a marker.

Turns are ordered by ``turn``, equal turns by role and text; null turns come
first.  Null texts and roles count as empty.  Repeated rows are repeated turns.
Conversations that break the turn order are formatted too, and ``valid`` is
false for them.  Everything runs as column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.session import Workspace


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, loss roles and allowed turn order of a chat format."""

    open_role: str = "<|"
    close_role: str = "|>\n"
    end: str = "<|end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    #: Further strings that tokenizers treat as control strings.
    reserved: tuple[str, ...] = ("<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    #: ``(state, role): next state``.
    order: tuple[tuple[tuple[str, str], str], ...] = (
        (("start", "system"), "briefed"), (("start", "user"), "asked"), (("briefed", "user"), "asked"),
        (("asked", "assistant"), "answered"), (("answered", "user"), "asked"))
    accepting: tuple[str, ...] = ("answered",)

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in (self.open_role, "|>", *self.reserved):
            text = F.replace(text, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _state_after(template: ChatTemplate, roles: Column) -> Column:
    steps = F.create_map(*(F.lit(x) for (state, role), after in template.order for x in (f"{state}>{role}", after)))
    return F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(
        F.try_element_at(steps, F.concat(state, F.lit(">"), role)), F.lit("broken")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, valid, segments`` from rows ``conv_id, turn, role, text``.

    ``segments`` is an array of ``text`` and ``loss``; its texts joined are the formatted conversation.
    """
    texts = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    grouped = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), texts("role"), texts("text")).groupBy(
        "conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def segments(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        opening = F.concat(F.lit(template.open_role), template.escape(turn["role"]), F.lit(template.close_role))
        return F.array(piece(opening, F.lit(False)),
                       piece(template.escape(turn["text"]), turn["role"].isin(*template.learnt)),
                       piece(F.lit(template.end), F.lit(False)))

    valid = _state_after(template, F.transform("turns", lambda t: t["role"])).isin(*template.accepting)
    return grouped.select("conv_id", valid.alias("valid"), F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Recover turns and learnt text from ``conv_id, segments``: the inverse of formatting.

    Turns are parsed from the joined text alone; the learnt text follows the loss flags.
    """
    marks = {k: re.escape(v) for k, v in vars(template).items() if isinstance(v, str)}
    parts = F.split("formatted", marks["end"])
    # What follows the last end marker is no turn.
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    opening = rf"(?s)^{marks['open_role']}(.*?){marks['close_role']}(.*)$"
    turn = lambda part: F.struct(template.unescape(F.regexp_extract(part, opening, 1)).alias("role"),
                                 template.unescape(F.regexp_extract(part, opening, 2)).alias("text"))
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return (formatted.withColumn("formatted", formatted_text())
            .select("conv_id", "formatted", F.transform(turns, turn).alias("turns"),
                    F.array_join(learnt, "").alias("learnt")))


def conversation_digests(turns: DataFrame, work: Workspace, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations, store them, and describe each one as read back from the stored output."""
    stored = work.write(format_conversations(turns, template), "formatted")
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(stored, template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
