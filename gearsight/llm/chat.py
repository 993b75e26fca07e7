"""Formatting conversations as training text with a loss mask.

A declarative template names the control strings, the roles that are learned,
and the turns that may follow each other. A finite-state machine runs over the
roles of each conversation and says whether their order is valid. The output is
a list of text segments, each with a flag that says whether the model is trained
on it.

Control strings inside texts are escaped: ``<|`` becomes ``<\\|``, and each run of
backslashes between ``<`` and ``|`` grows by one, so that unescaping restores
every text. Roles are URL-encoded.

Turns are ordered by turn, role and text, nulls first. A null role or text is an
empty one. Rows with a null conv_id form one conversation. A conversation with
an invalid order is still formatted, with ``valid_order`` false.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written and which may follow which.

    ``follows`` maps each state to the roles allowed next; a role is also the
    state after it. ``final`` are the roles on which a conversation may end.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _valid_order(template: Template, turns: Column) -> Column:
    """Whether the state machine accepts the roles of the turns."""
    moves = [(f"{state} {role}", role) for state, roles in template.follows.items() for role in roles]
    table = F.create_map(*map(F.lit, chain.from_iterable(moves)))
    end = F.aggregate(
        turns, F.lit("start"), lambda state, turn: F.coalesce(F.try_element_at(table, F.concat_ws(" ", state, turn["role"])), F.lit("invalid"))
    )
    return end.isin(*template.final)


def format_conversations(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, valid_order, segments) from rows of (conv_id, turn, role, text)."""
    if not (template.turn_start.startswith("<|") and template.turn_end.startswith("<|")):
        raise ValueError("control strings must start with <|")
    turn = F.struct(
        F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), F.url_encode(turn["role"]), F.lit("\n"))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.learned)),
            segment(F.lit(template.turn_end + "\n"), F.lit(False)),
        )

    return talks.select(
        "conv_id", _valid_order(template, F.col("turns")).alias("valid_order"), F.flatten(F.transform("turns", segments)).alias("segments")
    )


def formatted_text(segments: Column) -> Column:
    """The text that the model reads."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The original text under the loss mask, without anything between the segments."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The turns (role, text) read back from formatted text."""
    closed = "\\Q" + template.turn_end + "\\E\n"
    turns = F.filter(F.split(text, closed), lambda part: part != "")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(
            F.url_decode(F.substring(head, len(template.turn_start) + 1, 1 << 30)).alias("role"),
            unescape(F.substring(part, F.length(head) + 2, F.lit(1 << 30))).alias("text"),
        )

    return F.transform(turns, turn)


def conversation_digests(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation: turns and learned text as read back from the formatted output, as counts and digests."""
    made = format_conversations(rows, template).withColumn("formatted", formatted_text(F.col("segments")))
    read = made.withColumn("turns", read_turns(F.col("formatted"), template)).withColumn("learned", learned_text(F.col("segments")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
