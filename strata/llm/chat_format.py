"""Chat formatting: turns checked by a finite-state machine and written as text.

A declarative template names the control strings, the roles that may follow each
other and the roles whose text is trained on. The output is a list of segments,
each with a loss flag, and their concatenation. Control strings inside a text or
a role are escaped, so the output can be read back exactly. DataFrame operations
only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import whole_text


@dataclass(frozen=True)
class Template:
    """How turns are written: ``before_role`` role ``before_text`` text ``after_text``."""

    before_role: str = "<|im_start|>"
    before_text: str = "<|im_sep|>"
    after_text: str = "<|im_end|>"
    #: Control strings of common chat models that no text may smuggle in either.
    also_control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    trained: tuple[str, ...] = ("assistant",)
    #: From each state, the roles that may come next; a role is the state it leads to.
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    may_end: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.before_role, self.before_text, self.after_text, *self.also_control)


def escape(text: Column, template: Template) -> Column:
    r"""Break up every control string: ``</s>`` becomes ``<\/s>``, and ``\`` becomes ``\\``."""
    seconds = "|".join(f"(?<={re.escape(c[0])}){re.escape(c[1])}(?={re.escape(c[2:])})" for c in template.controls)
    return F.regexp_replace(text, rf"\\|{seconds}", r"\\$0")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _state_after(turns: Column, template: Template) -> Column:
    """Run the role machine over the turns; the state is null from the first wrong turn on."""
    moves = F.create_map(*(F.lit(x) for state, roles in template.next_roles.items()
                           for role in roles for x in (f"{state}>{role}", role)))
    return F.aggregate(turns, F.lit("start"),
                       lambda state, turn: F.try_element_at(moves, F.concat(state, F.lit(">"), turn["role"])))


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Write each conversation by the template.

    Returns one row per ``conv_id``: ``segments`` (array of ``text`` and
    ``loss``), ``formatted`` (all segments joined) and ``in_order``, whether the
    roles follow each other as the template allows. A conversation out of order
    is formatted all the same, so that the caller decides what to do with it.

    Turns are sorted by ``turn``, then role and text, nulls first. Null texts
    and roles count as empty, repeated rows are turns of their own, a null
    conv_id is a conversation, and no rows give no rows. A conversation is one
    training text and is put together by one task.
    """
    written = conversations.select(
        "conv_id", "turn", whole_text("role").alias("role"), whole_text().alias("text")).select(
        "conv_id", F.struct("turn", "role", "text", escape(F.col("role"), template).alias("safe_role"),
                            escape(F.col("text"), template).alias("safe_text")).alias("t"))
    grouped = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.before_role), t["safe_role"], F.lit(template.before_text))
        return F.array(segment(head, F.lit(False)), segment(t["safe_text"], t["role"].isin(*template.trained)),
                       segment(F.lit(template.after_text), F.lit(False)))

    return (grouped
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    F.coalesce(_state_after(F.col("turns"), template).isin(*template.may_end), F.lit(False))
                    .alias("in_order"))
            .select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"), "in_order"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns in a formatted text: an array of ``role`` and ``text``, unescaped."""
    pieces = F.split(formatted, re.escape(template.after_text))

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, len(template.before_role) + 1, 2**31 - 1), re.escape(template.before_text))
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def formatted_contents(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """What the formatted conversations hold, read back from the output.

    One row per conversation: number of turns, digest of the turns (role, line
    feed, text, line feed each), length and digest of the text under the loss
    mask, length of the output, and whether the roles are in order.
    """
    out = format_conversations(conversations, template)
    back = out.select("conv_id", read_turns(F.col("formatted"), template).alias("turns"),
                      trained_text(F.col("segments")).alias("trained"),
                      F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars", "in_order")
