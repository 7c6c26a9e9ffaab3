"""Chat formatting: conversations to training text with a loss flag per segment.

A template declares the control strings around a turn, the roles whose text is
trained on, and a finite-state machine over roles.  Formatting is a plan of
built-in functions: one grouping by conversation, then array expressions.

Defined results:
    * null text or role counts as empty; rows with a null turn come last;
      rows of equal turn are all kept, ordered by role, then text
    * a conversation whose roles the machine does not accept is formatted all
      the same, with ``accepted`` false, so that the caller decides
    * an empty table gives an empty result; other columns are ignored

One conversation becomes one row, so a single conversation must fit into a task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings have the form ``<|...|>``; texts are escaped so that none occurs in them."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    between_turns: str = "\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    #: state -> role -> next state; any other role rejects the conversation
    transitions: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    final_states: tuple[str, ...] = ("answered",)


CHAT_MARKUP = ChatTemplate()

_REJECTED = "rejected"
_ROLE_LINE_BREAK = "<|newline|>"


def escape_controls(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|``...; no control string remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_controls(text: Column) -> Column:
    """The inverse of ``escape_controls``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _final_state(turns: Column, template: ChatTemplate) -> Column:
    """The state of the role machine after all turns."""
    steps = [
        F.struct(F.lit(f"{state}\n{role}"), F.lit(after))
        for state, by_role in template.transitions.items()
        for role, after in by_role.items()
    ]
    table = F.map_from_entries(F.array(*steps))
    return F.aggregate(
        turns,
        F.lit(template.start),
        lambda state, turn: F.coalesce(F.try_element_at(table, F.concat_ws("\n", state, turn["role"])), F.lit(_REJECTED)),
    )


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """Control text, turn text and control text of one turn, each with its loss flag."""
    role = F.replace(escape_controls(turn["role"]), F.lit("\n"), F.lit(_ROLE_LINE_BREAK))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.array(
        segment(F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)), F.lit(False)),
        segment(escape_controls(turn["text"]), turn["role"].isin(*template.loss_roles)),
        segment(F.lit(template.turn_end + template.between_turns), F.lit(False)),
    )


def format_conversations(conversations: DataFrame, template: ChatTemplate = CHAT_MARKUP) -> DataFrame:
    """(conv_id, accepted, segments): per conversation its text segments with their loss flags.

    ``conversations`` has conv_id, turn, role and text.  The training text is
    the segments' text joined; loss applies where ``loss`` is true.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return grouped.select(
        "conv_id",
        _final_state(F.col("turns"), template).isin(*template.final_states).alias("accepted"),
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
    )


def training_text(segments: Column) -> Column:
    """The whole formatted text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = CHAT_MARKUP) -> Column:
    """Array of (role, text) read back from formatted text, control strings unescaped."""
    tail = len(template.turn_end + template.between_turns)

    def parse(part: Column) -> Column:
        role = F.substring_index(part, template.role_end, 1)
        begin = F.length(role) + len(template.role_end) + 1
        return F.struct(
            unescape_controls(F.replace(role, F.lit(_ROLE_LINE_BREAK), F.lit("\n"))).alias("role"),
            unescape_controls(part.substr(begin, F.length(part) - begin - tail + 1)).alias("text"),
        )

    parts = F.split(formatted, rf"\Q{template.turn_start}\E", -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), parse)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape_controls(s["text"])), "")


def formatted_digests(conversations: DataFrame, template: ChatTemplate = CHAT_MARKUP) -> DataFrame:
    """Format conversations, read the output back and digest what it says.

    turns_sha256 covers role, line break, text and line break of every turn;
    loss_sha256 the text that the loss applies to.
    """
    output = format_conversations(conversations, template).select(
        "conv_id", "accepted", training_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("trained")
    )
    read = output.select("*", read_turns(F.col("formatted"), template).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "accepted",
    )
