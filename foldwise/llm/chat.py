"""Rebuild conversations from their event logs and render them with a loss mask.

A log has one row per event: `conv_id`, `seq` (its order in the conversation), `turn` (the number
of the message it applies to), `kind`, `role` and `text`. The event kinds are

    message     creates the message with its role and any initial text
    delta       appends streamed text
    edit        replaces the text
    regenerate  discards the text and restarts from this event's text
    delete      removes the message until a later message, edit or regenerate event restores it

Conversations are split into parts of `turns_per_part` turns, so that long ones are distributed
across tasks and rows. Most have a single part. Replay and rendering share one shuffle, which is
skipped if the log is already partitioned by conversation.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.expressions import null_to_empty
from foldwise.operators.ordering import with_row_number

# Events with the same `seq` are applied in this order.
EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")

_ESCAPE_PATTERN = re.compile(r"\\(?:u([0-9a-f]{4})|\\)")


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `opening`, role, `separator`, text, `closing` and a newline.

    In roles and texts, backslashes are doubled and the first character of any marker is replaced
    with its Unicode escape, such as `\\u003c`. Markers therefore appear only where the template
    inserts them. A whitespace separator is escaped only in roles.
    """

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = (self.opening, self.separator, self.closing)
        reserved_chars = "\\" + "".join(marker[1:] for marker in markers)
        for marker in markers:
            first_char = marker[:1]
            if (
                first_char in reserved_chars
                or first_char.isalnum()
                or first_char > "\uffff"
                or "\\" in marker
            ):
                raise ValueError(
                    f"{marker!r} must start with a sign that no marker has inside"
                )

    def escape(self, value: Column, is_role: bool = False) -> Column:
        """Escape backslashes and template markers in a role or text."""
        markers = [self.opening, self.closing]
        if is_role or not self.separator.isspace():
            markers.append(self.separator)
        value = F.replace(value, F.lit("\\"), F.lit("\\\\"))
        for marker in markers:
            value = F.replace(
                value, F.lit(marker), F.lit(f"\\u{ord(marker[0]):04x}{marker[1:]}")
            )
        return value

    @staticmethod
    def unescape(value: str) -> str:
        """Reverse `escape` to recover the original role or text."""
        return _ESCAPE_PATTERN.sub(
            lambda match: chr(int(match[1], 16)) if match[1] else "\\", value
        )

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation, or one of its parts, into turns."""
        *blocks, remainder = formatted.split(f"{self.closing}\n")
        if remainder or not all(block.startswith(self.opening) for block in blocks):
            raise ValueError("the text was not rendered with this template")
        fields = (
            block.removeprefix(self.opening).split(self.separator, 1)
            for block in blocks
        )
        return [Turn(*map(self.unescape, pair)) for pair in fields]


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert a table of `conv_id`, `turn`, `role` and `text` to a log of message events.

    Every row becomes a separate message, including duplicates. Messages are numbered from 0 in
    turn order, nulls last, with ties broken by role and text.
    """
    text = null_to_empty(F.col("text"))
    sort_keys = {
        "unplaced": F.isnull("turn"),
        "place": F.col("turn"),
        "role": null_to_empty(F.col("role")),
        "head": F.left(text, F.lit(64)),
        "digest": F.xxhash64(text),
    }
    keyed_df = turns.select("conv_id", text, *sort_keys.values()).toDF(
        "conv_id", "text", *sort_keys
    )
    return with_row_number(keyed_df, list(sort_keys), ["conv_id"], "seq").selectExpr(
        "conv_id", "seq", "seq AS turn", "'message' AS kind", "role", "text"
    )


def replay_events(events: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """Replay an unordered log into its final messages: `conv_id`, `part`, `turn`, `role`, `text`.

    Each message takes the latest non-null role among its events. Null roles and texts are treated
    as empty, and a null `seq` sorts first. Duplicate events are applied once, and other ties on
    `seq` are broken by `EVENT_KINDS` order, then by text. Events with a null turn or an unknown
    kind are dropped. Rows with a null `conv_id` form one conversation, and extra columns are
    ignored.
    """
    message_keys = ("conv_id", "part", "turn")
    sort_keys = ("seq", "rank", "text", "role")
    event = F.struct(*sort_keys)
    # Partition by part rather than by message so that rendering can reuse the shuffle.
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", *map(F.desc, sort_keys)
    )
    message_window = Window.partitionBy(*message_keys).orderBy(*map(F.desc, sort_keys))
    later_events_window = message_window.rowsBetween(Window.unboundedPreceding, -1)
    is_live = (
        F.count_if(F.col("kind") != "delta").over(later_events_window) == 0
    ) & ~event.eqNullSafe(F.lag(event).over(message_window))
    live_event = F.when(F.col("is_live"), event)
    return (
        events.select(
            "conv_id",
            F.floor(F.col("turn") / turns_per_part).alias("part"),
            "turn",
            "seq",
            "kind",
            F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")).alias("rank"),
            "role",
            null_to_empty(F.col("text")).alias("text"),
        )
        .filter("turn IS NOT NULL AND rank > 0")
        .withColumn("age", F.row_number().over(part_window))
        .withColumn("is_live", is_live)
        .groupBy(*message_keys)
        .agg(
            null_to_empty(
                F.min_by("role", F.when(F.isnotnull("role"), F.col("age")))
            ).alias("role"),
            F.array_join(F.sort_array(F.collect_list(live_event))["text"], "").alias(
                "text"
            ),
            F.bool_or(F.expr("is_live AND kind = 'delete'")).alias("is_deleted"),
        )
        .filter("NOT is_deleted")
        .drop("is_deleted")
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_on_closing: bool = False,
    turns_per_part: int = 512,
) -> DataFrame:
    """Replay and render a log as `conv_id`, `part`, `n_turns`, `formatted` and `loss_spans`.

    Concatenating `formatted` in `part` order gives the full conversation. `loss_spans` holds one
    code point range in `formatted` for each `trained_role` text, including the closing marker if
    `train_on_closing` is set. Conversations with no remaining messages are omitted. See
    `replay_events` for how duplicate and malformed events are handled.
    """
    header = F.concat(
        F.lit(template.opening),
        template.escape(F.col("role"), True),
        F.lit(template.separator),
    )
    cumulative_window = Window.partitionBy("conv_id", "part").orderBy("turn")
    excluded_suffix_length = 1 + len(template.closing) * (not train_on_closing)
    span = F.struct(
        (F.col("end") - F.length("block") + F.length(header)).alias("start"),
        (F.col("end") - excluded_suffix_length).alias("end"),
    )
    blocks = F.sort_array(F.collect_list(F.struct("turn", "block")))["block"]
    spans = F.collect_list(F.when(F.col("role") == trained_role, span))
    block = F.concat(
        header, template.escape(F.col("text")), F.lit(f"{template.closing}\n")
    )
    return (
        replay_events(events, turns_per_part)
        .withColumn("block", block)
        .withColumn("end", F.sum(F.length("block")).over(cumulative_window))
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(blocks, "").alias("formatted"),
            F.sort_array(spans).alias("loss_spans"),
        )
    )
