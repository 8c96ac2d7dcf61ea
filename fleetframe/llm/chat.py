"""Convert multi-party conversations into training examples, one per participant perspective."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    inline,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetframe.llm.joins import broadcast_if_small, salted_join

TURNS_PER_PART = 64
SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


class ChatTemplate(NamedTuple):
    """Start and end markers that delimit a message. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in the text by inserting a space, so that it cannot inject another message."""
        for marker in self:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def header(self, speaker: Column, perspective: Column) -> Column:
        name = self.defused(regexp_replace(speaker, r"\s", "_"))
        role = when(speaker == SYSTEM_ROLE, SYSTEM_ROLE).when(
            speaker == perspective, "assistant"
        )
        return concat(
            lit(self.start), role.otherwise(concat(lit("user name="), name)), lit("\n")
        )


CHATML = ChatTemplate()


def _build_messages(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    """Convert each row to a ``message`` struct that sorts in conversation order, and assign it to a ``part``.

    A part is a range of turn numbers. If duplicate turn numbers make a range oversized, each turn is sliced by its
    tie-breaker hash, so part size does not grow with the table. Keys are structs, which makes joins null-safe.
    """
    speaker = coalesce(
        nullif(col("role").cast("string"), lit("")), lit(UNKNOWN_SPEAKER)
    ).alias("speaker")
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    turn = col("turn").cast("long").alias("turn")
    tie_breaker = (shiftrightunsigned(xxhash64(speaker, text), 12) / 2.0**52).alias(
        "tie"
    )
    messages = conversations.select(
        "conv_id", struct(turn, tie_breaker, speaker, text).alias("message")
    ).selectExpr(
        "*",
        "struct(conv_id, message.turn) AS place",
        f"try_subtract(message.turn, pmod(message.turn, {turns_per_part})) AS range_start",
    )
    turn_counts = messages.groupBy("conv_id", "range_start", "place").count()
    range_counts = turn_counts.groupBy("conv_id", "range_start").agg(
        F.sum("count").alias("size"),
        collect_list(
            struct("place", ceil(col("count") / turns_per_part).alias("slices"))
        ).alias("turns"),
    )
    skewed_turns = range_counts.filter(f"size > {2 * turns_per_part}").select(
        inline("turns")
    )
    first_turn = expr("IF(slices IS NULL, range_start, message.turn)").alias(
        "first_turn"
    )
    slice_index = expr("floor(message.tie * coalesce(slices, 1))").alias("slice")
    with_slice_counts = messages.join(
        broadcast_if_small(skewed_turns, "crowded-turns"), "place", "left"
    )
    return with_slice_counts.select(
        struct("conv_id", first_turn, slice_index).alias("part"), "message"
    )


def _build_loss_mask(rendered: Column) -> Column:
    """Return the character spans of the assistant's message bodies."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + length(message.header)
        end = start + length(message.body)
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + 1).alias("position"),
            when(message.is_own, appended).otherwise(acc.spans).alias("spans"),
        )

    initial_state = expr(
        "struct(0L AS position, CAST(array() AS array<struct<start: long, end: long>>) AS spans)"
    )
    return aggregate(rendered, initial_state, accumulate_spans).spans


def render_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation once per participant, with that speaker as the assistant and the others as named users.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Every role except
    ``system`` is a participant. Returns ``conv_id``, ``perspective``, ``first_turn``, ``slice``, ``n_messages``, the
    rendered ``text`` and its loss ``mask``: half-open ``[start, end)`` spans, in code points, that cover the
    assistant's text and end marker. Each perspective has one row per ``turns_per_part`` turn numbers; concatenate
    the rows in ``first_turn`` and ``slice`` order to get the full conversation.

    A null or empty role becomes ``unknown``, and null text becomes empty. Rows with a null ``conv_id`` form one
    conversation. Null turns sort first, ties are broken by a hash of the message, and identical rows are deduplicated.
    A conversation with only system messages has a null perspective and an empty mask. Empty input returns no rows.
    """
    messages = _build_messages(conversations, turns_per_part)
    conv_key = struct("part.conv_id").alias("dialogue")
    speakers = messages.select(conv_key, col("message.speaker").alias("perspective"))
    participants = speakers.filter(col("perspective") != SYSTEM_ROLE).distinct()
    perspectives = salted_join(
        messages.select(conv_key, "part").distinct(), participants, "dialogue", "part"
    )
    # Message text is shuffled only here; the join with the perspectives reuses this partitioning.
    parts = messages.groupBy("part").agg(
        sort_array(collect_set("message")).alias("messages")
    )

    def render_message(message: Column) -> Column:
        return struct(
            template.header(message.speaker, col("perspective")).alias("header"),
            concat(template.defused(message.text), lit(template.end)).alias("body"),
            message.speaker.eqNullSafe(col("perspective")).alias("is_own"),
        )

    rendered = parts.join(perspectives, "part", "left").withColumn(
        "rendered", transform("messages", render_message)
    )
    lines = transform(
        "rendered", lambda message: concat(message.header, message.body, lit("\n"))
    )
    return rendered.select(
        "part.conv_id",
        "perspective",
        "part.first_turn",
        "part.slice",
        array_size("messages").cast("long").alias("n_messages"),
        array_join(lines, "").alias("text"),
        _build_loss_mask(col("rendered")).alias("mask"),
    )
