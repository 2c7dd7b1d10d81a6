"""Reconstruct chat transcripts for training from an event log, using only built-in DataFrame functions.

Each event has a message key (``conv_id``, ``turn``, ``message_id``), a sequence number ``seq``, a ``kind``, a ``role``
and a ``text``. Events are applied in ``seq`` order:

- ``start``, ``edit`` and ``regenerate`` overwrite the message text,
- ``delta`` appends to it, and
- ``delete`` removes the message until it is overwritten. An edit that discards later turns logs their deletion.

The log is partitioned by conversation, and long conversations are split into parts of ``turns_per_part`` turn numbers,
so no aggregation collects more than one part. Reconstruction and rendering share that single shuffle. Only events in
skewed parts go through an extra shuffle beforehand, for deduplication.

A turn is rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Roles and texts are
escaped by inserting a backslash between ``<`` and a following ``|`` or backslash. This prevents delimiter injection,
and parsing restores the original text.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    floor,
    length,
    lit,
    min_by,
    rank,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from fareloom.functions.numbers import sum_preceding

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
EVENT_TYPES = ("start", "edit", "regenerate", "delta", "delete")
TURNS_PER_PART = 256
MAX_SKEWED_PARTS = 10_000

_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message_id"]
_ESCAPED_ROLE_NEWLINE = "<\\n"


def escape(text: Column) -> Column:
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _preaggregate_skewed_parts(events: DataFrame, skew_threshold: int) -> DataFrame:
    """Deduplicate events in the ``MAX_SKEWED_PARTS`` largest skewed parts, aggregating map-side before the shuffle.

    Any part left with duplicates has fewer than ``skew_threshold`` events, or at most ``1 / MAX_SKEWED_PARTS`` of the
    total. Only the bounded list of skewed keys is broadcast.
    """
    part_hash = xxhash64(*_PART_KEY)
    part_sizes = (
        events.groupBy(part_hash.alias("crowded"))
        .count()
        .filter(col("count") >= skew_threshold)
    )
    skewed_keys = broadcast(
        part_sizes.orderBy(desc("count"), "crowded")
        .limit(MAX_SKEWED_PARTS)
        .select("crowded")
    )
    skewed_events, other_events = (
        events.join(skewed_keys, part_hash == col("crowded"), how)
        for how in ("semi", "anti")
    )
    return skewed_events.distinct().union(other_events)


def reconstruct_messages(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    skew_threshold: int = 10_000,
) -> DataFrame:
    """Return the final messages: ``conv_id``, ``part``, ``turn``, ``message_id``, ``first_seq``, ``role`` and ``text``.

    Duplicate events are applied once, and events with a null or unknown kind are ignored. Null text is treated as
    empty. The role is the message's latest non-null role, or empty if there is none. A null ``seq`` sorts first; on
    ties, deltas sort last, with kind, text and role as further tie-breakers. Null is a valid ``conv_id``, ``turn`` or
    ``message_id``, and null turns go to the null part. Other columns are ignored. ``skew_threshold``, the event count
    at which a part is considered skewed, affects performance only.
    """
    part = floor(col("turn") / turns_per_part).alias("part")
    role = col("role").cast("string")
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    tie_breakers = "resets", desc("kind"), desc("text"), desc("role")
    latest_first_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        desc("seq"), *tie_breakers
    )
    row_number = F.row_number().over(latest_first_window)
    is_first_occurrence = rank().over(latest_first_window) == row_number
    valid_events = events.filter(col("kind").isin(*EVENT_TYPES))
    ranked_events = (
        _preaggregate_skewed_parts(
            valid_events.select(
                "conv_id", part, "turn", "message_id", "seq", "kind", role, text
            ),
            skew_threshold,
        )
        .repartition(*_PART_KEY)
        .withColumn("resets", (col("kind") != "delta").cast("int"))
        .withColumns(
            {
                "age": row_number,
                "in_force": is_first_occurrence
                & (sum_preceding("resets", latest_first_window) == 0),
            }
        )
    )
    text_chunks = sort_array(
        collect_list(when(col("in_force"), struct("age", "text"))), asc=False
    )
    messages = ranked_events.groupBy(*_MESSAGE_KEY).agg(
        F.min("seq").alias("first_seq"),
        coalesce(
            min_by("role", when(col("role").isNotNull(), col("age"))), lit("")
        ).alias("role"),
        array_join(text_chunks["text"], "").alias("text"),
        bool_or(col("in_force") & (col("kind") == "delete")).alias("deleted"),
    )
    return messages.filter(~col("deleted")).drop("deleted")


def render_messages(messages: DataFrame) -> DataFrame:
    """Render messages as one row per ``conv_id`` and ``part``, with ``n_turns``, ``text`` and ``loss_spans``.

    Messages are ordered by ``turn``, ``first_seq``, ``role`` and ``text``. To get a full conversation, concatenate its
    parts in ascending order, nulls last. Each span holds the ``start`` (zero-based within the part) and ``length``, in
    characters, of one assistant message, excluding the turn delimiters.
    """
    role = replace(escape(col("role")), lit("\n"), lit(_ESCAPED_ROLE_NEWLINE))
    header = concat(lit(TURN_START), role, lit("\n"))
    body = escape(col("text"))
    turn_window = Window.partitionBy(*_PART_KEY).orderBy(
        "turn", "first_seq", "role", "text"
    )
    turns = messages.withColumn("rendered", concat(header, body, lit(TURN_END)))
    turns = turns.withColumn("size", length("rendered")).withColumn(
        "offset", sum_preceding("size", turn_window)
    )
    span = struct(
        (col("offset") + length(header)).alias("start"),
        length(body).cast("bigint").alias("length"),
    )
    return turns.groupBy(*_PART_KEY).agg(
        count("*").alias("n_turns"),
        array_join(
            sort_array(collect_list(struct("offset", "rendered")))["rendered"], ""
        ).alias("text"),
        sort_array(collect_list(when(col("role") == TRAINED_ROLE, span))).alias(
            "loss_spans"
        ),
    )


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Reconstruct and render chats from an event log. Empty logs and fully deleted conversations produce no rows."""
    return render_messages(reconstruct_messages(events, turns_per_part))


def parse_turns(text: Column) -> Column:
    """Parse a rendered transcript into an array with the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = substr(
            turn, length(role) + 2, length(turn) - length(role) - 1 - len(TURN_END)
        )
        role = replace(role, lit(_ESCAPED_ROLE_NEWLINE), lit("\n"))
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_START)), ""), parse_turn)


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by a rendered transcript's loss spans."""
    return array_join(
        transform(
            loss_spans, lambda span: unescape(substr(text, span.start + 1, span.length))
        ),
        "",
    )
