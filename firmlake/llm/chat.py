"""Reconstruct conversations from chat event logs and render them for training with a loss mask.

Events are partitioned by conversation, sorted by sequence number, folded into messages and rendered, shuffling the text
only once. Oversized conversations are aggregated in stages across multiple tasks. Only native DataFrame operations are
used; no Python runs on the executors. A rendered turn is ``<|im_start|>role\\ntext<|im_end|>\\n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.columns import null_to_empty
from firmlake.operators.joins import LookupTable
from firmlake.operators.ordered import with_row_number
from firmlake.operators.relational import prevent_inlining
from firmlake.storage.scratch import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 1024
# Conversation parts whose events exceed this size are never collected or rendered into a single row.
CROWDED_BYTES = 4 << 20
EVENTS_PER_RUN = 4096

START = "start"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

_RESET_KINDS = (REGENERATE, EDIT, DELETE)
# Events with the same sequence number are applied in this order.
_KINDS = (START, REGENERATE, DELTA, EDIT, DELETE)
_RANKS = {kind: rank for rank, kind in enumerate(_KINDS, 1)}
_BYTES_PER_EVENT = 64


def escape(text: Column) -> Column:
    """Insert a backslash into every ``<|``. Already escaped sequences get one more, so escaping is reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def weight(message: Column) -> Column:
    """Estimate the size of an event or message in bytes, for comparison with ``CROWDED_BYTES``."""
    return (
        F.octet_length(message["text"])
        + F.octet_length(null_to_empty(message["role"]))
        + _BYTES_PER_EVENT
    )


def _part_index(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part).alias("part")


def _has_kind(event: Column, *kinds: str) -> Column:
    return event["rank"].isin([_RANKS[kind] for kind in kinds])


def _event_sort_key(event: Column) -> Column:
    return F.struct(
        event["seq"].alias("seq"),
        event["rank"].alias("rank"),
        F.xxhash64(event["text"]).alias("tie"),
    )


def _drop_superseded_events(log: DataFrame) -> DataFrame:
    """Drop events before each message's last reset, except the last to set a role. The final messages are unchanged."""
    event = F.col("event")
    keyed_df = log.withColumns(
        {"message": F.struct("key", "event.turn"), "at": _event_sort_key(event)}
    )
    latest_df = keyed_df.groupBy("message").agg(
        F.max(F.when(_has_kind(event, *_RESET_KINDS), F.col("at"))).alias("since"),
        F.max(F.when(event["role"].isNotNull(), F.col("at"))).alias("named"),
    )
    joined_df = LookupTable(
        stage(latest_df.filter("since IS NOT NULL")), ["message"]
    ).onto(keyed_df, "left")
    return joined_df.filter("since IS NULL OR at >= since OR at = named").select(
        *log.columns
    )


def _find_oversized_parts(log: DataFrame) -> LookupTable:
    """Return the keys of parts larger than ``CROWDED_BYTES``. Only sizes are shuffled, not the text."""
    sizes_df = log.groupBy("key").agg(F.sum(weight(F.col("event"))).alias("bytes"))
    return LookupTable(
        stage(sizes_df.filter(F.col("bytes") > CROWDED_BYTES).select("key")), ["key"]
    )


def _collect_sorted_events() -> Column:
    """Return an aggregate expression that collects a group's distinct ``events``, ordered by turn and sort key."""

    def to_sortable_struct(event: Column) -> Column:
        other_fields = (event[name].alias(name) for name in ("rank", "role", "text"))
        return F.struct(
            event["turn"].alias("turn"),
            _event_sort_key(event).alias("at"),
            *other_fields,
        )

    return F.sort_array(F.transform(F.collect_set("event"), to_sortable_struct)).alias(
        "events"
    )


def _split_by_turn(events: Column) -> Column:
    """Split an array of events, already sorted by turn, into one array per turn."""

    def index_if_turn_start(event: Column, index: Column) -> Column:
        return F.when(
            (index == 0) | ~event["turn"].eqNullSafe(F.get(events, index - 1)["turn"]),
            index,
        )

    starts = F.array_compact(F.transform(events, index_if_turn_start))
    ends = F.array_append(F.array_remove(starts, 0), F.size(events))
    return F.zip_with(
        starts, ends, lambda start, end: F.slice(events, start + 1, end - start)
    )


def _combine_events(events: Column) -> dict[str, Column]:
    """Merge a turn's sorted events into the ``rank``, ``role`` and ``text`` of a single equivalent event."""
    reset_index = F.array_max(
        F.transform(
            events,
            lambda event, index: F.when(
                _has_kind(event, *_RESET_KINDS), index
            ).otherwise(0),
        )
    )
    return {
        "rank": events[reset_index]["rank"],
        "role": F.try_element_at(F.array_compact(events["role"]), F.lit(-1)),
        "text": F.array_join(
            F.slice(events["text"], reset_index + 1, F.size(events)), ""
        ),
    }


def _fold_to_message(events: Column) -> Column:
    """Fold a turn's sorted events into its final message, or null if the message ends up deleted."""
    rank, role, text = _combine_events(events).values()
    message = F.struct(
        events[0]["turn"].alias("turn"),
        null_to_empty(role).alias("role"),
        text.alias("text"),
    )
    return F.when(rank != _RANKS[DELETE], message)


def _fold_in_chunks(log: DataFrame) -> DataFrame:
    """Fold events into rows of ``conv_id``, ``part`` and ``message``.

    The fold is associative, so chunks of consecutive events are pre-aggregated independently.
    """
    deduped_df = log.distinct().select(
        "*", "event.turn", _event_sort_key(F.col("event")).alias("at"), "event.role"
    )
    numbered_df = with_row_number(
        deduped_df, [], ["key", "turn", "at", "role"], "number"
    )
    chunks_df = numbered_df.groupBy(
        "key", "turn", F.expr(f"number DIV {EVENTS_PER_RUN} AS seq")
    ).agg(_collect_sorted_events())
    merged_fields = (
        value.alias(name) for name, value in _combine_events(F.col("events")).items()
    )
    merged_df = chunks_df.select(
        "key", "turn", F.struct("turn", "seq", *merged_fields).alias("event")
    )
    turns_df = merged_df.groupBy("key", "turn").agg(_collect_sorted_events())
    return turns_df.select(
        "key.*", prevent_inlining(_fold_to_message(F.col("events"))).alias("message")
    ).dropna(subset="message")


def _group_into_pieces(messages: DataFrame) -> DataFrame:
    """Collect each part's ``message`` rows into arrays, starting a new ``piece`` after every ``CROWDED_BYTES``."""
    preceding_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("message")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    piece_index = F.floor(
        F.coalesce(F.sum(weight(F.col("message"))).over(preceding_window), F.lit(0))
        / (CROWDED_BYTES + 1)
    )
    grouped = messages.withColumn("piece", piece_index).groupBy(
        "conv_id", "part", "piece"
    )
    return grouped.agg(F.sort_array(F.collect_list("message")).alias("messages"))


def _fold_single_pass(log: DataFrame) -> DataFrame:
    messages = prevent_inlining(
        F.array_compact(F.transform(_split_by_turn(F.col("events")), _fold_to_message))
    ).alias("messages")
    grouped_df = log.groupBy("key").agg(_collect_sorted_events())
    return grouped_df.select("key.*", F.expr("0L AS piece"), messages).filter(
        "size(messages) > 0"
    )


def _fold_parts(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``conv_id``, ``part``, ``piece`` and the final ``messages`` array for each non-empty piece."""
    rank = F.array_position(F.lit(list(_KINDS)), F.col("kind")).alias("rank")
    log = events.filter(F.col("kind").isin(*_KINDS)).select(
        F.struct("conv_id", _part_index(turns_per_part)).alias("key"),
        F.struct(
            "turn", "seq", rank, "role", null_to_empty("text").alias("text")
        ).alias("event"),
    )
    oversized_parts = _find_oversized_parts(log)
    if oversized_parts.is_empty:
        return _fold_single_pass(log)
    chunked_df = _group_into_pieces(
        _fold_in_chunks(_drop_superseded_events(oversized_parts.onto(log, "left_semi")))
    )
    return _fold_single_pass(oversized_parts.onto(log, "left_anti")).unionByName(
        chunked_df
    )


def build_final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into one row of ``conv_id``, ``turn``, ``role`` and ``text`` per message.

    Each event has those four columns plus ``kind`` and ``seq``, its sequence number within the conversation. 'start'
    and 'delta' append text to the turn's message. 'edit' and 'regenerate' replace the text, and later deltas append to
    the replacement. 'delete' removes the message until it is edited or regenerated. The last non-null role is used.

    Duplicate events are applied once. Events with the same ``seq`` are ordered by kind (start, regenerate, delta, edit,
    delete) and then by text hash. A null ``seq`` sorts first, null or unknown kinds are ignored, a null text or role is
    treated as empty, and null is a valid conversation or turn key. Other columns are dropped.

    Events are collected in parts of ``TURNS_PER_PART`` turns. If a part exceeds ``CROWDED_BYTES``, its superseded
    events are dropped and the rest are folded in chunks of ``EVENTS_PER_RUN``. This limits each row to
    ``CROWDED_BYTES`` plus one message, regardless of the number of edits or deltas. Empty input returns no rows.
    """
    return _fold_parts(events, TURNS_PER_PART).select("conv_id", F.inline("messages"))


def _loss_spans(turns: Column, learn_turn_end: bool) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["head"])
        length = F.length(turn["body"]).cast("bigint")
        span = F.struct(
            start.alias("start"),
            (length + learn_turn_end * len(TURN_END)).alias("length"),
        )
        spans = F.when(turn["learned"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(
            (start + length + len(TURN_END) + 1).alias("end"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: bigint, length: bigint>>")
    initial_value = F.struct(
        F.lit(0).cast("bigint").alias("end"), empty_spans.alias("spans")
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]


def _render_parts(
    parts: DataFrame, trainable_roles: Sequence[str], learn_turn_end: bool
) -> DataFrame:
    def format_turn(message: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(TURN_START), F.url_encode(message["role"]), F.lit("\n")
            ).alias("head"),
            escape(message["text"]).alias("body"),
            message["role"].isin(*trainable_roles).alias("learned"),
        )

    rendered_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(f"{TURN_END}\n")),
    )
    return parts.withColumn("turns", F.transform("messages", format_turn)).select(
        "conv_id",
        "part",
        "piece",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered_turns, "").alias("text"),
        _loss_spans(F.col("turns"), learn_turn_end).alias("loss_spans"),
    )


def render_messages(
    messages: DataFrame,
    trainable_roles: Sequence[str] = ("assistant",),
    learn_turn_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template, returning ``conv_id``, ``part``, ``piece``, ``n_turns``, ``text`` and ``loss_spans``.

    Each loss span gives the zero-based ``start`` and the ``length``, in code points, of a message body whose role is in
    ``trainable_roles``. With ``learn_turn_end``, the span also covers the end marker. Text is escaped and roles are
    URL-encoded, so neither can inject a marker.

    Part ``n`` starts at turn ``n * turns_per_part``. Each part is split at turn boundaries into pieces, numbered from
    0, of at most ``CROWDED_BYTES`` plus one message. Concatenating rows by part and piece gives the full conversation.
    Most conversations fit in one row; very long ones are distributed across tasks. A null turn comes last, in a null
    part. Messages with the same turn number are all kept, ordered by role and then text. Empty input returns no rows.
    """
    message = F.struct(
        "turn", null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )
    pieces_df = _group_into_pieces(
        messages.select(
            "conv_id", _part_index(turns_per_part), message.alias("message")
        )
    )
    return _render_parts(pieces_df, trainable_roles, learn_turn_end)


def render_log(
    events: DataFrame,
    trainable_roles: Sequence[str] = ("assistant",),
    learn_turn_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render an event log. Equivalent to ``render_messages(build_final_messages(events))``, with one fewer shuffle."""
    return _render_parts(
        _fold_parts(events, turns_per_part), trainable_roles, learn_turn_end
    )


def parse_conversation(text: Column | str) -> Column:
    """Parse a rendered conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(rendered_turn: Column) -> Column:
        header_and_body = F.split(rendered_turn, "\n", 2)
        role = F.url_decode(F.replace(header_and_body[0], F.lit(TURN_START)))
        return F.struct(role.alias("role"), unescape(header_and_body[1]).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E\n"), ""), parse_turn
    )
