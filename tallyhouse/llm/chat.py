"""Build training text from chat logs by replaying events into final messages and rendering them with a loss mask.

A log has one row per event, with the columns `conv_id`, `turn` (the conversation turn that the event applies
to), `seq` (its sequence number in the log), `kind`, `role` and `text`. Other columns are ignored. Event kinds:

    message      starts a message; a turn may contain several consecutive messages
    delta        appends streamed text to the turn's latest message, or starts one if there is none
    edit         replaces that message's text
    regenerate   discards its text and starts a new attempt, which later deltas append to
    delete       removes it, unless an edit or a regeneration follows

The log is shuffled once, by conversation and part. A part covers a fixed range of turns, so a very long
conversation is split across tasks and rows. Concatenating its parts in order gives the full rendered text.

Null text is treated as empty, as is the role of a message whose events specify none. Null turns and sequence
numbers sort last, null `conv_id`s form one conversation, and events with an unknown or null kind are skipped. Ties
are broken by kind (in `EVENT_KINDS` order), then role, then text. Events that match on all six columns are treated
as redeliveries and deduplicated, unless `seq` is null.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    asc_nulls_last,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    min_by,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from tallyhouse.functions import ColumnOrName, alias_columns
from tallyhouse.llm.columns import let, null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 256

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

_MAX_TURN = 2**63 - 1
_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_no")


def format_chats(
    events: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay and render a log, omitting conversations with no messages left. See `render_messages` for the schema."""
    return render_messages(replay_events(events, turns_per_part), trained_roles)


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert final messages (`conv_id`, `turn`, `role`, `text`) to a log with one `message` event per row."""
    return turns.select(
        "conv_id",
        "turn",
        "role",
        "text",
        *alias_columns(seq=lit(None).cast("bigint"), kind=lit("message")),
    )


def find_multipart_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the `conv_id` of each conversation that spans multiple parts, without reading the text column."""
    by_conversation = _assign_event_parts(events, turns_per_part).groupBy("conv_id")
    return (
        by_conversation.agg((F.min("part") < F.max("part")).alias("is_split"))
        .filter("is_split")
        .select("conv_id")
    )


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final messages: `conv_id`, `part`, `turn`, `message_no` (order within the turn), `role`, `text`."""
    event_log = _assign_event_parts(events, turns_per_part)
    kind = col("kind")
    turn_window = Window.partitionBy(*_PART_KEYS, "turn").orderBy(
        asc_nulls_last("seq"), "kind_no", "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    event = struct("seq", "kind", "role", "text")
    is_new = isnull("seq") | ~event.eqNullSafe(lag(event).over(turn_window))
    numbered_events = (
        event_log.repartition(*_PART_KEYS)
        .withColumn("is_new", is_new)
        .filter("is_new")
        .withColumns(
            {
                "event_no": row_number().over(turn_window),
                "message_no": F.sum((kind == "message").cast("int")).over(
                    running_window
                ),
                "draft_no": F.sum((kind != "delta").cast("int")).over(running_window),
            }
        )
    )

    # Every non-delta event starts a new draft of its message. Only the latest draft is kept.
    is_final = col("draft_no") == F.max("draft_no").over(
        Window.partitionBy(*_MESSAGE_KEYS)
    )
    messages = (
        numbered_events.withColumn("is_final", is_final)
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            min_by("role", when(isnotnull("role"), col("event_no"))).alias("role"),
            collect_list(when(col("is_final"), struct("event_no", "text"))).alias(
                "pieces"
            ),
            bool_or(col("is_final") & (kind == "delete")).alias("is_deleted"),
        )
    )
    text = array_join(sort_array("pieces")["text"], "")
    return messages.filter(~col("is_deleted")).select(
        *_MESSAGE_KEYS, *alias_columns(role=null_to_empty("role"), text=text)
    )


def render_messages(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
) -> DataFrame:
    """Render messages as ChatML, one row per conversation and part: `conv_id`, `part`, `text` and `loss_spans`.

    Each message is rendered as `<|im_start|>role`, a newline, its escaped text, `<|im_end|>` and a newline.
    Loss spans (zero-based `start`, exclusive `end`, in code points) cover the text of messages from `trained_roles`,
    plus the end marker if `train_on_end` is set. Roles are URL-encoded so they cannot contain newlines or markers.
    """
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    rendered = messages.withColumns(
        {
            "head": header,
            "written": concat(header, escape("text"), lit(f"{TURN_END}\n")),
        }
    )
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "message_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumn(
        "reach", F.sum(length("written")).over(running_window).cast("int")
    )

    start = col("reach") - length("written") + length("head")
    end = col("reach") - len("\n" if train_on_end else f"{TURN_END}\n")
    loss_span = when(
        col("role").isin(*trained_roles), struct(*alias_columns(start=start, end=end))
    )
    return with_offsets.groupBy(*_PART_KEYS).agg(
        array_join(
            sort_array(collect_list(struct("reach", "written")))["written"], ""
        ).alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def escape(text: ColumnOrName) -> Column:
    r"""Reversibly escape ChatML markers: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: ColumnOrName) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(rendered: ColumnOrName) -> Column:
    """Parse rendered text back into an array of the original (`role`, `text`) messages."""

    def parse_message(message: Column) -> Column:
        role = substring_index(message, "\n", 1)
        text = substr(
            message,
            length(role) + 2,
            length(message) - length(role) - len(f"\n{TURN_END}\n"),
        )
        return struct(*alias_columns(role=url_decode(role), text=unescape(text)))

    return transform(
        array_remove(split(rendered, re.escape(TURN_START)), ""), parse_message
    )


def extract_loss_texts(rendered: Column, loss_spans: ColumnOrName) -> Column:
    """Return the unescaped text of each loss span, in order."""

    def extract_span(text: Column, span: Column) -> Column:
        return unescape(substr(text, span["start"] + 1, span["end"] - span["start"]))

    return let(
        rendered,
        lambda text: transform(loss_spans, lambda span: extract_span(text, span)),
    )


def _assign_event_parts(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Filter to known event kinds and add `part` and the `kind_no` tiebreaker."""
    kind = col("kind")
    turn = coalesce(col("turn").cast("bigint"), lit(_MAX_TURN))
    return events.filter(kind.isin(*EVENT_KINDS)).select(
        *("conv_id", "seq", "kind", "role"),
        *alias_columns(
            turn=turn,
            part=call_function("div", turn, lit(turns_per_part)),
            text=null_to_empty("text"),
        ),
        array_position(lit(list(EVENT_KINDS)), kind).alias("kind_no"),
    )
