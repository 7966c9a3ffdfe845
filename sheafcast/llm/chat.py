"""Convert chat event logs to training text with a loss mask.

A log has the columns conv_id, turn, seq, kind, role and text. Within a turn, events are applied in ``seq`` order:

========== ==========================================================
message    starts a new message with its role and initial text
delta      appends streamed text to the current message
edit       replaces the message text
regenerate restarts the text from this event's text and later deltas
delete     removes the message until a later edit or regenerate event
========== ==========================================================

Logs are partitioned by conversation and by *part*, a fixed range of turns, so that a very long conversation
can't cause a straggler task. Event replay and rendering share this single shuffle and use only built-in functions.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that renders each turn as ``turn_start`` role ``role_end`` text ``turn_end``.

    Roles and texts are escaped: backslashes are doubled, and a backslash is inserted after the first character
    of each marker or ``reserved`` string. This prevents control token injection and is reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Control strings of other common templates, which a tokenizer may also treat as special.
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings. None of them can appear in escaped text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column | str) -> Column:
        """Escape backslashes and control strings so the text can be embedded in a turn."""
        control_patterns = (
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text. The inverse of :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped (role, text) of each turn in a formatted text."""
        for turn in formatted.split(self.turn_start)[1:]:
            role, text = turn.removesuffix(self.turn_end).split(self.role_end)
            yield self.unescape(role), self.unescape(text)


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the part containing a row's ``turn``. Most conversations fit in part 0."""
    return call_function("div", col("turn").cast("long"), lit(turns_per_part))


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log into its final messages: conv_id, part, turn, message_no (within the turn), role and text.

    Events are deduplicated. Ties on ``seq`` are broken by ``EVENT_KINDS`` order, then by role and text; a null
    ``seq`` sorts last. A message takes the last non-null role among its events. Null texts and roles become
    empty strings, events of an unknown or null kind are ignored, and events before the first ``message`` start
    one implicitly. Null conv_ids form a single conversation, and null turns form a conversation's last turn.
    Other columns are ignored, and an empty log returns no rows.
    """
    kind = col("kind")
    turn = col("turn").cast("long")
    part = turn_part_index(turns_per_part).alias("part")
    valid_events = events.filter(kind.isin(*EVENT_KINDS)).select(
        "conv_id", part, turn, "seq", "kind", "role", "text"
    )
    deduplicated = valid_events.repartition("conv_id", "part").distinct()

    turn_window = Window.partitionBy("conv_id", "part", "turn")
    kind_rank = array_position(lit(list(EVENT_KINDS)), kind)
    ordered_window = turn_window.orderBy(
        asc_nulls_last("seq"), kind_rank, "role", "text"
    )
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    numbered = deduplicated.withColumns(
        {
            "step": row_number().over(ordered_window),
            "message_no": count_if(kind == "message").over(running_window),
        }
    )
    message_keys = ["conv_id", "part", "turn", "message_no"]
    last_reset = F.max(when(kind != "delta", struct("step", "kind"))).over(
        Window.partitionBy(*message_keys)
    )
    active_events = numbered.withColumn("reset", last_reset).filter(
        ~col("reset.kind").eqNullSafe("delete")
    )
    text_since_reset = when(
        col("step") >= coalesce("reset.step", lit(0)), struct("step", "text")
    )
    return active_events.groupBy(*message_keys).agg(
        coalesce(max_by("role", when(isnotnull("role"), col("step"))), lit("")).alias(
            "role"
        ),
        array_join(sort_array(collect_list(text_since_reset))["text"], "").alias(
            "text"
        ),
    )


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render messages into one row per conversation part: conv_id, part, n_turns, ``formatted`` and ``loss_spans``.

    A conversation's full text is its parts concatenated in order, with a null part last; most have only one.
    Spans are zero-based, end-exclusive (start, end) code point offsets into ``formatted``, and cover exactly
    the escaped texts of the trained role. Texts are never truncated.
    """
    header = concat(
        lit(template.turn_start), template.escape("role"), lit(template.role_end)
    )
    turns = messages.withColumns({"opening": header, "body": template.escape("text")})
    rendered = concat("opening", "body", lit(template.turn_end))
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "message_no"
    )
    cumulative_length = F.sum(length(rendered)).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = turns.withColumn("end", cumulative_length - len(template.turn_end))
    span = struct((col("end") - length("body")).alias("start"), "end")
    texts = sort_array(collect_list(struct("end", rendered.alias("text"))))["text"]
    return with_offsets.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        array_join(texts, "").alias("formatted"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply :func:`replay_events`, then :func:`render_messages`. Conversations with no messages produce no rows."""
    return render_messages(replay_events(events, turns_per_part), template)
