"""Round-trip checks that parse formatted conversations to verify that the template and loss mask are lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from sheafcast.llm.batches import iter_rows
from sheafcast.llm.chat import (
    TURNS_PER_PART,
    ChatTemplate,
    format_chats,
    turn_part_index,
)
from sheafcast.operators.joins import join_lookup
from sheafcast.runtime import stage

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def digest_chats(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one digest row per conversation, using only its formatted text and loss spans.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text within the loss spans. Hashing is order-dependent, so a
    conversation's parts are streamed through a single task, without being held in memory all at once.
    """
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return _digest_sorted_partitions(sorted_parts, template)


def audit_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Compute :func:`digest_chats` on the output of :func:`format_chats`, with about half the shuffle volume.

    Conversations that fit in their first part are digested in the partition that rendered them. Only longer
    conversations are shuffled again. Edge cases are handled as in :func:`format_chats`.
    """
    # Wrap the id in a struct to make the join null-safe.
    keyed_events = events.withColumn("conversation", struct("conv_id"))
    beyond_first_part = keyed_events.where(
        ~turn_part_index(turns_per_part).eqNullSafe(0)
    )
    long_chat_keys = stage(
        beyond_first_part.select("conversation").distinct(), "long-chats"
    )
    short_chats, long_chats = (
        format_chats(
            join_lookup(keyed_events, long_chat_keys, ["conversation"], "turn", how),
            template,
            turns_per_part,
        )
        for how in ("left_anti", "left_semi")
    )
    return _digest_sorted_partitions(short_chats, template).union(
        digest_chats(long_chats, template)
    )


def _digest_sorted_partitions(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute digests, assuming each conversation's parts are already contiguous and sorted in one partition."""
    projected = parts.select(col("conv_id").cast("long"), "formatted", "loss_spans")
    return projected.mapInArrow(
        partial(_digest_batches, template=template), from_arrow_schema(_DIGEST_SCHEMA)
    )


def _digest_batches(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    parts = iter_rows(batches, "formatted")
    digests = (
        {"conv_id": conv_id} | _digest_conversation(group, template)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk), _DIGEST_SCHEMA)
        for chunk in batched(digests, 10_000)
    )


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
