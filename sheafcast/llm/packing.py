"""Length-bucketed batching that minimizes padding.

Documents are split into sequences of at most ``max_length`` tokens, so the length histogram has a bounded
size. Dynamic programming over the histogram finds the bucket boundaries that minimize padding when each
sequence is padded to its bucket's boundary. Each bucket is then split into batches within a token budget.
"""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from sheafcast.operators.ordering import add_row_numbers
from sheafcast.runtime import stage


@dataclass(frozen=True)
class BatchShape:
    """Limits on sequence length, bucket count and tokens per batch (including padding)."""

    max_length: int = 4096
    n_buckets: int = 16
    batch_tokens: int = 65_536

    def __post_init__(self):
        if not (0 < self.max_length <= self.batch_tokens and self.n_buckets > 0):
            raise ValueError(
                "There must be a bucket, and a batch must hold a sequence of max_length tokens."
            )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``n_buckets`` buckets that minimize padding.

    Let ``total[i]`` be the number of sequences with the i shortest lengths. Covering the j shortest with one
    more bucket costs the minimum over i of ``cost[i] + length[j] * (total[j] - total[i])``. Each i defines a
    line in ``length[j]``, so keeping only the lower envelope (convex hull trick) takes linear time per bucket.
    """
    lengths = [0, *sorted(histogram)]
    cumulative_counts = [0, *accumulate(histogram[length] for length in lengths[1:])]
    costs = [length * total for length, total in zip(lengths, cumulative_counts)]
    starts_by_bucket = [[0] * len(lengths)]
    for _ in range(1, min(n_buckets, len(histogram))):
        costs, starts = _add_bucket(costs, lengths, cumulative_counts)
        starts_by_bucket.append(starts)
    boundaries, end = [], len(histogram)
    for starts in reversed(starts_by_bucket):
        if end:
            boundaries.append(lengths[end])
            end = starts[end]
    return boundaries[::-1]


def pack_batches(
    lengths: DataFrame, shape: BatchShape = BatchShape(), seed: int = 0
) -> DataFrame:
    """Split (doc_id, n_tokens) rows into sequences and assign each sequence to a batch.

    Output columns: doc_id, sequence_no, first_token, n_tokens, bucket, padded_length, batch_id and slot.
    Long documents produce multiple sequences instead of being truncated. Within a bucket, sequences are
    ordered by a hash of the ID and ``seed``, and only the last batch may be partial. Rows are numbered with
    a distributed sort, so a bucket holding most of the corpus does not cause skew.

    A document with a zero, null or negative token count produces one row of length 0 with no bucket or
    batch. Duplicate rows and rows with a null ID are packed normally. Other columns are ignored, and empty
    input returns no rows.
    """
    sequences = stage(_split_into_sequences(lengths, shape.max_length), "sequences")
    non_empty = sequences.filter(col("n_tokens") > 0)
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, shape.n_buckets) or [
        shape.max_length
    ]
    end_rows = [
        sum(count for length, count in histogram.items() if length <= boundary)
        for boundary in boundaries
    ]
    first_rows = [0, *end_rows[:-1]]
    batch_sizes = [shape.batch_tokens // boundary for boundary in boundaries]
    n_batches = (
        -((first - end) // size)
        for first, end, size in zip(first_rows, end_rows, batch_sizes)
    )

    bucket = F.size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    sort_keys = [
        "bucket",
        xxhash64("doc_id", "sequence_no", lit(seed)),
        "doc_id",
        "sequence_no",
        "n_tokens",
    ]
    numbered = add_row_numbers(
        non_empty.withColumn("bucket", bucket), sort_keys, "number"
    )
    boundary, first_row, batch_size, first_batch = (
        lit(values).cast("array<long>")[col("bucket")]
        for values in (
            boundaries,
            first_rows,
            batch_sizes,
            list(accumulate(n_batches, initial=0)),
        )
    )
    rank = col("number") - first_row
    packed = numbered.select(
        *sequences.columns,
        "bucket",
        boundary.alias("padded_length"),
        (first_batch + call_function("div", rank, batch_size)).alias("batch_id"),
        (rank % batch_size).alias("slot"),
    )
    return packed.unionByName(
        sequences.filter(col("n_tokens") == 0), allowMissingColumns=True
    )


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    token_counts = lengths.select(
        "doc_id", greatest(col("n_tokens").cast("long"), lit(0)).alias("total")
    )
    last_sequence_no = call_function(
        "div", greatest(col("total") - 1, lit(0)), lit(max_length)
    )
    first_token = col("sequence_no") * max_length
    return token_counts.withColumn(
        "sequence_no", explode(sequence(lit(0), last_sequence_no))
    ).select(
        "doc_id",
        "sequence_no",
        first_token.alias("first_token"),
        least(col("total") - first_token, lit(max_length)).alias("n_tokens"),
    )


def _add_bucket(
    costs: list[int], lengths: list[int], cumulative_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum costs with one more bucket, and the length index after which each last bucket starts."""

    def cost(start: int, end: int) -> int:
        return costs[start] + lengths[end] * (
            cumulative_counts[end] - cumulative_counts[start]
        )

    def is_dominated(left: int, middle: int, right: int) -> bool:
        left_delta = costs[middle] - costs[left]
        right_delta = costs[right] - costs[middle]
        return left_delta * (
            cumulative_counts[right] - cumulative_counts[middle]
        ) >= right_delta * (cumulative_counts[middle] - cumulative_counts[left])

    envelope, starts = deque([0]), [0]
    for end in range(1, len(lengths)):
        while len(envelope) > 1 and cost(envelope[1], end) <= cost(envelope[0], end):
            envelope.popleft()
        starts.append(envelope[0])
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end):
            envelope.pop()
        envelope.append(end)
    return [cost(start, end) for end, start in enumerate(starts)], starts
