"""Vectorized alignment of two tokenizations of a batch of texts, and a compact encoding of the result.

A *shared boundary* is a byte offset at which both an A token and a B token end. The tokens between two shared
boundaries form a *group*, and every A token in a group is *linked* to every B token in it.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sheafcast.llm.arrays import sizes_to_offsets, concat_ranges

ID_BITS = 20
# Separators in the notation ``a1,a2|b1;a3|b2,b3``: next token on the same side, start of the B side, next group.
SEPARATORS = ",|;"
_MORE, _ENDS_A_SIDE, _ENDS_GROUP = range(3)
_SEPARATOR_BITS = 2
# Texts are split into lanes that are merged in parallel. The longest lane determines a batch's iteration count,
# so probe for a split point at this token interval.
_LANE_TOKENS = 64
# Groups with more links than this have their repeated ids deduplicated and counted.
_LARGE_GROUP = 64


class TokenBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, each token's end byte offset, and per-text token offsets."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TokenLinks(NamedTuple):
    """Linked id pairs packed as ``a << ID_BITS | b``, the link count of each pair, and per-text offsets."""

    pairs: np.ndarray
    times: np.ndarray
    bounds: np.ndarray


def merge(a: TokenBatch, b: TokenBatch) -> np.ndarray:
    """Align two tokenizations of the same bytes, returning one row (A token count, B token count) per group, in order.

    This is a two-pointer merge, with the pointers of all lanes held in one state array. Each iteration advances past
    the token that ends first. When both end at the same byte, it emits a group made up of the A and B tokens consumed
    since the previous shared boundary. Finished lanes are dropped from the state.
    """
    a_lanes, b_lanes = _find_lane_starts(a, b)
    state = np.stack(
        [a_lanes[:-1], b_lanes[:-1], a_lanes[:-1], b_lanes[:-1], a_lanes[1:]]
    )
    # Store each group's sizes at the index of its first A token to preserve order.
    a_sizes, b_sizes = np.zeros((2, len(a.ids)), np.int64)
    while state.size:
        a_pos, b_pos, a_start, b_start, a_stop = state
        end_diff = a.ends[a_pos] - b.ends[b_pos]
        a_pos += end_diff <= 0
        b_pos += end_diff >= 0
        aligned_lanes = np.flatnonzero(end_diff == 0)
        group_starts = a_start[aligned_lanes]
        a_end = a_pos[aligned_lanes]
        b_end = b_pos[aligned_lanes]
        a_sizes[group_starts], b_sizes[group_starts] = (
            a_end - group_starts,
            b_end - b_start[aligned_lanes],
        )
        a_start[aligned_lanes], b_start[aligned_lanes] = a_end, b_end
        if not (is_active := a_pos < a_stop).all():
            state = state.compress(is_active, axis=1)
    group_starts = np.flatnonzero(a_sizes)
    return np.column_stack([a_sizes[group_starts], b_sizes[group_starts]])


def _find_lane_starts(a: TokenBatch, b: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices where lanes start: each text's start, plus probes that hit a shared boundary."""
    a_probes = np.arange(_LANE_TOKENS, len(a.ids), _LANE_TOKENS)
    b_probes = np.searchsorted(b.ends, a.ends[a_probes - 1]) + 1
    is_shared_boundary = b.ends[b_probes - 1] == a.ends[a_probes - 1]
    return np.union1d(a.bounds, a_probes[is_shared_boundary]), np.union1d(
        b.bounds, b_probes[is_shared_boundary]
    )


class Alignments:
    """Alignment groups for a batch of texts, as one 32-bit *code* (id and separator) per token, in notation order."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray):
        self.codes, self.bounds = codes, bounds

    @classmethod
    def of(cls, a: TokenBatch, b: TokenBatch, groups: np.ndarray) -> "Alignments":
        """Build alignments from both token batches and the groups returned by :func:`merge`."""
        is_b = np.repeat(np.tile([False, True], len(groups)), groups.ravel())
        codes = np.empty(len(is_b), "<u4")
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = a.ids, b.ids
        codes <<= _SEPARATOR_BITS
        codes[np.cumsum(groups) - 1] |= np.tile(
            np.array([_ENDS_A_SIDE, _ENDS_GROUP], np.uint32), len(groups)
        )
        return cls(codes, a.bounds + b.bounds)

    @classmethod
    def from_binary(cls, values: pa.Array) -> "Alignments":
        """Deserialize the output of :meth:`to_binary`."""
        buffers = values.to_pylist()
        return cls(
            np.frombuffer(b"".join(buffers), "<u4"),
            sizes_to_offsets([len(buffer) // 4 for buffer in buffers]),
        )

    def to_binary(self) -> pa.Array:
        """Serialize each text's codes as little-endian bytes."""
        return pa.array(
            [codes.tobytes() for codes in np.split(self.codes, self.bounds[1:])[:-1]],
            pa.binary(),
        )

    @cached_property
    def ids(self) -> np.ndarray:
        """The id of each token."""
        return self.codes >> _SEPARATOR_BITS

    @cached_property
    def side_bounds(self) -> np.ndarray:
        """The token offset of each side of each group. A and B sides alternate."""
        return np.insert(
            np.flatnonzero(self.codes & ((1 << _SEPARATOR_BITS) - 1) != _MORE) + 1, 0, 0
        )

    @cached_property
    def group_bounds(self) -> np.ndarray:
        """The group offset of each text."""
        return np.searchsorted(self.side_bounds, self.bounds) // 2

    def notations(self) -> list[bytes]:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        unique_codes = np.flatnonzero(np.bincount(self.codes))
        ids, separators = np.divmod(unique_codes, 1 << _SEPARATOR_BITS)
        # Any id and its separator fit in eight bytes; the null padding is stripped afterwards.
        string_lookup = np.zeros(unique_codes.max(initial=0) + 1, "S8")
        string_lookup[unique_codes] = np.strings.add(
            ids.astype("S7"), np.array(list(SEPARATORS), "S1")[separators]
        )
        padded_notations = np.split(
            string_lookup.view(np.uint64).take(self.codes), self.bounds[1:]
        )[:-1]
        return [
            notation.tobytes().translate(None, b"\0")[:-1]
            for notation in padded_notations
        ]

    def links(self) -> TokenLinks:
        """Return all links. Long runs without a shared boundary, such as "ererer...", store only distinct id pairs."""
        ids, counts, side_offsets = self._without_repeats_in_large_groups()
        a_sizes, b_sizes = np.diff(side_offsets).reshape(-1, 2).T
        fan_outs = np.repeat(b_sizes, a_sizes)
        a_indices = np.repeat(concat_ranges(side_offsets[:-1:2], a_sizes), fan_outs)
        b_indices = concat_ranges(np.repeat(side_offsets[1::2], a_sizes), fan_outs)
        pairs = ids[a_indices].astype(np.int64) << ID_BITS | ids[b_indices]
        return TokenLinks(
            pairs,
            counts[a_indices] * counts[b_indices],
            sizes_to_offsets(a_sizes * b_sizes)[self.group_bounds],
        )

    def _without_repeats_in_large_groups(
        self,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate ids within each side of large groups, returning the ids, their counts and the side offsets."""
        side_sizes = np.diff(self.side_bounds)
        counts = np.ones(len(self.ids), np.int64)
        large_sides = np.flatnonzero(
            np.repeat(side_sizes[::2] * side_sizes[1::2] > _LARGE_GROUP, 2)
        )
        if not len(large_sides):
            return self.ids, counts, self.side_bounds
        token_indices = concat_ranges(
            self.side_bounds[large_sides], side_sizes[large_sides]
        )
        dedup_keys = (
            np.repeat(large_sides, side_sizes[large_sides]) << ID_BITS
            | self.ids[token_indices]
        )
        _, first_indices, key_counts = np.unique(
            dedup_keys, return_index=True, return_counts=True
        )
        counts[token_indices] = 0
        counts[token_indices[first_indices]] = key_counts
        retained_indices = np.flatnonzero(counts)
        return (
            self.ids[retained_indices],
            counts[retained_indices],
            np.searchsorted(retained_indices, self.side_bounds),
        )
