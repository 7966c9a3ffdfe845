"""Find the words at edit distance 1 from a query by scanning a sorted word list.

Row d of the edit-distance matrix compares the first d characters of a candidate word with the prefixes of the query.
Only the three cells around the diagonal can be 1 or less, so each row stores just that *band*. A word reuses one row
from its predecessor for each character of their longest common prefix (LCP), and only the remaining rows are
computed. Once every cell in a band exceeds 1, no word with that prefix can match, so the scan skips their range.
"""

from collections.abc import Sequence

import numpy as np

from sheafcast.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges

# Sentinel for any edit distance above 1 and for cells outside the bounds of the query.
_DISTANCE_CAP = 2
_EMPTY_PREFIX_ROW = (_DISTANCE_CAP, 0, 1)
_BAND_OFFSETS = np.arange(-1, 2)[:, None]


class SortedWordLists:
    """Concatenated lists of distinct, non-empty words, each sorted in code point order.

    ``is_list_start`` marks the first word of each list.
    """

    def __init__(self, words: Sequence[str], is_list_start: np.ndarray):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.bounds = sizes_to_offsets(self.lengths)
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        list_offsets = np.append(np.flatnonzero(is_list_start), len(words))
        list_ids = parent_indices(list_offsets)
        self.list_starts = list_offsets[list_ids]
        self.list_ends = list_offsets[list_ids + 1]
        word_ids = parent_indices(self.bounds)
        depths = concat_ranges(0, self.lengths)
        self.lcps = np.append(
            np.where(is_list_start, 0, self._adjacent_lcps(word_ids, depths)), 0
        )
        self.range_ends = self._range_ends(word_ids, depths)

    def one_edit_apart(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, word) index pairs that are in the same list and have an edit distance of exactly 1.

        The scan is vectorized over queries. Each iteration computes one row per query and drops finished queries.
        """
        query = queries[self.list_ends[queries] - self.list_starts[queries] > 1]
        # Every cell in a band exceeds 1 no later than two characters past the end of the query.
        row_offsets = sizes_to_offsets(self.lengths + 3)
        rows = np.empty((3, row_offsets[-1]), np.int8)
        rows[:, row_offsets[:-1]] = np.array(_EMPTY_PREFIX_ROW)[:, None]
        word = self.list_starts[query]
        depth = np.zeros_like(query)
        matches = [np.empty((2, 0), np.int64)]
        while len(query):
            char_idx = self.bounds[word] + depth
            band = self._next_band(
                rows[:, row_offsets[query] + depth],
                self.letters[char_idx],
                query,
                depth,
            )
            depth = depth + 1
            rows[:, row_offsets[query] + depth] = band
            is_word_end = depth == self.lengths[word]
            is_pruned = band.min(axis=0) > 1
            is_match = is_word_end & (
                (band == 1) & (depth + _BAND_OFFSETS == self.lengths[query])
            ).any(axis=0)
            matches.append(np.stack([query[is_match], word[is_match]]))
            word = np.where(is_pruned, self.range_ends[char_idx], word + is_word_end)
            depth = np.where(is_pruned | is_word_end, self.lcps[word], depth)
            is_active = word < self.list_ends[query]
            query = query[is_active]
            word = word[is_active]
            depth = depth[is_active]
        return tuple(np.hstack(matches))

    def is_prefix(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Return whether each word indexed by ``shorter`` is a proper prefix of its counterpart in ``longer``."""
        return (shorter < longer) & (
            longer < self.range_ends[self.bounds[shorter + 1] - 1]
        )

    def _next_band(
        self,
        prev_band: np.ndarray,
        chars: np.ndarray,
        query: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Compute the band for one more character, given ``prev_band`` for the first ``depth`` characters."""
        positions = depth + _BAND_OFFSETS
        band = prev_band + (
            self.letters.take(self.bounds[query] + positions, mode="clip") != chars
        )
        band[:2] = np.minimum(band[:2], prev_band[1:] + 1)
        for cell in (1, 2):
            band[cell] = np.minimum(band[cell], band[cell - 1] + 1)
        return np.where(
            positions < self.lengths[query],
            np.minimum(band, _DISTANCE_CAP),
            _DISTANCE_CAP,
        )

    def _adjacent_lcps(self, word_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        prev_len = self.lengths[word_ids - 1]
        is_equal = (depths < prev_len) & (
            self.letters
            == self.letters.take(np.arange(len(word_ids)) - prev_len, mode="clip")
        )
        return np.minimum.reduceat(
            np.where(is_equal, self.lengths[word_ids], depths), self.bounds[:-1]
        )

    def _range_ends(self, word_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """For each character, return the index of the next word that doesn't share the prefix ending there."""
        by_depth = np.argsort(depths, kind="stable")
        range_starts = np.flatnonzero((depths >= self.lcps[word_ids])[by_depth])
        n_words = np.diff(range_starts, append=len(depths))
        ends = np.empty_like(word_ids)
        ends[by_depth] = np.repeat(word_ids[by_depth[range_starts]] + n_words, n_words)
        return ends
