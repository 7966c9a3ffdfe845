"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheafcast.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64, concat_ranges

_WHITE_SPACE = b" \t\n\v\f\r"
_IS_WORD_BYTE = bytes(byte not in _WHITE_SPACE for byte in range(256))
_IS_TERM_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_UNICODE_PUNCTUATION_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word ``i`` spans ``lengths[i]`` bytes of ``data`` from offset ``starts[i]``.

    Text ``t`` starts at byte offset ``text_starts[t]`` and word index ``bounds[t]``.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def heads(self) -> np.ndarray:
        """Return each word's first eight bytes as a zero-padded little-endian uint64."""
        return self._load(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads() + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            n_chunks = (self.lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, n_chunks)
            offsets = 8 * concat_ranges(1, n_chunks)
            chunks = self._load(
                self.starts[word_indices] + offsets,
                self.lengths[word_indices] - offsets,
            )
            chunk_hashes = mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_GAMMA)
            hashes[long_words] = mix64(
                hashes[long_words]
                + np.add.reduceat(chunk_hashes, sizes_to_offsets(n_chunks)[:-1])
            )
        return hashes

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def character_spans(
        self, firsts: np.ndarray, lasts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert (first word, last word) spans to zero-based, end-exclusive code point offsets within their texts."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )
        offsets = (
            self.text_starts[self.texts_of(firsts)],
            self.starts[firsts],
            self.starts[lasts] + self.lengths[lasts],
        )
        text_starts, starts, ends = (
            offset - np.searchsorted(continuation_bytes, offset) for offset in offsets
        )
        return starts - text_starts, ends - text_starts

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalization. A null text has no words."""
    return _split(texts, _IS_WORD_BYTE)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercased alphanumeric terms, ignoring case and punctuation."""
    return _split(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        ),
        _IS_TERM_BYTE,
    )


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each position, combine the word hashes at the ascending relative ``offsets``, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(offsets[-1], np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def _split(texts: pa.Array, word_byte_table: bytes) -> Words:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8])
    word_mask = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[::2].copy()
    text_starts = (
        sizes_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64)) + 1
    )
    return Words(
        data,
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, text_starts),
        text_starts,
    )
