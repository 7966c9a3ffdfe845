"""Wrappers for pretrained tokenizers. Each encodes a text to token ids that decode to the text with a leading space.

The tokenizer file is read on the driver and serialized with the tasks. Executors need the matching
packages installed: ``sentencepiece``, or ``tiktoken`` and ``tokenizers``.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheafcast.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from sheafcast.llm.vocabulary import byte_level_bytes, sentencepiece_id_to_bytes

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORDS_PER_PHRASE = 32


class WordIndex:
    """Texts dictionary-encoded by *word*, with the distinct words concatenated into ``phrases`` for tokenization.

    A word starts at the space prepended to a text, or at a space that follows a visible ASCII character. Every
    word in a phrase but the last ends in such a character, so word boundaries are the same as in the source text.
    """

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        prefixed = [f" {text}".encode() for text in texts]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_bounds = sizes_to_offsets(list(map(len, prefixed)))
        is_word_start = np.concatenate(
            [[True], _is_visible_ascii(data[:-1]) & (data[1:] == 0x20), [True]]
        )
        is_word_start[text_bounds] = True
        offsets = np.flatnonzero(is_word_start)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        encoded_words = words.dictionary_encode()
        self.uses = encoded_words.indices.to_numpy()
        self.use_bounds = np.searchsorted(offsets, text_bounds)
        self.word_bounds = sizes_to_offsets(
            pc.binary_length(encoded_words.dictionary).to_numpy()
        )
        dictionary_bytes = np.frombuffer(
            encoded_words.dictionary.buffers()[2], np.uint8
        )
        is_phrase_end = ~_is_visible_ascii(dictionary_bytes[self.word_bounds[1:] - 1])
        is_phrase_end[::-_WORDS_PER_PHRASE] = True
        phrase_bounds = [0, *self.word_bounds[1:][is_phrase_end].tolist()]
        self.phrases = [
            dictionary_bytes[start + 1 : end].tobytes().decode()
            for start, end in pairwise(phrase_bounds)
        ]


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)


@dataclass(frozen=True)
class Encoder(ABC):
    """A tokenizer loaded from its file's bytes. It adds no special tokens and treats their strings as plain text."""

    source: bytes = field(repr=False)

    @property
    @abstractmethod
    def token_bytes(self) -> pa.Array:
        """The decoded bytes of each token, indexed by token id."""

    @abstractmethod
    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the text with a leading space."""

    @property
    @abstractmethod
    def _keeps_words_apart(self) -> bool:
        """Whether each word of a :class:`WordIndex` encodes to the same ids regardless of context."""

    def encode_all(
        self, word_index: WordIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, per-text offsets, and whether each text round-trips with its leading space.

        Each distinct word is tokenized only once, unless that could change the ids or a word fails to round-trip.
        """
        if self._keeps_words_apart:
            ids, _, is_lossless = self._encode_each(word_index.phrases)
            if is_lossless.all():
                token_bounds = sizes_to_offsets(
                    pc.binary_length(self.token_bytes).to_numpy()[ids]
                )
                word_starts = np.searchsorted(token_bounds, word_index.word_bounds)
                sizes = np.diff(word_starts)[word_index.uses]
                all_lossless = np.ones(len(word_index.texts), bool)
                return (
                    ids[concat_ranges(word_starts[word_index.uses], sizes)],
                    sizes_to_offsets(sizes)[word_index.use_bounds],
                    all_lossless,
                )
        return self._encode_each(word_index.texts)

    def _encode_each(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encoded = list(map(self.encode, texts))
        ids = np.concatenate(encoded)
        bounds = sizes_to_offsets(list(map(len, encoded)))
        decoded = pc.binary_join(
            to_list_array(self.token_bytes.take(ids), bounds),
            pa.scalar(b"", pa.large_binary()),
        )
        return (
            ids,
            bounds,
            np.array(
                [
                    actual == f" {text}".encode()
                    for actual, text in zip(decoded.to_pylist(), texts)
                ]
            ),
        )

    def __getstate__(self) -> dict:
        return {"source": self.source}


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model, which adds the leading space itself."""

    @cached_property
    def token_bytes(self) -> pa.Array:
        ids = range(self._model.get_piece_size())
        return pa.array(
            [sentencepiece_id_to_bytes(self._model, token_id) for token_id in ids],
            pa.large_binary(),
        )

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.uint32)

    @cached_property
    def _keeps_words_apart(self) -> bool:
        return not pc.any(pc.match_substring_regex(self.token_bytes, "[!-~] ")).as_py()

    @cached_property
    def _model(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.source)


class ByteLevelEncoder(Encoder):
    """A byte-level ``tokenizer.json``.

    Plain BPE whose merges are numbered in their order runs on ``tiktoken``, which gives the same ids five times
    as fast. Any other file, and any text that is too much for its regular expressions, runs on ``tokenizers``.
    """

    @cached_property
    def token_bytes(self) -> pa.Array:
        id_to_token = {
            token_id: token
            for token, token_id in self._declared["model"]["vocab"].items()
        }
        added_tokens = {
            token["id"]: token["content"].encode()
            for token in self._declared["added_tokens"]
        }
        ids = range(max(id_to_token | added_tokens) + 1)
        return pa.array(
            [
                added_tokens.get(i) or byte_level_bytes(id_to_token.get(i, ""))
                for i in ids
            ],
            pa.large_binary(),
        )

    def encode(self, text: str) -> np.ndarray:
        if self._by_ranks is None:
            return self._encode_as_declared(text)
        try:
            return self._by_ranks.encode_to_numpy(f" {text}", disallowed_special=())
        except ValueError:
            return self._encode_as_declared(text)

    def _encode_as_declared(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(f" {text}", add_special_tokens=False).ids, np.uint32
        )

    @property
    def _keeps_words_apart(self) -> bool:
        return self._by_ranks is not None

    @cached_property
    def _declared(self) -> dict:
        return json.loads(self.source)

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.source)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_ranks(self):
        import tiktoken

        model = self._declared["model"]
        pre_tokenizer = self._declared["pre_tokenizer"] or {}
        is_plain_bpe = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        ) == ("BPE", "ByteLevel", True)
        has_unsupported_features = self._declared["normalizer"] or not all(
            token["special"] for token in self._declared["added_tokens"]
        )
        if has_unsupported_features or not is_plain_bpe:
            return None
        vocab = model["vocab"]
        merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
        if any(
            vocab[earlier] >= vocab[later] for earlier, later in pairwise(merged_tokens)
        ):
            return None
        ranks = {
            byte_level_bytes(token): vocab[token]
            for token in [*merged_tokens, *(t for t in vocab if len(t) == 1)]
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def load_encoder(path: str) -> Encoder:
    """Load an encoder from a SentencePiece ``.model`` file or a byte-level tokenizer ``.json`` file."""
    file = Path(path)
    if file.suffix == ".model":
        return SentencePieceEncoder(file.read_bytes())
    if file.suffix == ".json":
        config = json.loads(file.read_bytes())
        if (config["decoder"] or {}).get("type") == "ByteLevel" and not config[
            "model"
        ].get("end_of_word_suffix"):
            return ByteLevelEncoder(file.read_bytes())
    raise ValueError(
        f"{path} is neither a SentencePiece model nor a byte-level tokenizer that keeps every byte."
    )
