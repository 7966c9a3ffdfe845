"""Count greedy WordPiece tokens in linear time (Song et al., "Fast WordPiece Tokenization").

The vocabulary is compiled into a byte-level trie. When the next byte has no transition, a *failure link* gives the
state to resume from, and a precomputed count gives the number of pieces completed along the way. The scan never
backtracks or materializes a piece. Counting takes a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from sheafcast.llm.arrays import to_struct_array, list_sums
from sheafcast.llm.batches import make_text_udf, with_struct_fields
from sheafcast.llm.pretokenizer import Pretokenizer
from sheafcast.llm.vocabulary import Vocabulary
from sheafcast.llm.words import Words

# The automaton is sent to every executor, at 60 bytes per state. A 250,000-piece vocabulary needs about 600,000 states.
MAX_STATES = 2_000_000
# This order ensures that every failure link points to a lower-numbered state.
_UNKNOWN, _PIECE_START, _WORD_START = range(3)
# Below this many active words, a vectorized step is slower than processing each word individually.
_MIN_VECTORIZED_WORDS = 24
_COUNT_FIELDS = ("n_words", "n_tokens", "n_unknown_words")


@dataclass(frozen=True)
class Automaton:
    """A trie with states numbered in breadth-first order, so each state's children are consecutive.

    At index ``4 * state + byte // 64``, ``edges`` holds a 64-bit mask of the bytes that have a transition, and
    ``first_child`` holds the child for the lowest such byte. ``closing`` is the number of pieces completed when
    a word ends in a given state, or -1 if the remainder can't be tokenized.
    """

    edges: np.ndarray
    first_child: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    closing: np.ndarray
    pretokenizer: Pretokenizer

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "Automaton":
        """Build the trie, then compute its failure links and piece counts in one breadth-first traversal."""
        children, is_terminal = _build_trie(vocabulary)
        failure = [_PIECE_START if terminal else _UNKNOWN for terminal in is_terminal]
        popped = list(map(int, is_terminal))
        edges = [0] * (4 * len(children))
        first_child = [0] * (4 * len(children))
        closing = [-1, 0, 1 if is_terminal[_WORD_START] else -1]
        for state, transitions in enumerate(children):
            for byte, child in transitions.items():
                slot = 4 * state + byte // 64
                first_child[slot] = first_child[slot] or child
                edges[slot] |= 1 << byte % 64
                if not is_terminal[child]:
                    fallback, n_pieces = failure[state], popped[state]
                    while fallback != _UNKNOWN and byte not in children[fallback]:
                        fallback, n_pieces = (
                            failure[fallback],
                            n_pieces + popped[fallback],
                        )
                    failure[child], popped[child] = (
                        children[fallback].get(byte, _UNKNOWN),
                        n_pieces,
                    )
                n_remaining = closing[failure[child]]
                closing.append(popped[child] + n_remaining if n_remaining >= 0 else -1)
        int_arrays = (
            np.array(values, np.int32)
            for values in (first_child, failure, popped, closing)
        )
        return cls(np.array(edges, np.uint64), *int_arrays, vocabulary.pretokenizer)

    def count(self, text: Column | str) -> Column:
        """Return a struct column of n_words, n_tokens and n_unknown_words for the full text."""
        return make_text_udf(
            self._count_texts, ", ".join(f"{name} long" for name in _COUNT_FIELDS)
        )(text)

    def count_pieces(self, words: Words) -> np.ndarray:
        """Return the number of pieces in each word, or 0 if it can't be tokenized. Vectorized across words."""
        data = np.frombuffer(words.data, np.uint8)
        final_states, n_popped = np.zeros((2, len(words.starts)), np.int32)
        active, offsets, ends = (
            np.arange(len(words.starts)),
            words.starts,
            words.starts + words.lengths,
        )
        states, counts = np.full(len(active), _WORD_START, np.int32), np.zeros(
            len(active), np.int32
        )
        while len(active) >= _MIN_VECTORIZED_WORDS:
            byte = data.take(offsets)
            slots = 4 * states + (byte >> 6)
            shifted_edges = self.edges.take(slots) << (63 - (byte & 63))
            has_edge = shifted_edges.view(np.int64) < 0
            counts += self.popped.take(states) * ~has_edge
            children = (
                self.first_child.take(slots) + np.bitwise_count(shifted_edges) - 1
            )
            states, offsets = (
                np.where(has_edge, children, self.failure.take(states)),
                offsets + has_edge,
            )
            final_states[active], n_popped[active] = states, counts
            pending = np.flatnonzero((offsets < ends) & (states != _UNKNOWN))
            active, offsets, ends, states, counts = (
                x.take(pending) for x in (active, offsets, ends, states, counts)
            )
        for word_idx, offset, end, state in zip(active, offsets, ends, states.tolist()):
            final_states[word_idx], n_additional = self._walk(
                words.data[offset:end], state
            )
            n_popped[word_idx] += n_additional
        closing = self.closing[final_states]
        return np.where(closing < 0, 0, n_popped + closing)

    def _walk(self, suffix: bytes, state: int) -> tuple[int, int]:
        count = 0
        for byte in suffix:
            while not (edges := self.edges.item(slot := 4 * state + (byte >> 6))) & (
                bit := 1 << (byte & 63)
            ):
                if state == _UNKNOWN:
                    return state, count
                state, count = self.failure.item(state), count + self.popped.item(state)
            state = self.first_child.item(slot) + (edges & (bit - 1)).bit_count()
        return state, count

    def _count_texts(self, texts: pa.Array) -> pa.Array:
        words = self.pretokenizer.words(texts)
        n_pieces = self.count_pieces(words)
        n_pieces[self.pretokenizer.overlong(words)] = 0
        n_unknown = list_sums(n_pieces == 0, words.bounds)
        n_tokens = list_sums(n_pieces, words.bounds) + n_unknown
        return to_struct_array(
            n_words=words.counts, n_tokens=n_tokens, n_unknown_words=n_unknown
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add n_words, n_tokens and n_unknown_words columns to ``docs``, computed over each full ``text``.

    The vocabulary's pretokenizer splits the text into words; by default it splits on ASCII whitespace, with no
    normalization or length limit. Each word is tokenized by greedy longest match, and counts as one unknown token
    if that fails. Special tokens are neither added nor recognized. For a BPE vocabulary, the count only
    approximates that of its own tokenizer.

    Null and empty texts get zero counts, and duplicate rows are preserved. Other columns pass through unless an
    output column of the same name replaces them. Empty input returns no rows.
    """
    return with_struct_fields(
        docs, Automaton.of(vocabulary).count("text"), _COUNT_FIELDS
    )


def _build_trie(vocabulary: Vocabulary) -> tuple[list[dict[int, int]], list[bool]]:
    """Return each state's children in ascending byte order, and whether each state is terminal (ends a piece)."""
    pieces = {(_WORD_START, piece) for piece in vocabulary.first_pieces}
    pieces |= {(_PIECE_START, piece) for piece in vocabulary.later_pieces if piece}
    prefixes = {
        (root, piece[:length])
        for root, piece in pieces
        for length in range(1, len(piece) + 1)
    }
    if len(prefixes) > MAX_STATES:
        raise ValueError(
            f"The vocabulary needs {len(prefixes)} states; at most {MAX_STATES} are sent to executors."
        )
    paths = [(root, b"") for root in (_UNKNOWN, _PIECE_START, _WORD_START)]
    paths += sorted(prefixes, key=lambda path: (len(path[1]), path))
    states = {path: state for state, path in enumerate(paths)}
    children = [{} for _ in paths]
    for (root, prefix), state in states.items():
        if prefix:
            children[states[root, prefix[:-1]]][prefix[-1]] = state
    return children, [path in pieces for path in paths]
