"""Near-duplicate criteria, and the per-task comparisons that run on bounded groups of documents."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

from sheafcast.llm import hyperminhash
from sheafcast.llm.arrays import to_list_array, sizes_to_offsets, isin_sorted, list_sums
from sheafcast.llm.batches import iter_chunks

_OUTPUT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their shingle sets have Jaccard similarity >= ``min_percent``.

    The other fields tune the candidate search. With the defaults, a pair exactly at the threshold is missed about
    once in a million, because it shares no LSH band or is underestimated by more than five standard errors.
    More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 40
    band_size: int = 4
    standard_errors: float = 5.0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and min_percent must be from 1 to 100."
            )
        if (
            min(self.n_bands, self.band_size) < 1
            or self.n_bands * self.band_size > hyperminhash.N_REGISTERS
        ):
            raise ValueError(
                f"The bands must cover from 1 to {hyperminhash.N_REGISTERS} registers."
            )

    def reached(self, overlap, size, other_sizes):
        """Return whether ``overlap`` shared shingles meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_sizes - overlap)

    def plausible(
        self, row: int, others: np.ndarray, registers: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Filter the row indices ``others`` to those whose set size and sketch don't rule out a match with ``row``."""
        others = others[
            self.reached(
                np.minimum(sizes[row], sizes[others]), sizes[row], sizes[others]
            )
        ]
        if not len(others):
            return others
        estimates, used = hyperminhash.estimate_similarity(
            registers[row], sizes[row], registers[others], sizes[others]
        )
        threshold = self.min_percent / 100
        return others[
            estimates
            >= threshold
            - self.standard_errors * np.sqrt(threshold * (1 - threshold) / used)
        ]

    def prefix_size(self, size: int) -> int:
        """Return the prefix-filter length: under any global shingle order, the prefixes of matching sets overlap."""
        return size * (100 - self.min_percent) // 100 + 1

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a matching set, given that the first shared shingle is at ``position`` in ours."""
        return (
            call_function(
                "div",
                (size - position) * (100 + self.min_percent),
                lit(self.min_percent),
            )
            - size
        )


def screen_circles(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield (circle, doc_id) for documents that may have a match within their candidate group (``circle``).

    The input sketches must be sorted by ``circle``. Two documents with the same ``home`` group are compared
    only in that group.
    """

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            columns = (
                batch[name].to_pylist()
                for name in ("circle", "doc_id", "home", "n_shingles")
            )
            yield from zip(*columns, hyperminhash.from_binary(batch["registers"]))

    def iter_candidates() -> Iterator[tuple[int, int]]:
        for group_id, rows in groupby(iter_rows(), itemgetter(0)):
            _, ids, home_groups, sizes, registers = map(np.array, zip(*rows))
            is_candidate = np.zeros(len(ids), bool)
            for i in range(len(ids)):
                if not is_candidate[i]:
                    others = np.flatnonzero(
                        ((home_groups != home_groups[i]) | (home_groups == group_id))
                        & (ids != ids[i])
                    )
                    candidates = similarity.plausible(i, others, registers, sizes)
                    is_candidate[candidates] = True
                    is_candidate[i] = len(candidates) > 0
            yield from ((group_id, doc_id) for doc_id in ids[is_candidate].tolist())

    return _pairs_to_batches(iter_candidates(), ["circle", "doc_id"])


def compare_with_leaders(
    batches: Iterable[pa.RecordBatch],
    similarity: SimilarityConfig,
    frequencies: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compare each text with its ``leader_text`` and emit its rarest shingles as ``prefix``.

    ``frequencies`` is a lookup table indexed by shingle hash. A document's ``label`` is its leader's id if the
    two match, and its own id otherwise.
    """
    for chunk in iter_chunks(batches):
        leaders = chunk["leader_text"].dictionary_encode()
        leader_sets, _ = _compute_sets_and_sketches(leaders.dictionary, similarity)
        sets, _ = _compute_sets_and_sketches(chunk["text"], similarity)
        is_match, prefixes = [], []
        for shingles, leader_set in zip(
            sets, map(leader_sets.__getitem__, leaders.indices.to_pylist())
        ):
            overlap = np.count_nonzero(isin_sorted(shingles, leader_set))
            is_match.append(
                overlap > 0
                and similarity.reached(overlap, len(shingles), len(leader_set))
            )
            rarest_first = np.argsort(
                frequencies[shingles % np.uint64(len(frequencies))], kind="stable"
            )
            prefixes.append(
                shingles[rarest_first[: similarity.prefix_size(len(shingles))]]
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "centrality": chunk["centrality"],
                "n_shingles": list(map(len, sets)),
                "label": np.where(is_match, chunk["leader"], chunk["doc_id"]),
                "prefix": to_list_array(
                    np.concatenate(prefixes),
                    sizes_to_offsets([len(prefix) for prefix in prefixes]),
                ),
            }
        )


def verify_tiles(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield just enough verified edges (doc_id, partner) to connect all matching documents in each tile.

    The input texts must be sorted by ``tile``. A tile compares one block with itself or with one other block.
    Documents with the same label are already connected and are not compared; each new edge merges two labels.
    """

    def iter_rows() -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            columns = (
                chunk[name].to_pylist() for name in ("tile", "doc_id", "label", "block")
            )
            yield from zip(
                *columns, *_compute_sets_and_sketches(chunk["text"], similarity)
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for tile, rows in groupby(iter_rows(), itemgetter(0)):
            _, ids, labels, blocks, sets, registers = zip(*rows)
            labels, blocks, registers, sizes = map(
                np.array, (labels, blocks, registers, list(map(len, sets)))
            )
            pending = sizes > 0
            for i in np.flatnonzero(pending & (blocks == tile["low"])):
                pending[i] = False
                candidates = np.flatnonzero(
                    pending & (blocks == tile["high"]) & (labels != labels[i])
                )
                candidates = similarity.plausible(i, candidates, registers, sizes)
                if not len(candidates):
                    continue
                is_shared = isin_sorted(
                    np.concatenate([sets[j] for j in candidates]), sets[i]
                )
                overlaps = list_sums(is_shared, sizes_to_offsets(sizes[candidates]))
                for j in candidates[
                    similarity.reached(overlaps, sizes[i], sizes[candidates])
                ]:
                    if labels[j] != labels[i]:
                        labels[labels == labels[j]] = labels[i]
                        yield ids[i], ids[j]

    return _pairs_to_batches(iter_edges(), ["doc_id", "partner"])


def _compute_sets_and_sketches(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    shingles, offsets = hyperminhash.compute_shingle_sets(
        texts, similarity.shingle_words
    )
    return np.split(shingles, offsets[1:-1]), hyperminhash.sketch(shingles, offsets)


def _pairs_to_batches(
    pairs: Iterable[tuple[int, int]], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(pairs, _OUTPUT_BATCH_ROWS):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)], column_names
        )
