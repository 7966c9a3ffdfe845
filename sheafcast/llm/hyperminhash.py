"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top bits of a shingle's hash select one of 256 registers. Each register stores only the leading-zero count
of its minimum hash (6 bits) and the 10 bits after the first set bit; 0 marks an empty register.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheafcast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
    sorted_unique_per_list,
)
from sheafcast.llm.words import split_words, window_hashes

INDEX_BITS = 8
MANTISSA_BITS = 10
N_REGISTERS = 1 << INDEX_BITS
# Boundaries of the intervals in which hashes, read as fractions in [0, 1), have 0, 1, 2 ... leading zeros.
_OCTAVES = 0.5 ** np.arange(25)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, plus per-text offsets.

    ASCII letters are lowercased. A text with too few words for a shingle uses its whole word sequence as one.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, shingle_words))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    n_shingles = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingles = window_hashes(padded_hashes, range(shingle_words))[
        concat_ranges(padded_offsets[:-1], n_shingles)
    ]
    return sorted_unique_per_list(shingles, sizes_to_offsets(n_shingles))


def sketch(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of 16-bit registers for each sorted shingle set."""
    register_indices = shingles >> np.uint64(64 - INDEX_BITS)
    min_positions = np.flatnonzero(run_start_mask(register_indices, offsets))
    # A double represents 53 bits exactly, and frexp splits it into the exponent and mantissa a register needs.
    fraction, exponent = np.frexp(
        (shingles[min_positions] << np.uint64(INDEX_BITS) >> np.uint64(11))
        | np.uint64(1)
    )
    leading_zeros = 53 - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, N_REGISTERS), "<u2")
    set_indices = np.searchsorted(offsets, min_positions, side="right") - 1
    registers[set_indices, register_indices[min_positions]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def from_binary(sketches: pa.Array) -> np.ndarray:
    """Deserialize sketches into rows of registers."""
    return np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(-1, N_REGISTERS)


def compute_band_keys(
    registers: np.ndarray, n_bands: int, band_size: int
) -> np.ndarray:
    """Return one 64-bit LSH key per band of each sketch.

    Sets with similarity s share a band's key with probability s ** band_size. Short texts leave registers empty;
    each empty register is filled from the first non-empty one in its own fixed random probe order
    (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing").
    """
    tagged_registers = np.where(
        registers > 0, registers + (np.arange(N_REGISTERS, dtype=np.uint32) << 16), 0
    )
    band_values = tagged_registers[:, : n_bands * band_size].astype(np.uint64)
    probe_order = (
        mix64(np.arange(1, N_REGISTERS**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        .reshape(N_REGISTERS, -1)
        .argsort()
    )
    rows, columns = np.nonzero(band_values == 0)
    for source_indices in probe_order.T:
        fill_values = tagged_registers[rows, source_indices[columns]]
        band_values[rows, columns] = fill_values
        rows = rows[fill_values == 0]
        columns = columns[fill_values == 0]
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for position in range(band_size):
        keys = mix64(keys + band_values[:, position::band_size])
    return keys


def estimate_similarity(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Jaccard estimates of one non-empty set against others, and the number of registers used for each."""
    is_filled = registers > 0
    n_matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    n_used = np.count_nonzero((other_registers > 0) | is_filled, axis=1)
    return (n_matches - expected_collisions(size, other_sizes)) / n_used, n_used


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions caused by hash truncation for disjoint sets of these sizes.

    A register's minimum hash is approximately exponentially distributed. Within an octave, the probability that two
    minima fall in the same mantissa bin is the bin width times the integral of the product of their densities.
    """
    rate = size / N_REGISTERS
    other_rates = other_sizes / N_REGISTERS
    combined_rates = rate + other_rates
    octave_probs = np.diff(np.exp(-combined_rates[:, None] * _OCTAVES), axis=1)
    bin_widths = _OCTAVES[1:] / (1 << MANTISSA_BITS)
    return (
        N_REGISTERS * rate * other_rates / combined_rates * (octave_probs @ bin_widths)
    )
