"""Word shingling and SetSketch signatures (Ertl, 2021).

Each shingle seeds a stream of points with exponentially distributed spacings, and each point is
assigned to a random register. A register stores its minimum point, quantized to an integer power
of BASE. The sketch of a union is the element-wise maximum of the sketches, and the probability that
two sets collide in a register is at least their Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from morrowatt.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)

BASE = 1.001
RATE = 20.0
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than `shingle_size`
    words yields a single shingle of all its words, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)
    padded = np.insert(
        word_hashes.take(words.indices.to_numpy()),
        np.repeat(offsets[1:], shingle_size),
        0,
    )
    shingle_hashes = padded[:-shingle_size].copy()
    for shift in range(1, shingle_size):
        shingle_hashes = (
            _splitmix64_mix(shingle_hashes)
            + padded[shift : shift + len(shingle_hashes)]
        )
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + shingle_size * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _dedup_sorted(shingle_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def sketch_sets(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Return one row of 16-bit registers per set. An empty set yields all zeros."""
    seeds = np.concatenate(sets)
    set_ids = offsets_to_segment_ids(
        lengths_to_offsets([len(shingles) for shingles in sets])
    )
    minima = np.full((len(sets), num_registers), np.inf)
    last_points = np.zeros(len(seeds))
    num_draws = 0
    while len(seeds):
        draw_indices = np.arange(
            num_draws + 1, num_draws + max(1, num_draws // 3) + 1, dtype=np.uint64
        )
        bits = _splitmix64_mix(seeds + _GOLDEN_GAMMA * draw_indices[:, None]).view(
            np.uint32
        )
        points = -np.log((bits[:, ::2] + 0.5) * 2.0**-32)
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        register_indices = set_ids * num_registers + (
            bits[:, 1::2].astype(np.int64) * num_registers >> 32
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        # Drop streams that exceed every minimum of their set, since they can no longer update a register.
        active = np.flatnonzero(points[-1] < minima.max(axis=1).take(set_ids))
        seeds = seeds.take(active)
        set_ids = set_ids.take(active)
        last_points = points[-1].take(active)
        num_draws += len(draw_indices)
    registers = np.floor(1 - np.log(minima / (RATE * num_registers)) / np.log(BASE))
    return registers.clip(0, 0xFFFF).astype("<u2")


def merge_sketches(*sketches: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of the sets."""
    return np.maximum.reduce(sketches)


def estimate_similarity(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood estimate of the Jaccard similarity to each of the other sets.

    The likelihood is based on the counts of larger, smaller and equal registers, given both set
    sizes. The closed-form solution used here holds for a base close to 1.
    """
    frac_larger = (sketch > other_sketches).mean(axis=1)
    frac_smaller = (sketch < other_sketches).mean(axis=1)
    u = size / (size + other_sizes)
    v = 1 - u
    u_term = u * u * (1 - frac_larger)
    v_term = v * v * (1 - frac_smaller)
    root = np.sqrt(
        (u_term - v_term) ** 2 + 4 * frac_larger * frac_smaller * (u * v) ** 2
    )
    return (u_term + v_term - root) / (2 * u * v)


def _dedup_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
