"""Quantize training rows into binned features, fixed-point labels and bootstrap weights.

Results depend only on counts that can be summed across tasks or on a row's own hash, so binning
and sampling are the same however a key's rows are partitioned.
"""

import math
import pickle
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

# Values are rounded to this precision before counting, to bound cardinality for any row count.
_SIGNIFICANT_BITS = 14
# Inverse CDF of Poisson(1): maps a 16-bit random number to a row's bootstrap weight.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
POISSON_LOOKUP = np.searchsorted(_POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16)


def seed_to_salt(seed: int) -> int:
    """Derive from a forest's seed the salt added to each row hash for bootstrap sampling."""
    return (seed + 1) * 0x9E3779B97F4A7C15 % 2**64


def value_counts(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rounded values in ascending order, and their counts."""
    mantissa, exponent = np.frexp(column)
    rounded = np.ldexp(
        np.rint(mantissa * 2**_SIGNIFICANT_BITS), exponent - _SIGNIFICANT_BITS
    )
    return np.unique(rounded + 0.0, return_counts=True)


@dataclass(frozen=True)
class Scale:
    """Quantization parameters for one key: feature bins and the label's range, centre and unit.

    Bins are indexed across all features. Each is a candidate split: `<=` its cut, or `==` if categorical.
    """

    cuts: list[np.ndarray]
    first_category: int
    least: float
    centre: float
    most: float
    unit: float

    @classmethod
    def fit(
        cls,
        column_counts: Sequence[tuple],
        label_min: float,
        label_max: float,
        num_categorical: int,
        max_bins: int,
    ) -> "Scale":
        """Fit from the `value_counts` of each feature and then the label, over all rows of the key."""
        *feature_counts, (labels, counts) = column_counts
        first_category = len(feature_counts) - num_categorical
        num_rows = int(counts.sum())
        cuts = [
            _compute_bin_thresholds(*column, max_bins)
            for column in feature_counts[:first_category]
        ]
        cuts += [levels for levels, _ in feature_counts[first_category:]]
        median = labels[counts.cumsum().searchsorted(num_rows / 2)].clip(
            label_min, label_max
        )
        rounding_error = min(label_max - label_min, abs(median) / 2**_SIGNIFICANT_BITS)
        spread = max(
            math.fsum(np.abs(labels - median) * counts) / num_rows, rounding_error
        )
        # Use as many bits as possible while still packing two row counts and the sum into one integer.
        precision_bits = max(10, 59 - 3 * num_rows.bit_length())
        unit = 2.0 ** (math.frexp(spread)[1] - precision_bits)
        return cls(cuts, first_category, label_min, median, label_max, unit)

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum([0, *map(len, self.cuts)])

    @cached_property
    def input(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.cuts)), np.diff(self.starts))

    @cached_property
    def value(self) -> np.ndarray:
        return np.concatenate(self.cuts)

    def mean(self, label_sums: np.ndarray, weight_sums: np.ndarray) -> np.ndarray:
        return (self.centre + label_sums / np.maximum(weight_sums, 1) * self.unit).clip(
            self.least, self.most
        )

    def bin(
        self, features: np.ndarray, labels: np.ndarray, row_hashes: np.ndarray
    ) -> "BinnedRows":
        bin_indices = [
            thresholds.searchsorted(column)
            for thresholds, column in zip(self.cuts, features.T)
        ]
        bins = np.array(bin_indices, np.min_scalar_type(max(map(len, self.cuts))))
        quantized_labels = np.rint((labels - self.centre) / self.unit).astype(np.int64)
        return BinnedRows(self, bins, quantized_labels, row_hashes.astype(np.uint32))

    def to_bytes(self) -> bytes:
        return pickle.dumps([getattr(self, field.name) for field in fields(self)])

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Scale":
        return cls(*pickle.loads(payload))


@dataclass(frozen=True)
class BinnedRows:
    """Quantized rows of one key. `bins` is features x rows, with bin indices local to each feature."""

    scale: Scale
    bins: np.ndarray
    units: np.ndarray
    hashes: np.ndarray

    def draws(
        self,
        tree_ids: Sequence[int],
        seed: int,
        row_indices: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return the bootstrap weight of each selected row for each tree."""
        state = np.array(tree_ids, np.uint64)[:, None] << 32 | self.hashes[row_indices]
        state += np.uint64(seed_to_salt(seed))
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state = (state ^ state >> shift) * np.uint64(multiplier)
        return POISSON_LOOKUP.take((state >> 48).view(np.int64))

    def take(self, indices: np.ndarray) -> "BinnedRows":
        return BinnedRows(
            self.scale,
            self.bins.take(indices, 1),
            self.units[indices],
            self.hashes[indices],
        )

    def to_bytes(self) -> bytes:
        return pickle.dumps((self.scale.to_bytes(), self.bins, self.units, self.hashes))

    @classmethod
    def from_bytes(cls, payloads: Iterable[bytes]) -> "BinnedRows":
        scales, *arrays = zip(*map(pickle.loads, payloads))
        return cls(
            Scale.from_bytes(scales[0]),
            *(np.concatenate(chunks, -1) for chunks in arrays)
        )


def _compute_bin_thresholds(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints of adjacent values at evenly spaced quantiles, plus infinity for the last bin."""
    lower_indices = np.arange(len(values) - 1)
    if len(values) > max_bins:
        lower_indices = np.flatnonzero(
            np.diff(counts.cumsum()[:-1] * max_bins // counts.sum(), prepend=0)
        )
    return np.append(values[lower_indices] / 2 + values[lower_indices + 1] / 2, np.inf)
