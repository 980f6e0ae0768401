"""Sort keys on shifted Hilbert curves, computed from random projections of unit vectors."""

from dataclasses import dataclass

import numpy as np

# A key has NUM_AXES * BITS_PER_AXIS bits, which must fit in a signed 64-bit integer.
NUM_AXES = 21
BITS_PER_AXIS = 3


@dataclass(frozen=True)
class Curves:
    """Per-curve parameters: projection matrix, per-axis mean and standard deviation, and shift."""

    projections: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Generate random curves, scaled so that unit vectors like `sample` fill their grids."""
        rng = np.random.default_rng(seed)
        num_dims = sample.shape[1]
        bases = np.linalg.qr(
            rng.normal(size=(num_curves, max(num_dims, NUM_AXES), NUM_AXES))
        )[0]
        projections = bases[:, :num_dims]
        projected = sample @ projections
        std_devs = np.maximum(projected.std(axis=1), 1e-9)
        return cls(
            projections,
            projected.mean(axis=1),
            std_devs,
            rng.random((num_curves, NUM_AXES)),
        )

    def keys(self, unit_vectors: np.ndarray, curve: int) -> np.ndarray:
        z_scores = (
            unit_vectors @ self.projections[curve] - self.centres[curve]
        ) / self.spreads[curve]
        # Approximate the normal CDF so that cells hold similar numbers of rows.
        quantiles = 0.5 + 0.5 * np.tanh(0.85 * z_scores)
        coords = (quantiles + self.shifts[curve]) * 2 ** (BITS_PER_AXIS - 1)
        return hilbert_keys(coords.astype(np.uint8), BITS_PER_AXIS)


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = coords.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    parity = np.zeros(len(coords), axes.dtype)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys
