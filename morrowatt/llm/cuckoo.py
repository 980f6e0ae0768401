"""A cuckoo filter (Fan et al., 2014) for one shard of 128-bit keys."""

import numpy as np
import pyarrow as pa

from morrowatt.llm.batches import flatten_text_bytes

NUM_BUCKETS = 4096
SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class CuckooFilter:
    """Stores each 16-bit fingerprint in one of two buckets. Zero marks an empty slot.

    There are no false negatives, and the false positive rate is about 1 in 8,000. A full filter
    grows by one slot per bucket, so insertion never fails.
    """

    def __init__(self, serialized: bytes | None = None):
        slots = np.frombuffer(
            serialized or bytes(2 * NUM_BUCKETS * SLOTS_PER_BUCKET), "<u2"
        )
        self._slots = slots.reshape(NUM_BUCKETS, -1).copy()

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, keys: pa.ChunkedArray) -> np.ndarray:
        fingerprints, buckets = _compute_fingerprints_and_buckets(keys)
        slots = np.hstack(
            [
                self._slots[buckets],
                self._slots[_alternate_bucket(buckets, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def add(self, keys: pa.ChunkedArray) -> None:
        """Add keys that are not in the filter yet."""
        rng = np.random.default_rng(0)
        for fingerprint, bucket in sorted(
            zip(*(array.tolist() for array in _compute_fingerprints_and_buckets(keys)))
        ):
            kicks = 0
            while not self._replace(fingerprint, bucket, 0, fingerprint):
                slot = rng.integers(self._slots.shape[1])
                fingerprint, self._slots[bucket, slot] = (
                    int(self._slots[bucket, slot]),
                    fingerprint,
                )
                bucket = _alternate_bucket(bucket, fingerprint)
                if (kicks := kicks + 1) == _MAX_KICKS:
                    self._slots = np.pad(self._slots, ((0, 0), (0, 1)))

    def remove(self, keys: pa.ChunkedArray) -> None:
        """Remove previously added keys. Removing any other key could delete a colliding entry."""
        for fingerprint, bucket in zip(
            *(array.tolist() for array in _compute_fingerprints_and_buckets(keys))
        ):
            if not self._replace(fingerprint, bucket, fingerprint, 0):
                raise KeyError(
                    "The filter does not hold a key that it was asked to remove"
                )

    def _replace(self, fingerprint: int, bucket: int, old: int, new: int) -> bool:
        """Replace one `old` value with `new` in either bucket of `fingerprint`, if present."""
        for candidate in (bucket, _alternate_bucket(bucket, fingerprint)):
            entries = self._slots[candidate].tolist()
            if old in entries:
                self._slots[candidate, entries.index(old)] = new
                return True
        return False


def _compute_fingerprints_and_buckets(
    keys: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    words = (
        flatten_text_bytes(keys.combine_chunks())[0]
        .view("<u4")
        .reshape(-1, 4)[:, :2]
        .astype(np.int64)
    )
    return words[:, 0] % 0xFFFF + 1, words[:, 1] % NUM_BUCKETS


def _alternate_bucket[Number: (int, np.ndarray)](
    bucket: Number, fingerprint: Number
) -> Number:
    return bucket ^ (fingerprint * 0x5BD1E995 >> 16) % NUM_BUCKETS
