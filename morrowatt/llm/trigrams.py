"""Per-language text likelihoods based on the byte trigrams of lowercased words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.batches import (
    map_batches,
    segment_sums,
    slice_batches,
    flatten_text_bytes,
    sanitize_text,
)
from morrowatt.llm.joins import bounded_sample

UNDETERMINED = "und"
SAMPLES_PER_LANGUAGE = 1000
_BUCKET_BITS = 16
NUM_BUCKETS = 1 << _BUCKET_BITS
# Fraction of a text assumed to be foreign words, names or noise.
_NOISE_WEIGHT = 0.05
# Each byte appears in three trigrams, so an unscaled sum would triple-count the evidence.
_OVERLAP = 3
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_LETTER_CODES = np.where(_IS_LETTER, np.arange(256), 0).astype(np.uint32)


@dataclass(frozen=True)
class TrigramModel:
    """Per-language log-likelihood ratio of each trigram bucket relative to random bytes."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's trigram count and log-likelihoods; the last column is the noise baseline (0)."""
        buckets, offsets = hash_trigrams(texts)
        scores = [
            segment_sums(weights.take(buckets), offsets, np.float64)
            for weights in self.log_ratios
        ]
        return (
            np.diff(offsets),
            np.column_stack([*scores, np.zeros(len(texts))]) / _OVERLAP,
        )


def fit_trigram_model(
    labelled_df: DataFrame, samples_per_language: int = SAMPLES_PER_LANGUAGE
) -> TrigramModel:
    """Fit the model on trigram counts from `text`, using at most `samples_per_language` rows per `lang`."""
    valid_df = labelled_df.filter(
        F.col("text").isNotNull() & ~F.col("lang").isin("", UNDETERMINED)
    )
    sample_df = bounded_sample(
        valid_df.select("lang", sanitize_text()), samples_per_language, per="lang"
    )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = np.bincount(hash_trigrams(texts)[0])
                nonzero_buckets = np.flatnonzero(counts)
                columns = [
                    pa.repeat(language, len(nonzero_buckets)),
                    nonzero_buckets,
                    counts[nonzero_buckets],
                ]
                yield pa.record_batch(columns, ["lang", "bucket", "count"])

    partial_counts = map_batches(
        sample_df, count_trigrams, "lang string, bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages, language_indices = np.unique(
        totals["lang"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), NUM_BUCKETS))
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    ratios = (1 - _NOISE_WEIGHT) * NUM_BUCKETS * counts / counts.sum(
        axis=1, keepdims=True
    ) + _NOISE_WEIGHT
    return TrigramModel(tuple(languages), np.log(ratios).astype(np.float32))


def hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, plus per-text offsets."""
    padded_texts = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    data, offsets = flatten_text_bytes(padded_texts)
    letters = _LETTER_CODES.take(data)
    letter_positions = np.flatnonzero(letters > 0)
    trigrams = (np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1)).take(
        letter_positions
    )
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(letter_positions, offsets)
