"""Sufficient statistics for linear regression: means and cross-products.

Each task pre-aggregates its rows, and only these summaries are shuffled. The memory needed to fit
an area is therefore independent of its row count.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from morrowatt.models.arrow import OutputSchema, lists_to_matrix, split_batch_by_keys


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of centered cross-products)."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        # Shift by the first row so that the mean of a constant column has no rounding error.
        mean = values[0] + (values - values[0]).mean(axis=0)
        deviations = values - mean
        return cls(len(values), mean, deviations.T @ deviations)

    @classmethod
    def pooled(cls, partials: Iterable["Moments"]) -> "Moments":
        first, *rest = partials
        return sum(rest, first)

    def __add__(self, other: "Moments") -> "Moments":
        num_rows = self.rows + other.rows
        mean_delta = other.mean - self.mean
        between_scatter = np.outer(mean_delta, mean_delta) * (
            self.rows * other.rows / num_rows
        )
        mean = self.mean + mean_delta * (other.rows / num_rows)
        return Moments(num_rows, mean, self.scatter + other.scatter + between_scatter)

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.rows

    def divided_by(self, scale: np.ndarray) -> "Moments":
        return Moments(
            self.rows, self.mean / scale, self.scatter / np.outer(scale, scale)
        )


def fit_from_moments(
    df: DataFrame,
    fit_fn: Callable[[list[Moments]], Mapping[str, object]],
    result_ddl: str,
) -> DataFrame:
    """Call `fit_fn` once per area with the per-fold moments of `vector`, in fold order.

    `df` must have `load_area`, `fold` and `vector`. `fit_fn` returns the columns in `result_ddl`.
    """
    partial_schema = OutputSchema(df, ["load_area", "fold"], _MOMENTS_SCHEMA)
    output_schema = OutputSchema(df, ["load_area"], result_ddl)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = split_batch_by_keys(batch, ("load_area", "fold"))
            yield pa.concat_batches(
                [_build_moments_batch(group, partial_schema) for group in groups]
            )

    def merge_and_fit(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        moments_by_fold: dict[int, Moments] = {}
        for row in (row for batch in batches for row in batch.to_struct_array()):
            fold, mean = row["fold"].as_py(), row["mean"].values.to_numpy()
            scatter = row["scatter"].values.to_numpy().reshape(len(mean), -1)
            moments = Moments(row["row_count"].as_py(), mean, scatter)
            moments_by_fold[fold] = (
                moments_by_fold[fold] + moments if fold in moments_by_fold else moments
            )
        yield output_schema.batch(
            key, fit_fn([moments_by_fold[fold] for fold in sorted(moments_by_fold)])
        )

    sorted_df = df.select("load_area", "fold", "vector").sortWithinPartitions(
        "load_area", "fold"
    )
    summaries_df = sorted_df.mapInArrow(
        compute_partial_moments, partial_schema.definition
    )
    # Summaries are small but slow to fit, so their partitions must not be coalesced by size.
    repartitioned_df = summaries_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "load_area"
    )
    return repartitioned_df.groupBy("load_area").applyInArrow(
        merge_and_fit, output_schema.definition
    )


_MOMENTS_SCHEMA = "row_count bigint, mean array<double>, scatter array<double>"


def _build_moments_batch(
    group: pa.RecordBatch, output_schema: OutputSchema
) -> pa.RecordBatch:
    moments = Moments.of(lists_to_matrix(group["vector"]))
    return output_schema.batch(
        (group["load_area"][0], group["fold"][0]),
        {
            "row_count": [moments.rows],
            "mean": [moments.mean],
            "scatter": [moments.scatter.ravel()],
        },
    )
