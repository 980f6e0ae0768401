"""Moving between Arrow batches and numpy arrays inside tasks."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class OutputSchema:
    """The schema of a task's result: some columns of its input, then new ones."""

    def __init__(self, rows: DataFrame, kept: list[str], added: str):
        types = dict(rows.dtypes)
        self.definition = ", ".join(
            [*(f"{name} {types[name]}" for name in kept), added]
        )
        self.arrow = to_arrow_schema(StructType.fromDDL(self.definition))

    def batch(
        self, key: tuple[pa.Scalar, ...], columns: Mapping[str, object]
    ) -> pa.RecordBatch:
        """The new columns of one group, with the group's key repeated in front."""
        length = len(next(iter(columns.values())))
        repeated = {
            name: pa.repeat(value, length) for name, value in zip(self.arrow.names, key)
        }
        return (
            pa.record_batch({**repeated, **columns})
            .select(self.arrow.names)
            .cast(self.arrow)
        )


def split_batch_by_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The stretches of a batch whose rows share their `keys`."""
    changes = (pc.not_equal(batch[name][1:], batch[name][:-1]) for name in keys)
    starts = np.flatnonzero(reduce(pc.or_, changes).to_numpy(zero_copy_only=False)) + 1
    return (batch[start:end] for start, end in pairwise([0, *starts, len(batch)]))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of a list column, end to end."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists, one matrix row each."""
    return flatten_lists(lists).reshape(len(lists), -1)
