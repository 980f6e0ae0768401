"""Helpers for applying NumPy functions to text or list columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Target slice size, in text bytes or list elements. Oversized values are never split across slices.
SLICE_SIZE = 2 << 20
# Maximum Arrow batch size sent to Python. Both the JVM and Python hold several off-heap copies.
MAX_BATCH_BYTES = 6 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def broadcast_model[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a fixed-size model and return a getter that deserializes it once per worker."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def get_model() -> Model:
        if "model" not in broadcast.value:
            broadcast.value["model"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["model"]

    return get_model


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    result_ddl: str,
    keep_input: bool = False,
    row_cost: int = 0,
) -> DataFrame:
    """Replace `column` with the columns that `func` computes from it, declared in `result_ddl`.

    Other columns pass through unless overwritten by a result column with the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    df = df.drop(*(name for name in result_schema.names if name != column))
    passthrough_fields = [
        field for field in df.schema if keep_input or field.name != column
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    output_cols = passthrough_cols + result_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, row_cost):
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *func(batch[column])],
                output_cols,
            )

    return map_batches(
        df, process_partition, StructType(passthrough_fields + result_schema.fields)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` on large values, setting the session's Arrow batch byte limit if unset."""
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch],
    column: str,
    row_cost: int = 0,
    size: int = SLICE_SIZE,
) -> Iterator[pa.RecordBatch]:
    """Split batches so the value lengths in `column`, plus `row_cost` per row, total about `size`."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_offsets = lengths_to_offsets(
            length_func(values).fill_null(0).to_numpy() + row_cost
        )[:-1]
        starts = np.flatnonzero(np.diff(row_offsets // size, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets of a text array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_list_array`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning dictionary-encoded words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    empty_indices = np.flatnonzero(~non_empty)
    words = words.filter(non_empty) if len(empty_indices) else words
    return words.dictionary_encode(), offsets - np.searchsorted(empty_indices, offsets)
