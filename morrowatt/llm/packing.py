"""Pack documents into training sequences with Sum-of-Squares bin packing.

The algorithm (Csirik et al., 2006) places each piece so as to minimize the sum, over all gap sizes,
of the squared number of open sequences with that gap (remaining capacity). This keeps many gap
sizes available, so most later pieces fill one exactly. Since all pieces are known up front, they
are placed longest first, and a new sequence is opened only when no existing one has room.
"""

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.batches import (
    MAX_BATCH_BYTES,
    build_list_array,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    broadcast_model,
    slice_batches,
    sanitize_text,
)
from morrowatt.llm.word_tokens import TextEncoder
from morrowatt.sources.scratch import materialize_with_metrics

DEFAULT_SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 100_000


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Compute the packing layout for `documents` (doc_id, text) without shuffling token ids.

    Returns the columns of `chunk_documents` except `ids`, plus those added by `pack_pieces`.
    """
    pieces = chunk_documents(
        documents, tokenizer_path, capacity, eos_id, with_ids=False
    )
    return pack_pieces(pieces, capacity)


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Returns doc_id, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids_crc32` (over the ids as little-endian 32-bit integers) and, if `with_ids`, `ids`. A null or
    empty text yields one piece containing only `eos_id`. Duplicate rows and rows with a null doc_id
    are chunked like any other; empty input yields no pieces.
    """
    get_encoder = broadcast_model(documents.sparkSession, TextEncoder(tokenizer_path))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", size=MAX_BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<i4", copy=False)
            offsets = offsets + np.arange(len(offsets))
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            row_indices = offsets_to_segment_ids(piece_offsets)
            piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
            bounds = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": build_list_array(ids, bounds)} if with_ids else {})
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    return map_batches(
        texts, chunk_batches, schema + (", ids array<int>" if with_ids else "")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each row from `chunk_documents` a `sequence_id` and a contiguous `offset` within it.

    Pieces are hash-partitioned into groups that are packed independently. Each group therefore
    reflects the length distribution of the corpus, and the result does not depend on row order.
    """
    pieces, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset", "packing_group"),
        longest="coalesce(max(length), 0)",
    )
    if metrics["longest"] > capacity:
        raise ValueError(
            f"A piece of {metrics['longest']} tokens exceeds the capacity {capacity}"
        )
    num_groups = max(1, ceil(metrics["size"] / pieces_per_group))
    key_columns = ["doc_id", "piece", "ids_crc32"]

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in key_columns),
        ]
        group = group.drop_columns("packing_group").sort_by(sort_keys)
        sequence_ids, offsets = pack_by_sum_of_squares(
            group["length"].to_numpy(), capacity
        )
        group = group.append_column(
            "sequence_id", pa.array(sequence_ids * num_groups + key[0].as_py())
        )
        return group.append_column("offset", pa.array(offsets))

    output_template = pieces.withColumns(
        {name: F.lit(0).cast("long") for name in ("sequence_id", "offset")}
    )
    bucketed_df = pieces.withColumn(
        "packing_group", F.pmod(F.xxhash64(*key_columns), F.lit(num_groups))
    )
    return bucketed_df.groupBy("packing_group").applyInArrow(
        pack_group, output_template.schema
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the `ids` of each `sequence_id` in offset order. The pieces must include `ids`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids")
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in order and return their sequence ids and offsets. Ties go to the smallest gap."""
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a sequence is removed from, or added to, each gap size.
    # Full sequences are excluded from the sum.
    removal_cost = np.full(capacity + 1, np.inf)
    insertion_cost = np.ones(capacity + 1)
    insertion_cost[0] = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        gap = length + int(
            (removal_cost[length:] + insertion_cost[: capacity + 1 - length]).argmin()
        )
        if sequences_by_gap[gap]:
            sequence_id = sequences_by_gap[gap].pop()
        else:
            gap = capacity
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        new_gap = gap - length
        sequences_by_gap[new_gap].append(sequence_id)
        for changed_gap in (gap, new_gap):
            if 0 < changed_gap < capacity:
                count = len(sequences_by_gap[changed_gap])
                removal_cost[changed_gap] = 1 - 2 * count if count else np.inf
                insertion_cost[changed_gap] = 1 + 2 * count
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
    return sequence_ids, offsets
