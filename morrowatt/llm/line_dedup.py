"""Incremental, reversible line-level deduplication across documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least
MIN_KEY_LENGTH code points that appears in two or more documents is retained only in its owner, the
document with the smallest doc_id.

The index maintains an exact document count per key and stores the shared keys in sharded cuckoo
filters. Lines are prefiltered against these, so only the few candidate duplicates are joined with
the counts. A key is added to its filter when its count reaches two and removed when it drops below
two: the exact counts make filter deletion safe. Texts are never shuffled for comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from morrowatt.llm.batches import (
    map_batches,
    offsets_to_segment_ids,
    slice_batches,
    sanitize_text,
)
from morrowatt.llm.cuckoo import NUM_BUCKETS, SLOTS_PER_BUCKET, CuckooFilter
from morrowatt.llm.expressions import bind_once, get_columns
from morrowatt.llm.joins import (
    group_for_cogroup,
    join_by_id,
    salt_skewed_keys,
    skew_join,
    anti_join_by_id,
)
from morrowatt.operators.skew import join_lookup_table
from morrowatt.sources.scratch import materialize

MIN_KEY_LENGTH = 10
# Maximum number of keys per shard. Only the shared keys are stored in the shard's filter.
KEYS_PER_SHARD = 200_000
SHARED_KEYS_PER_SHARD = NUM_BUCKETS * SLOTS_PER_BUCKET * 9 // 10

_FILTER_SCHEMA = "shard int, slots binary"
_TABLE_NAMES = ("references", "counts", "filters")


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of a corpus's lines. Updates return a new index and write only the delta."""

    references: DataFrame  # key, doc_id, line
    counts: DataFrame  # key, documents, owner
    filters: DataFrame  # shard, slots
    shards: int

    @classmethod
    def build(cls, documents: DataFrame) -> "LineIndex":
        """Index `documents` (doc_id, text). Rows with the same doc_id count as one document."""
        references = materialize(compute_line_keys(documents))
        empty_filters = documents.sparkSession.range(0).selectExpr(
            "0 AS shard", "binary('') AS slots"
        )
        return cls(
            references,
            materialize(_count_documents_per_key(references)),
            empty_filters,
            0,
        )._with_room()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        num_shards = spark.read.parquet(f"{folder}/layout").first()["shards"]
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in _TABLE_NAMES),
            num_shards,
        )

    def save(self, folder: str) -> None:
        """Write a full snapshot to a new folder. `layout` is written last and marks it complete."""
        for name in _TABLE_NAMES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        layout = self.counts.sparkSession.range(1).select(
            F.lit(self.shards).alias("shards")
        )
        layout.write.parquet(f"{folder}/layout")

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Add documents. Already indexed documents are skipped, so inserts are idempotent."""
        existing_refs = join_by_id(
            self.references, documents.select("doc_id"), "doc_id", "left_semi"
        )
        new_refs = materialize(
            compute_line_keys(
                anti_join_by_id(documents.select("doc_id", "text"), existing_refs)
            )
        )
        changes = self._beside_counts(_count_documents_per_key(new_refs)).selectExpr(
            "key",
            "before",
            "before + documents AS documents",
            "least(owner, old_owner) AS owner",
        )
        return self._changed(
            self.references.unionByName(new_refs), changes
        )._with_room()

    def delete(self, documents: DataFrame) -> "LineIndex":
        """Delete documents by doc_id, reassigning their keys to the smallest remaining doc_id."""
        deleted_refs = join_by_id(
            self.references, documents.select("doc_id"), "doc_id", "left_semi"
        )
        deleted_counts = materialize(
            _count_documents_per_key(deleted_refs).drop("owner")
        )
        remaining_refs = anti_join_by_id(self.references, documents)
        affected_refs = join_lookup_table(
            remaining_refs, deleted_counts.select("key"), ["key"], spread_by="doc_id"
        )
        new_owners = affected_refs.groupBy("key").agg(F.min("doc_id").alias("owner"))
        changes = self._beside_counts(
            deleted_counts.join(new_owners, "key", "left")
        ).selectExpr("key", "before", "before - documents AS documents", "owner")
        return self._changed(remaining_refs, changes)

    def deduplicate(
        self, documents: DataFrame, record_col: str = "dropped"
    ) -> DataFrame:
        """Like `dedup_lines`, for any subset of the indexed documents with their original texts."""
        duplicate_lines = self.surplus_lines(materialize(compute_line_keys(documents)))
        return _drop_lines(documents, duplicate_lines, record_col)

    def surplus_lines(self, lines: DataFrame) -> DataFrame:
        """Return the doc_id and `line` number of each line owned by another document.

        `lines` is the materialized output of `compute_line_keys`.
        """
        lines = lines.select(
            "key", F.struct("doc_id", "line").alias("place"), self._shard()
        )
        shard_counts = lines.groupBy("shard").agg(F.count("*").alias("members"))
        filters = materialize(self.filters.join(shard_counts, "shard"))
        salted_lines, salted_filters = salt_skewed_keys(
            lines, filters, "shard", "place", rows_per_salt=20_000
        )

        def probe_filter(shard_lines: pa.Table, filter_table: pa.Table) -> pa.Table:
            return shard_lines.filter(
                _load_filter(filter_table).contains(shard_lines["key"])
            ).select(["key", "place"])

        candidates = materialize(
            group_for_cogroup(salted_lines, "shard", "salt")
            .cogroup(group_for_cogroup(salted_filters, "shard", "salt"))
            .applyInArrow(probe_filter, lines.drop("shard").schema)
        )
        candidate_counts = candidates.groupBy("key").agg(F.count("*").alias("members"))
        owners = candidate_counts.join(self.counts.filter("documents > 1"), "key")
        with_owners = skew_join(candidates, owners, "key", by="place")
        return with_owners.filter("place.doc_id != owner").select("place.*")

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")

    def _beside_counts(self, changes: DataFrame) -> DataFrame:
        """Join each key's previous document count (`before`) and owner (`old_owner`)."""
        changes = materialize(changes)
        old_counts = join_by_id(
            self.counts, changes.select("key"), "key", "left_semi", row_bytes="64"
        )
        old_counts = old_counts.selectExpr(
            "key", "documents AS before", "owner AS old_owner"
        )
        return changes.join(old_counts, "key", "left").fillna({"before": 0})

    def _changed(self, references: DataFrame, changes: DataFrame) -> "LineIndex":
        changes = materialize(changes)
        unchanged_counts = join_by_id(
            self.counts, changes.select("key"), "key", "left_anti", "64"
        )
        counts = unchanged_counts.unionByName(
            changes.filter("documents > 0").drop("before")
        )
        filter_changes = changes.filter("(before > 1) != (documents > 1)")
        return replace(
            self._refiltered(filter_changes), references=references, counts=counts
        )

    def _with_room(self) -> "LineIndex":
        """Return this index, resharded to twice the required shard count if it is over capacity."""
        num_keys, num_shared = self.counts.selectExpr(
            "count(*)", "count_if(documents > 1)"
        ).first()
        required_shards = max(
            1, ceil(num_keys / KEYS_PER_SHARD), ceil(num_shared / SHARED_KEYS_PER_SHARD)
        )
        if required_shards <= self.shards:
            return self
        resized = replace(
            self, filters=self.filters.limit(0), shards=2 * required_shards
        )
        return resized._refiltered(self.counts.filter("documents > 1"))

    def _refiltered(self, filter_changes: DataFrame) -> "LineIndex":
        """Add newly shared keys to their filters and remove keys that are no longer shared."""

        def update_filter(
            shard: tuple[pa.Scalar, ...], keys: pa.Table, filter_table: pa.Table
        ) -> pa.Table:
            cuckoo = _load_filter(filter_table)
            cuckoo.remove(keys["key"].filter(pc.invert(keys["shared"])))
            cuckoo.add(keys["key"].filter(keys["shared"]))
            return pa.table({"shard": pa.array(shard), "slots": [cuckoo.to_bytes()]})

        keys = filter_changes.select(
            "key", F.expr("documents > 1 AS shared"), self._shard()
        )
        affected_shards = keys.select("shard").distinct()
        updated_filters = materialize(
            group_for_cogroup(keys, "shard")
            .cogroup(
                group_for_cogroup(
                    self.filters.join(affected_shards, "shard", "left_semi"), "shard"
                )
            )
            .applyInArrow(update_filter, _FILTER_SCHEMA)
        )
        unchanged_filters = self.filters.join(updated_filters, "shard", "left_anti")
        return replace(self, filters=unchanged_filters.unionByName(updated_filters))


def dedup_lines(documents: DataFrame, record_col: str = "dropped") -> DataFrame:
    """Remove lines from `text` that also appear in a document with a smaller doc_id.

    Adds or replaces `record_col`, a struct with everything `restore_lines` needs: the removed
    `lines` with their line numbers, and the original line count (`of`). Other columns pass through.
    A null text stays null, and a text with every line removed becomes empty. The owner retains all
    occurrences of a line, as does a row with a null doc_id. Duplicate rows count as one document
    and get the same result. Empty input produces empty output.
    """
    index = LineIndex.build(documents)
    return _drop_lines(documents, index.surplus_lines(index.references), record_col)


def restore_lines(deduplicated: DataFrame, record_col: str = "dropped") -> DataFrame:
    """Reinsert the removed lines into `text` and drop `record_col`."""
    removed_lines = F.col(record_col)["lines"]
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.col(record_col)["of"] - 1), removed_lines["line"]
    )
    retained_lines = F.zip_with(
        retained_indices,
        F.slice(F.split("text", "\n"), 1, F.size(retained_indices)),
        lambda i, text: F.struct(i.alias("line"), text.alias("text")),
    )
    restored_text = F.array_join(
        F.sort_array(F.concat(retained_lines, removed_lines))["text"], "\n"
    )
    return deduplicated.withColumn("text", restored_text).drop(record_col)


def compute_line_keys(documents: DataFrame) -> DataFrame:
    """Return the 128-bit `key`, doc_id and `line` number of each line that meets MIN_KEY_LENGTH."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
            keys = pc.ascii_trim_whitespace(lines.flatten())
            offsets = lines.offsets.to_numpy()
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= MIN_KEY_LENGTH
            )
            key_bytes = (
                keys.take(eligible_indices)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            row_indices = offsets_to_segment_ids(offsets)[eligible_indices]
            yield pa.record_batch(
                {
                    "key": pa.array(map(xxh3_128_digest, key_bytes), pa.binary()),
                    "doc_id": batch["doc_id"].take(row_indices),
                    "line": (eligible_indices - offsets[row_indices]).astype(np.int32),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text()).dropna(
        subset="doc_id"
    )
    return map_batches(texts, hash_lines, "key binary, doc_id long, line int")


def _count_documents_per_key(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("owner")
    )


def _load_filter(filter_table: pa.Table) -> CuckooFilter:
    return CuckooFilter(filter_table["slots"][0].as_py() if len(filter_table) else None)


def _drop_lines(
    documents: DataFrame, duplicate_lines: DataFrame, record_col: str
) -> DataFrame:
    documents = documents.drop(record_col)
    line_numbers = duplicate_lines.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias(record_col)
    )
    joined = join_by_id(
        documents, line_numbers, "doc_id", "left", f"64 + 4 * size({record_col})"
    )

    def separate_duplicates(lines: Column) -> Column:
        all_indices = F.sequence(
            F.lit(0), F.coalesce(F.array_size(lines), F.lit(1)) - 1
        )
        removed_indices = F.array_intersect(
            F.coalesce(record_col, F.array()), all_indices
        )
        retained_lines = F.transform(
            F.array_except(all_indices, removed_indices), lambda i: lines[i]
        )
        removed_lines = F.transform(
            removed_indices, lambda i: F.struct(i.alias("line"), lines[i].alias("text"))
        )
        return F.struct(
            F.when(lines.isNotNull(), F.array_join(retained_lines, "\n")).alias("text"),
            F.struct(
                F.size(all_indices).alias("of"), removed_lines.alias("lines")
            ).alias("record"),
        )

    joined = joined.withColumn(
        record_col, bind_once(F.split("text", "\n"), separate_duplicates)
    )
    result = joined.withColumns(
        {"text": F.col(record_col)["text"], record_col: F.col(record_col)["record"]}
    )
    return result.select(*get_columns(documents), record_col)
