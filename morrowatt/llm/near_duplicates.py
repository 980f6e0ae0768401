"""Near-duplicate clustering with LSH on SetSketch registers, without materializing candidate pairs.

1. Sketch each text. Documents with identical shingle sets are collapsed to one representative.
2. Assign representatives to the same bucket if they match on all registers of a band.
3. Partition those that share any bucket into bounded-size blocks, co-locating bucket members.
4. Compare documents in tiles, each covering a pair of blocks. Candidates (documents that share a
   bucket) that are not yet connected are prefiltered by estimated similarity, then verified against
   their full shingle sets.

The first pass compares each document with the pivot (smallest doc_id) of each of its buckets, which
connects a large cluster of near-duplicates at linear cost. The second pass compares all candidates
that are still in different components. Bucket sizes are not capped, so the components match those
from checking every candidate pair. Only a large group that shares buckets without being connected
still costs one tile per pair of its blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from morrowatt.llm.batches import (
    build_binary_array,
    map_column,
    lengths_to_offsets,
    segment_sums,
    slice_batches,
    flatten_text_bytes,
    sanitize_text,
)
from morrowatt.llm.components import connected_components
from morrowatt.llm.joins import broadcast_if_small, skew_join
from morrowatt.llm.ordering import with_exclusive_prefix_sum
from morrowatt.llm.set_sketch import (
    estimate_similarity,
    compute_shingle_sets,
    sketch_sets,
)
from morrowatt.sources.scratch import materialize, materialize_with_metrics

# Fixed per-row memory overhead of sketching, expressed as equivalent bytes of text.
_SKETCH_ROW_COST = 2048


@dataclass(frozen=True)
class NearDuplicateSettings:
    """LSH settings. The default bands miss a pair at 80% similarity with probability 5e-6."""

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_registers: int = 6
    block_documents: int = 1024
    block_shingles: int = 1 << 20

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_estimate(self) -> float:
        """Prefilter cutoff for estimated similarity: five standard errors below the threshold."""
        threshold = self.min_percent / 100
        return threshold - 5 * (threshold * (1 - threshold) / self.registers) ** 0.5


def cluster_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return doc_id, `n_shingles`, `component_id` and `kept` per row of `documents` (doc_id, text).

    Documents are connected if their shingle sets have a Jaccard similarity of at least
    `min_percent`. `component_id` is the smallest doc_id in the connected component, and only that
    document is marked `kept`. Null texts and texts without words never match. Duplicate rows get the
    same result. Rows with a null doc_id never match and are kept. Empty input produces empty output.
    """
    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    sketches = materialize(sketch_documents(texts, settings))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicate_groups = (
        valid_sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("parent"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    duplicates = skew_join(valid_sketches, duplicate_groups, "fingerprint", by="doc_id")
    duplicates = materialize(
        duplicates.filter("doc_id > parent").select("doc_id", "parent")
    )
    representatives = valid_sketches.join(
        broadcast_if_small(duplicates), "doc_id", "left_anti"
    )
    roots = _find_components(
        representatives, texts, duplicates.toDF("node", "parent"), settings
    )
    return sketches.join(
        broadcast_if_small(roots.toDF("doc_id", "root")), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def sketch_documents(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return doc_id, `n_shingles`, a 128-bit shingle set `fingerprint` and `registers` per row."""

    def sketch_batch(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(texts, settings.shingle_words)
        registers = sketch_sets(shingle_sets, settings.registers)
        return [
            pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
            pa.array(
                [xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
            ),
            build_binary_array(
                registers, np.arange(len(shingle_sets) + 1) * registers[0].nbytes
            ),
        ]

    sketch_schema = "n_shingles long, fingerprint binary, registers binary"
    texts = documents.select("doc_id", sanitize_text())
    return map_column(
        texts, "text", sketch_batch, sketch_schema, row_cost=_SKETCH_ROW_COST
    )


def _find_components(
    sketches: DataFrame,
    texts: DataFrame,
    known_edges: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Map each connected document (`node`) to the smallest doc_id in its component (`parent`)."""
    members = _get_bucket_members(sketches, settings)
    blocks = broadcast_if_small(_assign_blocks(members, settings))
    registers = sketches.select("doc_id", "registers").join(blocks, "doc_id")
    candidates = materialize(
        texts.join(blocks, "doc_id", "left_semi").join(registers, "doc_id")
    )
    members = members.join(blocks, "doc_id")

    def find_edges(assignments: DataFrame) -> DataFrame:
        """Find edges per tile. Assignments pair a doc_id and `component` with an `other` block."""
        tile_rows = candidates.join(assignments.distinct(), "doc_id").withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        return tile_rows.groupBy("low", "high").applyInArrow(
            lambda tile: _find_tile_edges(tile, settings), "node long, parent long"
        )

    components = connected_components(
        known_edges.union(find_edges(_assign_pivot_tiles(members, blocks)))
    )
    with_roots = members.join(
        broadcast_if_small(components.toDF("doc_id", "root")), "doc_id", "left"
    )
    unresolved_groups, metrics = materialize_with_metrics(
        _find_unresolved_groups(
            with_roots.withColumn("component", F.coalesce("root", "doc_id"))
        )
    )
    if metrics["size"]:
        new_edges, metrics = materialize_with_metrics(
            find_edges(_assign_cross_block_tiles(unresolved_groups))
        )
    return (
        connected_components(components.union(new_edges))
        if metrics["size"]
        else components
    )


def _get_bucket_members(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the members of all non-singleton buckets, with each bucket's `size` and `pivot`."""
    band_bytes = 2 * settings.band_registers
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(settings.bands)
    )
    banded = sketches.select(
        "doc_id", "n_shingles", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = buckets.filter("size > 1").withColumn("members", F.col("size"))
    return materialize(skew_join(banded, shared_buckets, "bucket", by="doc_id"))


def _assign_blocks(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Assign each document a `block`. Sorting by its largest bucket co-locates likely matches."""
    min_weight = F.lit(settings.block_shingles // settings.block_documents)
    weighted_docs = members.groupBy("doc_id").agg(
        F.max(F.struct("size", "pivot"))["pivot"].alias("home"),
        F.greatest(F.max("n_shingles"), min_weight).alias("weight"),
    )
    ordered = with_exclusive_prefix_sum(weighted_docs, ["home", "doc_id"], "weight")
    return ordered.selectExpr(
        "doc_id", f"before div {settings.block_shingles} AS block"
    )


def _assign_pivot_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign tiles so that each document is compared with its buckets' pivots.

    As a result, it is also compared with all of its candidates in the same block.
    """
    doc_pivots = materialize(members.select("doc_id", "block", "pivot").distinct())
    pivots = doc_pivots.groupBy("pivot").agg(F.count("*").alias("members"))
    pivots = pivots.join(blocks.toDF("pivot", "other"), "pivot")
    return skew_join(doc_pivots, pivots, "pivot", by="doc_id").selectExpr(
        "stack(2, doc_id, doc_id, other, pivot, pivot, block) AS (doc_id, component, other)"
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Group members by (bucket, block) for buckets that span multiple blocks and components.

    `guests` lists the group's members. `only` is its component if it has exactly one, else null.
    `strange` is true if any member is outside the bucket's dominant (`prevailing`) component, which
    is approximated by the component of a member sampled by hash.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AND min(block) < max(block) AS mixed"),
        F.expr("min_by(component, xxhash64(doc_id)) AS prevailing"),
        F.expr("count(*) AS members"),
    )
    unresolved_members = skew_join(
        members, bucket_stats.filter("mixed"), "bucket", by="doc_id"
    )
    return unresolved_members.groupBy("bucket", "block").agg(
        F.expr("if(min(component) = max(component), min(component), NULL) AS only"),
        F.expr("any(component != prevailing) AS strange"),
        F.expr("collect_set(struct(doc_id, component)) AS guests"),
    )


def _assign_cross_block_tiles(groups: DataFrame) -> DataFrame:
    """Assign tiles so that candidates in different blocks and components are compared.

    Two groups are paired only if at least one has a member outside the dominant component
    (`strange`), so a single outlier among many duplicates costs linear work.
    """
    outlier_groups = groups.filter("strange").selectExpr(
        "bucket", "block AS other", "only AS other_only"
    )
    symmetric_pairs_expr = (
        "stack(2, block, other, other_only, other, block, only) AS (block, other, met)"
    )
    block_pairs = (
        groups.join(outlier_groups, "bucket")
        .filter("block != other AND coalesce(only != other_only, true)")
        .filter("block < other OR NOT strange")
        .selectExpr("bucket", symmetric_pairs_expr)
    )
    assignments = block_pairs.join(groups, ["bucket", "block"]).select(
        F.inline("guests"), "other", "met"
    )
    return assignments.filter("NOT component <=> met").drop("met")


def _find_tile_edges(tile: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    """Return verified edges that merge a tile's components; there are fewer edges than documents."""
    shingle_sets, num_distinct = _index_shingles(tile, settings.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_mask = np.zeros(num_distinct, np.uint8)

    sketches = (
        flatten_text_bytes(tile["registers"].combine_chunks())[0]
        .view("<u2")
        .reshape(len(shingle_sets), -1)
    )
    shares_bucket = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    for band in sketches.view(f"V{2 * settings.band_registers}").T:
        bucket_ids = np.unique(band, return_inverse=True)[1].astype(np.int32)
        shares_bucket |= bucket_ids[:, None] == bucket_ids

    components = tile["component"].to_numpy().copy()
    edges = []
    for row, row_shingles in enumerate(shingle_sets):
        candidates = np.flatnonzero(
            shares_bucket[row, :row] & (components[:row] != components[row])
        )
        if not len(candidates) or not len(row_shingles):
            continue
        estimates = estimate_similarity(
            sketches[row], len(row_shingles), sketches[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= settings.least_estimate]
        if not len(candidates):
            continue
        shingle_mask[row_shingles] = 1
        hits = shingle_mask.take(
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        )
        shingle_mask[row_shingles] = 0
        overlaps = segment_sums(hits, lengths_to_offsets(sizes[candidates]), np.int64)
        is_match = 100 * overlaps >= settings.min_percent * (
            len(row_shingles) + sizes[candidates] - overlaps
        )
        root, *merged_components = np.unique(
            components[[row, *candidates[is_match]]]
        ).tolist()
        edges += [(component, root) for component in merged_components]
        components[np.isin(components, merged_components)] = root
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "parent"]
    )


def _index_shingles(tile: pa.Table, shingle_words: int) -> tuple[list[np.ndarray], int]:
    """Return each text's shingles as dense 0-based IDs, and the tile's distinct shingle count."""
    batches = slice_batches(tile.to_batches(), "text")
    shingle_sets = [
        shingles
        for batch in batches
        for shingles in compute_shingle_sets(batch["text"], shingle_words)
    ]
    distinct_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    split_offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[
        1:-1
    ]
    return np.split(shingle_ids.astype(np.int32), split_offsets), len(distinct_shingles)
