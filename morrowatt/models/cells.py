"""Distributed tree training for keys too large for one task, matching the single-task result.

Rows are binned once and stored in batches. While a node is too large for one task, each task builds
a partial histogram of the tree's bootstrap sample, and Spark merges them to choose the split. A node
that fits in one task is a "cell": its rows are shuffled to that task, which grows the subtree locally.
Nodes of different trees with mostly the same rows form a "bundle", which receives each row only once.
All sums are integers, so the result does not depend on how rows are batched or nodes are bundled.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.models.arrow import OutputSchema, lists_to_matrix
from morrowatt.models.binning import BinnedRows, Scale, value_counts
from morrowatt.models.growth import TreeGrower
from morrowatt.models.tree_rows import PATH_TYPE, partition_rows_by_cell
from morrowatt.models.trees import LEAF, ForestSettings, TreeBuilder, find_best_splits
from morrowatt.operators.skew import join_lookup_table
from morrowatt.sources.scratch import materialize, materialize_with_metrics

# Reshuffle rows after this many levels, before a batch's histograms grow larger than its rows.
LEVELS_PER_SHUFFLE = 4
# Even with no shared rows, this many cells use only about 230 MB at the default size.
CELLS_PER_BUNDLE = 64

# A batch holds rows for the nodes of one `bundle`. The initial bundle contains every tree's root.
_BUNDLE_KEY_COLUMNS = ["forest", "bundle"]
_NODE_SCHEMA = (
    f"bundle string, tree int, cell bigint, cell_rows bigint, path {PATH_TYPE}"
)
_NUM_MINHASHES = 8


class _Batch(NamedTuple):
    slice: int
    is_first: bool
    rows: BinnedRows

    def reaching(self, nodes: list[dict]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each node's index in `nodes` and the indices of the rows routed to it."""
        scale, bins = self.rows.scale, self.rows.bins

        def get_cut_values(feature_idx: int, row_indices: np.ndarray) -> np.ndarray:
            return scale.cuts[feature_idx].take(bins[feature_idx].take(row_indices))

        return partition_rows_by_cell(
            nodes, bins.shape[1], scale.first_category, get_cut_values
        )

    def drawn(
        self, nodes: list[dict], seed: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Like `reaching`, but yield only the tree's in-bag rows, with their bootstrap weights."""
        for node_idx, row_indices in self.reaching(nodes):
            (weights,) = self.rows.draws([nodes[node_idx]["tree"]], seed, row_indices)
            in_bag = np.flatnonzero(weights > 0)
            yield node_idx, row_indices.take(in_bag), weights.take(in_bag)


def grow_in_cells(
    rows: DataFrame, keys: Sequence[str], num_categorical: int, settings: ForestSettings
) -> DataFrame:
    """Train serialized trees. `rows` needs each key's `key_rows` and label range (`least`, `most`)."""
    rows = materialize(rows.withColumn("forest", F.struct(*keys)).drop(*keys))
    first_category = len(rows.select("inputs").first()[0]) - num_categorical
    scales = materialize(_compute_scales(rows, num_categorical, settings))
    batches = materialize(_build_root_batches(rows, scales, settings))
    nodes = scales.selectExpr(
        "forest",
        "'' AS bundle",
        f"explode(sequence(0, {settings.trees - 1})) AS tree",
        "1L AS cell",
        "key_rows AS cell_rows",
        f"CAST(array() AS {PATH_TYPE}) AS path",
        "double(NULL) AS leaf",
    )
    is_oversized = f"leaf IS NULL AND cell_rows > {settings.rows_per_task}"
    metrics = {"size": nodes.count(), "crowded": True}
    subtree_dfs = []
    while metrics["crowded"]:
        for _ in range(LEVELS_PER_SHUFFLE):
            children = _split_nodes(
                batches, nodes.filter(is_oversized), metrics["size"], settings
            )
            nodes, metrics = materialize_with_metrics(
                nodes.filter(f"NOT ({is_oversized})").unionByName(children),
                crowded=f"count_if({is_oversized})",
            )
            if not metrics["crowded"]:
                break
        cells = nodes.filter(f"leaf IS NULL AND NOT ({is_oversized})")
        subtree_dfs.append(_grow_cells(batches, cells, metrics["size"], settings))
        subtree_dfs.append(
            _build_leaf_rows(nodes.filter("leaf IS NOT NULL"), first_category)
        )
        if metrics["crowded"]:
            nodes = _assign_next_bundles(
                batches, nodes.filter(is_oversized), metrics["size"], settings.trees
            )
            batches = materialize(
                _regroup_batches(batches, nodes, metrics["size"], settings)
            )
            nodes = nodes.withColumn("bundle", F.col("onward")).drop("onward")
    return reduce(DataFrame.unionByName, subtree_dfs).selectExpr(
        "forest.*", "* EXCEPT (forest)"
    )


def _compute_scales(
    rows: DataFrame, num_categorical: int, settings: ForestSettings
) -> DataFrame:
    """Fit each key's `scale` from value counts aggregated over all its rows."""
    group_cols = ["forest", "key_rows", "least", "most"]
    counts_schema = OutputSchema(rows, group_cols, "at int, value double, count bigint")
    output_schema = OutputSchema(rows, group_cols[:2], "scale binary")

    def count_values(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        column_counts = map(
            value_counts,
            [*lists_to_matrix(table["inputs"]).T, table["label"].to_numpy()],
        )
        return pa.Table.from_batches(
            counts_schema.batch(
                key[:-1],
                {"at": np.full(len(values), col_idx), "value": values, "count": counts},
            )
            for col_idx, (values, counts) in enumerate(column_counts)
        )

    def fit_scale(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("at", "ascending"), ("value", "ascending")])
        boundaries = np.flatnonzero(np.diff(table["at"].to_numpy())) + 1
        values, counts = (
            np.split(table[name].to_numpy(), boundaries) for name in ("value", "count")
        )
        column_counts = list(zip(values, counts))
        scale = Scale.fit(
            column_counts,
            key[2].as_py(),
            key[3].as_py(),
            num_categorical,
            settings.max_bins,
        )
        return pa.table(output_schema.batch(key[:2], {"scale": [scale.to_bytes()]}))

    grouped_rows = _assign_slices(rows, settings).groupBy(*group_cols, "slice")
    partial_counts = grouped_rows.applyInArrow(count_values, counts_schema.definition)
    total_counts = partial_counts.groupBy(*group_cols, "at", "value").agg(
        F.expr("sum(count) AS count")
    )
    return total_counts.groupBy(*group_cols).applyInArrow(
        fit_scale, output_schema.definition
    )


def _build_root_batches(
    rows: DataFrame, scales: DataFrame, settings: ForestSettings
) -> DataFrame:
    output_schema = OutputSchema(
        rows, ["forest"], "slice bigint, bundle string, rows binary"
    )

    def bin_rows(
        key: tuple[pa.Scalar, ...], table: pa.Table, scale_table: pa.Table
    ) -> pa.Table:
        if not len(table):
            return output_schema.arrow.empty_table()
        binned = Scale.from_bytes(scale_table["scale"][0].as_py()).bin(
            lists_to_matrix(table["inputs"]),
            table["label"].to_numpy(),
            table["row_hash"].to_numpy(),
        )
        columns = {"bundle": [""], "rows": [binned.to_bytes()]}
        return pa.table(output_schema.batch(key, columns))

    explode_slices_sql = (
        f"explode(sequence(0L, {_root_slice_count_sql(rows, settings)} - 1)) AS slice"
    )
    replicated_scales = scales.selectExpr(
        "forest", explode_slices_sql, "scale"
    ).groupBy("forest", "slice")
    grouped_rows = _assign_slices(rows, settings).groupBy("forest", "slice")
    return grouped_rows.cogroup(replicated_scales).applyInArrow(
        bin_rows, output_schema.definition
    )


def _root_slice_count_sql(rows: DataFrame, settings: ForestSettings) -> str:
    """Return SQL for a key's batch count: up to 4x the minimum if cores would otherwise be idle."""
    min_slices_sql = f"ceil(key_rows / {settings.rows_per_task})"
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return f"greatest({min_slices_sql}, least(4 * {min_slices_sql}, {num_cores}))"


def _assign_slices(rows: DataFrame, settings: ForestSettings) -> DataFrame:
    return rows.withColumn(
        "slice", F.expr(f"pmod(row_hash, {_root_slice_count_sql(rows, settings)})")
    )


def _map_bundle_nodes(
    batches: DataFrame,
    nodes: DataFrame,
    size: int,
    report: Callable[[list[dict], Iterable[_Batch]], Iterable[dict]],
    output_ddl: str,
) -> DataFrame:
    """In each partition, call `report` with a bundle's nodes and its batches in that partition."""
    output_schema = OutputSchema(nodes, ["forest"], output_ddl)

    def map_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stored = (
            batch
            for record_batch in record_batches
            for batch in record_batch.to_struct_array()
        )
        for bundle_nodes, group in groupby(stored, lambda batch: batch["nodes"]):
            for record in report(bundle_nodes.as_py(), map(_read_batch, group)):
                yield pa.RecordBatch.from_pylist([record], output_schema.arrow)

    node_lists = nodes.groupBy(*_BUNDLE_KEY_COLUMNS).agg(
        F.collect_list(F.struct(*nodes.columns)).alias("nodes")
    )
    first_slices = batches.groupBy(*_BUNDLE_KEY_COLUMNS).agg(
        F.expr("min(slice) AS first_slice")
    )
    joined_df = join_lookup_table(
        batches,
        node_lists.join(first_slices, _BUNDLE_KEY_COLUMNS),
        _BUNDLE_KEY_COLUMNS,
        spread_by="slice",
        size=size,
    )
    return joined_df.mapInArrow(map_partition, output_schema.definition)


def _read_batch(stored: pa.StructScalar) -> _Batch:
    slice_id, first_slice_id, rows = (
        stored[name].as_py() for name in ("slice", "first_slice", "rows")
    )
    return _Batch(slice_id, slice_id == first_slice_id, BinnedRows.from_bytes([rows]))


def _compress_prefix_sums(sums: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress prefix sums. The mostly zero bytes compress well."""
    return zlib.compress(
        np.diff(sums.ravel(), prepend=0)[:, None].view(np.uint8).T.tobytes(), 1
    )


def _decompress_prefix_sums(payload: bytes) -> np.ndarray:
    deltas = np.frombuffer(zlib.decompress(payload), np.uint8).reshape(8, -1).T
    return deltas.copy().view(np.int64).cumsum()


def _split_nodes(
    batches: DataFrame, nodes: DataFrame, size: int, settings: ForestSettings
) -> DataFrame:
    """Return each node's two children, or the node with its `leaf` value if it cannot be split."""
    output_schema = OutputSchema(nodes, ["forest"], f"{_NODE_SCHEMA}, leaf double")

    def build_histograms(
        bundle_nodes: list[dict], local_batches: Iterable[_Batch]
    ) -> Iterator[dict]:
        histograms = [0] * len(bundle_nodes)
        scale_bytes = None
        for batch in local_batches:
            builder = TreeBuilder(batch.rows, settings)
            scale_bytes = builder.scale.to_bytes() if batch.is_first else scale_bytes
            for node_idx, row_indices, weights in batch.drawn(
                bundle_nodes, settings.seed
            ):
                histograms[node_idx] += builder.histogram(row_indices, weights)
        for node, histogram in zip(bundle_nodes, histograms):
            yield node | {
                "report": _compress_prefix_sums(histogram),
                "scale": scale_bytes,
            }

    def choose_split(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histogram = 0
        for node in (
            node for record_batch in record_batches for node in record_batch.to_pylist()
        ):
            histogram = histogram + _decompress_prefix_sums(node["report"]).reshape(
                3, 1, -1
            )
            if node["scale"]:
                scale = Scale.from_bytes(node["scale"])
        left = histogram[..., :-1]
        total = histogram[..., -1:]
        (best_bin,), (gain,) = find_best_splits(
            left, total, settings.min_leaf_rows, scale.unit
        )
        num_rows, weight_sum, label_sum = total.ravel()
        if gain > 0 and len(node["path"]) < settings.max_depth:
            split = {
                "input": scale.input[best_bin],
                "value": scale.value[best_bin],
                "gain": gain,
            }
            left_cell = 2 * node["cell"]
            path = [*node["path"], split]
            left_rows = left[0, 0, best_bin]
            zero_gain_path = [step | {"gain": 0.0} for step in path]
            output_nodes = [
                node | {"cell": left_cell, "cell_rows": left_rows, "path": path},
                node
                | {
                    "cell": left_cell + 1,
                    "cell_rows": num_rows - left_rows,
                    "path": zero_gain_path,
                },
            ]
        else:
            output_nodes = [node | {"leaf": scale.mean(label_sum, weight_sum)}]
        yield pa.RecordBatch.from_pylist(output_nodes, output_schema.arrow)

    histograms_df = _map_bundle_nodes(
        batches,
        nodes,
        size,
        build_histograms,
        f"{_NODE_SCHEMA}, report binary, scale binary",
    )
    return histograms_df.groupBy("forest", "tree", "cell").applyInArrow(
        choose_split, output_schema.definition
    )


def _assign_next_bundles(
    batches: DataFrame, nodes: DataFrame, size: int, max_nodes: int
) -> DataFrame:
    """Add `onward`, each node's next bundle, with at most `max_nodes` nodes per bundle.

    Nodes are sorted by a MinHash sketch of their rows, so overlapping nodes tend to share a bundle.
    """

    def compute_sketches(
        bundle_nodes: list[dict], local_batches: Iterable[_Batch]
    ) -> Iterator[dict]:
        for batch in (batch for batch in local_batches if batch.is_first):
            for node_idx, row_indices in batch.reaching(bundle_nodes):
                yield bundle_nodes[node_idx] | {
                    "sketch": np.sort(batch.rows.hashes[row_indices])[:_NUM_MINHASHES]
                }

    sketches_df = _map_bundle_nodes(
        batches,
        nodes,
        size,
        compute_sketches,
        f"{_NODE_SCHEMA}, leaf double, sketch array<bigint>",
    )
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(_BUNDLE_KEY_COLUMNS)} ORDER BY sketch, tree, cell)"
    next_bundle_sql = f"bundle || '/' || string(({rank_sql} - 1) DIV {max_nodes})"
    return materialize(
        sketches_df.selectExpr("* EXCEPT (sketch)", f"{next_bundle_sql} AS onward")
    )


def _pieces(batches: DataFrame, nodes: DataFrame, size: int, seed: int) -> DataFrame:
    """Split each batch into one chunk per next `bundle`, with the rows in-bag for any of its nodes."""

    def split_batches(
        bundle_nodes: list[dict], local_batches: Iterable[_Batch]
    ) -> Iterator[dict]:
        next_bundles = {node["onward"] for node in bundle_nodes}
        for batch in local_batches:
            masks = {
                bundle: np.zeros(len(batch.rows.units), bool) for bundle in next_bundles
            }
            for node_idx, row_indices, _ in batch.drawn(bundle_nodes, seed):
                masks[bundle_nodes[node_idx]["onward"]][row_indices] = True
            batch_key = {"forest": bundle_nodes[0]["forest"], "slice": batch.slice}
            for bundle, mask in masks.items():
                if len(row_indices := np.flatnonzero(mask)):
                    rows = batch.rows.take(row_indices).to_bytes()
                    yield batch_key | {
                        "bundle": bundle,
                        "row_count": len(row_indices),
                        "rows": rows,
                    }

    output_ddl = "bundle string, slice bigint, row_count bigint, rows binary"
    return _map_bundle_nodes(batches, nodes, size, split_batches, output_ddl)


def _regroup_batches(
    batches: DataFrame, nodes: DataFrame, size: int, settings: ForestSettings
) -> DataFrame:
    """Shuffle rows into new batches that each belong to a single `onward` bundle."""
    output_schema = OutputSchema(
        nodes, ["forest"], "bundle string, slice bigint, rows binary"
    )
    max_node_rows, num_bundles = nodes.selectExpr(
        "max(cell_rows)", "count(DISTINCT forest, onward)"
    ).first()
    num_buckets = -(-max_node_rows // settings.rows_per_task)

    def merge_chunks(
        key: tuple[pa.Scalar, ...], record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for record_batch in record_batches
            for chunk in record_batch.to_pylist()
        )
        slice_ids = count(key[2].as_py(), num_buckets)
        for slice_id, rows in zip(slice_ids, _filled(chunks, settings.rows_per_task)):
            yield output_schema.batch(
                key[:2], {"slice": [slice_id], "rows": [rows.to_bytes()]}
            )

    chunks_df = _pieces(batches, nodes, size, settings.seed)
    group_cols = [*_BUNDLE_KEY_COLUMNS, "slice"]
    bucketed_df = chunks_df.withColumn("slice", F.expr(f"pmod(slice, {num_buckets})"))
    grouped_chunks = bucketed_df.repartition(
        num_bundles * num_buckets, *group_cols
    ).groupBy(*group_cols)
    return grouped_chunks.applyInArrow(merge_chunks, output_schema.definition)


def _filled(chunks: Iterable[dict], max_rows: int) -> Iterator[BinnedRows]:
    """Coalesce consecutive chunks while their combined row count is at most `max_rows`."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        if buffer and num_rows + chunk["row_count"] > max_rows:
            yield BinnedRows.from_bytes(buffer)
            buffer, num_rows = [], 0
        buffer.append(chunk["rows"])
        num_rows += chunk["row_count"]
    yield BinnedRows.from_bytes(buffer)


def _grow_cells(
    batches: DataFrame, cells: DataFrame, size: int, settings: ForestSettings
) -> DataFrame:
    grower = TreeGrower(cells, ["forest"], settings)

    def grow_subtrees(
        key: tuple[pa.Scalar, ...], record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        records = [
            record
            for record_batch in record_batches
            for record in record_batch.to_pylist()
        ]
        bundle_nodes = [record for record in records if not record["rows"]]
        rows = BinnedRows.from_bytes(
            record.pop("rows") for record in records if record["rows"]
        )
        for node_idx, row_indices, _ in _Batch(0, True, rows).drawn(
            bundle_nodes, settings.seed
        ):
            tree, cell, path = (
                bundle_nodes[node_idx][name] for name in ("tree", "cell", "path")
            )
            subtree_table = grower.start(
                key[:1], rows.take(row_indices), range(tree, tree + 1), cell, path
            )
            yield from subtree_table.to_batches()

    cells = _assign_next_bundles(batches, cells, size, CELLS_PER_BUNDLE)
    bundled_cells = cells.selectExpr(
        "forest", "onward AS bundle", "tree", "cell", "path"
    )
    combined_df = _pieces(batches, cells, size, settings.seed).unionByName(
        bundled_cells, True
    )
    # Use extra partitions so that bundles rarely hash to the same one.
    num_partitions = (
        1 + 3 * bundled_cells.select(*_BUNDLE_KEY_COLUMNS).distinct().count()
    )
    bundles = combined_df.repartition(num_partitions, *_BUNDLE_KEY_COLUMNS).groupBy(
        *_BUNDLE_KEY_COLUMNS
    )
    return grower.finish(bundles.applyInArrow(grow_subtrees, grower.output.definition))


def _build_leaf_rows(nodes: DataFrame, first_category: int) -> DataFrame:
    return nodes.selectExpr(
        "forest",
        "cell",
        "tree",
        f"{first_category} AS first_category",
        "path",
        f"array({LEAF}S) AS input",
        "array(leaf) AS value",
        "array(0) AS child",
        "array(0D) AS gain",
    )
