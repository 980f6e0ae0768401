"""Random forest regression with one model per key, trained and scored in shared Spark jobs.

A forest is stored as a table of trees; see `tree_rows`. Each tree is trained from the root on its
own bootstrap sample, with row weights derived from a hash of the row and the tree. A key that fits
in one task is trained in memory, with its trees split across several tasks if it is large. Keys
that do not fit use the distributed training in `cells`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.models.arrow import OutputSchema, lists_to_matrix, split_batch_by_keys
from morrowatt.models.binning import Scale, value_counts
from morrowatt.models.cells import grow_in_cells
from morrowatt.models.growth import TreeGrower
from morrowatt.models.tree_rows import aggregate_tree_predictions, compute_gain_shares
from morrowatt.models.trees import LEAF, ForestSettings
from morrowatt.operators.skew import join_lookup_table
from morrowatt.sources.scratch import materialize, materialize_with_metrics

DEFAULT_FOREST_SETTINGS = ForestSettings()
# Approximate tree rows per prediction task. Each was trained on at most `rows_per_task` rows.
TREE_ROWS_PER_TASK = 2_000

# Deterministic row identifier within a key.
_ROW_HASH_SQL = "xxhash64(load_area, ts) AS row_hash"
_VOTE_COLUMNS = ("votes", "vote_sum", "least_vote", "most_vote")

# Training time is slightly superlinear in a key's row count, because the trees get deeper.
_WORK_EXPONENT = 1.3
_MIN_TASKS_PER_CORE, _MAX_TASKS_PER_CORE = 4, 50
_MIN_ROWS_PER_TASK = 1_000
# Trees are replicated to every row slice, so a forest with several shards uses fewer, larger slices.
_MAX_SLICE_FACTOR = 4


@dataclass(frozen=True)
class Forests:
    """A table of trees holding one forest per distinct value of the `keys` columns.

    `whole_trees` is the number of trees per forest, if every tree is known to be stored in a single
    row. When it is set, each operation scans `trees` only once.
    """

    keys: tuple[str, ...]
    trees: DataFrame
    whole_trees: int | None = None

    def predict(
        self,
        rows: DataFrame,
        rows_per_task: int = DEFAULT_FOREST_SETTINGS.rows_per_task,
    ) -> DataFrame:
        """Replace `inputs` with the forest's `prediction`, dropping rows whose key has no forest.

        Each task scores one `slice` of a key's rows against one shard (`share`) of its trees.
        """
        passthrough_cols = [name for name in rows.columns if name != "inputs"]
        output_schema = OutputSchema(
            rows,
            passthrough_cols,
            ", ".join(f"{name} double" for name in _VOTE_COLUMNS),
        )

        def predict_tile(batch: pa.Table, forest: pa.Table) -> pa.Table:
            if not batch.num_rows or not forest.num_rows:
                return output_schema.arrow.empty_table()
            columns = [
                *batch.select(passthrough_cols).columns,
                *aggregate_tree_predictions(forest, lists_to_matrix(batch["inputs"])),
            ]
            return pa.table(columns, output_schema.arrow.names).cast(
                output_schema.arrow
            )

        tiled_rows_df, tiled_trees_df, max_shards = _build_prediction_tiles(
            rows, self, rows_per_task
        )
        group_cols = [*self.keys, "slice", "share"]
        cogrouped = tiled_rows_df.groupBy(*group_cols).cogroup(
            tiled_trees_df.groupBy(*group_cols)
        )
        votes_df = cogrouped.applyInArrow(predict_tile, output_schema.definition)
        if max_shards > 1:
            aggregations = zip((F.sum, F.sum, F.min, F.max), _VOTE_COLUMNS)
            votes_df = votes_df.groupBy(*passthrough_cols).agg(
                *(agg_fn(name).alias(name) for agg_fn, name in aggregations)
            )
        clamped_mean_sql = "least(greatest(vote_sum / votes, least_vote), most_vote)"
        return votes_df.selectExpr(
            *passthrough_cols, f"{clamped_mean_sql} AS prediction"
        )

    def importances(self) -> DataFrame:
        """Return each feature's share of a tree's total gain, averaged over trees with a split.

        A categorical feature has one row per `level` used in a split. Unused features are omitted.
        """
        keys_sql = ", ".join(self.keys)
        shares_df = _whole_tree_gain_shares(self.trees.filter("cell = 1"), self.keys)
        if self.whole_trees is None:
            shares_df = shares_df.union(
                _cell_gain_shares(self.trees.filter("cell > 1"), self.keys)
            )
        totals_df = shares_df.groupBy(*self.keys, "input", "level").agg(
            F.expr("sum(share) AS share")
        )
        return totals_df.selectExpr(
            "* EXCEPT (share)",
            f"share / sum(share) OVER (PARTITION BY {keys_sql}) AS importance",
        )


def fit_forests(
    rows: DataFrame,
    keys: Sequence[str],
    num_categorical: int,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    single_use: bool = False,
) -> Forests:
    """Fit one forest per key to predict `label` from `inputs`.

    The last `num_categorical` inputs are categorical. `load_area` and `ts` identify a row within
    its key. A forest depends only on its own rows and its size, not on row order, other keys,
    `rows_per_task` or cluster size.

    With `single_use`, trees are trained lazily by the job that reads them instead of being
    materialized first, provided that no key exceeds `rows_per_task`.
    """
    examples_df = rows.selectExpr(*keys, _ROW_HASH_SQL, "label", "inputs")
    fits_in_task = f"key_rows <= {settings.rows_per_task}"
    key_stats_df, metrics = materialize_with_metrics(
        examples_df.groupBy(*keys).agg(
            *map(
                F.expr,
                ("count(*) AS key_rows", "min(label) AS least", "max(label) AS most"),
            )
        ),
        large=f"count_if(NOT {fits_in_task})",
        work=f"coalesce(sum(pow(key_rows, {_WORK_EXPONENT})) FILTER (WHERE {fits_in_task}), 0)",
    )
    joined_df = join_lookup_table(
        examples_df, key_stats_df, keys, spread_by="row_hash", size=metrics["size"]
    )
    trees = _grow_whole_trees(
        joined_df.filter(fits_in_task), keys, num_categorical, settings, metrics["work"]
    )
    if metrics["large"]:
        oversized_df = joined_df.filter(f"NOT {fits_in_task}")
        trees = trees.unionByName(
            grow_in_cells(oversized_df, keys, num_categorical, settings)
        )
        return Forests(tuple(keys), materialize(trees))
    return Forests(
        tuple(keys), trees if single_use else materialize(trees), settings.trees
    )


def _whole_tree_gain_shares(trees: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum gain shares before the shuffle, since a whole tree's total gain is known from its row."""
    output_schema = OutputSchema(
        trees, [*keys], "input smallint, level double, share double"
    )

    def sum_gain_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (
            group for batch in batches for group in split_batch_by_keys(batch, keys)
        ):
            yield output_schema.batch(
                tuple(group[name][0] for name in keys), compute_gain_shares(group)
            )

    nodes_df = trees.select(*keys, "first_category", "input", "value", "gain")
    return nodes_df.mapInArrow(sum_gain_shares, output_schema.definition)


def _cell_gain_shares(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute gain shares for trees that are stored across multiple rows."""
    explode_nodes_sql = "inline(path || arrays_zip(input, value, gain))"
    nodes_df = cells_df.selectExpr(*keys, "tree", "first_category", explode_nodes_sql)
    level = F.expr("if(input >= first_category, value, NULL)")
    splits_df = nodes_df.filter(f"input != {LEAF}").withColumn("level", level)
    gains_df = splits_df.groupBy(*keys, "tree", "input", "level").agg(
        F.expr("sum(gain) AS gain")
    )
    total_gain_sql = f"sum(gain) OVER (PARTITION BY {', '.join(keys)}, tree)"
    return gains_df.selectExpr(
        *keys, "input", "level", f"gain / {total_gain_sql} AS share"
    )


def _grow_whole_trees(
    rows: DataFrame,
    keys: Sequence[str],
    num_categorical: int,
    settings: ForestSettings,
    work: float,
) -> DataFrame:
    """Train each key's trees in memory, assigning a range of tree IDs to each `part`."""
    grower = TreeGrower(rows, keys, settings)

    def grow_part(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        part, num_parts, _ = (value.as_py() for value in key[-3:])
        features = lists_to_matrix(table["inputs"])
        labels = table["label"].to_numpy()
        column_counts = [value_counts(column) for column in (*features.T, labels)]
        scale = Scale.fit(
            column_counts,
            labels.min(),
            labels.max(),
            num_categorical,
            settings.max_bins,
        )
        binned_rows = scale.bin(features, labels, table["row_hash"].to_numpy())
        tree_ids = range(
            settings.trees * part // num_parts, settings.trees * (part + 1) // num_parts
        )
        return grower.start(key[:-3], binned_rows, tree_ids)

    grouped = _partition_by_workload(rows, keys, settings.trees, work).groupBy(
        *keys, "part", "parts", "task"
    )
    return grower.finish(grouped.applyInArrow(grow_part, grower.output.definition))


def _partition_by_workload(
    rows: DataFrame, keys: Sequence[str], trees: int, work: float
) -> DataFrame:
    """Distribute keys across tasks, replicating any that exceeds one task's workload into parts."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    full_size_tasks = work / DEFAULT_FOREST_SETTINGS.rows_per_task**_WORK_EXPONENT
    target_tasks = min(
        max(full_size_tasks, _MIN_TASKS_PER_CORE * num_cores),
        _MAX_TASKS_PER_CORE * num_cores,
    )
    work_per_task = max(work / target_tasks, _MIN_ROWS_PER_TASK**_WORK_EXPONENT)
    num_tasks = max(1, round(work / work_per_task))
    num_parts_sql = (
        f"least(ceil(pow(key_rows, {_WORK_EXPONENT}) / {work_per_task}D), {trees})"
    )
    replicated_df = rows.selectExpr(
        "* EXCEPT (key_rows, least, most)", f"{num_parts_sql} AS parts"
    ).withColumn("part", F.expr("explode(sequence(0L, parts - 1))"))
    # Assign a key's parts to consecutive tasks; hash partitioning could make them collide.
    task_id = F.expr(f"int(pmod(hash({', '.join(keys)}) + part, {num_tasks}))")
    return replicated_df.withColumn("task", task_id).repartitionById(num_tasks, "task")


def _build_prediction_tiles(
    rows: DataFrame, forests: Forests, rows_per_task: int
) -> tuple[DataFrame, DataFrame, int]:
    """Bucket rows by `slice` and trees by `share`, replicating each across the other's buckets.

    Return the tiled rows, the tiled trees and the maximum number of tree shards for any key.
    """
    trees, keys = forests.trees, [*forests.keys]
    counts_df = rows.groupBy(*keys).count()
    if forests.whole_trees is None:
        counts_df = counts_df.join(
            trees.groupBy(*keys).agg(F.expr("count(*) AS tree_rows")), keys
        )
    else:
        counts_df = counts_df.withColumn("tree_rows", F.lit(forests.whole_trees))
    key_stats_df, metrics = materialize_with_metrics(
        counts_df.withColumn(
            "shares", F.expr(f"ceil(tree_rows / {TREE_ROWS_PER_TASK})")
        ),
        all_rows="coalesce(sum(count), 0)",
        most_shares="coalesce(max(shares), 0)",
    )
    rows_per_core = (
        metrics["all_rows"] // rows.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_slice = min(max(rows_per_core, _MIN_ROWS_PER_TASK), rows_per_task)
    num_slices_sql = (
        f"ceil(count / ({rows_per_slice} * least(shares, {_MAX_SLICE_FACTOR})))"
    )
    bucket_counts_df = key_stats_df.selectExpr(
        *keys, "shares", f"{num_slices_sql} AS slices"
    )

    def assign_tiles(
        df: DataFrame, hash_cols: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        return join_lookup_table(
            df, bucket_counts_df, keys, spread_by=hash_cols, size=metrics["size"]
        ).selectExpr(
            "* EXCEPT (slices, shares)",
            f"pmod(xxhash64({hash_cols}), {bucket_col}s) AS {bucket_col}",
            f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
        )

    return (
        assign_tiles(rows, "load_area, ts", "slice", "share"),
        assign_tiles(trees.drop("gain"), "tree, cell", "share", "slice"),
        metrics["most_shares"],
    )
