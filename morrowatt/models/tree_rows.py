"""Tabular representation of decision trees.

A row holds a whole tree or, for a key too large for one task, the subtree rooted at one cell.
Cells use binary heap numbering: the root is 1, and the children of `c` are `2c` and `2c + 1`.
`path` lists the splits from the root to the cell. To avoid double counting, a split's gain is
stored only in the leftmost row below it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from morrowatt.models.arrow import OutputSchema, flatten_lists
from morrowatt.models.trees import LEAF, Trees

PATH_TYPE = "array<struct<input: smallint, value: double, gain: double>>"
NODE_COLUMNS = (
    "input array<smallint>, value array<double>, child array<int>, gain array<double>"
)
TREE_COLUMNS = (
    f"cell bigint, tree int, first_category int, path {PATH_TYPE}, {NODE_COLUMNS}"
)


def serialize_trees(
    output_schema: OutputSchema,
    key: tuple[pa.Scalar, ...],
    tree_batches: Iterable[tuple[range, Trees]],
    first_category: int,
    cell: int = 1,
    path: Sequence[dict] = (),
) -> pa.Table:
    """Convert one key's trees, all rooted at the same cell, to an Arrow table of tree rows."""
    common_fields = {"cell": cell, "first_category": first_category, "path": path}
    batches = []
    for tree_ids, trees in tree_batches:
        offsets = pa.array(trees.starts, pa.int32())
        node_columns = {
            field: pa.ListArray.from_arrays(offsets, getattr(trees, field))
            for field in Trees._fields[1:]
        }
        header = {
            name: pa.array(
                [value] * len(tree_ids), output_schema.arrow.field(name).type
            )
            for name, value in common_fields.items()
        }
        batches.append(
            output_schema.batch(key, {"tree": list(tree_ids)} | header | node_columns)
        )
    return pa.Table.from_batches(batches, output_schema.arrow).combine_chunks()


def partition_rows_by_cell(
    cells: Sequence[dict],
    num_rows: int,
    first_category: int,
    get_feature_values: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell's index in `cells` with the indices of the rows that match its `path`.

    Common path prefixes are evaluated only once, even across trees.
    """
    prefix, row_stack = [], [np.arange(num_rows)]
    for splits, cell_idx in sorted(
        (_get_path_splits(cell), cell_idx) for cell_idx, cell in enumerate(cells)
    ):
        while prefix != splits[: len(prefix)]:
            del prefix[-1], row_stack[-1]
        for feature, split_value, is_right in splits[len(prefix) :]:
            values = get_feature_values(feature, row_stack[-1])
            goes_right = (
                values != split_value
                if feature >= first_category
                else values > split_value
            )
            row_stack.append(row_stack[-1].compress(goes_right == is_right))
        prefix = splits
        yield cell_idx, row_stack[-1]


def _get_path_splits(cell: dict) -> list[tuple[int, float, bool]]:
    """Return (feature index, split value, is right branch) for each split above a cell."""
    branch_bits = f"{cell['cell']:b}"[1:]
    return [
        (split["input"], split["value"], bit == "1")
        for split, bit in zip(cell["path"], branch_bits)
    ]


def compute_gain_shares(trees: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return the gain `share` per `input` and categorical `level`, summed over whole trees."""
    node_counts = pc.list_value_length(trees["input"]).to_numpy()
    feature, value, gain = (
        flatten_lists(trees[name]) for name in ("input", "value", "gain")
    )
    split_idx = np.flatnonzero(feature != LEAF)
    tree_idx = np.repeat(np.arange(len(node_counts)), node_counts)[split_idx]
    feature = feature[split_idx]
    share = gain[split_idx] / np.bincount(tree_idx, gain[split_idx])[tree_idx]
    first_category = trees["first_category"][0].as_py()
    split_levels = np.where(feature >= first_category, value[split_idx], 0)
    levels = np.unique(np.append(split_levels, 0))
    share_totals = np.bincount(
        feature.astype(np.intp) * len(levels) + levels.searchsorted(split_levels), share
    )
    used_features, level = np.divmod(
        nonzero_idx := np.flatnonzero(share_totals), len(levels)
    )
    level = np.ma.array(levels[level], mask=used_features < first_category)
    return {"input": used_features, "level": level, "share": share_totals[nonzero_idx]}


def aggregate_tree_predictions(
    forest: pa.Table, features: np.ndarray
) -> list[np.ndarray]:
    """Return the count, sum, min and max of the tree predictions for each row of `features`."""
    first_category = forest["first_category"][0].as_py()
    counts, sums = np.zeros((2, len(features)))
    mins = np.full(len(features), np.inf)
    maxs = np.full(len(features), -np.inf)

    def accumulate(trees: pa.Table, row_idx: np.ndarray | slice) -> None:
        offsets = np.cumsum([0, *pc.list_value_length(trees["input"]).to_numpy()])
        nodes = Trees(
            offsets,
            *(flatten_lists(trees[name]) for name in ("input", "value", "child")),
        )
        batch_sum, batch_min, batch_max = nodes.votes(features[row_idx], first_category)
        counts[row_idx], sums[row_idx] = (
            counts[row_idx] + len(trees),
            sums[row_idx] + batch_sum,
        )
        mins[row_idx], maxs[row_idx] = np.minimum(mins[row_idx], batch_min), np.maximum(
            maxs[row_idx], batch_max
        )

    forest = forest.sort_by("tree")
    whole_trees, subtrees = (
        forest.filter(compare(forest["cell"], 1))
        for compare in (pc.equal, pc.not_equal)
    )
    if len(whole_trees):
        accumulate(whole_trees, slice(None))
    cells = subtrees.select(["cell", "path"]).to_pylist()
    for cell_idx, row_idx in partition_rows_by_cell(
        cells, len(features), first_category, lambda col, rows: features[rows, col]
    ):
        accumulate(subtrees.slice(cell_idx, 1), row_idx)
    return [counts, sums, mins, maxs]
