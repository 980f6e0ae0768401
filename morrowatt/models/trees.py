"""NumPy routines for training and evaluating regression trees on a task's partition of rows.

Trees are grown in batches, level by level, from histograms of binned features. The last columns
of a feature matrix are categorical. A categorical split tests for a single value, equivalent to
splitting on its one-hot indicator, so an unseen category matches no split.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from morrowatt.models.binning import BinnedRows

LEAF = -1

# Array elements processed per batch; small enough to fit in the CPU cache.
_BATCH_CELLS = 32_000
# Bitset traversal is faster for many rows and many trees, provided node indices fit in one byte.
_FEW_VOTES, _FEW_TREES, _NODE_BITS = 40_000, 16, 8
_ROWS_PER_SET = 1_024


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. `rows_per_task` affects only work distribution, never the model."""

    trees: int = 300
    max_depth: int = 18
    min_leaf_rows: int = 30
    max_bins: int = 128
    seed: int = 0
    rows_per_task: int = 100_000


class Trees(NamedTuple):
    """Flat node arrays for several trees; tree `t` occupies `starts[t]:starts[t + 1]`.

    A split routes a row to node `child` of its tree if feature `input` is at most `value` (equal
    to it, for a categorical feature), and to `child + 1` otherwise. A leaf predicts its `value`.
    `gain` is the split's reduction in squared error.
    """

    starts: np.ndarray
    input: np.ndarray
    value: np.ndarray
    child: np.ndarray
    gain: np.ndarray | None = None

    def votes(self, features: np.ndarray, first_category: int) -> np.ndarray:
        """Return the sum, minimum and maximum of the trees' predictions for each row."""
        sizes = np.diff(self.starts)
        first_child = np.repeat(self.starts[:-1], sizes) + self.child
        is_large = len(sizes) > _FEW_TREES and len(sizes) * len(features) > _FEW_VOTES
        find_leaves = (
            self._sift if is_large and sizes.max() <= 2**_NODE_BITS else self._walk
        )
        batch_stats = []
        for leaves in find_leaves(features, first_category, first_child):
            preds = self.value.take(leaves)
            batch_stats.append(
                [preds.sum(axis=1), preds.min(axis=1), preds.max(axis=1)]
            )
        return np.concatenate(batch_stats, axis=1)

    def _walk(self, features, first_category: int, first_child) -> Iterator[np.ndarray]:
        """Yield each row's leaf in every tree, in batches, descending one level per step."""
        node_ids = np.arange(len(self.input))
        is_split = self.input != LEAF
        next_node = np.where(is_split, first_child, node_ids)
        column = np.where(is_split, self.input, 0).astype(np.intp)
        upper = np.where(is_split, self.value, np.inf)
        lower = np.where(self.input >= first_category, self.value, -np.inf)
        for batch in np.array_split(
            features, 1 + len(features) * len(self.starts) // _BATCH_CELLS
        ):
            row_start = np.arange(len(batch))[:, None] * batch.shape[1]
            node = np.tile(self.starts[:-1], (len(batch), 1))
            while is_split[node].any():
                values = batch.take(row_start + column[node])
                node = next_node[node] + (
                    (values > upper[node]) | (values < lower[node])
                )
            yield node

    def _sift(self, features, first_category: int, first_child) -> Iterator[np.ndarray]:
        """Yield leaves like `_walk`, but route all of a node's rows at once as a bitset."""
        roots = self.starts[:-1]
        is_split = self.input != LEAF
        leaves = np.flatnonzero(~is_split)
        leaf_offsets = leaves - np.repeat(roots, np.diff(self.starts))[leaves]
        for start in range(0, len(features), _ROWS_PER_SET):
            batch = features[start : start + _ROWS_PER_SET]
            right_masks = self._failing(batch, first_category)
            node_masks = np.full_like(right_masks, 2**64 - 1)
            nodes = roots
            while len(nodes := nodes[is_split[nodes]]):
                left = first_child[nodes]
                parent_rows = node_masks.take(nodes, 0)
                right_rows = parent_rows & right_masks.take(nodes, 0)
                node_masks[left], node_masks[left + 1] = (
                    parent_rows ^ right_rows,
                    right_rows,
                )
                nodes = np.concatenate([left, left + 1])
            # Each row reaches exactly one leaf per tree, so its offset can be decoded bit by bit.
            leaf_masks = node_masks.take(leaves, 0).T.copy()
            decoded = np.uint8(0)
            for bit in range(int(leaf_offsets.max(initial=1)).bit_length()):
                bit_masks = leaf_masks * (leaf_offsets >> bit & 1).astype(np.uint64)
                merged = np.bitwise_or.reduceat(
                    bit_masks, leaves.searchsorted(roots), axis=1
                )
                flags = np.unpackbits(
                    merged.T.copy().view(np.uint8), axis=1, count=len(batch)
                )
                decoded = decoded | flags * np.uint8(1 << bit)
            yield decoded.T.copy() + roots

    def _failing(self, features: np.ndarray, first_category: int) -> np.ndarray:
        """Return, for each node, a bitset of the rows its split would route to the right child."""
        padded = np.zeros((features.shape[1], -(-len(features) // 64) * 64))
        padded[:, : len(features)] = features.T
        right_masks = np.zeros((len(self.input), padded.shape[1] // 64), np.uint64)
        for column, values in enumerate(padded):
            if len(nodes := np.flatnonzero(self.input == column)):
                thresholds, inverse = np.unique(self.value[nodes], return_inverse=True)
                is_right = values > thresholds[:, None]
                if column >= first_category:
                    is_right |= values < thresholds[:, None]
                right_masks[nodes] = (
                    np.packbits(is_right, axis=1).view(np.uint64).take(inverse, 0)
                )
        return right_masks


class _PackedHistogramCodec:
    """Packs the statistics of sampled rows into one integer, so one pass fills three histograms.

    The high bits hold the sum of the quantized labels, followed by the bootstrap draw count and
    the distinct row count. If the label sum could overflow, it is stored in a second integer lane.
    """

    def __init__(self, labels: np.ndarray, draws: np.ndarray):
        self.bits = int(draws.sum(axis=1).max()).bit_length()
        fits = int((draws @ np.abs(labels)).max()) < 2 ** (63 - 2 * self.bits)
        self.shift = 2 * self.bits if fits else 0
        counts = (draws << self.bits) + (draws > 0)
        sums = draws * labels << self.shift
        lanes = (counts + sums)[None] if fits else np.stack([counts, sums])
        # Unpickled arrays propagate a copy of their dtype, which makes `add.at` ten times slower.
        self.amounts = lanes.view(np.int64)

    def unpack(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct row counts, draw counts and quantized label sums."""
        rows = sums[0].astype(np.int32)
        draws = (sums[0] >> self.bits).astype(np.int32)
        return (
            rows & (1 << self.bits) - 1,
            draws & (1 << self.bits) - 1,
            sums[-1] >> self.shift,
        )


class TreeBuilder:
    """Grows any tree of a forest deterministically from its index and the binned training rows."""

    def __init__(self, rows: BinnedRows, settings: ForestSettings):
        self.rows = rows
        self.scale = rows.scale
        self.settings = settings

    def grow(self, tree_ids: range, max_depth: int) -> Iterator[tuple[range, Trees]]:
        """Grow the given trees in batches."""
        step = max(1, _BATCH_CELLS // len(self.rows.units))
        for batch in (tree_ids[i : i + step] for i in range(0, len(tree_ids), step)):
            codec = _PackedHistogramCodec(
                self.rows.units, self.rows.draws(batch, self.settings.seed)
            )
            yield batch, _assemble_trees(
                *map(np.concatenate, zip(*self._levels(codec, max_depth)))
            )

    def histogram(self, row: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Return each split's left-side row count, draw count and label sum, then the totals."""
        codec = _PackedHistogramCodec(self.rows.units[row], draws[None])
        total = codec.amounts.sum(axis=2)
        left = self._left_sums(0, row, codec.amounts[:, 0], total)
        return np.array(codec.unpack(np.hstack([left[:, 0], total])))

    def _levels(
        self, codec: _PackedHistogramCodec, max_depth: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the nodes' tree, input, value, child and gain, one level of all trees at a time.

        A node is open if it has enough rows to split. `node` maps each sampled row that is still
        in an open node to that node. Only the smaller child's histogram is computed from its rows;
        its sibling's is derived from the parent's by histogram subtraction.
        """
        scale = self.scale
        min_rows = self.settings.min_leaf_rows
        node, row = np.nonzero(codec.amounts[0])
        stats = np.ascontiguousarray(codec.amounts[:, node, row])
        total = codec.amounts.sum(axis=2)
        tree = open_nodes = np.arange(total.shape[1])
        num_nodes = 0
        step = max(1, _BATCH_CELLS // len(scale.value))
        left = self._left_sums(node, row, stats, total)
        for level in range(max_depth + 1):
            best_split = np.zeros(len(open_nodes), np.intp)
            best_gain = np.zeros(len(open_nodes))
            for batch in (slice(i, i + step) for i in range(0, len(open_nodes), step)):
                sums = map(
                    codec.unpack, (left[:, batch], total[:, open_nodes[batch], None])
                )
                best_split[batch], best_gain[batch] = find_best_splits(
                    *sums, min_rows, scale.unit
                )
            split_nodes = np.flatnonzero((best_gain > 0) & (level < max_depth))
            parents = open_nodes[split_nodes]
            chosen = best_split[split_nodes]

            num_nodes += len(tree)
            _, draws, label_sums = codec.unpack(total)
            column = np.full(len(tree), LEAF)
            value = scale.mean(label_sums, draws)
            child = np.zeros_like(tree)
            gain = np.zeros(len(tree))
            column[parents], value[parents] = scale.input[chosen], scale.value[chosen]
            child[parents], gain[parents] = (
                num_nodes + 2 * np.arange(len(split_nodes)),
                best_gain[split_nodes],
            )
            yield tree, column, value, child, gain
            if not len(split_nodes):
                return

            left_total = left[:, split_nodes, chosen]
            total = np.stack([left_total, total[:, parents] - left_total], -1).reshape(
                len(total), -1
            )
            tree = np.repeat(tree[parents], 2)
            sizes = codec.unpack(total)[0]
            open_nodes = np.flatnonzero(sizes >= 2 * min_rows)
            pairs = np.flatnonzero(np.bincount(open_nodes // 2))
            smaller = 2 * pairs + (sizes[2 * pairs + 1] < sizes[2 * pairs])
            branch = 2 * node + self._goes_right(node, row, best_split)
            routing = (branch, row, stats, split_nodes, len(best_split))
            smaller_sums = self._left_sums(
                *_select_child_rows(smaller, *routing), total[:, smaller]
            )
            node, row, stats = _select_child_rows(open_nodes, *routing)
            left = left.take(split_nodes[open_nodes // 2], 1)
            left[:, open_nodes.searchsorted(smaller ^ 1)] -= smaller_sums
            is_open = sizes[smaller] >= 2 * min_rows
            left[:, open_nodes.searchsorted(smaller[is_open])] = smaller_sums[
                :, is_open
            ]

    def _left_sums(self, node, row, stats, total) -> np.ndarray:
        """Sum the packed statistics of the rows routed left, per lane, node and candidate split."""
        starts = self.scale.starts
        first_category = self.scale.first_category
        sums = np.zeros((*total.shape, starts[-1]), np.int64)
        offset = np.intp(starts[-1]) * node
        for column, bins in enumerate(self.rows.bins):
            if column < first_category or len(self.scale.cuts[column]) > 1:
                indices = bins.take(row) + offset
                for lane, lane_stats in zip(sums, stats):
                    np.add.at(lane.ravel()[starts[column] :], indices, lane_stats)
        # Each feature's bins sum to the total, so subtracting it resets the cumulative sum.
        sums[..., starts[1:first_category]] -= total[..., None]
        numeric = sums[..., : starts[first_category]]
        np.cumsum(numeric, axis=-1, out=numeric)
        return sums

    def _goes_right(self, node, row, split) -> np.ndarray:
        """Return whether each row is routed to the right child by its node's `split`."""
        column = self.scale.input[split]
        upper = split - self.scale.starts[column]
        lower = np.where(column >= self.scale.first_category, upper, 0)
        bins = self.rows.bins.take((column * self.rows.bins.shape[1])[node] + row)
        return (bins > upper[node]) | (bins < lower[node])


def find_best_splits(
    left, total, min_rows: int, label_unit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best valid split and its gain, the reduction in squared error.

    `left` and `total` each hold row counts, draw counts and label sums, with one row per node.
    """
    draws, scores, total_draws, label_sums = (
        x.astype(np.float32) for x in (*left[1:], *total[1:])
    )
    scores -= draws * (label_sums / np.maximum(total_draws, 1))
    scores *= scores
    scores *= (left[0] >= min_rows) & (left[0] <= total[0] - min_rows)
    scores /= np.maximum(draws * (total_draws - draws), 1)
    return scores.argmax(axis=1), scores.max(axis=1) * total[1][:, 0] * label_unit**2


def _select_child_rows(
    children, branch, row, stats, split_nodes, num_nodes: int
) -> tuple[np.ndarray, ...]:
    """Return the child index, row index and statistics of the rows routed to one of `children`."""
    branch_to_child = np.full(2 * num_nodes, -1)
    branch_to_child[2 * split_nodes[children // 2] + children % 2] = np.arange(
        len(children)
    )
    child_index = branch_to_child.take(branch)
    selected = np.flatnonzero(child_index >= 0)
    return child_index.take(selected), row.take(selected), stats.take(selected, 1)


def _assemble_trees(tree, column, value, child, gain) -> Trees:
    """Group level-ordered nodes by tree and make child indices relative to their tree."""
    order = np.argsort(tree, kind="stable")
    starts = np.cumsum([0, *np.bincount(tree)])
    child = np.where(column == LEAF, 0, np.argsort(order)[child] - starts[tree])
    return Trees(starts, column[order], value[order], child[order], gain[order])
