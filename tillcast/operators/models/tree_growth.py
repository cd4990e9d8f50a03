"""Histogram-based gradient boosting over all rows, using one Spark job per tree.

A tree grows one level per pass over the data. Training trees sequentially would cost a job per
level, so they are pipelined: each tree starts one pass after the previous one, and a pass serves
all trees in progress. Upper splits are therefore chosen on stale residuals that exclude the last
few trees. The deepest splits and all leaf values are fitted to the residuals of every earlier tree.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from tillcast.config import Boosting
from tillcast.operators.models.binned_rows import BinnedBlock, to_blocks
from tillcast.operators.models.descent import SplitMaskFn, Splits
from tillcast.operators.models.descent import find_leaf_indices as _reached
from tillcast.sources import scratch

_CACHE_INTERVAL_TREES = 5
_TREES_PER_CHECKPOINT = 100
# Blocks are already compact. A serialised storage level would decompress them on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# More objects than a pass allocates, but fewer than a worker's imported libraries hold.
_GC_FREEZE_THRESHOLD = 20_000
# Just under the largest allocation that raises glibc's dynamic threshold for keeping freed memory.
_ALLOCATOR_WARMUP_BYTES = 30 * 2**20
_MAX_RANGE_BOUNDARIES = 4

# (tree number, first open node, splits, node values). Tasks receive plain tuples, because a class
# would be serialised with all its code in every job.
TreeSpec = tuple[int, int, Splits, np.ndarray]
# (whether the model trains on holdout rows, trees not yet in the cached residuals, growing trees)
WorkSpec = tuple[bool, list[TreeSpec], list[TreeSpec]]


@dataclass
class Tree:
    """A tree with nodes indexed breadth-first. Nodes from ``first_open`` onwards may be split.

    ``splits`` maps a node to its feature index, the last bin that goes left, and its left child;
    the right child has the next index. ``gains`` maps a node to its split's reduction in squared
    error. The tree adds ``step`` times the mean residual of a leaf to the prediction.
    """

    number: int
    step: float
    counts: list[int] = field(default_factory=lambda: [0])
    means: list[float] = field(default_factory=lambda: [0.0])
    splits: Splits = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    first_open: int = 0
    depth: int = 0

    def outline(self) -> TreeSpec:
        """Return a snapshot of the tree to send to tasks."""
        return (
            self.number,
            self.first_open,
            dict(self.splits),
            self.step * np.array(self.means),
        )

    def deepen(
        self, histogram: np.ndarray, n_bins: Sequence[int], settings: Boosting
    ) -> None:
        """Apply the highest-gain split to each open node, using a seeded sample of features."""
        bin_to_feature = np.repeat(np.arange(len(n_bins)), n_bins)
        bin_offsets = np.cumsum([0, *n_bins[:-1]])
        left = np.empty_like(histogram)
        for bin_slice in map(slice, bin_offsets, bin_offsets + n_bins):
            histogram[:, :, bin_slice].cumsum(axis=2, out=left[:, :, bin_slice])
        parent = left[:, :, bin_offsets + n_bins - 1].repeat(n_bins, axis=2)
        right = parent - left
        mean_diffs = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
            right[0], 1
        )
        gains = left[0] * right[0] / np.maximum(parent[0], 1) * mean_diffs**2

        random_keys = _make_rng(settings.seed, self.number, self.depth + 1).random(
            (len(gains), len(n_bins))
        )
        feature_mask = random_keys.argsort(axis=1) < math.ceil(
            settings.input_share * len(n_bins)
        )
        meets_min_rows = np.minimum(left[0], right[0]) >= settings.min_leaf_rows
        gains *= feature_mask.repeat(n_bins, axis=1) & meets_min_rows
        node_offsets = np.arange(len(gains))
        best_bins = gains.argmax(axis=1)
        counts, sums = np.stack(
            [stats[:, node_offsets, best_bins] for stats in (left, right, parent)],
            axis=2,
        )
        counts, means = (
            counts.astype(np.int64).tolist(),
            (sums / np.maximum(counts, 1)).tolist(),
        )

        level_start, self.first_open, self.depth = (
            self.first_open,
            len(self.counts),
            self.depth + 1,
        )
        for offset, best_bin in enumerate(best_bins):
            node = level_start + offset
            feature_idx = int(bin_to_feature[best_bin])
            *child_counts, self.counts[node] = counts[offset]
            *child_means, self.means[node] = means[offset]
            if gains[offset, best_bin] > 0:
                self.splits[node] = (
                    feature_idx,
                    int(best_bin - bin_offsets[feature_idx]),
                    len(self.counts),
                )
                self.gains[node] = float(gains[offset, best_bin])
                self.counts += child_counts
                self.means += child_means

    def refit_leaves(self, sums: np.ndarray) -> None:
        """Update the leaves closed at earlier levels from their current residual sums."""
        for node, total in enumerate(sums):
            if node not in self.splits:
                self.means[node] = float(total) / max(self.counts[node], 1)


@dataclass
class BoostingState:
    """A model's completed trees, with the (training, holdout) squared errors after each one."""

    sees_held_back: bool
    trees: list[Tree] = field(default_factory=list)
    squared_errors: list[tuple[float, float]] = field(default_factory=list)


class _PendingTrees(NamedTuple):
    """A model's trees that are not yet applied to the cached residuals or are still growing."""

    sees_held_back: bool
    unapplied: list[Tree]
    growing: list[Tree]

    def order(self) -> WorkSpec:
        unapplied = [tree.outline() for tree in self.unapplied]
        return self.sees_held_back, unapplied, [tree.outline() for tree in self.growing]


class _PreserialisedFunction:
    """A wrapper that pickles a function once for many jobs and unpickles as the plain function."""

    def __init__(self, function: Callable) -> None:
        self._function = function
        self._packed = cloudpickle.dumps(function)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._packed,)


def grow_trees(
    df: DataFrame,
    bin_edges: Sequence[np.ndarray],
    states: Sequence[BoostingState],
    settings: Boosting,
) -> Iterator[int]:
    """Add trees to all ``states`` in lockstep, yielding the tree count once its errors are known.

    The first tree has no shrinkage. Later trees follow the gradient of the squared error (twice
    the residual), scaled by the learning rate. Closing the generator unpersists the cached blocks.
    """
    scratch.get_shared_folder(df.sparkSession)
    _warm_up_allocator()
    n_bins = [len(edges) + 1 for edges in bin_edges]
    blocks = previous_blocks = to_blocks(df, bin_edges, len(states)).persist(
        _STORAGE_LEVEL
    )
    reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), 64)))
    pending_trees = [
        _PendingTrees(state.sees_held_back, [], [Tree(0, 1.0)]) for state in states
    ]
    stats_fn, update_fn, partition_sum_fn = map(
        _PreserialisedFunction,
        (_measure, _update_block_residuals, _sum_partition_stats),
    )
    try:
        while True:
            work_specs = [pending.order() for pending in pending_trees]
            compute_stats = partial(
                stats_fn, work_specs, n_bins, settings.seed, settings.row_share
            )
            sums = iter(
                blocks.map(compute_stats)
                .mapPartitions(partition_sum_fn)
                .treeReduce(_merge_stats, reduce_depth)
            )
            if previous_blocks is not blocks:
                previous_blocks.unpersist()
                previous_blocks = blocks
            has_new_tree = len(states[0].squared_errors) < len(states[0].trees)
            for state, pending in zip(states, pending_trees, strict=True):
                _advance_boosting_state(state, pending, sums, n_bins, settings)
            if has_new_tree:
                yield len(states[0].squared_errors)
            if len(pending_trees[0].unapplied) == _CACHE_INTERVAL_TREES:
                update_residuals = partial(
                    update_fn, [pending.order() for pending in pending_trees]
                )
                blocks = blocks.map(update_residuals).persist(_STORAGE_LEVEL)
                pending_trees = [
                    pending._replace(unapplied=[]) for pending in pending_trees
                ]
                if len(states[0].trees) % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()


def _advance_boosting_state(
    state: BoostingState,
    pending: _PendingTrees,
    sums: Iterator[np.ndarray],
    n_bins: Sequence[int],
    settings: Boosting,
) -> None:
    """Consume one model's statistics from a pass: deepen its trees, finish one and start one."""
    errors = tuple(next(sums).tolist())
    if len(state.squared_errors) < len(state.trees):
        state.squared_errors.append(errors)
    for tree in pending.growing:
        tree.refit_leaves(next(sums))
    for tree in pending.growing:
        tree.deepen(next(sums).astype(np.float64), n_bins, settings)
    if pending.growing[0].depth == settings.max_depth:
        state.trees.append(pending.growing.pop(0))
        pending.unapplied.append(state.trees[-1])
    if state.trees:
        pending.growing.append(
            Tree(len(state.trees) + len(pending.growing), 2 * settings.learning_rate)
        )


def _measure(
    orders: Sequence[WorkSpec],
    n_bins: Sequence[int],
    seed: int,
    row_share: float,
    fields: tuple,
) -> list[np.ndarray]:
    """Return a block's squared errors, then growing-tree leaf sums and histograms, per model."""
    block = BinnedBlock(*fields)
    split_mask_fn = _make_split_mask_fn(block)
    indicators = block.indicators(n_bins)
    sums = []
    get_sample_mask = cache(partial(_subsample_mask, block.tickets, seed, row_share))
    train_mask = ~block.held_back
    for (trains_on_holdout, unapplied, growing), cached_residuals in zip(
        orders, block.residuals, strict=True
    ):
        residuals = _subtract_tree_predictions(
            cached_residuals, unapplied, split_mask_fn
        )
        squared_errors = residuals**2
        sums.append(
            np.array(
                [
                    squared_errors[train_mask].sum(),
                    squared_errors[block.held_back].sum(),
                ]
            )
        )
        groupings = []
        for tree_no, first_open, splits, values in growing:
            sample_mask = (
                get_sample_mask(tree_no)
                if trains_on_holdout
                else get_sample_mask(tree_no) & train_mask
            )
            nodes = _reached(splits, split_mask_fn, len(sample_mask))
            is_open = nodes >= first_open
            closed_rows = np.flatnonzero(sample_mask & ~is_open)
            sums.append(
                np.bincount(nodes[closed_rows], residuals[closed_rows], first_open)
            )
            groups = (nodes - first_open + 1) * (sample_mask & is_open).view(np.uint8)
            groupings.append((groups, len(values) - first_open))
        row_mask = None if trains_on_holdout else train_mask
        histograms = block.histograms(
            groupings, residuals, n_bins, indicators, row_mask
        )
        sums += [histogram.astype(np.float32) for histogram in histograms]
    return sums


def _sum_partition_stats(
    by_block: Iterator[list[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Sum a partition's block statistics. Histograms are sent as float32, as for a single block."""
    _freeze_worker_gc()
    _warm_up_allocator()
    if (first := next(by_block, None)) is not None:
        totals = reduce(_merge_stats, by_block, first)
        yield [
            total.astype(np.float32) if total.ndim > 1 else total for total in totals
        ]


def _freeze_worker_gc() -> None:
    """Exclude this worker's imported libraries from garbage collection.

    The collector runs after every task, and scanning them would take longer than a small task.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _warm_up_allocator() -> None:
    """Make the allocator reuse memory pages across passes instead of requesting them from the OS.

    After freeing a large array, even an untouched one, it retains up to twice that much memory.
    """
    np.empty(_ALLOCATOR_WARMUP_BYTES, np.uint8)


def _merge_stats(ones: list[np.ndarray], others: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.add(left, right, dtype=np.float64)
        for left, right in zip(ones, others, strict=True)
    ]


def _update_block_residuals(orders: Sequence[WorkSpec], fields: tuple) -> tuple:
    _freeze_worker_gc()
    _warm_up_allocator()
    block = BinnedBlock(*fields)
    split_mask_fn = _make_split_mask_fn(block)
    pairs = zip(block.residuals, orders, strict=True)
    residuals = [
        _subtract_tree_predictions(cached, unapplied, split_mask_fn)
        for cached, (_, unapplied, _) in pairs
    ]
    return tuple(block._replace(residuals=residuals))


def _subtract_tree_predictions(
    residuals: np.ndarray, trees: Sequence[TreeSpec], split_mask_fn: SplitMaskFn
) -> np.ndarray:
    for _, _, splits, values in trees:
        predicted = values.take(
            _reached(splits, split_mask_fn, len(residuals)), mode="wrap"
        )
        residuals = np.subtract(residuals, predicted, out=predicted)
    return residuals


def _make_split_mask_fn(block: BinnedBlock) -> SplitMaskFn:
    """Return a function that computes the packed bitmask of rows going right at a split.

    Trees share splits, so each mask is cached for the pass. When the cells that go right form only
    a few ranges, comparing against the range boundaries avoids looking up every row's bin.
    """
    get_column = cache(block.column)

    @cache
    def get_right_mask(feature_idx: int, last_bin: int) -> np.ndarray:
        bundle, cell_to_bin = block.bins[feature_idx]
        is_right = cell_to_bin > last_bin
        [boundaries] = (is_right[:-1] != is_right[1:]).nonzero()
        if not 0 < len(boundaries) <= _MAX_RANGE_BOUNDARIES:
            return np.packbits(get_column(feature_idx) > last_bin)
        above_boundary = (
            block.cells[bundle] > boundary for boundary in boundaries.tolist()
        )
        differs_from_first = np.packbits(reduce(np.not_equal, above_boundary))
        return ~differs_from_first if is_right[0] else differs_from_first

    return get_right_mask


def _subsample_mask(
    tickets: np.ndarray, seed: int, row_share: float, tree_no: int
) -> np.ndarray:
    """Return a tree's row sample mask, based on row hashes (``tickets``) and not partitioning."""
    multiplier, offset = _make_rng(seed, tree_no, 0).integers(
        2**32, size=2, dtype=np.uint32
    )
    return (
        tickets * (multiplier | np.uint32(1)) + offset
        <= math.ceil(row_share * 2**32) - 1
    )


def _make_rng(seed: int, *stream_ids: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, *stream_ids])
