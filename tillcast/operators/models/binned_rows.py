"""Bin training rows into compact blocks and compute the histograms used to find tree splits."""

import math
import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, percentile, sort_array

from tillcast.functions.arrays import to_matrix

MAX_BINS = 32
_SKETCH_SIZE = 1024
_MAX_BUNDLE_CELLS = 1024
_BLOCK_ROWS = 2**18
_MAX_COMBINATIONS = 128

# Each row's 1-based group ID (0 if ungrouped), and the number of groups.
Grouping = tuple[np.ndarray, int]
# A cell-by-bin indicator matrix per bundle, and the column indices of each feature's bins in the
# concatenated matrices.
Indicators = tuple[list[np.ndarray], np.ndarray]


class BinnedBlock(NamedTuple):
    """A block of binned training rows, with one ``residuals`` array per model being fitted.

    Correlated features, such as date parts, form a bundle and are aggregated in a single pass.
    A cell is a distinct combination of bins within a bundle. ``cells`` holds each row's cell ID
    per bundle. ``bins`` holds each feature's bundle index and cell-to-bin lookup. Spark stores
    blocks as plain tuples so that executors can deserialise them without this package.
    """

    cells: list[np.ndarray]
    bins: list[tuple[int, np.ndarray]]
    tickets: np.ndarray
    held_back: np.ndarray
    residuals: list[np.ndarray]

    def column(self, input_no: int) -> np.ndarray:
        """Return each row's bin index for the given feature."""
        bundle, cell_to_bin = self.bins[input_no]
        return cell_to_bin.take(self.cells[bundle], mode="wrap")

    def indicators(self, n_bins: Sequence[int]) -> Indicators:
        """One-hot encode the bins of each cell. Identically binned features share columns."""
        feature_bins = zip(self.bins, n_bins, strict=True)
        bin_keys = [
            (bundle, size, cell_to_bin.tobytes())
            for (bundle, cell_to_bin), size in feature_bins
        ]
        bundle_matrices = [[] for _ in self.cells]
        offsets = {}
        width = 0
        for key, (bundle, cell_to_bin) in sorted(
            dict(zip(bin_keys, self.bins, strict=True)).items()
        ):
            bundle_matrices[bundle].append(
                np.eye(key[1], dtype=bool).take(cell_to_bin, axis=0)
            )
            offsets[key], width = width, width + key[1]
        column_indices = np.concatenate(
            [offsets[key] + np.arange(key[1]) for key in bin_keys]
        )
        return [
            np.hstack(matrices, dtype=np.float64) for matrices in bundle_matrices
        ], column_indices

    def histograms(
        self,
        groupings: Sequence[Grouping],
        values: np.ndarray,
        n_bins: Sequence[int],
        indicators: Indicators | None = None,
        grouped: np.ndarray | None = None,
    ) -> list[np.ndarray]:
        """Return row counts and sums of ``values`` by group and feature bin, for each grouping.

        One pass computes both: each row's weight is 1 plus its value, scaled so that the scaled
        values of all rows total less than 0.5. Two groupings also share a pass if they have few
        group combinations. The first is paired with the last, so pass them sorted by size.
        ``indicators`` can be reused across calls on the same block. The optional ``grouped`` mask
        must include every row that belongs to a group; rows outside it are skipped.
        """
        indicator_matrices, column_indices = indicators or self.indicators(n_bins)
        scale = 4 * np.abs(values).sum() or 1.0
        weights = 1 + values / scale
        pending = list(enumerate(groupings))
        row_filter = slice(None) if grouped is None or grouped.all() else grouped
        filtered_block = self._replace(
            cells=[cells[row_filter] for cells in self.cells]
        )
        weights = weights[row_filter]
        pass_totals, slices, start = [], {}, 0
        while pending:
            index, (group_ids, n_groups) = pending.pop(0)
            paired_index, (paired_ids, n_paired_groups) = (
                pending[-1] if pending else (index, (0, 0))
            )
            if pending and (n_groups + 1) * (n_paired_groups + 1) <= _MAX_COMBINATIONS:
                pending.pop()
            else:
                paired_index = index
                paired_ids = 0
                n_paired_groups = 0
            shape = (n_groups + 1, n_paired_groups + 1)
            dtype = np.min_scalar_type(math.prod(shape))
            combined_ids = (group_ids.astype(dtype) * shape[1] + paired_ids).astype(
                dtype, copy=False
            )
            pass_totals.append(
                filtered_block._sweep(combined_ids[row_filter], shape, weights)
            )
            middle = start + n_groups
            end = start + n_groups + n_paired_groups
            slices |= {paired_index: slice(middle, end), index: slice(start, middle)}
            start = end
        cell_totals = map(np.vstack, zip(*pass_totals, strict=True))
        bin_totals = np.hstack(
            list(map(np.matmul, cell_totals, indicator_matrices))
        ).take(column_indices, axis=1)
        counts_and_sums = np.stack(
            [np.rint(bin_totals), (bin_totals - np.rint(bin_totals)) * scale]
        )
        return [counts_and_sums[:, slices[index]] for index in range(len(groupings))]

    def _sweep(
        self, combined_ids: np.ndarray, shape: tuple[int, int], weights: np.ndarray
    ) -> list[np.ndarray]:
        """Sum weights by cell per bundle: one row per group of the first grouping, then the second.

        Each table covers only the cells that its bundle uses, so it fits in CPU cache.
        """
        bundle_sizes = {bundle: len(cell_to_bin) for bundle, cell_to_bin in self.bins}
        flat_indices = np.empty(len(combined_ids), np.intp)
        cell_totals = []
        for bundle, cells in enumerate(self.cells):
            table_size = math.prod(shape) * bundle_sizes[bundle]
            offsets = np.multiply(
                combined_ids, bundle_sizes[bundle], dtype=np.min_scalar_type(table_size)
            )
            np.add(offsets, cells, out=flat_indices)
            table = np.bincount(flat_indices, weights, table_size).reshape(*shape, -1)
            cell_totals.append(
                np.concatenate([table[1:].sum(axis=1), table[:, 1:].sum(axis=0)])
            )
        return cell_totals


def compute_bin_edges(training_df: DataFrame) -> list[np.ndarray]:
    """Return each feature's inclusive upper bin edges, omitting that of the last bin.

    Edges come from quantile sketches of all rows. Low-cardinality features get one bin per
    distinct value; the rest are split at evenly spaced quantiles.
    """
    sketches = training_df.select("features").mapInArrow(
        _build_quantile_sketches, "input_no long, value double, n long"
    )
    probabilities = [step / MAX_BINS for step in range(1, MAX_BINS)]
    feature_stats = sketches.groupBy("input_no").agg(
        F.slice(sort_array(collect_set("value")), 1, MAX_BINS + 1),
        percentile("value", probabilities, col("n")),
    )
    edges = []
    for _, smallest_values, quantiles in sorted(feature_stats.collect()):
        halves = np.array(smallest_values) / 2
        thresholds = np.unique(
            quantiles if len(smallest_values) > MAX_BINS else halves[:-1] + halves[1:]
        )
        edges.append(thresholds[np.isfinite(thresholds)])
    return edges


def to_blocks(
    training_df: DataFrame, edges: Sequence[np.ndarray], n_models: int
) -> RDD:
    """Convert training rows to an RDD of tuples holding the fields of ``BinnedBlock``.

    The input needs the columns ``features``, ``target``, ``ticket`` and ``held_back``.
    """

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned_batches = [
            _bin_batch(batch, edges) for batch in batches if batch.num_rows
        ]
        if not binned_batches:
            return
        partition_fields = [
            np.concatenate(field, axis=-1)
            for field in zip(*binned_batches, strict=True)
        ]
        n_blocks = math.ceil(len(partition_fields[-1]) / _BLOCK_ROWS)
        field_chunks = [
            np.array_split(field, n_blocks, axis=-1) for field in partition_fields
        ]
        for columns, row_hashes, is_validation, target in zip(
            *field_chunks, strict=True
        ):
            block = (
                *_bundle_features(columns),
                row_hashes.view(np.uint32),
                is_validation,
                [target] * n_models,
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return training_df.mapInArrow(serialise_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _build_quantile_sketches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_sketches = [
        [
            _compress_sketch(*np.unique(column, return_counts=True))
            for column in to_matrix(batch[0]).T
        ]
        for batch in batches
        if batch.num_rows
    ]
    for input_no, sketches in enumerate(zip(*batch_sketches, strict=True)):
        values, counts = map(np.concatenate, zip(*sketches, strict=True))
        distinct_values, inverse_indices = np.unique(values, return_inverse=True)
        values, counts = _compress_sketch(
            distinct_values, np.bincount(inverse_indices, counts).astype(np.int64)
        )
        yield pa.record_batch(
            {"input_no": [input_no] * len(values), "value": values, "n": counts}
        )


def _compress_sketch(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Downsample sorted values to a bounded size, adding dropped counts to the next kept value."""
    if len(values) <= _SKETCH_SIZE:
        return values, counts
    cumulative_counts = counts.cumsum()
    sample_indices = np.unique(
        cumulative_counts.searchsorted(
            np.linspace(0, cumulative_counts[-1], _SKETCH_SIZE)
        )
    )
    return values[sample_indices], np.diff(cumulative_counts[sample_indices], prepend=0)


def _bin_batch(batch: pa.RecordBatch, edges: Sequence[np.ndarray]) -> list[np.ndarray]:
    columns = zip(edges, to_matrix(batch["features"]).T, strict=True)
    bins = np.array(
        [thresholds.searchsorted(column) for thresholds, column in columns],
        dtype=np.uint8,
    )
    passthrough_arrays = (batch[name] for name in ("ticket", "held_back", "target"))
    return [
        bins,
        *(
            array.to_numpy(zero_copy_only=False, writable=True)
            for array in passthrough_arrays
        ),
    ]


def _bundle_features(
    columns: np.ndarray,
) -> tuple[list[np.ndarray], list[tuple[int, np.ndarray]]]:
    """Build a block's ``cells`` and ``bins``, adding each feature to the bundle it grows least."""
    cells, bundle_sizes, feature_bundles = [], [], []
    for column in columns:
        occupied = [np.bincount(cell_ids * MAX_BINS + column) > 0 for cell_ids in cells]
        candidates = [
            index
            for index, mask in enumerate(occupied)
            if mask.sum() <= _MAX_BUNDLE_CELLS
        ]
        bundle = min(
            candidates,
            key=lambda index: occupied[index].sum() / bundle_sizes[index],
            default=len(cells),
        )
        if bundle == len(cells):
            cells.append(np.zeros(len(column), np.uint16))
            bundle_sizes.append(1)
            occupied.append(np.bincount(column) > 0)
        dense_ids = (occupied[bundle].cumsum() - 1).astype(np.uint16)
        cells[bundle] = dense_ids.take(cells[bundle] * MAX_BINS + column)
        bundle_sizes[bundle] = occupied[bundle].sum()
        feature_bundles.append(bundle)

    bins = [
        (bundle, np.zeros(bundle_sizes[bundle], np.uint8)) for bundle in feature_bundles
    ]
    for (bundle, cell_to_bin), column in zip(bins, columns, strict=True):
        cell_to_bin[cells[bundle]] = column
    return [
        cell_ids.astype(np.min_scalar_type(cell_ids.max())) for cell_ids in cells
    ], bins
