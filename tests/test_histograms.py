"""Tests for the correctness, speed and memory use of the histograms used in tree training."""

import pickle
import time
import timeit
import tracemalloc

import numpy as np
import pytest

from tillcast.operators.models.binned_rows import BinnedBlock


def make_random_block(n_rows: int, n_cells: int) -> BinnedBlock:
    """Build a random block with one bundle of two features, which have two and four bins."""
    rng = np.random.default_rng(0)
    cell_ids = np.arange(n_cells)
    cells = rng.integers(n_cells, size=n_rows, dtype=np.uint16)
    bins = [
        (0, (cell_ids % 2).astype(np.uint8)),
        (0, (cell_ids // 2 % 4).astype(np.uint8)),
    ]
    sampling_keys = np.arange(n_rows, dtype=np.uint32)
    holdout_mask = np.zeros(n_rows, bool)
    return BinnedBlock(
        [cells], bins, sampling_keys, holdout_mask, [rng.normal(size=n_rows)]
    )


def test_unpickled_block_has_no_histogram_slowdown():
    fresh_block, groupings = make_random_block(250_000, 1000), [
        (np.ones(250_000, np.uint8), 1)
    ]
    fresh_block = fresh_block._replace(
        cells=fresh_block.cells * 8,
        bins=[(i, fresh_block.bins[0][1]) for i in range(8)],
    )

    def time_histograms(block: BinnedBlock) -> float:
        def compute_histograms() -> None:
            block.histograms(groupings, block.residuals[0], [2] * 8)

        return min(
            timeit.repeat(
                compute_histograms, timer=time.thread_time, number=1, repeat=7
            )
        )

    assert time_histograms(
        pickle.loads(pickle.dumps(fresh_block))
    ) < 4 * time_histograms(fresh_block)


@pytest.mark.parametrize("n_cells", [1, 8, 256, 1024])
def test_histograms_match_reference_counts_and_sums(n_cells):
    block = make_random_block(3000, n_cells)
    rng = np.random.default_rng(1)
    groupings = [
        (rng.integers(size + 1, size=3000), size) for size in (300, 32, 16, 0, 2, 1)
    ]
    [residuals] = block.residuals
    in_bin = np.hstack([np.eye(2)[block.column(0)], np.eye(4)[block.column(1)]])
    actual = block.histograms(groupings, residuals, [2, 4])
    for (groups, size), (counts, sums) in zip(groupings, actual, strict=True):
        in_group = np.eye(size + 1)[groups].T[1:]
        np.testing.assert_array_equal(counts, in_group @ in_bin)
        np.testing.assert_allclose(sums, in_group * residuals @ in_bin, atol=1e-6)


def test_low_cardinality_bundle_has_low_peak_memory():
    block = make_random_block(100, 8)
    groupings = [(np.arange(100), 127)]
    tracemalloc.start()
    try:
        block.histograms(groupings, block.residuals[0], [2, 4])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 250_000


def test_identically_binned_features_are_aggregated_once():
    block, n_bins = make_random_block(3000, 8), [4, 2, 4, 2]
    first, second = block.bins
    cells = [block.cells[0], block.cells[0][::-1]]
    block = block._replace(cells=cells, bins=[(1, second[1]), first, second, first])
    matrices, _ = block.indicators(n_bins)
    assert [matrix.shape for matrix in matrices] == [(8, 6), (8, 4)]

    [(counts, _)] = block.histograms(
        [(np.ones(3000, np.uint8), 1)], block.residuals[0], n_bins
    )
    expected = [np.bincount(block.column(i)) for i in range(4)]
    np.testing.assert_array_equal(counts[0], np.concatenate(expected))


@pytest.mark.parametrize("share", [0, 0.7, 1])
def test_skipping_ungrouped_rows_preserves_histograms(share, monkeypatch):
    block = make_random_block(3000, 8)
    rng = np.random.default_rng(1)
    original_sweep = BinnedBlock._sweep
    row_counts = set()
    grouped_mask = rng.random(3000) < share
    groupings = [
        (rng.integers(size + 1, size=3000) * grouped_mask, size) for size in (8, 4, 1)
    ]
    expected = block.histograms(groupings, block.residuals[0], [2, 4])

    def sweep_spy(self: BinnedBlock, pairs: np.ndarray, *args) -> list[np.ndarray]:
        row_counts.add(len(pairs))
        return original_sweep(self, pairs, *args)

    monkeypatch.setattr(BinnedBlock, "_sweep", sweep_spy)
    actual = block.histograms(
        groupings, block.residuals[0], [2, 4], grouped=grouped_mask
    )
    np.testing.assert_array_equal(np.hstack(actual), np.hstack(expected))
    assert row_counts == {grouped_mask.sum()}
