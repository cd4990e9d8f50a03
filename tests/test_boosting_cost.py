"""Tests for data transfer, task overhead and leaf assignment in a boosting training pass."""

import gc
from functools import partial

import numpy as np
import pytest
from pyspark import RDD

from tillcast.config import Boosting
from tillcast.operators.models import binned_rows, tree_growth


def test_task_result_size_is_independent_of_block_count(spark, monkeypatch):
    df = spark.range(0, 2000, 1, 1).selectExpr(
        "array(double(id % 7), double(id % 4)) AS features",
        "double(id % 7 * (id % 4)) AS target",
        "id >= 1500 AS held_back",
        "hash(id) AS ticket",
    )
    bin_edges = [np.arange(6) + 0.5, np.arange(3) + 0.5]
    original_tree_reduce = RDD.treeReduce
    result_sizes = []

    def spy_tree_reduce(rdd: RDD, *args) -> list[np.ndarray]:
        totals = original_tree_reduce(rdd, *args)
        result_sizes.append(sum(total.nbytes for total in totals))
        return totals

    def grow_first_tree(block_rows: int) -> tuple[dict, list[int], int]:
        monkeypatch.setattr(binned_rows, "_BLOCK_ROWS", block_rows)
        state = tree_growth.BoostingState(sees_held_back=True)
        rounds = tree_growth.grow_trees(df, bin_edges, [state], Boosting(max_depth=2))
        next(rounds)
        rounds.close()
        return state.trees[0].splits, state.trees[0].counts, result_sizes[-1]

    monkeypatch.setattr(RDD, "treeReduce", spy_tree_reduce)
    assert grow_first_tree(500) == grow_first_tree(2000)


@pytest.mark.parametrize("n_splits", [0, 1, 5, 127, 128, 400])
def test_leaf_assignment_matches_row_by_row_traversal(n_splits):
    rng = np.random.default_rng(n_splits)
    splits = {}
    leaves = [0]
    for child in range(1, 2 * n_splits, 2):
        node = leaves.pop(rng.integers(len(leaves)))
        splits[node] = (int(rng.integers(9)), int(rng.integers(8, 24)), child)
        leaves += [child, child + 1]
    columns = rng.integers(32, size=(9, 1003), dtype=np.uint8)
    bins = [(i, np.arange(32, dtype=np.uint8)) for i in range(9)]
    block = binned_rows.BinnedBlock(
        list(columns), bins, np.arange(1003), np.zeros(1003, bool), []
    )

    def find_leaf(row: np.ndarray, node: int = 0) -> int:
        if node not in splits:
            return node
        feature_index, split_bin, child = splits[node]
        return find_leaf(row, child + int(row[feature_index] > split_bin))

    actual = tree_growth._reached(splits, tree_growth._make_split_mask_fn(block), 1003)
    assert actual.tolist() == [find_leaf(row) for row in columns.T]


def test_training_pass_reduces_gc_tracked_objects_on_worker(spark):
    def count_gc_objects_before_and_after(_) -> tuple[int, int]:
        gc.unfreeze()
        before = len(gc.get_objects())
        list(tree_growth._sum_partition_stats(iter([[np.zeros(2)]])))
        return before, len(gc.get_objects())

    rdd = spark.sparkContext.parallelize([0], 1)
    [(before, after)] = rdd.map(count_gc_objects_before_and_after).collect()
    assert after < before / 10


def test_task_function_is_serialized_once_across_passes(spark, monkeypatch):
    original_measure = tree_growth._measure
    serializations = []

    class SerializationSpy(partial):
        def __reduce__(self) -> tuple:
            serializations.append(self)
            return partial, (original_measure,)

    monkeypatch.setattr(tree_growth, "_measure", SerializationSpy(original_measure))
    df = spark.range(0, 200, 1, 1).selectExpr(
        "array(double(id % 2)) AS features",
        "double(id % 2) AS target",
        "id >= 150 AS held_back",
        "hash(id) AS ticket",
    )
    state = tree_growth.BoostingState(sees_held_back=False)
    rounds = tree_growth.grow_trees(
        df, [np.array([0.5])], [state], Boosting(max_depth=2)
    )
    next(rounds)
    rounds.close()
    assert state.trees[0].splits == {0: (0, 0, 1)}
    assert len(serializations) == 1


@pytest.mark.parametrize("bins", [[0, 0, 1, 2, 3], [3, 2, 1, 1, 0], [2, 0, 3, 1, 2]])
def test_split_mask_skips_bin_lookup_for_few_code_ranges(bins, monkeypatch):
    codes = np.random.default_rng(0).integers(5, size=1003, dtype=np.uint8)
    bins = np.uint8(bins)
    block = binned_rows.BinnedBlock(
        [codes], [(0, bins)], np.arange(1003), np.zeros(1003, bool), []
    )
    monkeypatch.setattr(
        binned_rows.BinnedBlock, "column", lambda *_: pytest.fail("bins were looked up")
    )
    for split_bin in range(3):
        right_mask = np.unpackbits(
            tree_growth._make_split_mask_fn(block)(0, split_bin), count=1003
        )
        np.testing.assert_array_equal(right_mask, bins[codes] > split_bin)
