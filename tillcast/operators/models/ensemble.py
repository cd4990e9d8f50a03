"""Load, validate and evaluate a boosted tree ensemble stored as a table of nodes."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, Row

from tillcast.config import Boosting
from tillcast.errors import MalformedModelError
from tillcast.operators.models.descent import SplitMaskFn, Splits, find_leaf_indices

# Rule n is exact up to degree 2n + 1, which covers every path whose pattern fits in 64 bits.
_QUADRATURES = [np.polynomial.legendre.leggauss(size) for size in range(1, 33)]
_LOOKUP_TABLE_BITS = 10
# Sized so that a chunk's lookup indices and values fit in the CPU cache.
_ROWS_PER_LOOKUP = 20_000
# Each leaf in a batch uses up to 1 MB of memory.
_LEAF_BATCH_SIZE = 16
_SPLIT_CACHE_BYTES = 32 * 2**20

# A split condition: (feature index, threshold).
Test = tuple[int, float]
# Maps each feature on the path to a node to its cover fraction, the mask of its bits in a case
# (lookup table index), and the values those bits have in a case that follows the path.
_Path = dict[int, tuple[float, int, int]]
_DEFAULT_PATH_ENTRY = (1.0, 0, 0)


class Node(NamedTuple):
    """A leaf with a ``value``, or a split that routes to ``yes`` if feature < threshold."""

    cover: int
    value: float | None = None
    input_no: int | None = None
    threshold: float | None = None
    yes: "Node | None" = None
    no: "Node | None" = None

    def branches(self) -> list[tuple["Node", float]]:
        """Return the ``yes`` and ``no`` children, each with its fraction of the training rows."""
        total_cover = self.yes.cover + self.no.cover
        return [(child, child.cover / total_cover) for child in (self.yes, self.no)]


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble. Feature matrices have one column per entry in ``inputs``."""

    inputs: tuple[str, ...]
    trees: tuple[Node, ...]

    @classmethod
    def from_table(
        cls,
        nodes: DataFrame,
        inputs: Sequence[str],
        max_nodes: int = Boosting.max_nodes,
    ) -> Self:
        """Load a table with the ``model_trees`` schema, raising on the first validation error."""
        rows = nodes.limit(max_nodes + 1).collect()
        validate_model_size(len(rows), max_nodes)
        roots = sorted(
            (row for row in rows if row.node_depth == 0), key=lambda row: row.tree_id
        )
        if Counter(root.tree_id for root in roots) != Counter(
            {row.tree_id for row in rows}
        ):
            raise MalformedModelError("every tree must have exactly one root")
        unvisited = {row.node_id: row for row in rows}
        if len(unvisited) < len(rows):
            raise MalformedModelError("node ids must be unique")
        trees = tuple(
            _build_subtree(unvisited.pop(root.node_id), unvisited, inputs)
            for root in roots
        )
        if unvisited:
            raise MalformedModelError(f"no path leads to node {min(unvisited)}")
        return cls(tuple(inputs), trees)

    @property
    def base_value(self) -> float:
        """The expected prediction when no feature values are known."""

        def expected_value(node: Node) -> float:
            if node.yes is None:
                return node.value
            return sum(
                share * expected_value(child) for child, share in node.branches()
            )

        return sum(map(expected_value, self.trees))

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        split_mask_fn = _make_split_mask_fn(matrix)
        predictions = np.zeros(len(matrix))
        for splits, values in map(_flatten_tree, self.trees):
            predictions += values.take(
                find_leaf_indices(splits, split_mask_fn, len(matrix)), mode="clip"
            )
        return predictions

    def contributions(self, matrix: np.ndarray) -> np.ndarray:
        """Compute exact SHAP values, weighting both branches by cover for an absent feature.

        SHAP values are additive over leaves, and a leaf's contribution depends only on which of a
        row's features violate its path. It is therefore computed once per pattern, not per row.
        """
        is_below = _make_split_evaluator(matrix)
        shap_values = np.zeros(matrix.T.shape)
        for tree in self.trees:
            _add_subtree_shap(
                shap_values, tree, {}, np.zeros(len(matrix), dtype=np.uint8), is_below
            )
        return shap_values.T


def validate_model_size(n_nodes: int, max_nodes: int) -> None:
    """Raise if the model is empty or too large to send to every task."""
    if not 0 < n_nodes <= max_nodes:
        raise MalformedModelError(
            f"a model must have from 1 to {max_nodes} nodes; see boosting.max_nodes"
        )


def _build_subtree(row: Row, unvisited: dict[int, Row], inputs: Sequence[str]) -> Node:
    """Build and validate the subtree rooted at ``row``, removing its nodes from ``unvisited``."""

    def require(condition: bool, message: str) -> None:
        if not condition:
            raise MalformedModelError(
                f"node {row.node_id} of tree {row.tree_id} {message}"
            )

    def build_child(node_id: int | None) -> Node:
        child_row = unvisited.pop(node_id, None)
        position = child_row and (child_row.tree_id, child_row.node_depth)
        require(
            position == (row.tree_id, row.node_depth + 1),
            f"has no proper child {node_id}",
        )
        return _build_subtree(child_row, unvisited, inputs)

    def is_finite(value: float | None) -> bool:
        return value is not None and math.isfinite(value)

    require(is_finite(row.cover) and row.cover > 0, "has no positive cover")
    if (row.feature, row.yes_id, row.no_id) == (None, None, None):
        require(is_finite(row.leaf_value), "is a leaf without a finite value")
        return Node(row.cover, row.leaf_value)
    require(row.feature is not None, "has children but tests no input")
    require(row.feature in inputs, f"tests the unknown input {row.feature!r}")
    require(is_finite(row.threshold), "has no finite threshold")
    children = build_child(row.yes_id), build_child(row.no_id)
    return Node(row.cover, None, inputs.index(row.feature), row.threshold, *children)


def _make_split_evaluator(matrix: np.ndarray) -> Callable[[Test], np.ndarray]:
    """Return a function flagging rows that pass a split test, cached as trees share splits."""
    columns = np.ascontiguousarray(matrix.T)

    @lru_cache(_SPLIT_CACHE_BYTES // max(len(matrix), 1000))
    def is_below(test: Test) -> np.ndarray:
        return columns[test[0]] < test[1]

    return is_below


def _make_split_mask_fn(matrix: np.ndarray) -> SplitMaskFn:
    """Like ``_make_split_evaluator``, but yields a packed bitmask of the rows that fail a test."""
    columns = np.ascontiguousarray(matrix.T)

    @lru_cache(8 * _SPLIT_CACHE_BYTES // max(len(matrix), 8000))
    def get_right_mask(feature_idx: int, threshold: float) -> np.ndarray:
        return ~np.packbits(columns[feature_idx] < threshold)

    return get_right_mask


def _flatten_tree(tree: Node) -> tuple[Splits, np.ndarray]:
    """Return a tree's splits and leaf values, with nodes indexed in breadth-first order."""
    nodes, splits = [tree], {}
    for node_idx, node in enumerate(nodes):
        if node.yes is not None:
            splits[node_idx] = (node.input_no, node.threshold, len(nodes))
            nodes += [node.yes, node.no]
    return splits, np.array([node.value or 0.0 for node in nodes])


# The traversals below are module-level because a recursive closure forms a reference cycle, which
# would keep each batch in memory until the next garbage collection.
def _add_subtree_shap(
    shap_values: np.ndarray,
    node: Node,
    shares: dict[int, float],
    mismatch_bits: np.ndarray,
    is_below: Callable[[Test], np.ndarray],
) -> None:
    """Add a subtree's SHAP values to ``shap_values`` in place.

    ``shares`` maps each feature on the path to its cover fraction. Bit j of ``mismatch_bits`` is
    set if a row's value for the jth of those features violates the path.

    For large batches, a small subtree is precomputed for every outcome of its split tests and of
    the path to it, so a single lookup per row covers all of its leaves.
    """
    if node.yes is None:
        _add_leaf_shap(shap_values, node.value, shares, mismatch_bits)
        return
    if (
        len(mismatch_bits) > 4 << _LOOKUP_TABLE_BITS
        and len(shares) + len(tests := _collect_split_tests(node)) <= _LOOKUP_TABLE_BITS
    ):
        tests, outcomes = sorted(tests), np.zeros(
            len(mismatch_bits), np.min_scalar_type(1 << len(tests))
        )
        for test in reversed(tests):
            outcomes += outcomes
            outcomes += is_below(test).view(np.uint8)
        row_cases = mismatch_bits.astype(np.uint16) * (1 << len(tests)) + outcomes
        _add_shap_from_table(
            shap_values, _build_shap_table(node, shares, tests), row_cases
        )
        return
    feature_idx = node.input_no
    shares = shares | {feature_idx: shares.get(feature_idx, 1.0)}
    bit = 1 << list(shares).index(feature_idx)
    bit = np.min_scalar_type(bit).type(bit)
    below = is_below((feature_idx, node.threshold))
    for (child, share), is_mismatch in zip(
        node.branches(), (~below, below), strict=True
    ):
        child_shares = shares | {feature_idx: shares[feature_idx] * share}
        _add_subtree_shap(
            shap_values,
            child,
            child_shares,
            mismatch_bits | (is_mismatch * bit),
            is_below,
        )


def _collect_split_tests(node: Node) -> set[Test]:
    if node.yes is None:
        return set()
    return (
        {(node.input_no, node.threshold)}
        | _collect_split_tests(node.yes)
        | _collect_split_tests(node.no)
    )


def _add_shap_from_table(
    shap_values: np.ndarray, shap_table: dict[int, np.ndarray], row_cases: np.ndarray
) -> None:
    for start in range(0, len(row_cases), _ROWS_PER_LOOKUP):
        chunk = slice(start, start + _ROWS_PER_LOOKUP)
        cases = row_cases[chunk].astype(np.intp)
        for feature_idx, feature_shap in shap_table.items():
            chunk_shap = shap_values[feature_idx, chunk]
            chunk_shap += feature_shap.take(cases, mode="clip")


def _build_shap_table(
    node: Node, shares: dict[int, float], tests: list[Test]
) -> dict[int, np.ndarray]:
    """Build a per-feature lookup table of a subtree's SHAP values, indexed by case.

    A case is a bitmask. Its low bits mark the split tests that pass, and its high bits mark the
    features in ``shares`` that violate the path to the subtree.
    """
    ancestor_path = {
        idx: (shares[idx], 1 << bit_pos, 0)
        for bit_pos, idx in enumerate(shares, len(tests))
    }
    leaves = list(_iter_leaf_paths(node, ancestor_path, tests))
    inputs = sorted({feature_idx for _, path in leaves for feature_idx in path})
    cases = np.arange(1 << (len(shares) + len(tests)), dtype=np.uint16)
    shap_table = np.zeros((len(cases), len(inputs)))
    for start in range(0, len(leaves), _LEAF_BATCH_SIZE):
        _add_leaf_batch_shap(
            shap_table, leaves[start : start + _LEAF_BATCH_SIZE], cases, inputs
        )
    return dict(zip(inputs, np.ascontiguousarray(shap_table.T), strict=True))


def _add_leaf_batch_shap(
    shap_table: np.ndarray,
    leaves: list[tuple[float, _Path]],
    cases: np.ndarray,
    inputs: list[int],
) -> None:
    """Add the SHAP values of a batch of leaves, padding shorter paths with null players."""
    depth = max(len(path) for _, path in leaves)
    payoffs = np.zeros((len(leaves), depth, len(inputs)))
    for leaf_idx, (value, path) in enumerate(leaves):
        for player, feature_idx in enumerate(path):
            payoffs[leaf_idx, player, inputs.index(feature_idx)] = value

    padded_paths = np.array(
        [
            [*path.values()] + [_DEFAULT_PATH_ENTRY] * (depth - len(path))
            for _, path in leaves
        ]
    )
    shap_by_pattern = (
        _product_game(padded_paths[:, :, 0], np.arange(1 << depth)).transpose(0, 2, 1)
        @ payoffs
    )
    bitmask, expected_bits = (
        padded_paths[:, :, field, None].astype(np.uint16) for field in (1, 2)
    )
    matches_path = (cases & bitmask) == expected_bits
    patterns = (matches_path << np.arange(depth, dtype=np.uint16)[:, None]).sum(
        axis=1, dtype=np.uint16
    )
    for leaf_shap, pattern in zip(shap_by_pattern, patterns, strict=True):
        shap_table += leaf_shap.take(pattern, axis=0, mode="clip")


def _iter_leaf_paths(
    node: Node, path: _Path, tests: list[Test]
) -> Iterator[tuple[float, _Path]]:
    """Yield the value and path of each leaf under ``node``."""
    if node.yes is None:
        yield node.value, path
        return
    bit = 1 << tests.index((node.input_no, node.threshold))
    path_share, bitmask, expected_bits = path.get(node.input_no, _DEFAULT_PATH_ENTRY)
    for (child, share), outcome in zip(node.branches(), (bit, 0), strict=True):
        entry = (path_share * share, bitmask | bit, expected_bits | outcome)
        # A path that requires both outcomes of a test is unreachable, so expect a bit no case has.
        if bitmask & bit and expected_bits & bit != outcome:
            entry = (*entry[:2], 1 << _LOOKUP_TABLE_BITS)
        yield from _iter_leaf_paths(child, path | {node.input_no: entry}, tests)


def _add_leaf_shap(
    shap_values: np.ndarray,
    value: float,
    shares: dict[int, float],
    mismatch_bits: np.ndarray,
) -> None:
    """Add one leaf's SHAP values to ``shap_values``, which has one row per feature."""
    if 1 << len(shares) <= len(mismatch_bits):
        cases = np.arange(1 << len(shares))
        row_cases = mismatch_bits.astype(np.intp)
    else:
        cases, row_cases = np.unique(mismatch_bits.astype(np.intp), return_inverse=True)
    shap_table = value * _product_game(np.array(list(shares.values())), ~cases)
    for feature_idx, feature_shap in zip(shares, shap_table, strict=True):
        shap_values[feature_idx] += feature_shap[row_cases]


def _product_game(shares: np.ndarray, cases: np.ndarray) -> np.ndarray:
    """Compute Shapley values by player and case for a game whose payoff is a product of factors.

    Player j's factor is bit j of the case when present and ``shares[j]`` when absent. Its Shapley
    value is its marginal gain times the expected product of the other factors when each player is
    present with probability t, integrated over t (Owen 1972). The integrand is a polynomial in t,
    so Gauss-Legendre quadrature is exact. A 2-D ``shares`` array defines one game per row.
    """
    n_players = shares.shape[-1]
    points, weights = _QUADRATURES[max(n_players - 1, 0) // 2]
    gains = ((cases >> np.arange(n_players)[:, None]) & 1) - shares[..., None]
    factors = shares[..., None] + np.multiply.outer((points + 1) / 2, gains)
    leave_one_out_products = factors.prod(axis=-2, keepdims=True) / factors
    return gains * np.einsum("t,t...", weights / 2, leave_one_out_products)
