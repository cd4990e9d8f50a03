"""Tests for scoring and explaining saved tree ensembles against brute-force implementations."""

import itertools
import math

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.rows import day, table
from tillcast.config import DEFAULT_SETTINGS
from tillcast.errors import MalformedModelError
from tillcast.operators.features.matrix import NUMERIC_INPUTS, build_numeric_matrix
from tillcast.operators.models import attribution, permutation
from tillcast.operators.models.ensemble import Node, TreeEnsemble
from tillcast.plans.modelling.saved_model import load_test_sales, load_saved_ensemble

ROOT_NODE = {
    "node_depth": 0,
    "feature": "month",
    "threshold": 3.0,
    "yes_id": 2,
    "no_id": 3,
    "cover": 4,
}
STUMP = {
    1: ROOT_NODE,
    2: {"node_depth": 1, "leaf_value": 10.0, "cover": 1},
    3: {"node_depth": 1, "leaf_value": 20.0, "cover": 3},
}


def make_ensemble(spark, nodes) -> TreeEnsemble:
    rows = [
        {"node_id": node_id, "tree_id": 1, **node} for node_id, node in nodes.items()
    ]
    return TreeEnsemble.from_table(table(spark, "model_trees", rows), ["year", "month"])


def expected_leaf_value(node: Node, features, known_indices) -> float:
    """Return the expected leaf value conditioned on the features in ``known_indices``."""
    if node.yes is None:
        return node.value
    if node.input_no in known_indices:
        return expected_leaf_value(
            node.yes if features[node.input_no] < node.threshold else node.no,
            features,
            known_indices,
        )
    return (
        sum(
            child.cover * expected_leaf_value(child, features, known_indices)
            for child in (node.yes, node.no)
        )
        / node.cover
    )


def test_value_equal_to_threshold_takes_no_branch(spark):
    model = make_ensemble(spark, STUMP)
    rows = np.array([[0, 2.999], [0, 3.0]])
    assert model.predict(rows).tolist() == [10, 20]
    assert model.base_value == 17.5
    assert model.contributions(rows).tolist() == [[0, -7.5], [0, 2.5]]


@pytest.mark.parametrize(
    ("nodes", "complaint"),
    [
        ({}, "from 1 to"),
        (STUMP | {1: ROOT_NODE | {"feature": "colour"}}, "unknown input 'colour'"),
        (STUMP | {1: ROOT_NODE | {"threshold": None}}, "no finite threshold"),
        (STUMP | {1: ROOT_NODE | {"no_id": None}}, "no proper child"),
        (STUMP | {1: ROOT_NODE | {"no_id": 1}}, "no proper child"),
        (STUMP | {1: ROOT_NODE | {"node_depth": 1}}, "exactly one root"),
        (STUMP | {2: STUMP[2] | {"leaf_value": math.nan}}, "without a finite value"),
        (STUMP | {2: STUMP[2] | {"cover": 0}}, "no positive cover"),
        (STUMP | {4: STUMP[2]}, "no path leads to node 4"),
    ],
)
def test_rejects_malformed_model(spark, nodes, complaint):
    with pytest.raises(MalformedModelError, match=complaint):
        make_ensemble(spark, nodes)


@pytest.mark.parametrize("n_rows", [2, 40])
def test_contributions_match_brute_force_shapley_values(n_rows):
    rng = np.random.default_rng(n_rows)

    def make_random_tree(depth: int) -> Node:
        if depth == 0:
            return Node(int(rng.integers(1, 50)), rng.normal())
        yes = make_random_tree(depth - 1)
        no = make_random_tree(rng.integers(depth))
        return Node(
            yes.cover + no.cover, None, rng.integers(5), rng.integers(4), yes, no
        )

    model = TreeEnsemble(
        tuple("abcde"), (make_random_tree(0), make_random_tree(3), make_random_tree(8))
    )
    rows = rng.integers(0, 4, (n_rows, 5)).astype(float)
    expected = np.zeros_like(rows)
    for features, shap_values in zip(rows, expected):
        for order in itertools.permutations(range(5)):
            coalition_values = [
                sum(
                    expected_leaf_value(tree, features, order[:n])
                    for tree in model.trees
                )
                for n in range(6)
            ]
            shap_values[list(order)] += np.diff(coalition_values) / math.factorial(5)
    np.testing.assert_allclose(model.contributions(rows), expected, atol=1e-12)
    np.testing.assert_allclose(
        model.base_value + expected.sum(axis=1), model.predict(rows)
    )


def test_permutation_importance_approximates_full_shuffle(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(permutation, "BLOCK_ROWS", 500)
    model = load_saved_ensemble(spark, odd_dir)
    features_df = build_numeric_matrix(
        load_test_sales(spark, odd_dir, DEFAULT_SETTINGS)
    )
    labelled_pdf = features_df.where("units_sold IS NOT NULL").toPandas()
    features = np.stack(labelled_pdf.features)
    rng = np.random.default_rng(0)

    def compute_permuted_mae(feature_index: int) -> float:
        shuffled = features.copy()
        rng.shuffle(shuffled[:, feature_index])
        return np.mean(np.abs(model.predict(shuffled) - labelled_pdf.units_sold))

    importance_df = permutation.compute_permutation_importance(
        features_df, model, seed=1
    )
    for row in importance_df.collect():
        expected_mae = np.mean(
            [compute_permuted_mae(NUMERIC_INPUTS.index(row.feature)) for _ in range(20)]
        )
        assert row.n_rows == len(labelled_pdf)
        assert row.permuted_mae == pytest.approx(
            expected_mae, rel=2 / math.sqrt(len(labelled_pdf))
        )
        assert row.importance == pytest.approx(row.permuted_mae - row.base_mae)
    assert_rows_equal(
        permutation.compute_permutation_importance(
            features_df.repartition(3), model, 1
        ),
        importance_df,
    )


def test_rejects_linear_weights_for_unknown_features(spark, small_dir):
    features_df = build_numeric_matrix(
        load_test_sales(spark, small_dir, DEFAULT_SETTINGS)
    )
    weights_df = table(spark, "linear_weights", [{"feature": "colour", "weight": 1.0}])
    with pytest.raises(MalformedModelError, match="colour"):
        attribution.explain_linear(features_df, weights_df)
