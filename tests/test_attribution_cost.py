"""Test that attributions are computed once and tasks do not retain memory from earlier batches."""

import gc
import tracemalloc

import numpy as np
import pytest

from tests.query_plans import get_query_plan
from tillcast.operators.features.matrix import assemble_features
from tillcast.operators.models import attribution, ensemble
from tillcast.operators.models.ensemble import Node, TreeEnsemble


@pytest.fixture(scope="module")
def model() -> TreeEnsemble:
    rng = np.random.default_rng(0)

    def build_random_tree(depth: int) -> Node:
        if depth == 0:
            return Node(int(rng.integers(1, 50)), rng.normal())
        left = build_random_tree(depth - 1)
        right = build_random_tree(depth - 1)
        return Node(
            left.cover + right.cover,
            None,
            *rng.integers(5, size=2).tolist(),
            left,
            right,
        )

    return TreeEnsemble(tuple("abcde"), tuple(map(build_random_tree, (0, 2, 6))))


def test_contributions_are_independent_of_batch_size(model):
    features = np.random.default_rng(1).integers(0, 5, (6000, 5)).astype(float)
    expected = np.vstack(
        [model.contributions(batch) for batch in np.split(features, 6)]
    )
    np.testing.assert_allclose(model.contributions(features), expected, atol=1e-12)


def test_per_row_contributions_use_a_single_udf_evaluation(spark, model):
    feature_exprs = {
        name: f"id % {modulus}" for name, modulus in zip("abcde", (2, 3, 5, 7, 11))
    }
    explained_df = attribution.explain_trees(
        assemble_features(spark.range(0, 125_001, 1, 1), feature_exprs), model
    )
    assert (
        get_query_plan(attribution.explode_contributions(explained_df)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    explained_pdf = explained_df.toArrow().to_pandas()
    expected = model.contributions(np.stack(explained_pdf.features))
    np.testing.assert_allclose(
        np.stack(explained_pdf.contributions), expected, atol=1e-12
    )


@pytest.mark.parametrize("walk", [TreeEnsemble.predict, TreeEnsemble.contributions])
def test_batches_are_freed_without_the_garbage_collector(model, walk):
    features = np.zeros((20_000, 5))
    gc.disable()
    tracemalloc.start()
    try:
        for _ in range(5):
            walk(model, features)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert retained_bytes < features.nbytes


def test_contribution_quantiles_are_exact_and_computed_in_feature_batches(
    spark, monkeypatch
):
    names = [f"input_{i}" for i in range(16)]
    original_quantiles = attribution.exact_quantiles
    batch_sizes = []

    def spy_quantiles(df, values, probabilities):
        batch_sizes.append(len(values))
        return original_quantiles(df, values, probabilities)

    monkeypatch.setattr(attribution, "exact_quantiles", spy_quantiles)
    feature_exprs = {name: f"sin(id * {i})" for i, name in enumerate(names)}
    explained_df = assemble_features(spark.range(50), feature_exprs).selectExpr(
        "*", "features AS contributions"
    )
    distributions = attribution.compute_contribution_distribution(
        explained_df
    ).collect()
    values = np.sin(np.outer(np.arange(16), np.arange(50)))
    expected = np.quantile(values, [0, 0.25, 0.5, 0.75, 1], axis=1).T
    assert [row[:2] for row in distributions] == [(name, 50) for name in names]
    np.testing.assert_allclose([row[2:] for row in distributions], expected, atol=1e-12)
    assert max(batch_sizes) <= 8


def test_small_subtree_leaves_are_evaluated_in_batches(model, monkeypatch):
    original_product_game = ensemble._product_game
    calls = []

    def spy_product_game(fractions, cases):
        calls.append(fractions)
        return original_product_game(fractions, cases)

    monkeypatch.setattr(ensemble, "_product_game", spy_product_game)
    model.contributions(np.zeros((6000, 5)))
    assert len(calls) <= 10


def test_contributions_with_repeated_split_are_independent_of_batch_size():
    repeated_split = Node(7, None, 0, 2.0, Node(3, 1.0), Node(4, -5.0))
    right_subtree = Node(9, None, 1, 1.0, repeated_split, Node(2, 3.0))
    model = TreeEnsemble(
        ("a", "b", "unused"), (Node(16, None, 0, 2.0, repeated_split, right_subtree),)
    )
    features = np.array([[a, b, 0.0] for a in (1, 2, np.nan) for b in (0, 1)])
    actual = model.contributions(np.tile(features, (1000, 1)))
    np.testing.assert_allclose(actual[:6], model.contributions(features), atol=1e-12)
    np.testing.assert_allclose(
        model.base_value + actual[:6].sum(axis=1), model.predict(features)
    )
    assert not actual[:, 2].any()
