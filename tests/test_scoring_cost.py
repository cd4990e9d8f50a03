"""Tests that ensembles are scored in batches and evaluate shared split conditions only once."""

import tracemalloc

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, expr

from tests.query_plans import get_query_plan
from tillcast.config import Boosting
from tillcast.operators.features.matrix import assemble_features
from tillcast.operators.models import scoring
from tillcast.operators.models.boosting import BoostedModel
from tillcast.operators.models.ensemble import Node, TreeEnsemble


class CountingThreshold:
    """A threshold that counts how often a column is compared with it."""

    __array_ufunc__ = None

    def __init__(self, value: float) -> None:
        self.value, self.n_uses = value, 0

    def __gt__(self, column: np.ndarray) -> np.ndarray:
        self.n_uses += 1
        return column < self.value


def make_stump_ensemble(threshold: CountingThreshold) -> TreeEnsemble:
    return TreeEnsemble(
        ("a",), (Node(2, None, 0, threshold, Node(1, -1.0), Node(1, 1.0)),) * 50
    )


def test_predict_evaluates_shared_split_once():
    threshold = CountingThreshold(1.0)
    assert make_stump_ensemble(threshold).predict(
        np.array([[0.0], [1.0], [np.nan]])
    ).tolist() == [-50, 50, 50]
    assert threshold.n_uses == 1


def test_predict_supports_more_than_256_leaves():
    def build_search_tree(low: int, high: int) -> Node:
        if high - low == 1:
            return Node(1, float(low))
        middle = (low + high) // 2
        return Node(
            high - low,
            None,
            0,
            middle,
            build_search_tree(low, middle),
            build_search_tree(middle, high),
        )

    values = np.arange(700.0)
    predictions = TreeEnsemble(("a",), (build_search_tree(0, 700),)).predict(
        values[:, None]
    )
    np.testing.assert_array_equal(predictions, values)


def test_batch_scoring_matches_spark_ml_predictions(spark):
    df = spark.range(600).selectExpr(
        "id", "id AS row_id", "id % 5 + sin(id % 99) AS target"
    )
    df = df.withColumn("units_sold", col("target"))
    features_df = assemble_features(df, {"few": "id % 5", "many": "id % 99"})
    model = BoostedModel.fit(
        features_df, Boosting(max_trees=4, max_depth=4), expr("id >= 500")
    )
    scored_df = model.score(features_df)
    assert get_query_plan(scored_df).count("ArrowEvalPython") == 1

    vectors_df = scored_df.select(
        expr("predicted AS found"), array_to_vector(col("features"))
    )
    comparison_pdf = (
        model.trees.transform(vectors_df.toDF("found", "vector"))
        .drop("vector")
        .toPandas()
    )
    np.testing.assert_allclose(
        comparison_pdf.found, comparison_pdf.predicted, atol=1e-12
    )


def test_contributions_evaluate_shared_split_once():
    threshold = CountingThreshold(1.0)
    contributions = make_stump_ensemble(threshold).contributions(
        np.array([[0.0], [1.0]])
    )
    np.testing.assert_allclose(contributions, [[-50], [50]])
    assert threshold.n_uses == 1


def test_multiple_arrow_batches_are_scored_per_predict_call(spark):
    predict_calls = spark.sparkContext.accumulator(0)

    class IdentityModel:
        def predict(self, matrix: np.ndarray) -> np.ndarray:
            predict_calls.add(1)
            return matrix[:, 0]

    features_df = assemble_features(spark.range(0, 75_001, 1, 1), {"number": "id"})
    scored = features_df.select(
        "id", scoring.predict_column(IdentityModel()).alias("predicted")
    ).toArrow()
    np.testing.assert_array_equal(scored["predicted"], scored["id"])
    assert (len(scored), predict_calls.value) == (75_001, 2)


def test_predict_stores_split_masks_as_packed_bits():
    trees = tuple(
        Node(2, None, 0, threshold, Node(1, 0.0), Node(1, 1.0))
        for threshold in range(400)
    )
    values = np.arange(50_001.0)
    tracemalloc.start()
    try:
        predictions = TreeEnsemble(("a",), trees).predict(values[:, None])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(predictions, np.minimum(values + 1, 400))
    assert peak < len(trees) * len(values) / 3
