"""Tests for training and evaluating row-level models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.compare import assert_rows_equal
from tillcast.config import Boosting, Settings
from tillcast.errors import MalformedModelError
from tillcast.operators.features.matrix import assemble_features
from tillcast.operators.models import boosting
from tillcast.operators.models.linear import LinearModel

TRAIN_PERIOD_FILTER = "sale_date BETWEEN '2022-01-01' AND '2023-06-30'"
SMALL_MODEL_SETTINGS = Settings(boosting=Boosting(max_trees=8))


def test_linear_fit_handles_constant_and_collinear_features(spark):
    ids_df = spark.range(50, numPartitions=3)
    df = ids_df.selectExpr("id AS a", "2 * id AS b", "0.1D AS c", "3 + 4 * id AS y")
    model = LinearModel.fit(df, ["a", "b", "c"], "y")
    assert model.slopes["c"] == 0
    assert (
        model.intercept,
        model.slopes["a"] + 2 * model.slopes["b"],
    ) == pytest.approx((3, 4))
    assert LinearModel.fit(df.limit(1), ["a"], "y") == LinearModel(3, {"a": 0}, 1)


@pytest.fixture
def matrix(spark):
    df = spark.range(400).selectExpr(
        "id", "id AS row_id", "id % 5 + 3 * sin(id * id) AS target"
    )
    df = df.withColumn("units_sold", col("target"))
    return assemble_features(df, {"signal": "id % 5", "noise": "cos(id)"})


def test_boosted_model_is_independent_of_partitioning(matrix):
    input_dfs = (matrix, matrix.repartition(7, "target"))
    no_validation = lit(False)
    models = [
        boosting.BoostedModel.fit(df, Boosting(max_trees=2), no_validation)
        for df in input_dfs
    ]
    assert_rows_equal(*[model.score(matrix) for model in models])


def test_validation_curve_ends_at_early_stopping_round(matrix):
    settings = Boosting(max_depth=2, min_leaf_rows=1, learning_rate=0.3, patience=2)
    curve = boosting.compute_validation_curve(
        matrix, settings, expr("id >= 300"), 60
    ).toPandas()

    best_index = curve.validation_rmse.idxmin()
    assert curve.round_no.tolist() == list(range(1, best_index + 4))
    assert curve.index[curve.is_best].tolist() == [best_index]
    assert (curve.n_train[0], curve.n_validation[0]) == (300, 100)
    assert curve.train_rmse.iloc[-1] < curve.train_rmse[0]
    model = boosting.BoostedModel.fit(matrix, settings, expr("id >= 300"))
    assert model.trees.getNumTrees == best_index + 1


def test_validation_targets_do_not_leak_into_training(matrix):
    shifted_df = matrix.withColumn(
        "target", expr("IF(id >= 300, target + 1000, target)")
    )
    baseline_curve, shifted_curve = (
        boosting.compute_validation_curve(
            df, Boosting(max_depth=2), expr("id >= 300"), 3
        ).toPandas()
        for df in (matrix, shifted_df)
    )
    assert shifted_curve.train_rmse.tolist() == baseline_curve.train_rmse.tolist()
    assert shifted_curve.validation_rmse.min() > 990


def test_fit_continues_while_validation_error_improves_then_refits_on_all_rows(
    spark, matrix, tmp_path
):
    noiseless_df = matrix.withColumn("target", expr("double(id % 5)"))
    settings = Boosting(
        max_trees=12, max_depth=1, row_share=1.0, input_share=1.0, patience=1
    )
    model = boosting.BoostedModel.fit(noiseless_df, settings, expr("id >= 300"))
    model.save(spark, str(tmp_path / "model"))
    trees = boosting.load_ensemble(spark, str(tmp_path / "model")).trees
    assert [tree.cover for tree in trees] == [model.n_rows] * 12 == [400] * 12
    with pytest.raises(MalformedModelError, match="max_nodes"):
        boosting.load_ensemble(spark, str(tmp_path / "model"), max_nodes=35)


@pytest.mark.parametrize(
    ("errors", "length"),
    [([3, 2, 2, 2, 1], 4), ([3, 2, 2, 1], None), ([6, 5, 4, 3, 2, 1], 6)],
)
def test_early_stopping_patience_resets_only_on_strict_improvement(errors, length):
    assert (
        boosting.find_early_stopping_round(errors, patience=2, max_rounds=6) == length
    )
