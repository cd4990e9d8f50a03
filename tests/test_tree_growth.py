"""Test histogram-based tree growth against row-level reference calculations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tillcast.config import Boosting
from tillcast.operators.features.matrix import assemble_features
from tillcast.operators.models import boosting, tree_growth

HOLDOUT_FILTER = "row_id >= 1500"


@pytest.fixture(scope="module")
def matrix(spark):
    target = "id % 5 * (id % 3) + 4 * cos(id) + sin(id * id)"
    df = spark.range(2000).selectExpr("id", "id AS row_id", f"{target} AS target")
    feature_exprs = {
        "five": "id % 5",
        "three": "id % 3",
        "wave": "cos(id)",
        "constant": "1",
    }
    return assemble_features(df.withColumn("units_sold", col("target")), feature_exprs)


def test_validation_and_final_fit_share_one_job_per_tree(spark, matrix):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        model = boosting.BoostedModel.fit(
            matrix, Boosting(max_trees=20), expr(HOLDOUT_FILTER)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert model.trees.getNumTrees > 5
    assert 20 < len(sc.statusTracker().getJobIdsForGroup("boosting")) < 60


def test_leaf_values_fit_residuals_of_previous_trees(
    spark, matrix, tmp_path, monkeypatch
):
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", (100, 700))
    monkeypatch.setattr(tree_growth, "_TREES_PER_CHECKPOINT", 5)
    settings = Boosting(max_trees=12, max_depth=4, row_share=1.0, min_leaf_rows=90)
    boosting.BoostedModel.fit(matrix, settings, expr(HOLDOUT_FILTER)).save(
        spark, f"{tmp_path}/model"
    )
    model = boosting.load_ensemble(spark, f"{tmp_path}/model")
    pdf = matrix.toPandas()
    features = np.stack(pdf.features)
    residuals = pdf.target.to_numpy().copy()

    def check_and_apply_node(node, row_mask: np.ndarray, step_size: float) -> None:
        assert node.cover == row_mask.sum() >= 90
        if node.yes is None:
            assert node.value == pytest.approx(
                step_size * residuals[row_mask].mean(), abs=1e-5
            )
            residuals[row_mask] -= node.value
        else:
            below_threshold = features[:, node.input_no] < node.threshold
            check_and_apply_node(node.yes, row_mask & below_threshold, step_size)
            check_and_apply_node(node.no, row_mask & ~below_threshold, step_size)

    assert len(model.trees) == 12
    for tree_index, tree in enumerate(model.trees):
        check_and_apply_node(tree, np.ones(len(pdf), bool), 0.2 if tree_index else 1)


def test_validation_curve_matches_model_rmse_and_trees_subsample_rows(
    spark, matrix, tmp_path
):
    discrete_df = assemble_features(
        matrix.drop("features"), {"five": "id % 5", "three": "id % 3"}
    )
    settings = Boosting(max_trees=7, max_depth=2)
    last_point = boosting.compute_validation_curve(
        discrete_df, settings, expr(HOLDOUT_FILTER), 7
    ).collect()[-1]
    model = boosting.BoostedModel.fit(
        discrete_df.where(f"NOT {HOLDOUT_FILTER}"), settings, lit(False)
    )
    scores_by_split = model.score(discrete_df).groupBy(expr(HOLDOUT_FILTER))
    rmse_by_split = dict(
        scores_by_split.agg(expr("sqrt(avg(residual * residual))")).collect()
    )
    assert rmse_by_split == pytest.approx(
        {False: last_point.train_rmse, True: last_point.validation_rmse}
    )

    model.save(spark, f"{tmp_path}/model")
    covers = [
        tree.cover for tree in boosting.load_ensemble(spark, f"{tmp_path}/model").trees
    ]
    assert covers == pytest.approx([1200] * 7, rel=0.05) and len(set(covers)) > 1
