"""Explainability stage: compute feature attributions for the boosted model on the test set."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit

from tillcast.concurrency import run_concurrently
from tillcast.config import Settings
from tillcast.functions.columns import with_scalar_columns
from tillcast.operators.models import attribution, recommendations
from tillcast.operators.models.boosting import load_ensemble
from tillcast.operators.models.ensemble import TreeEnsemble
from tillcast.operators.models.scoring import predict_column
from tillcast.operators.ranking import seeded_sample
from tillcast.operators.skew import spread
from tillcast.plans.features.stage import load_matrix
from tillcast.plans.modelling.training import BOOSTED
from tillcast.sources import scratch
from tillcast.sources.tables import create_small_dataframe
from tillcast.sources.workspace import Workspace

SAMPLE_SEED = 42
N_LOCAL_EXPLANATIONS = 5
N_DEPENDENCE_INPUTS = 6


def run(workspace: Workspace, settings: Settings) -> DataFrame:
    """Explain the trained boosted model on the stored test set, returning one row per feature.

    Contributions are computed once and reused for the reports that ``explain`` also writes and for
    the ``contribution_boxes``, ``contribution_dependence`` and ``sample_explanations`` tables.
    """
    spark = workspace.spark
    model_dir = workspace.model_path(BOOSTED)
    model = load_ensemble(spark, model_dir, settings.boosting.max_nodes)
    test_df = (
        load_matrix(workspace, settings)
        .filter("split = 'test'")
        .select("row_id", "features")
    )
    contributions = attribution.explain_trees(spread(test_df, "row_id"), model)
    contributions = scratch.stage_as_parquet(
        contributions.withColumn("predicted", predict_column(model)), "explained"
    )

    sample_df = seeded_sample(contributions, N_LOCAL_EXPLANATIONS, SAMPLE_SEED).drop(
        "rank_no"
    )
    dependence_df = attribution.compute_pairwise_dependence(
        contributions, N_DEPENDENCE_INPUTS
    )
    ranking, boxplot_stats, *_ = run_concurrently(
        spark,
        lambda: _write_reports(workspace, contributions, model),
        lambda: workspace.save(
            "contribution_boxes",
            attribution.compute_contribution_distribution(contributions),
        ),
        lambda: workspace.save("contribution_dependence", dependence_df),
        lambda: workspace.save(
            "sample_explanations", attribution.build_waterfall(sample_df)
        ),
    )
    feature_stats = (
        ranking.select("feature", "rank_no", "n_rows", "importance")
        .join(attribution.compute_mean_contributions(contributions), "feature")
        .join(boxplot_stats.drop("n_rows"), "feature")
        .withColumn("base_value", lit(model.base_value))
    )
    return with_scalar_columns(
        feature_stats, contributions.agg(avg("predicted").alias("mean_predicted"))
    )


def count_stored_records(workspace: Workspace) -> int | None:
    """Return the number of rows explained in the saved report, or ``None`` if there is no report."""
    return (workspace.read_report("explainability") or {}).get("rows_explained")


def explain(workspace: Workspace, matrix: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Write feature importances, insights and a report for all rows; return the top ten features."""
    ranking = _write_reports(workspace, attribution.explain_trees(matrix, model), model)
    return ranking.limit(recommendations.N_TOP_INPUTS)


def _write_reports(
    workspace: Workspace, contributions: DataFrame, model: TreeEnsemble
) -> DataFrame:
    summary = attribution.summarise_contributions(contributions)
    ranking = recommendations.rank_inputs(summary, count=len(model.inputs))
    ranking = ranking.select("feature", "rank_no", *summary.columns[1:])
    ranked_rows = sorted(ranking.collect(), key=lambda row: row.rank_no)
    importance_df = create_small_dataframe(
        workspace.spark, ranked_rows, ranking.schema.toDDL()
    )
    workspace.report_csv(
        "feature_importance", importance_df.select("feature", "importance")
    )

    top_rows = ranked_rows[: recommendations.N_TOP_INPUTS]
    top_features_df = importance_df.limit(len(top_rows))
    recommendation_texts = [
        row.recommendation
        for row in sorted(recommendations.recommend(top_features_df).collect())
    ]
    insights = {
        "top_drivers": [row.feature for row in top_rows],
        "feature_analysis": [row.asDict() for row in top_rows],
        "recommendations": recommendation_texts,
    }
    workspace.report_json("business_insights", insights)
    report = {
        "explained_at": datetime.now(UTC),
        "features_analysed": len(ranked_rows),
        "rows_explained": ranked_rows[0].n_rows if ranked_rows else 0,
        "recommendations": len(recommendation_texts),
        "base_value": model.base_value,
        "top_features": {row.feature: row.importance for row in top_rows},
    }
    workspace.report_json("explainability", report)
    return importance_df
