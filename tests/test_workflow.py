"""End-to-end tests of the six workflow stages, run through the CLI."""

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from tests.compare import run_sql
from tillcast.catalog import JOBS
from tillcast.cli import main
from tillcast.operators.retrieval.answers import FALLBACK_ANSWER
from tillcast.plans.statements import load_statement
from tillcast.sources.workspace import Workspace


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory) -> Workspace:
    """Run the full workflow and return its workspace."""
    folder = tmp_path_factory.mktemp("workflow")
    (folder / "settings.toml").write_text(f"""
        [paths]
        output = "{folder}/output"
        sales = "{odd_dir}/sales_facts.parquet"
        holidays = "{odd_dir}/holiday_calendar.parquet"
        questions = "{odd_dir}/analyst_questions.parquet"

        [boosting]
        max_trees = 8
    """)
    assert main(["run", "--config", str(folder / "settings.toml")]) == 0
    return Workspace(spark, f"{folder}/output")


@pytest.fixture(scope="module")
def cleaned(odd_dir):
    return run_sql(load_statement("preprocess_sales"), odd_dir).to_pandas()


def get_modification_times(folder: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_run_report_has_record_counts_per_stage(built, cleaned):
    report = built.read_report("run_report")
    n_train, n_test = (
        int((cleaned.split == split).sum()) for split in ("train", "test")
    )
    assert report["status"] == "completed"
    assert [stage["records"] for stage in report["stages"]] == [
        len(cleaned),
        len(cleaned) + cleaned.in_validation.sum(),
        n_train,
        n_test,
        n_test,
        built.read_report("retrieval")["documents"],
    ]


def test_both_models_beat_train_mean_baseline(built, cleaned):
    seasonal, boosted = built.read_report("training")["models"]
    train_pdf = cleaned[cleaned.split == "train"]
    assert (seasonal["n_train"], boosted["n_train"]) == (
        train_pdf.sale_date.nunique(),
        len(train_pdf),
    )
    assert seasonal["mae_90d"] < seasonal["baseline_mae_90d"]
    assert boosted["mae_90d"] <= 0.9 * boosted["baseline_mae_90d"]


def test_evaluation_metrics_match_stored_residuals_and_training_report(built):
    metrics = built.read_report("evaluation")["metrics"]
    pdf = built.load("boosted_residuals").toPandas()
    pdf = pdf.sort_values(["sale_date", "sku", "region", "row_id"])
    direction_matches = np.sign(np.diff(pdf.actual)) == np.sign(np.diff(pdf.predicted))
    r2 = 1 - np.mean(pdf.residual**2) / np.var(pdf.actual)
    assert len(metrics) == 12 and r2 > 0.1
    assert metrics["r2"]["boosted"] == pytest.approx(r2)
    assert metrics["directional_accuracy"]["boosted"] == pytest.approx(
        100 * direction_matches.mean()
    )
    winners = built.read_report("evaluation")["winners"]
    lowest_error_models = {
        name: min(metrics[name], key=metrics[name].get)
        for name in ("mae", "rmse", "mape")
    }
    assert winners == lowest_error_models | {
        "r2": max(metrics["r2"], key=metrics["r2"].get)
    }
    for model_report in built.read_report("training")["models"]:
        assert metrics["mae"][model_report["model_name"]] == pytest.approx(
            model_report["mae"]
        )


def test_ask_prints_sources(built, capsys):
    assert (
        main(
            ["ask", "--output", built.root, "Which region had the most sales in 2023?"]
        )
        == 0
    )
    assert "The top-performing region in 2023" in capsys.readouterr().out


def test_ask_applies_filters(built, capsys):
    assert (
        main(["ask", "--output", built.root, "--year", "2024", "Total sales in 2023?"])
        == 0
    )
    assert " in 2023 " not in capsys.readouterr().out


def test_missing_store_returns_fallback_answer(spark, small_dir, workspace):
    responses_df = JOBS["ask_sales_store"](spark, small_dir, workspace.root)
    assert responses_df.groupBy("n_candidates", "fallback").count().collect() == [
        (0, FALLBACK_ANSWER, 200)
    ]


def test_standard_questions_retrieve_expected_documents(spark, built, odd_dir, cleaned):
    results_pdf = JOBS["standard_question_trial"](spark, odd_dir, built.root).toPandas()
    best_seller = cleaned.groupby("sku").units_sold.sum().idxmax()
    expected_texts = [
        "sales in 2023 were",
        f"Product {best_seller} ",
        "Overall",
        "Promotion-",
        "monthly",
    ]
    for (_, hits), text in zip(
        results_pdf.groupby("question_no"), expected_texts, strict=True
    ):
        assert len(hits) == 10 and hits.content.str.contains(text).any()


def test_store_hit_rate_is_at_least_90_percent(spark, built, odd_dir):
    accuracy_pdf = JOBS["store_retrieval_accuracy"](
        spark, odd_dir, built.root
    ).toPandas()
    assert len(accuracy_pdf) == 14 and accuracy_pdf.n_questions.sum() == built.count(
        "graded_questions"
    )
    assert accuracy_pdf.store_hits.sum() >= max(
        0.9 * accuracy_pdf.n_questions.sum(), accuracy_pdf.term_hits.sum()
    )


def test_saved_forecaster_supports_multiple_horizons_and_interval_levels(spark, built):
    forecast_pdf = JOBS["forecast_from_saved_model"](
        spark, "no sales", built.root
    ).toPandas()
    month, quarter = (
        forecast_pdf[forecast_pdf.horizon_days == n].set_index("ds").sort_index()
        for n in (30, 90)
    )
    assert (len(month), len(quarter), month.index[0]) == (30, 90, date(2025, 1, 1))
    assert month.yhat.equals(quarter.yhat[:30])
    assert (quarter.yhat_upper[:30] < month.yhat_upper).all()
    assert set(quarter.peak_day) == {quarter.yhat.idxmax()}
    np.testing.assert_allclose(month.total_forecast, month.yhat.sum())


def test_feature_job_includes_validation_rows_in_train_and_validation_splits(
    spark, odd_dir, cleaned
):
    split_counts = (
        JOBS["build_feature_tables"](spark, odd_dir).groupBy("split").count().collect()
    )
    expected = cleaned.split.value_counts().to_dict() | {
        "validation": cleaned.in_validation.sum()
    }
    assert dict(split_counts) == expected


def test_dashboard_refreshes_from_stored_cleaned_table(built, cleaned, capsys):
    assert main(["dashboard", "--output", built.root]) == 0
    assert f"{cleaned.units_sold.sum():,.2f}" in capsys.readouterr().out


def test_run_stops_at_first_failed_stage(workspace):
    assert main(["run", "--output", workspace.root, "--skip", "preprocessing"]) == 1
    outcomes = workspace.read_report("run_report")["stages"]
    assert [outcome["status"] for outcome in outcomes] == [
        "skipped",
        "failed",
        *["skipped"] * 4,
    ]
    assert "no complete table" in outcomes[1]["error"]


def test_evaluation_fails_without_saved_models(workspace):
    assert main(["run", "--output", workspace.root, "--only", "evaluation"]) == 1
    assert (
        "models/seasonal" in workspace.read_report("run_report")["stages"][3]["error"]
    )


def test_job_command_saves_result(small_dir, workspace):
    assert (
        main(["job", "data_summary", "--data", small_dir, "--output", workspace.root])
        == 0
    )
    assert workspace.count("data_summary") == 4


def test_usage_errors_are_reported_without_traceback(spark, capsys):
    assert main(["run"]) == 2
    assert "output folder" in capsys.readouterr().err
