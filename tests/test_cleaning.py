"""Tests for missing-value imputation, outlier fences and the preprocessing stage."""

from datetime import date
from pathlib import Path

import numpy as np

from tests.rows import column, append_rows, sales
from tillcast.config import Cleaning, Periods, Settings
from tillcast.operators.cleaning import imputation, outliers
from tillcast.operators.cleaning.rules import CleaningRules
from tillcast.plans.cleaning import jobs, stage
from tillcast.schema import MEASURE_COLUMNS
from tillcast.sources.tables import read_sales


def test_imputation_handles_ties_even_counts_and_all_null_columns(spark):
    df = sales(
        spark,
        brand=["b", "a", "b", "a", None],
        channel=[None] * 5,
        units_sold=[1, 2, 3, 4, None],
        price_unit=[None, float("nan"), None, None, None],
    )
    imputed_df = imputation.fill_missing(df, imputation.compute_fill_values(df))
    last_row = imputed_df.filter("row_id = 5").first()
    assert (last_row.brand, last_row.channel) == ("a", "Unknown")
    assert (last_row.units_sold, last_row.price_unit) == (2.5, None)
    assert column(imputed_df, "n_filled") == [1, 1, 1, 1, 3]


def test_drop_outliers_keeps_boundary_values_and_nulls(spark):
    df = sales(spark, units_sold=[1, 2, 3, 4, 10, None])
    [fence] = outliers.compute_sequential_fences(df, ["units_sold"], 3.0)
    assert (fence.lower, fence.upper) == (-4, 10)
    assert outliers.drop_outliers(df, [fence]).count() == 6


def test_rare_promotions_are_outliers_unless_exempt(spark):
    df = sales(spark, promotion_flag=[0] * 9 + [1])
    for exempt, expected in [((), "promotion_flag"), (("promotion_flag",), None)]:
        rules = CleaningRules.learn(df, Cleaning(exempt=exempt))
        assert column(rules.apply(df), "outlier_in") == [None] * 9 + [expected]


def test_sequential_fences_exclude_outliers_from_earlier_columns(spark):
    values = np.rint(np.random.default_rng(3).standard_cauchy((400, 5)) * 1000).astype(
        int
    )
    df = sales(
        spark, **{name: values[:, i].tolist() for i, name in enumerate(MEASURE_COLUMNS)}
    )
    for i, fence in enumerate(
        outliers.compute_sequential_fences(df, MEASURE_COLUMNS, 0.5)
    ):
        assert [fence.q1, fence.q3] == np.quantile(values[:, i], [0.25, 0.75]).tolist()
        values = values[(values[:, i] >= fence.lower) & (values[:, i] <= fence.upper)]


def test_approximate_fences_stay_within_rank_error_bound(spark, medium_dir):
    sales_table = read_sales(spark, medium_dir).toArrow()
    for row in jobs.outlier_fences_approx(spark, medium_dir).collect():
        values = sales_table[row.measure].to_numpy()
        values = values[np.isfinite(values)]
        assert row.n_values == len(values)
        assert row.n_outside == np.sum(
            (values < row.lower_fence) | (values > row.upper_fence)
        )
        for probability, estimate in [(0.25, row.q1), (0.5, row.q2), (0.75, row.q3)]:
            assert np.mean(values < estimate) <= probability + 0.001
            assert np.mean(values <= estimate) >= probability - 0.001


def test_preprocessing_writes_splits_and_overwrites_on_rerun(
    spark, tmp_path, workspace
):
    dates = [
        date(2023, 3, 30),
        date(2023, 3, 31),
        date(2023, 6, 30),
        date(2023, 7, 1),
        None,
    ]
    data_dir = append_rows(tmp_path, "sales_facts", sales(spark, sale_date=dates))
    jobs.preprocess_sales(spark, data_dir, workspace.root)
    row_ids_by_split = {
        split: column(spark.read.parquet(workspace.table_path(name)), "row_id")
        for split, name in stage.SPLIT_TABLES.items()
    }
    assert row_ids_by_split == {"train": [1, 2, 3], "validation": [2, 3], "test": [4]}
    assert workspace.read_report("data_summary")["columns"]["units_sold"] == "double"

    rerun_settings = Settings(
        periods=Periods(first_date=date(2023, 6, 1), train_end=date(2023, 12, 31))
    )
    rerun_df = jobs.preprocess_sales(spark, data_dir, workspace.root, rerun_settings)
    assert column(rerun_df, "split") == ["train", "train"]


def test_text_report_rounds_exact_revenue_half_to_even(spark, tmp_path, workspace):
    df = sales(spark, price_unit=[1.0, 0.125], units_sold=[1234, 1])
    jobs.summary_report_text(
        spark, append_rows(tmp_path, "sales_facts", df), workspace.root
    )
    assert Path(
        workspace.report_path("summary_report.txt")
    ).read_text().splitlines() == [
        "Sales Report Summary",
        "Total Sales: 1235 units",
        "Total Revenue: $1,234.12",
        "Number of Transactions: 2",
    ]
