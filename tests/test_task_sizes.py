"""Tests that sort parallelism scales with row count and unneeded rows are pruned before sorting."""

import pytest

from tests.compare import assert_rows_equal
from tests.query_plans import max_stage_tasks
from tests.rows import day, append_rows, sales
from tillcast.operators import series, skew
from tillcast.operators.features.history import with_lags
from tillcast.plans.forecasting.jobs import series_backtest


@pytest.fixture(scope="module")
def history(spark):
    """400 days of sales: three products in round-robin order, plus one with a single sale."""
    skus = ["once", *(f"product {i % 3}" for i in range(399))]
    return sales(spark, sku=skus, sale_date=map(day, range(400)), units_sold=range(400))


def test_window_task_count_scales_with_row_count(spark, history, monkeypatch):
    expected_df = with_lags(history, [1, 30])
    monkeypatch.setattr(skew, "TASK_ROWS", 25)
    lagged_df = with_lags(history, [1, 30])
    assert max_stage_tasks(spark, lagged_df.collect) == 16
    assert_rows_equal(lagged_df, expected_df)


def test_backtest_task_count_scales_with_row_count(
    spark, history, tmp_path, monkeypatch
):
    data_dir = append_rows(tmp_path, "sales_facts", history)
    expected_df = series_backtest(spark, data_dir)
    monkeypatch.setattr(skew, "TASK_ROWS", 25)
    errors_df = series_backtest(spark, data_dir)
    assert max_stage_tasks(spark, errors_df.collect) == 16
    assert_rows_equal(errors_df, expected_df)


@pytest.mark.parametrize("count", [1, 12, 30, 500])
def test_get_series_tails_sorts_only_trailing_months(history, monkeypatch, count):
    assert_rows_equal(
        series.get_series_tails(history, count), series.last_rows(history, count)
    )
    monkeypatch.setattr(series, "last_rows", lambda df, *_: df)
    assert series.get_series_tails(history, count).count() <= 1 + 3 * (count + 11)
