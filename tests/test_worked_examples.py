"""Test small inputs against hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tests.rows import column, day, append_rows, sales, table
from tillcast.catalog import JOBS
from tillcast.operators.cleaning.profiling import build_report_lines
from tillcast.operators.features.history import with_rolling_stats
from tillcast.operators.forecasting.issued import compare_models, summarise_runs
from tillcast.sources.tables import create_small_dataframe

EXPECTED_DOCUMENTS = {
    "total_documents": [
        "Overall total sales across the full dataset (2023-2023): 1,530 units sold across "
        "2 regions, 1 SKUs, and 1 categories. Average price per unit: $2.12. "
        "Total revenue: $3,068.",
        "Total sales in 2023 were 1,530 units. Average price was $2.12 per unit, "
        "total revenue $3,068. Promotion-flagged transactions: 1.",
    ],
    "rollup_documents": [
        "Total sales in region South in 2023 were 30 units at average price $2.25 per unit.",
        "Total sales of Drinks category in January 2023 were 1,500 units at average price $2.00 "
        "per unit.",
    ],
    "breakdown_documents": [
        "The month with the highest sales in 2023 was January with 1,500 units. The month with the "
        "lowest sales in 2023 was March with 30 units. Full monthly breakdown for 2023: "
        "January: 1,500 units, March: 30 units.",
    ],
    "entity_documents": [
        "On 2023-03-01, sales were 30 units, avg price $2.25, stock 100, 1 promos.",
        "Product tea sold 1530 units across 2 regions at avg price $2.12.",
        "Region North sold 1500 units, 1 products, avg price $2.00.",
    ],
}


@pytest.mark.parametrize("name", EXPECTED_DOCUMENTS)
def test_document_jobs_generate_expected_text(spark, tmp_path, name):
    sales_df = sales(
        spark,
        sale_date=[date(2023, 1, 2), date(2023, 3, 1)],
        region=["North", "South"],
        price_unit=[2.0, 2.25],
        promotion_flag=[0, 1],
        units_sold=[1500, 30],
    )
    texts = column(
        JOBS[name](spark, append_rows(tmp_path, "sales_facts", sales_df)),
        "content",
        "content",
    )
    assert set(EXPECTED_DOCUMENTS[name]) <= set(texts)


def test_large_prices_are_aggregated_or_raise_on_overflow(spark, tmp_path):
    sales_df = sales(
        spark, price_unit=[1.0, 2e14, 4e20, float("inf")], units_sold=[1, 1, 0, 1]
    )
    assert (
        "Total Revenue: $200,000,000,000,001.00"
        in dict(build_report_lines(sales_df).collect()).values()
    )
    documents = JOBS["total_documents"](
        spark, append_rows(tmp_path, "sales_facts", sales_df)
    ).collect()
    assert all(
        "$133333400000000000000.33" in document.content for document in documents
    )
    with pytest.raises(Exception, match="too large to add exactly"):
        build_report_lines(sales(spark, price_unit=[1e30])).collect()


def test_rolling_stats_match_expected_values(spark):
    stats_df = with_rolling_stats(sales(spark, units_sold=[2, 4, 6, 14]), [3])
    assert column(stats_df, "rolling_3_sales_mean") == [2, 3, 4, 8]
    assert column(stats_df, "rolling_3_sales_std") == pytest.approx(
        [0, 2**0.5, 2, 28**0.5]
    )
    assert column(stats_df, "rolling_3_sales_min") == [2, 2, 2, 4]


def test_forecast_summary_handles_ties_duplicates_and_nan(spark):
    run = {
        "run_id": 1,
        "model_name": "seasonal",
        "sku": "tea",
        "issued_at": datetime(2023, 1, 1),
    }
    forecasts = [
        (0, 8.0),
        (1, 12.0),
        (1, 12.0),
        (2, 12.0),
        (3, 8.0),
        (4, 10.0),
        (5, float("nan")),
    ]
    log_df = table(
        spark,
        "forecast_log",
        [run | {"ds": day(n), "yhat": yhat} for n, yhat in forecasts],
    )
    [summary] = summarise_runs(log_df).collect()
    assert summary[3:] == (5, 50, 10, day(1), 12, day(0), 8, 25, "growing")


def test_models_are_compared_on_overlapping_dates_only(spark):
    predictions = [
        ("seasonal", 0, 10, 10.0),
        ("seasonal", 1, 20, 26.0),
        ("seasonal", 2, 30, 99.0),
    ]
    predictions += [("boosted", 0, 10, 14.0), ("boosted", 1, 20, 16.0)]
    predictions_df = create_small_dataframe(
        spark,
        [
            ("tea", model, day(n), actual, predicted)
            for model, n, actual, predicted in predictions
        ],
        "sku string, model_name string, ds date, actual long, predicted double",
    )
    rows_by_metric = {
        row.metric: row for row in compare_models(predictions_df).collect()
    }
    assert rows_by_metric["mae"][2:] == (2, 3, 4, "seasonal")
    assert rows_by_metric["rmse"][2:] == (2, pytest.approx(18**0.5), 4, "boosted")
    assert rows_by_metric["mape"][2:] == (
        2,
        pytest.approx(15),
        pytest.approx(30),
        "seasonal",
    )
