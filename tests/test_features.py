"""Tests for holiday features, label encoding, scaling and feature matrices."""

from datetime import date

import pytest
from tests.rows import column, day, sales, table
from tillcast.config import Cleaning, Features, Periods
from tillcast.operators.cleaning.rules import CleaningRules, clean_sales
from tillcast.operators.features import holidays
from tillcast.operators.features.encoding import Vocabulary
from tillcast.operators.features.feature_tables import build_features, describe_features
from tillcast.operators.features.matrix import get_input_names, build_encoded_matrix


def test_holiday_distances_do_not_cross_year_boundaries(spark):
    holiday_dates = [
        date(2023, 12, 31),
        date(2024, 7, 4),
        date(2024, 12, 25),
        date(2025, 1, 1),
    ]
    holiday_rows = [
        {"holiday_date": holiday_date, "holiday_name": "Feast"}
        for holiday_date in holiday_dates
    ]
    calendar_df = table(spark, "holiday_calendar", holiday_rows)
    df = sales(
        spark,
        sale_date=[date(2024, 7, 3), date(2024, 12, 25), date(2024, 12, 26), None],
    )
    features_df = holidays.with_holiday_features(df, calendar_df)
    assert column(features_df, "days_to_holiday") == [1, 0, 0, None]
    assert column(features_df, "days_after_holiday") == [0, 0, 1, None]
    assert column(features_df, "holiday_name") == [
        "No Holiday",
        "Feast",
        "No Holiday",
        None,
    ]


def test_federal_holidays_include_observed_days(spark):
    df = sales(spark, sale_date=[date(2022, 3, 1)])
    calendar_df = holidays.build_holiday_calendar(
        holidays.build_us_federal_rules(spark), df
    )
    dates = {row.holiday_name: row.holiday_date for row in calendar_df.collect()}
    assert len(dates) == 14
    assert dates["Memorial Day"] == date(2022, 5, 30)
    assert dates["Thanksgiving Day"] == date(2022, 11, 24)
    assert dates["New Year's Day (observed)"] == date(2021, 12, 31)


def test_reloaded_vocabulary_distinguishes_unseen_labels_from_unfitted_columns(
    spark, tmp_path
):
    train_df = sales(spark, brand=["b", "a", "c"], channel=[None] * 3)
    Vocabulary.fit(train_df, ["brand", "channel"]).save(str(tmp_path / "codes"))
    reloaded = Vocabulary.load(spark, str(tmp_path / "codes"))
    encoded_df = reloaded.encode(
        sales(spark, brand=["c", "z", None]), ["brand", "channel", "region"]
    )
    assert column(encoded_df, "brand_encoded") == [2, -1, -1]
    assert column(encoded_df, "channel_encoded") == [-1] * 3
    assert column(encoded_df, "region_encoded") == [0] * 3


def test_matrix_preserves_feature_names_and_does_not_leak_target(spark, workspace):
    df = sales(spark, sale_date=[day(0), day(1)], units_sold=[777, 999])
    matrix_df = workspace.save("matrix", build_encoded_matrix(df, Periods())[0])
    first, second = column(matrix_df, "features")
    assert 777 not in first and 999 not in second
    assert (
        dict(zip(get_input_names(workspace.load("matrix")), second))["lag_1_sales"]
        == 777
    )


@pytest.fixture(scope="module")
def feature_tables(spark):
    dates = [date(2023, month, 1) for month in (3, 4, 5, 7, 8)]
    df = sales(
        spark, sale_date=dates, units_sold=range(1, 6), stock_available=[1, 3, -1, 0, 4]
    )
    cleaned_df = clean_sales(df, CleaningRules.learn(df, Cleaning()), Periods())
    calendar_df = table(spark, "holiday_calendar", [])
    return build_features(cleaned_df, calendar_df, Features(include_rolling=True))


def test_feature_tables_duplicate_validation_rows_and_reset_lags_per_split(
    feature_tables,
):
    rows = feature_tables.rows.collect()
    assert sorted((row.split, row.row_id, row.lag_1_sales) for row in rows) == [
        ("test", 4, 0),
        ("test", 5, 4),
        ("train", 1, 0),
        ("train", 2, 1),
        ("train", 3, 2),
        ("validation", 2, 0),
        ("validation", 3, 2),
    ]
    assert all(value is not None for row in rows for value in row)
    assert sum(row.month for row in rows if row.split == "train") == pytest.approx(0)
    summary = describe_features(feature_tables.rows)
    assert (summary["lag_features"], summary["rolling_features"]) == (16, 18)
    assert summary["total_features"] == 13 + 49 + 18
