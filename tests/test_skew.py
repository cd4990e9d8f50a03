"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.compare import assert_rows_equal
from tests.rows import day, sales
from tillcast.operators import ranking, series, skew
from tillcast.operators.features.history import with_lags, with_rolling_stats


@pytest.fixture(scope="module")
def lopsided(spark):
    """Skewed sales with half the rows in one series, a hot date and long runs of null units."""
    rng, n = random.Random(1), 1200
    return sales(
        spark,
        sku=[rng.choice(["hot", "hot", "hot", "cold", "rare", None]) for _ in range(n)],
        sale_date=[
            rng.choice([day(50), day(i // 10), day(i // 10), None]) for i in range(n)
        ],
        units_sold=[None if i % 400 > 90 else rng.randrange(50) for i in range(n)],
        price_unit=[rng.choice([1.5, 2.25, float("nan")]) for _ in range(n)],
    )


@pytest.mark.parametrize("hot_key_rows", [8, 250])
def test_splitting_hot_series_preserves_lags_and_rolling_stats(
    lopsided, monkeypatch, hot_key_rows
):
    expected_lags_df = with_lags(lopsided, [1, 30])
    expected_rolling_df = with_rolling_stats(lopsided, [3, 14])
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    assert_rows_equal(with_lags(lopsided, [1, 30]), expected_lags_df)
    assert_rows_equal(with_rolling_stats(lopsided, [3, 14]), expected_rolling_df)


def test_splitting_series_without_missing_values_preserves_rolling_stats(
    lopsided, monkeypatch
):
    filled_df = lopsided.fillna({"units_sold": 7, "price_unit": 1.0})
    expected_df = with_rolling_stats(filled_df, [3, 14])
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    assert_rows_equal(with_rolling_stats(filled_df, [3, 14]), expected_df)


def test_window_partition_size_is_bounded_for_hot_and_null_keys(lopsided, large_data):
    def window_size(window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {"size": count("*").over(unbounded_window)}

    sizes_df = series.with_lookback_columns(lopsided, 2, window_size)
    assert sizes_df.count() == 1200
    assert sizes_df.agg(F.max("size")).first()[0] <= 2 * skew.HOT_KEY_ROWS


def test_lags_are_correct_for_keys_beyond_hot_key_limit(lopsided, monkeypatch):
    expected_df = with_lags(lopsided, [2])
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(skew, "finest_division", lambda df: 1)
    assert_rows_equal(with_lags(lopsided, [2]), expected_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_with_large_lookup_matches_regular_join(
    spark, lopsided, large_data, how
):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("cold", 2), ("unused", 3)], "sku string, code int"
    )
    df = lopsided.filter("sku IS NULL OR sku = 'hot' OR row_id < 100")
    assert_rows_equal(
        skew.skew_join(df, lookup_df, ["sku"], how), df.join(lookup_df, "sku", how)
    )


def test_is_broadcastable_accounts_for_string_and_array_sizes(spark, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 1000)
    df = spark.range(2)
    assert skew.is_broadcastable(
        df.selectExpr("'short' AS text", "array(1.0D) AS vector")
    )
    assert not skew.is_broadcastable(df.selectExpr("repeat('long', 500) AS text"))
    assert not skew.is_broadcastable(df.selectExpr("array_repeat(1.0D, 500) AS vector"))


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("id", "id DIV 600 AS lot")
    numbered_df = ranking.add_row_number_by_block(
        df.withColumn("_block", spark_partition_id()), "lot", "n"
    )
    assert {row.id: row.n for row in numbered_df.collect()} == {
        n: n % 600 for n in range(1000)
    }


def test_seeded_sample_is_prefix_of_larger_sample_regardless_of_partitioning(lopsided):
    def sample_row_ids(df, sample_size):
        return [
            row.row_id for row in ranking.seeded_sample(df, sample_size, 42).collect()
        ]

    assert (
        sample_row_ids(lopsided.repartition(5), 10) == sample_row_ids(lopsided, 50)[:10]
    )
