"""Tests that labels are aggregated per column, so tasks never hold cross-column combinations."""

import re

from tests.query_plans import get_query_plan
from tests.rows import sales
from tillcast.operators.cleaning.imputation import count_labels
from tillcast.operators.features.encoding import Vocabulary
from tillcast.sources import scratch


def max_grouping_keys(plan: str) -> int:
    return max(
        keys.count("#") for keys in re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    )


def test_count_labels_aggregates_per_column(spark):
    df = sales(
        spark, sku=["a", "a", "b", None], region=["x", "y", "x", "x"], brand=["m"] * 4
    )
    counts_df = count_labels(df, ("sku", "region", "brand"))
    assert max_grouping_keys(get_query_plan(counts_df)) == len(["column_name", "value"])
    assert {(name, value): n for name, value, n in counts_df.collect()} == {
        ("brand", "m"): 4,
        ("sku", "a"): 2,
        ("sku", "b"): 1,
        ("sku", None): 1,
        ("region", "x"): 3,
        ("region", "y"): 1,
    }


def test_vocabulary_fit_aggregates_per_column(spark, monkeypatch):
    monkeypatch.setattr(scratch, "checkpointed", lambda df: df)
    df = sales(spark, sku=["b", "a", None], region=["x"] * 3, brand=["m"] * 3)
    codes_df = Vocabulary.fit(df, ["sku", "region", "brand"]).table
    assert max_grouping_keys(get_query_plan(codes_df)) <= len(["column_name", "label"])
    expected = [("brand", "m", 0), ("region", "x", 0), ("sku", "a", 0), ("sku", "b", 1)]
    assert sorted(codes_df.collect()) == expected
