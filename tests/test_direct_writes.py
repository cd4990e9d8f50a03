"""Test that wide and partitioned tables are written without sorting or copying rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.query_plans import get_query_plan
from tests.rows import sales, table
from tillcast.config import Features
from tillcast.operators.features.feature_tables import build_features
from tillcast.sources import tables

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitioned_write_starts_before_last_row_is_computed(spark, tmp_path):
    output_dir = tmp_path / "numbers"

    def add_output_file_count(batches):
        import time

        for batch in batches:
            is_last = batch.id.max() == 199_999
            deadline = time.monotonic() + 20
            while (
                is_last
                and not any(output_dir.rglob("*.parquet"))
                and time.monotonic() < deadline
            ):
                time.sleep(0.05)
            yield batch.assign(files=len(list(output_dir.rglob("*.parquet"))))

    df = spark.range(0, 200_000, 1, 1).mapInPandas(
        add_output_file_count, "id long, files long"
    )
    saved_df = tables.save_table(
        df.selectExpr("*", "id % 2 AS side"), str(output_dir), ["side"]
    )
    assert saved_df.count() == 200_000 and saved_df.agg(F.max("files")).first()[0] > 0


def test_direct_writes_is_reentrant_and_respects_session_config(spark):
    session = spark.newSession()
    with pytest.raises(OSError), tables.direct_writes(session):
        with tables.direct_writes(session):
            pass
        assert session.conf.get(MAX_WRITERS_KEY) == "16"
        raise OSError
    assert session.conf.get(MAX_WRITERS_KEY, None) is None

    session.conf.set(MAX_WRITERS_KEY, "3")
    with tables.direct_writes(session):
        assert session.conf.get(MAX_WRITERS_KEY) == "3"
    assert session.conf.get(MAX_WRITERS_KEY) == "3"


def test_feature_plan_has_single_join_after_lag_window(spark):
    split_columns = {"split": lit("train"), "in_validation": lit(False)}
    cleaned_df = sales(spark, units_sold=range(5)).withColumns(split_columns)
    features_df = build_features(
        cleaned_df, table(spark, "holiday_calendar", []), Features()
    ).rows
    assert get_query_plan(features_df).partition("Window [")[0].count("Join [") == 1
