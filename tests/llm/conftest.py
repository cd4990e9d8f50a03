"""Fixtures specific to the corpus operator tests."""

import pytest


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so tests on small data cross partition boundaries."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
