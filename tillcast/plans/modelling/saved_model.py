"""Input loaders for jobs that use the tree model saved in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import DEFAULT_SETTINGS, Settings
from tillcast.functions.dates import is_in_period
from tillcast.operators.features.matrix import NUMERIC_INPUTS
from tillcast.operators.models.ensemble import TreeEnsemble
from tillcast.sources.tables import read_input, read_sales


def load_saved_ensemble(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> TreeEnsemble:
    """Load the tree ensemble from ``model_trees``, raising if it is missing or malformed."""
    nodes_df = read_input(spark, data_dir, "model_trees")
    return TreeEnsemble.from_table(
        nodes_df, NUMERIC_INPUTS, settings.boosting.max_nodes
    )


def load_test_sales(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the raw sales for the test period."""
    return read_sales(spark, data_dir).filter(is_in_period(settings.periods.test))
