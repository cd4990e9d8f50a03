"""Feature engineering stage: build the feature table for every split from the cleaned table."""

from pyspark.sql import DataFrame

from tillcast.config import Settings
from tillcast.operators.features.encoding import Vocabulary
from tillcast.operators.features.feature_tables import build_features, describe_features
from tillcast.operators.features.holidays import (
    build_holiday_calendar,
    build_us_federal_rules,
)
from tillcast.operators.features.matrix import build_matrix_from_feature_table
from tillcast.plans.cleaning.stage import CLEANED_TABLE
from tillcast.sources.tables import read_input_at
from tillcast.sources.workspace import Workspace

FEATURES_TABLE = "features"
VOCABULARY_TABLE = "vocabulary"
SCALER_FILE = "scaler.json"


def run(workspace: Workspace, settings: Settings) -> DataFrame:
    """Build and save the features, partitioned by split, with the fitted vocabulary and scaler."""
    spark = workspace.spark
    cleaned_df = workspace.load(CLEANED_TABLE)
    holidays = load_holidays(cleaned_df, settings)
    features_df, vocabulary, scaler = build_features(
        cleaned_df, holidays, settings.features
    )
    vocabulary.save(workspace.model_path(VOCABULARY_TABLE))
    scaler.save(spark, workspace.model_path(SCALER_FILE))
    workspace.report_json("feature_summary", describe_features(features_df))
    return workspace.save(FEATURES_TABLE, features_df, partition_by=["split"])


def load_holidays(sales: DataFrame, settings: Settings) -> DataFrame:
    """Load the configured holiday calendar, defaulting to US federal holidays."""
    spark = sales.sparkSession
    if settings.paths.holidays:
        return read_input_at(spark, settings.paths.holidays, "holiday_calendar")
    return build_holiday_calendar(build_us_federal_rules(spark), sales)


def count_stored_records(workspace: Workspace) -> int | None:
    """Count feature rows (validation rows count twice); ``None`` if the table is missing or incomplete."""
    return workspace.count(FEATURES_TABLE)


def load_matrix(workspace: Workspace, settings: Settings) -> DataFrame:
    """Load the stored feature table as the feature matrix for the boosted model."""
    features_df = workspace.load(FEATURES_TABLE)
    vocabulary = Vocabulary.load(
        workspace.spark, workspace.model_path(VOCABULARY_TABLE)
    )
    return build_matrix_from_feature_table(
        features_df, vocabulary, settings.boosting.leak_target
    )
