"""Jobs that derive features from ``sales_facts``."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import DEFAULT_SETTINGS, Settings
from tillcast.functions.dates import is_in_period, train_test_label
from tillcast.operators.features import calendar, history, holidays, interactions
from tillcast.operators.features.encoding import Vocabulary, code_name
from tillcast.operators.features.matrix import build_encoded_matrix
from tillcast.operators.features.scaling import standardise
from tillcast.operators.forecasting.daily import build_regressor_series
from tillcast.operators.totals import nullify_non_finite_prices
from tillcast.plans.features import stage
from tillcast.plans.workflow.stages import run_through
from tillcast.schema import COVARIATE_COLUMNS, TARGET_COLUMN
from tillcast.sources.tables import read_input, read_sales
from tillcast.sources.workspace import Workspace


def build_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean the sales, then build and save all features for the train, validation and test splits."""
    return run_through(
        "feature_engineering", Workspace.open(spark, output_dir), data_dir, settings
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar and cyclical seasonality features from the sale date."""
    return calendar.with_calendar_features(
        read_sales(spark, data_dir).select("row_id", "sale_date")
    )


def holiday_calendar_from_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's holiday calendar from ``holiday_rules``, for the years with sales."""
    rules = read_input(spark, data_dir, "holiday_rules")
    return holidays.build_holiday_calendar(rules, read_sales(spark, data_dir))


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holiday sales and compute the days until the next holiday and since the previous one."""
    sale_dates = read_sales(spark, data_dir).select("row_id", "sale_date")
    return holidays.with_holiday_features(
        sale_dates, read_input(spark, data_dir, "holiday_calendar")
    )


def lag_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute row-based lags of units, price, stock and delivery time within each series."""
    lags = settings.features.lags
    lagged_df = history.with_lags(read_sales(spark, data_dir), lags)
    return lagged_df.select("row_id", *history.lag_column_names(lags))


def rolling_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute row-based rolling statistics of units, price and stock within each series."""
    window_sizes = settings.features.rolling_windows
    rolling_df = history.with_rolling_stats(read_sales(spark, data_dir), window_sizes)
    return rolling_df.select("row_id", *history.rolling_column_names(window_sizes))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive products and ratios of price, stock, promotion, delivery time, season and units."""
    features_df = interactions.with_interactions(read_sales(spark, data_dir))
    return features_df.select("row_id", *interactions.INTERACTIONS)


def encode_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save a label encoding on the training period, then encode all rows."""
    sales = read_sales(spark, data_dir)
    categorical_cols = settings.features.encoded_labels
    vocabulary = Vocabulary.fit(
        sales.filter(is_in_period(settings.periods.train)), categorical_cols
    )
    vocabulary.save(
        Workspace.open(spark, output_dir).model_path(f"raw_{stage.VOCABULARY_TABLE}")
    )
    return vocabulary.encode(sales, categorical_cols).select(
        "row_id", *map(code_name, categorical_cols)
    )


def standard_scale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Standardise numeric features with training statistics, imputing per split, and save the scaler."""
    periods = settings.periods
    sales = nullify_non_finite_prices(read_sales(spark, data_dir)).filter(
        is_in_period(periods.study)
    )
    scaled_df, scaler = standardise(
        sales.withColumn("split", train_test_label(periods)), COVARIATE_COLUMNS
    )
    scaler.save(
        spark, Workspace.open(spark, output_dir).model_path(f"raw_{stage.SCALER_FILE}")
    )
    return scaled_df.select("row_id", "split", *COVARIATE_COLUMNS, TARGET_COLUMN)


def model_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assemble a null-free feature vector and a target per sale, in disjoint time-based splits."""
    matrix, _ = build_encoded_matrix(read_sales(spark, data_dir), settings.periods)
    return matrix.filter("target IS NOT NULL").select(
        "row_id", "split", "features", "target"
    )


def daily_model_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Align daily units to a date spine, carrying price and promotion into the forecast horizon."""
    horizon = settings.forecasting.horizon_days
    return build_regressor_series(
        read_sales(spark, data_dir), settings.periods.study, horizon
    )
