"""Build the wide feature table from cleaned sales, covering all feature groups and splits."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType

from tillcast.concurrency import run_concurrently
from tillcast.config import Features
from tillcast.operators.features.calendar import (
    CALENDAR_FEATURES,
    with_calendar_features,
)
from tillcast.operators.features.encoding import Vocabulary, code_name
from tillcast.operators.features.history import (
    lag_column_names,
    rolling_column_names,
    with_lags,
    with_rolling_stats,
)
from tillcast.operators.features.holidays import HOLIDAY_FEATURES, with_holiday_features
from tillcast.operators.features.interactions import INTERACTIONS, with_interactions
from tillcast.operators.features.scaling import Scaler, standardise
from tillcast.operators.series import find_hot_series
from tillcast.operators.skew import skew_join
from tillcast.schema import (
    COVARIATE_COLUMNS,
    DIMENSION_COLUMNS,
    SALES_COLUMNS,
    SERIES_KEY_COLUMNS,
)
from tillcast.sources import scratch

_SPLIT_SERIES_KEYS = ("split", *SERIES_KEY_COLUMNS)
_SCALED_COLUMNS = (
    *COVARIATE_COLUMNS,
    *CALENDAR_FEATURES,
    *(name for name in HOLIDAY_FEATURES if name != "holiday_name"),
    *INTERACTIONS,
)
# Calendar features that ``describe_features`` counts as basic time features.
_TIME_FEATURES = ("year", "month", "quarter", "day_of_week", "is_weekend")


class FeatureTables(NamedTuple):
    """The feature table for all splits, with the fitted vocabulary and scaler."""

    rows: DataFrame
    vocabulary: Vocabulary
    scaler: Scaler


def build_features(
    cleaned_sales: DataFrame, holidays: DataFrame, settings: Features
) -> FeatureTables:
    """Build features for the 'train', 'validation' and 'test' rows, identified by ``split``.

    Validation rows also remain in 'train'. Windows are partitioned by split, so lags and rolling
    statistics never cross splits. The vocabulary and scaler are fitted on 'train'. Lags, rolling
    statistics and the target are not scaled.
    """
    splits = expr(
        "explode(IF(in_validation, array(split, 'validation'), array(split)))"
    )
    sales = cleaned_sales.select(splits.alias("split"), "row_id", *SALES_COLUMNS)
    vocabulary = Vocabulary.fit(
        cleaned_sales.filter("split = 'train'"), DIMENSION_COLUMNS
    )
    return _build_feature_tables(sales, holidays, settings, vocabulary)


def apply_features(
    cleaned_sales: DataFrame,
    holidays: DataFrame,
    settings: Features,
    vocabulary: Vocabulary,
    scaler: Scaler,
) -> DataFrame:
    """Build features for new rows as a single split, using a fitted vocabulary and scaler."""
    sales = cleaned_sales.selectExpr("'new' AS split", "row_id", *SALES_COLUMNS)
    return _build_feature_tables(sales, holidays, settings, vocabulary, scaler).rows


def describe_features(feature_table: DataFrame) -> dict[str, Any]:
    """Return feature counts by type and the list of feature names."""
    fields = [
        field for field in feature_table.schema if field.name not in ("split", "row_id")
    ]
    names = [field.name for field in fields]
    return {
        "total_features": len(names),
        "numeric_features": sum(
            isinstance(field.dataType, NumericType) for field in fields
        ),
        "categorical_features": sum(
            isinstance(field.dataType, StringType) for field in fields
        ),
        "lag_features": sum(name.startswith("lag_") for name in names),
        "rolling_features": sum(name.startswith("rolling_") for name in names),
        "time_features": sum(name in _TIME_FEATURES for name in names),
        "feature_list": names,
    }


def _build_feature_tables(
    sales: DataFrame,
    holidays: DataFrame,
    settings: Features,
    vocabulary: Vocabulary,
    scaler: Scaler | None = None,
) -> FeatureTables:
    """Build the feature table, fitting a scaler if none is given.

    Label codes are joined first, because each join on the wide table would copy all its columns.
    """

    def build_history_features() -> DataFrame:
        hot_series = find_hot_series(sales, _SPLIT_SERIES_KEYS)
        encoded = vocabulary.encode(sales, settings.encoded_labels)
        lagged = with_lags(
            encoded, settings.lags, keys=_SPLIT_SERIES_KEYS, hot=hot_series
        )
        if settings.include_rolling:
            return with_rolling_stats(
                lagged, settings.rolling_windows, _SPLIT_SERIES_KEYS, hot_series
            )
        return lagged

    def build_date_features() -> DataFrame:
        dates = sales.select("sale_date").distinct()
        return scratch.checkpointed(
            with_holiday_features(with_calendar_features(dates), holidays)
        )

    lagged, date_features = run_concurrently(
        sales.sparkSession, build_history_features, build_date_features
    )
    wide_df, base_df = (
        with_interactions(skew_join(df, date_features, ["sale_date"]))
        for df in (lagged, sales)
    )
    scaled, scaler = standardise(wide_df, _SCALED_COLUMNS, scaler, measured=base_df)
    feature_table = scaled.select(
        "split",
        "row_id",
        *SALES_COLUMNS,
        *CALENDAR_FEATURES,
        *HOLIDAY_FEATURES,
        *lag_column_names(settings.lags),
        *(
            rolling_column_names(settings.rolling_windows)
            if settings.include_rolling
            else ()
        ),
        *INTERACTIONS,
        *map(code_name, settings.encoded_labels),
    )
    return FeatureTables(feature_table, vocabulary, scaler)
