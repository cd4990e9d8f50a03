"""Lag and rolling window features for each product and region series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillcast.functions.columns import to_column_map
from tillcast.operators.series import with_lookback_columns
from tillcast.operators.totals import nullify_non_finite_prices
from tillcast.schema import SERIES_KEY_COLUMNS

LAG_SOURCE_COLUMNS = {
    "sales": "units_sold",
    "price": "price_unit",
    "stock": "stock_available",
    "delivery": "delivery_days",
}
ROLLING_AGGREGATES = {
    "sales_mean": "avg(units_sold)",
    "sales_std": "stddev_samp(units_sold)",
    "sales_min": "min(units_sold)",
    "sales_max": "max(units_sold)",
    "price_mean": "avg(price_unit)",
    "stock_mean": "avg(stock_available)",
}


def lag_column_names(
    lags: Sequence[int], metrics: Sequence[str] = tuple(LAG_SOURCE_COLUMNS)
) -> list[str]:
    """Return the names of the columns added by ``with_lags``, in order."""
    return [f"lag_{lag}_{metric}" for lag in lags for metric in metrics]


def rolling_column_names(window_sizes: Sequence[int]) -> list[str]:
    """Return the names of the columns added by ``with_rolling_stats``, in order."""
    return [
        f"rolling_{size}_{stat}" for size in window_sizes for stat in ROLLING_AGGREGATES
    ]


def with_lags(
    sales: DataFrame,
    lags: Sequence[int],
    metrics: Sequence[str] = tuple(LAG_SOURCE_COLUMNS),
    keys: Sequence[str] = SERIES_KEY_COLUMNS,
    hot: Sequence[Row] | None = None,
) -> DataFrame:
    """Add ``lag_<N>_<metric>``, the value N rows earlier in the series, or 0 if it is missing."""
    names = lag_column_names(lags, metrics)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        columns = [
            F.lag(LAG_SOURCE_COLUMNS[metric], lag).over(window)
            for lag in lags
            for metric in metrics
        ]
        return dict(zip(names, columns, strict=True))

    return _fill_nulls_with_zero(
        with_lookback_columns(
            nullify_non_finite_prices(sales),
            max(lags),
            build_lag_columns,
            keys,
            hot=hot,
        ),
        names,
    )


def with_rolling_stats(
    sales: DataFrame,
    window_sizes: Sequence[int],
    keys: Sequence[str] = SERIES_KEY_COLUMNS,
    hot: Sequence[Row] | None = None,
) -> DataFrame:
    """Add ``rolling_<W>_<stat>``, computed over the current row and up to W - 1 preceding rows.

    Null statistics are forward-filled within the series, and any remaining nulls are set to 0.
    """
    names = rolling_column_names(window_sizes)

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frames = [window.rowsBetween(1 - size, 0) for size in window_sizes]
        columns = [
            expr(sql).over(frame)
            for frame in frames
            for sql in ROLLING_AGGREGATES.values()
        ]
        return dict(zip(names, columns, strict=True))

    lookback_rows = max(window_sizes) - 1
    rolling_df = with_lookback_columns(
        nullify_non_finite_prices(sales),
        lookback_rows,
        build_rolling_columns,
        keys,
        fill_forward=True,
        hot=hot,
    )
    return _fill_nulls_with_zero(rolling_df, names)


def _fill_nulls_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        to_column_map({name: f"coalesce({name}, 0)" for name in columns})
    )
