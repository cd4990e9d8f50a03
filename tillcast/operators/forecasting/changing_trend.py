"""Per-series forecasting with a piecewise-linear trend and weekly and yearly seasonality.

Each fitted model is one row of coefficients, so any number of models can be stored in a table and
evaluated in SQL. Only the per-series fit runs in Python; see ``curve``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, desc, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.config import INTERVAL_LEVELS, Forecasting, band_deviations
from tillcast.functions.columns import to_column_map, with_scalar_columns
from tillcast.operators.forecasting.curve import (
    CURVE_FIELD_TYPES,
    DAYS_PER_WEEK,
    DAYS_PER_LEAP_YEAR,
    fit_curve,
)
from tillcast.operators.forecasting.daily import explode_horizon_dates, with_scenarios
from tillcast.operators.skew import spread
from tillcast.schema import to_ddl

HISTORY_DAYS = 90
# Use a leap year so that a calendar date has the same seasonal position in every year.
_DAY_OF_YEAR_SQL = "dayofyear(make_date(2000, month(ds), day(ds)))"


def fit(
    daily_demand: DataFrame, keys: Sequence[str], settings: Forecasting
) -> DataFrame:
    """Return one row of ``keys`` and fitted coefficients per series from ``aggregate_daily_demand``.

    With no keys, the total series always uses the full model. With keys, short or sparse series
    fall back to a simpler model.
    """
    schema = StructType.fromDDL(
        to_ddl(dict(daily_demand.select(*keys).dtypes) | CURVE_FIELD_TYPES)
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("day")
        arrays = (series[name].to_numpy() for name in ("day", "year_day", "y"))
        curve = fit_curve(*arrays, settings, simplify=bool(keys))
        key_values = {name: series[name][0].as_py() for name in keys}
        return pa.Table.from_pylist([key_values | curve], arrow_schema)

    series = daily_demand.selectExpr(
        *keys,
        "unix_date(ds) AS day",
        f"{_DAY_OF_YEAR_SQL} AS year_day",
        "double(y) AS y",
    )
    grouped = spread(series, *keys).groupBy(*keys) if keys else series.groupBy()
    return grouped.applyInArrow(fit_series, schema)


def predict(models_with_dates: DataFrame) -> DataFrame:
    """Evaluate each model row from ``fit`` at the date in its ``ds`` column.

    Adds the ``trend``, ``weekly`` and ``yearly`` components, the prediction ``yhat`` and a
    prediction interval. After the training period, the interval widens according to the historical
    slope changes. Set ``band_level`` to any of ``INTERVAL_LEVELS`` to override the interval level
    the model was fitted with.
    """

    def array_sum_sql(terms: str) -> str:
        return f"aggregate({terms}, 0D, (so_far, term) -> so_far + term)"

    def fourier_series_sql(weights: str, day: str, period: int) -> str:
        angle = f"2 * pi() * (i DIV 2 + 1) * pmod({day}, {period}) / {period}"
        basis_term = f"IF(i % 2 = 0, sin({angle}), cos({angle}))"
        return array_sum_sql(
            f"transform({weights}, (weight, i) -> weight * {basis_term})"
        )

    elapsed_days = "(unix_date(ds) - first_day)"
    hinge_lambda = f"(day, change) -> change * greatest({elapsed_days} - day, 0)"
    changepoint_effect = array_sum_sql(
        f"zip_with(changepoints, slope_changes, {hinge_lambda})"
    )
    level_index = f"array_position(array{INTERVAL_LEVELS}, band_level) - 1"
    z_score = (
        f"double(array{tuple(map(band_deviations, INTERVAL_LEVELS))}[{level_index}])"
    )
    trend_uncertainty = (
        f"{z_score} * sqrt(drift * pow(greatest(unix_date(ds) - last_day, 0), 3))"
    )
    components = {
        "trend": f"level + slope * {elapsed_days} + {changepoint_effect}",
        "weekly": fourier_series_sql("weekly_terms", "unix_date(ds)", DAYS_PER_WEEK),
        "yearly": fourier_series_sql(
            "yearly_terms", _DAY_OF_YEAR_SQL, DAYS_PER_LEAP_YEAR
        ),
        "half_band": f"hypot(bands[{level_index}], {trend_uncertainty})",
    }
    interval_bounds = {
        "yhat_lower": "yhat - half_band",
        "yhat_upper": "yhat + half_band",
    }
    return (
        models_with_dates.withColumns(to_column_map(components))
        .withColumn("yhat", expr("trend * (1 + weekly + yearly)"))
        .withColumns(to_column_map(interval_bounds))
    )


def decompose(
    daily_demand: DataFrame, keys: Sequence[str], settings: Forecasting
) -> DataFrame:
    """Decompose daily demand into trend, weekly, yearly and residual components."""
    fitted = predict(daily_demand.join(fit(daily_demand, keys, settings), list(keys)))
    return fitted.selectExpr(
        *keys,
        "ds",
        "y",
        "trend",
        "weekly",
        "yearly",
        "yhat AS fitted",
        "y - yhat AS residual",
    )


def build_outlook(daily_demand: DataFrame, settings: Forecasting) -> DataFrame:
    """Return the last 90 daily actuals of one series and its forecast with scenarios.

    The ``kind`` column distinguishes actual rows from forecast rows.
    """
    last_date = date_from_unix_date("last_day")
    future = fit(daily_demand, (), settings).select(
        "*", explode_horizon_dates(last_date, settings.horizon_days)
    )
    forecast = predict(future).selectExpr(
        "ds", "'forecast' AS kind", "yhat AS units", "yhat_lower", "yhat_upper"
    )
    recent_demand = daily_demand.orderBy(desc("ds")).limit(HISTORY_DAYS)
    actuals = recent_demand.selectExpr("ds", "'actual' AS kind", "double(y) AS units")
    return with_scenarios(forecast).unionByName(actuals, allowMissingColumns=True)


def score(daily_demand: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``sale_date``, ``actual`` and ``predicted`` for one series, given its single-row model."""
    predictions = predict(with_scalar_columns(daily_demand, model))
    return predictions.selectExpr(
        "ds AS sale_date", "double(y) AS actual", "yhat AS predicted"
    )
