"""Batch scoring and recursive forecasting with a saved tree model."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    element_at,
    expr,
    posexplode,
    sort_array,
    struct,
)

from tillcast.functions.arrays import apply_coalesced, to_matrix, to_vectors
from tillcast.operators.features.calendar import DATE_PARTS
from tillcast.operators.features.matrix import SALES_LAGS
from tillcast.operators.forecasting.daily import explode_horizon_dates
from tillcast.operators.models.ensemble import TreeEnsemble
from tillcast.operators.series import (
    SERIES_ORDER,
    get_series_tails,
    has_series_key_and_date,
)
from tillcast.operators.totals import nullify_non_finite_prices
from tillcast.schema import (
    COVARIATE_COLUMNS,
    MEASURE_COLUMNS,
    SERIES_KEY_COLUMNS,
    TARGET_COLUMN,
)

# Tree traversal has a fixed cost per node, which is amortised over this many rows.
_PREDICTION_BATCH_ROWS = 60_000


def predict_column(model: TreeEnsemble, features: Column | str = "features") -> Column:
    """Return the model's predictions for a column of feature arrays.

    Scoring batches in NumPy is several times faster than evaluating the trees as one SQL
    expression, whose generated method is too large for the JVM to compile.
    """

    @arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            pa.array, apply_coalesced(model.predict, batches, _PREDICTION_BATCH_ROWS)
        )

    return predict(features)


def score(matrix_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add ``actual``, ``predicted`` and ``residual`` columns to a feature matrix."""
    return with_residual(matrix_df.withColumn("predicted", predict_column(model)))


def with_residual(predictions_df: DataFrame) -> DataFrame:
    """Add ``actual`` (the target) and ``residual`` (``predicted`` minus ``actual``)."""
    return predictions_df.selectExpr(
        "*", f"{TARGET_COLUMN} AS actual", f"predicted - {TARGET_COLUMN} AS residual"
    )


def forecast_recursively(
    sales_df: DataFrame, model: TreeEnsemble, last_date: date, steps: int
) -> DataFrame:
    """Forecast each series for ``steps`` days after ``last_date``, using predictions as lags.

    The model's features must be ``NUMERIC_INPUTS``. Covariates are carried forward from the last
    observed row of the series. Each series is first reduced to that row and its recent unit sales,
    so all steps run in a single pass, vectorised over a batch of series.
    """
    max_lag = max(SALES_LAGS)
    horizon_df = (
        sales_df.sparkSession.range(1)
        .select(explode_horizon_dates(last_date, steps))
        .toDF("sale_date")
    )
    calendar_features = np.array(
        horizon_df.selectExpr(*DATE_PARTS.values()).collect(), dtype=float
    )

    @arrow_udf("array<double>")
    def forecast_batch(covariates: pa.Array, recent_units: pa.Array) -> pa.Array:
        static_features = to_matrix(covariates)
        units = np.hstack(
            [to_matrix(recent_units), np.zeros((len(static_features), steps))]
        )
        for time_idx, date_parts in enumerate(calendar_features, max_lag):
            lags = units[:, [time_idx - lag for lag in SALES_LAGS]]
            features = np.hstack(
                [static_features, np.tile(date_parts, (len(static_features), 1)), lags]
            )
            units[:, time_idx] = model.predict(features)
        return to_vectors(units[:, max_lag:])

    measure_exprs = [
        f"coalesce(double({name}), 0D) AS {name}" for name in MEASURE_COLUMNS
    ]
    history_df = (
        nullify_non_finite_prices(sales_df)
        .filter(has_series_key_and_date())
        .selectExpr(*SERIES_KEY_COLUMNS, *SERIES_ORDER, *measure_exprs)
    )
    recent_rows = sort_array(collect_list(struct(*SERIES_ORDER, *MEASURE_COLUMNS)))
    tails_df = (
        get_series_tails(history_df, max_lag)
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(recent_rows.alias("recent"))
    )
    predictions = forecast_batch(
        array(*[element_at(f"recent.{name}", -1) for name in COVARIATE_COLUMNS]),
        expr(
            f"concat(array_repeat(0D, {max_lag} - size(recent)), recent.{TARGET_COLUMN})"
        ),
    )
    return tails_df.select(*SERIES_KEY_COLUMNS, posexplode(predictions)).selectExpr(
        *SERIES_KEY_COLUMNS,
        f"date_add(DATE'{last_date}', pos + 1) AS ds",
        "pos + 1 AS step_no",
        "col AS predicted",
    )
