"""Error metrics, as aggregates over the columns ``actual`` and ``predicted``."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import col, expr, lag, signum

from tillcast.functions.columns import to_aliased_columns

_ERROR = "(predicted - actual)"
_MSE = f"avg({_ERROR} * {_ERROR})"
# Merging partial variances can give a tiny nonzero floating-point result when all values are equal.
_ACTUAL_VARIANCE = "IF(min(actual) < max(actual), var_pop(actual), NULL)"

METRIC_EXPRESSIONS = {
    "mae": f"avg(abs({_ERROR}))",
    "mse": _MSE,
    "rmse": f"sqrt({_MSE})",
    "bias": f"avg({_ERROR})",
    "mape": f"100 * avg(abs(try_divide({_ERROR}, actual + 1e-8)))",
    "mape_nonzero": f"100 * avg(abs(try_divide({_ERROR}, actual)))",
    "r2": f"1 - try_divide({_MSE}, {_ACTUAL_VARIANCE})",
    "variance_explained": f"1 - try_divide(var_pop({_ERROR}), {_ACTUAL_VARIANCE})",
    "mean_true": "avg(actual)",
    "mean_pred": "avg(predicted)",
    "std_true": "stddev_pop(actual)",
    "std_pred": "stddev_pop(predicted)",
}

# Metrics used to rank the seasonal and boosted models.
RANKED_METRICS = ("mae", "rmse", "mape", "r2")


def metric_columns(*names: str, **aliases: str) -> list[Column]:
    """Return aggregate columns for the named metrics.

    Use keyword arguments to alias a metric, e.g. ``metric_columns(mape="mape_nonzero")``.
    """
    metrics_by_alias = {**{name: name for name in names}, **aliases}
    return to_aliased_columns(
        {
            alias: METRIC_EXPRESSIONS[metric]
            for alias, metric in metrics_by_alias.items()
        }
    )


def direction_match(
    window: WindowSpec, actual_end="actual", predicted_end="predicted"
) -> Column:
    """Return 1 if actual and predicted moved in the same direction since the previous row, else 0.

    The result is null for the first row of each window partition. If a row aggregates several
    consecutive rows, the ``_end`` columns hold the last values in that group.
    """
    actual_direction = signum(col("actual") - lag(actual_end).over(window))
    predicted_direction = signum(col("predicted") - lag(predicted_end).over(window))
    return (actual_direction == predicted_direction).cast("int")


def best_model(tolerance: float = 0.0) -> Column:
    """Return the better model's name, given the columns ``metric``, ``seasonal`` and ``boosted``.

    Values within the relative ``tolerance`` are tied. Ties resolve to 'boosted' for error metrics
    and to 'seasonal' for r2. The result is null for unranked metrics or if either value is null.
    """
    margin = f"{tolerance}D * greatest(abs(seasonal), abs(boosted))"
    return expr(f"""
        CASE WHEN seasonal IS NULL OR boosted IS NULL OR metric NOT IN {RANKED_METRICS} THEN NULL
             WHEN metric = 'r2' THEN IF(boosted - seasonal > {margin}, 'boosted', 'seasonal')
             ELSE IF(boosted - seasonal > {margin}, 'seasonal', 'boosted')
        END""")
