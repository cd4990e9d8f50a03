"""Decompose predictions into per-feature contributions and summarise them.

An ``explained`` DataFrame is a feature matrix with a ``contributions`` array alongside
``features``. The arrays are only exploded when a summary needs one row per feature.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
)

from tillcast.concurrency import run_concurrently
from tillcast.errors import MalformedModelError
from tillcast.functions.arrays import apply_coalesced, to_vectors
from tillcast.functions.columns import to_aliased_columns, with_scalar_columns
from tillcast.operators.features.matrix import get_input_names
from tillcast.operators.models.ensemble import TreeEnsemble
from tillcast.operators.quantiles import exact_quantiles
from tillcast.sources import scratch
from tillcast.sources.tables import create_small_dataframe

# Compare contributions at this precision so floating-point noise does not affect ranks or filters.
DECIMALS = 9
# Each tree traversal has a fixed cost per leaf, which is amortised over a batch of this size.
_SHAP_BATCH_ROWS = 100_000
# Quantiles need thousands of bucket counts per feature; a few features at a time fit in CPU cache.
_INPUTS_PER_SCAN = 7


def explain_trees(matrix: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add per-feature SHAP values and ``base_value``, which together sum to the prediction."""

    @arrow_udf("array<double>")
    def contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            to_vectors, apply_coalesced(model.contributions, batches, _SHAP_BATCH_ROWS)
        )

    return matrix.withColumns(
        {
            "contributions": contributions("features"),
            "base_value": lit(model.base_value),
        }
    )


def explain_linear(matrix: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``weight * (value - mean)`` per ``row_id`` and weighted ``feature``."""
    feature_names = get_input_names(matrix)
    coefficients = (
        weights.select("feature", "weight").limit(len(feature_names) + 1).collect()
    )
    weighted_names = [name for name, _ in coefficients]
    if len(set(weighted_names) & set(feature_names)) < len(weighted_names):
        raise MalformedModelError(
            f"weights must name distinct inputs among {feature_names}, not {weighted_names}"
        )

    feature_indices = [feature_names.index(name) for name in weighted_names]
    means = array(*[avg(col("features")[index]) for index in range(len(feature_names))])
    staged = scratch.stage_as_parquet(matrix.select("row_id", "features"), "matrix")
    with_means = with_scalar_columns(staged, staged.agg(means.alias("means")))
    weight = lit([weight for _, weight in coefficients]).cast("array<double>")[
        col("pos")
    ]
    terms = with_means.select(
        "*", posexplode(lit(feature_indices).cast("array<int>")).alias("pos", "place")
    )
    return terms.select(
        "row_id",
        _input_name_at(matrix, "place").alias("feature"),
        expr("features[place] AS feature_value"),
        (weight * expr("features[place] - means[place]")).alias("contribution"),
    )


def explode_contributions(explained: DataFrame) -> DataFrame:
    """Explode to one row per feature, adding ``feature``, ``feature_value``, ``contribution``."""
    return _explode_by_position(explained).withColumn(
        "feature", _input_name_at(explained, "place")
    )


def summarise_contributions(explained: DataFrame, *keys: str) -> DataFrame:
    """Return mean absolute, positive and negative contributions per key and ``feature``.

    The result also includes the mean and standard deviation of the feature's values.
    """
    agg_exprs = {
        "n_rows": "count(*)",
        "importance": "avg(abs(contribution))",
        "positive_impact": f"avg(contribution) FILTER (WHERE contribution > 1e-{DECIMALS})",
        "negative_impact": f"avg(contribution) FILTER (WHERE contribution < -1e-{DECIMALS})",
        "mean_value": "avg(feature_value)",
        "std_value": "stddev_samp(feature_value)",
    }
    summary = (
        _explode_by_position(explained)
        .groupBy(*keys, "place")
        .agg(*to_aliased_columns(agg_exprs))
    )
    return summary.select(
        *keys, _input_name_at(explained, "place").alias("feature"), *agg_exprs
    )


def compute_mean_contributions(explained: DataFrame) -> DataFrame:
    """Return the signed ``mean_contribution`` of each ``feature``."""
    means = (
        _explode_by_position(explained)
        .groupBy("place")
        .agg(avg("contribution").alias("mean"))
    )
    return means.select(_input_name_at(explained, "place"), "mean").toDF(
        "feature", "mean_contribution"
    )


def build_waterfall(explained: DataFrame) -> DataFrame:
    """Rank each row's features by descending absolute contribution.

    ``running_total`` accumulates the contributions from the base value to the prediction.
    """
    magnitude = F.round(F.abs("contribution"), DECIMALS)
    rank_window = Window.partitionBy("row_id").orderBy(magnitude.desc(), "feature")
    return explode_contributions(explained).select(
        "row_id",
        "feature",
        row_number().over(rank_window).alias("rank_no"),
        "feature_value",
        "contribution",
        "base_value",
        (col("base_value") + F.sum("contribution").over(rank_window)).alias(
            "running_total"
        ),
    )


def compute_contribution_distribution(explained: DataFrame) -> DataFrame:
    """Return the exact minimum, quartiles and maximum of each feature's contributions."""
    feature_names = get_input_names(explained)
    columns = {
        name: f"contributions[{index}]" for index, name in enumerate(feature_names)
    }
    staged = scratch.stage_as_parquet(
        explained.select(*to_aliased_columns(columns)), "contributions"
    )
    n_rows = staged.count()

    def compute_batch_quantiles(start: int) -> dict[str, list[float | None]]:
        batch_names = feature_names[start : start + _INPUTS_PER_SCAN]
        return exact_quantiles(
            staged, {name: name for name in batch_names}, [0, 0.25, 0.5, 0.75, 1]
        )

    scans = [
        partial(compute_batch_quantiles, start)
        for start in range(0, len(feature_names), _INPUTS_PER_SCAN)
    ]
    results = run_concurrently(explained.sparkSession, *scans)
    return create_small_dataframe(
        explained.sparkSession,
        [
            (name, n_rows, *quantiles)
            for result in results
            for name, quantiles in result.items()
            if n_rows
        ],
        "feature string, n_rows bigint, "
        "min_value double, q1 double, q2 double, q3 double, max_value double",
    )


def compute_pairwise_dependence(explained: DataFrame, n_features: int) -> DataFrame:
    """Compute contribution dependence for each pair among the first ``n_features`` features.

    The first feature's contribution is averaged over each combination of the pair's values.
    """
    pair_exprs = [
        f"{i}, {j}, features[{i}], features[{j}], contributions[{i}]"
        for i, j in combinations(range(n_features), 2)
    ]
    group_keys = ("place", "other_place", "feature_value", "other_value")
    agg_exprs = {"n_rows": "count(*)", "mean_contribution": "avg(contribution)"}
    stack_expr = f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS ({', '.join(group_keys)}, contribution)"
    aggregated = (
        explained.selectExpr(stack_expr)
        .groupBy(*group_keys)
        .agg(*to_aliased_columns(agg_exprs))
    )
    return aggregated.select(
        _input_name_at(explained, "place").alias("feature"),
        _input_name_at(explained, "other_place").alias("other_feature"),
        "feature_value",
        "other_value",
        *agg_exprs,
    )


def _explode_by_position(explained: DataFrame) -> DataFrame:
    # A plain posexplode makes Spark filter out empty arrays first, computing contributions twice.
    exploded = explained.select(
        "*", posexplode_outer("contributions").alias("place", "contribution")
    )
    return exploded.withColumn("feature_value", expr("features[place]"))


def _input_name_at(matrix: DataFrame, index_column: str) -> Column:
    return lit(list(get_input_names(matrix)))[col(index_column)]
