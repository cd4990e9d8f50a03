"""Permutation importance: the increase in model error when one feature is permuted."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillcast.functions.arrays import to_matrix
from tillcast.functions.columns import to_aliased_columns
from tillcast.operators.models.ensemble import TreeEnsemble
from tillcast.schema import TARGET_COLUMN

BLOCK_ROWS = 10_000


def compute_permutation_importance(
    matrix_df: DataFrame, model: TreeEnsemble, seed: int
) -> DataFrame:
    """Compute the MAE before and after permuting each feature, over rows with a non-null target.

    A hash of ``row_id`` assigns rows to blocks and orders each block. Every row then takes the
    feature value of the previous row, which is a random row of the whole table. One shuffle
    therefore serves all features, and the result does not depend on the input partitioning.
    """

    def compute_block_errors(block: pa.Table) -> pa.Table:
        block = block.sort_by("ticket")
        features = to_matrix(block["features"])
        actual = block[TARGET_COLUMN].to_numpy()

        def sum_abs_error(permuted_idx: int | None) -> float:
            permuted = features.copy()
            if permuted_idx is not None:
                permuted[:, permuted_idx] = np.roll(features[:, permuted_idx], 1)
            return np.abs(model.predict(permuted) - actual).sum()

        permuted_errors = [
            sum_abs_error(feature_idx) for feature_idx in range(len(model.inputs))
        ]
        return pa.table(
            {
                "size": [len(actual)],
                "before": [sum_abs_error(None)],
                "after": [permuted_errors],
            }
        )

    labeled_df = matrix_df.filter(f"{TARGET_COLUMN} IS NOT NULL")
    n_blocks = max(1, math.ceil(labeled_df.count() / BLOCK_ROWS))
    row_hash = xxhash64("row_id", lit(seed))
    bucketed_df = labeled_df.select(
        "features",
        TARGET_COLUMN,
        row_hash.alias("ticket"),
        pmod(row_hash, n_blocks).alias("block"),
    )
    errors_df = bucketed_df.groupBy("block").applyInArrow(
        compute_block_errors, "size bigint, before double, after array<double>"
    )
    map_entries = ", ".join(
        f"'{name}', sum(after[{i}])" for i, name in enumerate(model.inputs)
    )
    agg_exprs = {
        "n_rows": "sum(size)",
        "before": "sum(before)",
        "by_input": f"map({map_entries})",
    }
    totals_df = errors_df.agg(*to_aliased_columns(agg_exprs)).filter("n_rows > 0")
    return totals_df.selectExpr(
        "*", "explode(by_input) AS (feature, after)"
    ).selectExpr(
        "feature",
        "n_rows",
        "before / n_rows AS base_mae",
        "after / n_rows AS permuted_mae",
        "(after - before) / n_rows AS importance",
    )
