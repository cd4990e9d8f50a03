"""An ordinary least squares baseline, fitted with a single aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tillcast.functions.columns import to_aliased_columns
from tillcast.functions.numbers import finite_or_null


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one slope per feature. Null and non-finite values are treated as 0."""

    intercept: float
    slopes: Mapping[str, float]
    n_rows: int

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], target_col: str
    ) -> Self | None:
        """Fit on the rows that have a target, or return ``None`` if there are none.

        Constant features get a slope of 0, and collinear features share the weight.
        """

        def build_array_sql(
            template: str, names: Sequence[str] = (*feature_cols, target_col)
        ) -> str:
            return f"array({', '.join(template.format(name) for name in names)})"

        moments = {
            "n_rows": "count(*)",
            "means": build_array_sql("avg({0})"),
            "varies": build_array_sql("min({0}) < max({0})", feature_cols),
            **{
                f"with_{name}": build_array_sql(f"covar_pop({name}, {{0}})")
                for name in feature_cols
            },
        }
        stats = (
            _fill_missing_with_zero(df.dropna(subset=target_col), feature_cols)
            .agg(*to_aliased_columns(moments))
            .first()
        )
        if not stats.n_rows:
            return None

        covariances = np.array([stats[f"with_{name}"] for name in feature_cols])
        varying_idx = np.flatnonzero(stats.varies)
        stddevs = np.sqrt(covariances[varying_idx, varying_idx])
        correlations = covariances[np.ix_(varying_idx, varying_idx)] / np.outer(
            stddevs, stddevs
        )
        solution, *_ = np.linalg.lstsq(
            correlations, covariances[varying_idx, -1] / stddevs, rcond=1e-12
        )
        slopes = np.zeros(len(feature_cols))
        slopes[varying_idx] = solution / stddevs
        intercept = float(stats.means[-1] - slopes @ stats.means[:-1])
        return cls(
            intercept,
            dict(zip(feature_cols, slopes.tolist(), strict=True)),
            stats.n_rows,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column."""
        terms = [f"{slope!r}D * {name}" for name, slope in self.slopes.items()]
        predicted = expr(" + ".join([f"{self.intercept!r}D", *terms]))
        return _fill_missing_with_zero(df, list(self.slopes)).withColumn(
            "predicted", predicted
        )


def _fill_missing_with_zero(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: coalesce(finite_or_null(name), lit(0.0)) for name in feature_cols}
    )
