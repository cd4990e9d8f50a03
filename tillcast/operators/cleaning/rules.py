"""Imputation and outlier rules, fitted once on historical data and applied to any sales rows."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillcast.concurrency import run_concurrently
from tillcast.config import Cleaning, Periods
from tillcast.functions.dates import is_in_period, train_test_label
from tillcast.operators.cleaning.imputation import (
    FillValues,
    fill_missing,
    compute_mode_fills,
    compute_median_fills,
)
from tillcast.operators.cleaning.outliers import (
    OutlierFence,
    first_outlier_measure,
    compute_sequential_fences,
)
from tillcast.sources import files


@dataclass(frozen=True)
class CleaningRules:
    """Imputation values and the sequential outlier fences computed after imputation."""

    fills: FillValues
    fences: tuple[OutlierFence, ...]

    @classmethod
    def learn(cls, sales: DataFrame, settings: Cleaning) -> Self:
        def fit_numeric_rules() -> tuple[FillValues, list[OutlierFence]]:
            medians = compute_median_fills(sales)
            imputed = fill_missing(sales, medians)
            return medians, compute_sequential_fences(
                imputed, settings.fenced, settings.outlier_factor
            )

        (medians, fences), modes = run_concurrently(
            sales.sparkSession, fit_numeric_rules, lambda: compute_mode_fills(sales)
        )
        return cls({**medians, **modes}, tuple(fences))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self | None:
        """Load the rules from ``path``, or return ``None`` if they are missing or incomplete."""
        saved = files.read_json(spark, path)
        return saved and cls(
            saved["fills"], tuple(OutlierFence(**fence) for fence in saved["fences"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    def apply(self, sales: DataFrame) -> DataFrame:
        """Impute missing values and add ``outlier_in``, the first measure outside its fences."""
        imputed = fill_missing(sales, self.fills).drop("n_filled")
        return imputed.withColumn("outlier_in", first_outlier_measure(self.fences))


def clean_sales(sales: DataFrame, rules: CleaningRules, periods: Periods) -> DataFrame:
    """Filter to the study period, impute missing values, drop outliers and assign splits.

    ``split`` is 'train' or 'test'; ``in_validation`` flags the final months of 'train'.
    """
    flagged = rules.apply(sales.filter(is_in_period(periods.study)))
    inliers = flagged.filter("outlier_in IS NULL").drop("outlier_in")
    return inliers.withColumns(
        {
            "split": train_test_label(periods),
            "in_validation": is_in_period(periods.validation),
        }
    )
