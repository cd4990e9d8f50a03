"""Jobs that profile and clean ``sales_facts``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import DEFAULT_SETTINGS, Settings
from tillcast.operators.cleaning import imputation, outliers, profiling
from tillcast.plans.cleaning import stage
from tillcast.schema import MEASURE_COLUMNS
from tillcast.sources.tables import read_sales, with_input_paths
from tillcast.sources.workspace import Workspace


def preprocess_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Impute missing values, drop outliers, filter to the study period, split by date and save."""
    return stage.run(
        Workspace.open(spark, output_dir), with_input_paths(data_dir, settings)
    )


def sales_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's missing values and the value that cleaning would impute."""
    return profiling.build_quality_profile(read_sales(spark, data_dir))


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the median and categorical columns with the mode."""
    sales = read_sales(spark, data_dir)
    return imputation.fill_missing(sales, imputation.compute_fill_values(sales))


def outlier_fence_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the fences and the number of rows removed at each outlier filtering step."""
    sales = read_sales(spark, data_dir)
    cleaning = settings.cleaning
    fences = outliers.compute_sequential_fences(
        sales, cleaning.fenced, cleaning.outlier_factor
    )
    return outliers.audit_fences(sales, fences)


def remove_outliers_keep_promotions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Remove outliers one measure at a time, excluding the promotion flag from the checks."""
    sales = read_sales(spark, data_dir)
    fences = outliers.compute_sequential_fences(
        sales, *_outlier_params_excluding_promotions(settings)
    )
    return outliers.drop_outliers(sales, fences)


def flag_outliers_single_pass(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag outliers using fences computed independently on the unfiltered table."""
    sales = read_sales(spark, data_dir)
    fences = outliers.compute_independent_fences(
        sales, *_outlier_params_excluding_promotions(settings)
    )
    return outliers.flag_outliers(sales, fences)


def outlier_fences_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate medians and fences from sketches, in two scans regardless of the distribution."""
    sales = read_sales(spark, data_dir)
    return outliers.approximate_fences(
        sales, MEASURE_COLUMNS, settings.cleaning.outlier_factor
    )


def data_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a JSON summary of the raw sales, their time-based splits and the schema."""
    workspace = Workspace.open(spark, output_dir)
    return stage.write_summary(workspace, read_sales(spark, data_dir), settings)


def summary_report_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the short plain-text report of total units, revenue and transactions."""
    return stage.write_text_report(
        Workspace.open(spark, output_dir), read_sales(spark, data_dir)
    )


def _outlier_params_excluding_promotions(
    settings: Settings,
) -> tuple[tuple[str, ...], float]:
    """Return the columns to check for outliers, excluding the promotion flag, and the outlier factor."""
    cleaning = replace(
        settings.cleaning, exempt=(*settings.cleaning.exempt, "promotion_flag")
    )
    return cleaning.fenced, cleaning.outlier_factor
