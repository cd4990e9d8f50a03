"""Streaming job entry points. Each processes the available input files and returns its result.

Rerunning a job with the same ``output_dir`` processes only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import DEFAULT_SETTINGS, Settings
from tillcast.sources.tables import input_path, read_input, read_sales
from tillcast.sources.workspace import Workspace
from tillcast.streaming import base, intake, live_figures, questions

FIRST_LIVE_DATE = date(2025, 1, 6)


def stream_ingest_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, validate and ingest weekly batches, returning entry counts per batch."""
    job = intake.EntryIngestionJob(Workspace.open(spark, output_dir))
    return job.catch_up(_read_input_stream(spark, data_dir))


def stream_clean_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean incoming sales using imputation values and outlier bounds fitted on historical data."""
    workspace = Workspace.open(spark, output_dir)
    job = intake.EntryCleaningJob(
        workspace, read_sales(spark, data_dir), settings.cleaning
    )
    return job.catch_up(_read_input_stream(spark, data_dir))


def stream_weekly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update weekly sales per product and region, handling late rows and corrections."""
    job = live_figures.WeeklySalesJob(Workspace.open(spark, output_dir))
    return job.catch_up(_read_input_stream(spark, data_dir))


def stream_live_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the headline KPIs over historical sales and incoming batches."""
    job = live_figures.LiveKpisJob(
        Workspace.open(spark, output_dir), read_sales(spark, data_dir)
    )
    return job.catch_up(_read_input_stream(spark, data_dir))


def stream_naive_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each product's mean over its last 30 selling days as sales arrive."""
    workspace = Workspace.open(spark, output_dir)
    job = live_figures.LiveProjectionJob(workspace, read_sales(spark, data_dir))
    return job.catch_up(_read_input_stream(spark, data_dir))


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = FIRST_LIVE_DATE,
) -> DataFrame:
    """Track each model's weekly forecast error as the actual sales arrive.

    ``first_date`` is the first day whose sales come entirely from the weekly batches.
    """
    forecast_log_df = read_input(spark, data_dir, "forecast_log")
    job = live_figures.LiveForecastErrorsJob(
        Workspace.open(spark, output_dir), forecast_log_df, first_date
    )
    return job.catch_up(_read_input_stream(spark, data_dir))


def stream_question_retrieval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrieve source documents for incoming questions and log each question once."""
    job = questions.QuestionRetrievalJob(
        Workspace.open(spark, output_dir),
        read_input(spark, data_dir, "vector_docs"),
        settings.retrieval.stored_dimensions,
    )
    return job.catch_up(_read_input_stream(spark, data_dir, "analyst_questions"))


def _read_input_stream(
    spark: SparkSession, data_dir: str, name: str = "weekly_batches"
) -> DataFrame:
    return base.read_landing_stream(spark, input_path(data_dir, name), name)
