"""Preprocessing stage: clean the raw sales and assign them to splits."""

from pyspark.sql import DataFrame

from tillcast.config import Settings
from tillcast.errors import MissingInputError, SettingsError
from tillcast.operators.cleaning.csv_lines import append_exports
from tillcast.operators.cleaning.profiling import build_report_lines, summarise_splits
from tillcast.operators.cleaning.rules import CleaningRules, clean_sales
from tillcast.plans.ingest.jobs import ingest_export_folder
from tillcast.sources.tables import read_input_at, create_small_dataframe
from tillcast.sources.workspace import Workspace

CLEANED_TABLE = "cleaned"
_RULES_FILE = "cleaning_rules.json"
# The splits are partitions of the cleaned table, so each can be read as a standalone Parquet
# table and no row is written twice.
SPLIT_TABLES = {
    "train": f"{CLEANED_TABLE}/split=train",
    "validation": f"{CLEANED_TABLE}/split=train/in_validation=true",
    "test": f"{CLEANED_TABLE}/split=test",
}


def run(workspace: Workspace, settings: Settings) -> DataFrame:
    """Clean the raw sales and save them partitioned by split, with the fitted rules and a summary."""
    raw_sales = _load_raw_sales(workspace, settings)
    rules = CleaningRules.learn(raw_sales, settings.cleaning)
    rules.save(workspace.spark, workspace.model_path(_RULES_FILE))
    cleaned_df = clean_sales(raw_sales, rules, settings.periods)
    saved_df = workspace.save(
        CLEANED_TABLE, cleaned_df, partition_by=["split", "in_validation"]
    )
    write_summary(workspace, saved_df, settings)
    return saved_df


def load_rules(workspace: Workspace) -> CleaningRules:
    """Load the saved fill values and outlier fences; raise ``MissingInputError`` if absent."""
    rules = CleaningRules.load(workspace.spark, workspace.model_path(_RULES_FILE))
    if rules is None:
        raise MissingInputError(
            f"no cleaning rules in {workspace.root}; run 'preprocessing'"
        )
    return rules


def count_stored_records(workspace: Workspace) -> int | None:
    """Return the cleaned table's row count, or ``None`` if it is missing or incomplete."""
    return workspace.count(CLEANED_TABLE)


def write_summary(
    workspace: Workspace, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Write ``data_summary.json`` and return its statistics, one row per split."""
    summary = summarise_splits(sales, settings.periods)
    splits = summary.collect()
    content = {
        "splits": [split.asDict() for split in splits],
        "columns": dict(sales.dtypes),
    }
    workspace.report_json("data_summary", content)
    return create_small_dataframe(workspace.spark, splits, summary.schema.toDDL())


def write_text_report(workspace: Workspace, sales: DataFrame) -> DataFrame:
    """Write ``summary_report.txt`` and return its numbered lines."""
    report = build_report_lines(sales)
    lines = sorted(report.collect())
    workspace.report_text("summary_report", [line.line_text for line in lines])
    return create_small_dataframe(workspace.spark, lines, report.schema.toDDL())


def _load_raw_sales(workspace: Workspace, settings: Settings) -> DataFrame:
    """Load the sales table and append the ingested exports; at least one source is required."""
    spark, paths = workspace.spark, settings.paths
    if not (paths.sales or paths.exports):
        raise SettingsError("set paths.sales, paths.exports or both")
    sales = read_input_at(spark, paths.sales, "sales_facts") if paths.sales else None
    if not paths.exports:
        return sales
    exports = ingest_export_folder(spark, paths.exports, workspace.root, settings)
    return append_exports(sales, exports)
