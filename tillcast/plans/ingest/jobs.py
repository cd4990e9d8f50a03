"""Jobs that ingest a folder of raw CSV exports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import DEFAULT_SETTINGS, Settings
from tillcast.operators.cleaning.csv_lines import audit_files, parse_sales_lines
from tillcast.sources import files, scratch
from tillcast.sources.exports import read_lines
from tillcast.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_AUDIT_COLUMNS = (
    "file_name",
    "status",
    "data_lines",
    "missing_columns",
    "extra_columns",
)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file in an export folder can be appended and, if not, why."""
    return audit_files(read_lines(spark, data_dir)).select(*_AUDIT_COLUMNS)


def ingest_export_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load an export folder into the typed ``exports`` table, matching columns by name.

    The main export is required. Other files that fail validation are logged and listed in the
    ``skipped_exports`` report. Lines with type errors go to the ``export_quarantine`` table.
    """
    files.require_path(spark, f"{data_dir}/{settings.paths.main_export}", "main export")
    workspace = Workspace.open(spark, output_dir)
    lines_df = read_lines(spark, data_dir)
    audit_df = scratch.checkpointed(audit_files(lines_df))

    skipped_df = audit_df.filter("status != 'loaded'").select(*_AUDIT_COLUMNS)
    workspace.report_rows("skipped_exports", skipped_df)
    for file_name, status in skipped_df.select("file_name", "status").toLocalIterator():
        logger.warning("skipped export %s: %s", file_name, status)

    with scratch.cached(parse_sales_lines(lines_df, audit_df)) as parsed_df:
        invalid_df = parsed_df.filter("reason IS NOT NULL")
        workspace.save(
            "export_quarantine", invalid_df.select(*lines_df.columns, "reason")
        )
        return workspace.save(
            "exports", parsed_df.filter("reason IS NULL").drop("reason", "line_text")
        )
