"""Ingestion of weekly batches: deduplicate entries, then validate or clean them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillcast.config import Cleaning
from tillcast.functions.columns import to_aliased_columns
from tillcast.operators.cleaning.rules import CleaningRules
from tillcast.schema import SALES_COLUMNS
from tillcast.sources.workspace import Workspace
from tillcast.streaming.base import BatchLog, SeenIdStore, StreamJob

LATE_AFTER_DAYS = 7

_REJECTION_REASON_EXPR = """
    CASE WHEN row_id IS NULL THEN 'no row_id'
         WHEN sale_date IS NULL THEN 'no sale_date'
         WHEN sale_date > batch_date THEN 'dated after its drop'
    END"""
_STATUS_COUNT_EXPRS = {
    "rejected": "count(reason)",
    "accepted": "count_if(reason IS NULL)",
    "late": f"count_if(reason IS NULL AND datediff(batch_date, sale_date) > {LATE_AFTER_DAYS})",
}


class EntryIngestionJob(StreamJob):
    """Deduplicates entries, quarantines invalid ones and records counts per weekly batch."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.accepted = BatchLog(workspace, "accepted_entries")
        self.rejected = BatchLog(workspace, "rejected_entries")
        self._counts = BatchLog(workspace, "intake_counts")
        self._seen = SeenIdStore(workspace, "intake_ids", "entry_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        checked_df = self._seen.admit(batch_df, batch_id).withColumn(
            "reason", expr(_REJECTION_REASON_EXPR)
        )
        self.accepted.append(
            checked_df.filter("reason IS NULL").drop("reason"), batch_id
        )
        self.rejected.append(checked_df.filter("reason IS NOT NULL"), batch_id)

        received_counts_df = batch_df.groupBy("batch_date").agg(
            expr("count(*) AS received")
        )
        status_counts_df = checked_df.groupBy("batch_date").agg(
            *to_aliased_columns(_STATUS_COUNT_EXPRS)
        )
        self._counts.append(
            received_counts_df.join(status_counts_df, "batch_date", "left").fillna(0),
            batch_id,
        )

    def result(self) -> DataFrame:
        count_exprs = {
            "received": "sum(received)",
            "repeats": "sum(received - rejected - accepted)",
            **{name: f"sum({name})" for name in _STATUS_COUNT_EXPRS},
        }
        return (
            self._counts.read()
            .groupBy("batch_date")
            .agg(*to_aliased_columns(count_exprs))
        )


class EntryCleaningJob(StreamJob):
    """Deduplicates and cleans entries using rules fitted on historical data on the first run."""

    def __init__(
        self, workspace: Workspace, history_df: DataFrame, settings: Cleaning
    ) -> None:
        super().__init__(workspace)
        self.clean = BatchLog(workspace, "clean_entries")
        self.outliers = BatchLog(workspace, "outlier_entries")
        self._seen = SeenIdStore(workspace, "cleaned_ids", "entry_id")
        rules_path = workspace.model_path("entry_cleaning_rules.json")
        self.rules = CleaningRules.load(workspace.spark, rules_path)
        if self.rules is None:
            self.rules = CleaningRules.learn(history_df, settings)
            self.rules.save(workspace.spark, rules_path)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_df = batch_df.select("entry_id", "row_id", *SALES_COLUMNS)
        cleaned_df = self.rules.apply(self._seen.admit(raw_df, batch_id))
        self.clean.append(cleaned_df.filter("outlier_in IS NULL"), batch_id)
        self.outliers.append(cleaned_df.filter("outlier_in IS NOT NULL"), batch_id)

    def result(self) -> DataFrame:
        return self.clean.read().unionByName(self.outliers.read())
