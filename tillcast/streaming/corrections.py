"""Running totals over sales rows that later entries may correct.

A streaming aggregation cannot retract the contribution of a corrected row. Instead, each
micro-batch is compared with the latest stored versions to find the rows to add and to retract,
and only those changes are applied to the stored totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillcast.functions.columns import to_aliased_columns
from tillcast.functions.numbers import to_decimal_sql
from tillcast.operators.totals import with_amounts
from tillcast.operators.updates import entries
from tillcast.schema import TABLE_SCHEMAS, to_ddl
from tillcast.sources import scratch
from tillcast.sources.tables import create_small_dataframe
from tillcast.sources.versioned import build_id_range_partition_expr
from tillcast.sources.workspace import Workspace
from tillcast.streaming.base import StreamJob


class RunningTotals:
    """Per-key totals of ``n_rows`` and selected ``AMOUNT_EXPRS`` for rows matching ``where``."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Mapping[str, str],
        summed: Sequence[str] = (),
        where: str = "true",
        part: str = "0",
    ) -> None:
        self._table = workspace.versioned(name)
        self._keys = keys
        self._summed = ("n_rows", *summed)
        self._where = where
        self._part = part

    def read(self) -> DataFrame:
        return self._table.read()

    def seed(self, history_df: DataFrame) -> None:
        """Initialize the totals from historical data if the table does not exist."""
        if not self._table.exists:
            deltas_df = self._terms(history_df.withColumn("sign", lit(1)))
            self._table.create(self._sum(deltas_df), self._part)

    def apply(self, changes_df: DataFrame, step: int) -> None:
        """Apply the output of ``signed_changes``, unless ``step`` has already been applied."""
        if self._table.notes.get("step") != step:
            deltas_df = self._terms(changes_df)
            self._table.update(
                deltas_df,
                lambda stored_df: self._sum(stored_df.unionByName(deltas_df)),
                {"step": step},
            )

    def _terms(self, signed_df: DataFrame) -> DataFrame:
        amounts_df = with_amounts(signed_df.filter(self._where))
        dtypes = dict(amounts_df.dtypes)
        # Use decimals so retractions cancel exactly; doubles would accumulate rounding error.
        delta_exprs = {
            name: (
                to_decimal_sql(f"sign * {name}", 28, 10)
                if dtypes[name] == "double"
                else f"bigint(sign) * {name}"
            )
            for name in self._summed
        }
        return amounts_df.select(*to_aliased_columns({**self._keys, **delta_exprs}))

    def _sum(self, deltas_df: DataFrame) -> DataFrame:
        sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in self._summed}
        return (
            deltas_df.groupBy(*self._keys)
            .agg(*to_aliased_columns(sum_exprs))
            .filter("n_rows > 0")
        )


class CorrectedSalesJob(StreamJob):
    """Maintains ``RunningTotals`` over each row's latest version, optionally seeded from history.

    The table of latest entries is committed last. Until then, a replayed micro-batch produces the
    same changes and step number, and totals that have already applied that step are skipped.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        running_totals: Sequence[RunningTotals],
        history_df: DataFrame | None = None,
    ) -> None:
        super().__init__(workspace)
        if history_df is None:
            history_df = create_small_dataframe(
                workspace.spark, [], to_ddl(TABLE_SCHEMAS["sales_facts"])
            )
        self._running = running_totals
        self._history = entries.as_first_versions(history_df)
        self._latest = workspace.versioned(f"{name}_entries")
        for totals in running_totals:
            totals.seed(history_df)

    def publish(self, changes_df: DataFrame) -> None:
        """Refresh the outputs derived from the totals. Must be idempotent."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = scratch.checkpointed(entries.latest_entries(batch_df))
        existing_df = entries.within_ids_of(self._history, latest_df)
        if self._latest.exists:
            existing_df = existing_df.unionByName(self._latest.read_around(latest_df))
        changes_df = scratch.checkpointed(
            entries.signed_changes(existing_df, latest_df)
        )

        for totals in self._running:
            totals.apply(changes_df, self._latest.version)
        self.publish(changes_df)
        upserts_df = changes_df.filter("sign = 1").drop("sign")
        if self._latest.exists:
            self._latest.upsert(upserts_df, ["row_id"])
        else:
            self._latest.create(upserts_df, build_id_range_partition_expr(upserts_df))
