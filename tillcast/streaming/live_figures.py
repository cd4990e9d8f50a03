"""Incrementally updated metrics that account for late and corrected sales."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillcast.functions.columns import with_scalar_columns
from tillcast.functions.dates import WEEK_START, is_in_period
from tillcast.functions.metrics import metric_columns
from tillcast.operators.analytics.headline import compute_volume_metrics
from tillcast.operators.analytics.trends import naive_projection
from tillcast.operators.forecasting.issued import get_latest_forecasts, join_actuals
from tillcast.sources import scratch
from tillcast.sources.workspace import Workspace
from tillcast.streaming.corrections import CorrectedSalesJob, RunningTotals

_DAYS_PER_PARTITION = 91
_SKU_PARTITION_EXPR = "pmod(xxhash64(sku), 32)"


def _create_daily_product_totals(
    workspace: Workspace, name: str, where: str = "true"
) -> RunningTotals:
    return RunningTotals(
        workspace,
        name,
        keys={"sku": "sku", "sale_date": "sale_date"},
        summed=["units"],
        where=f"sku IS NOT NULL AND sale_date IS NOT NULL AND {where}",
        part=f"unix_date(sale_date) DIV {_DAYS_PER_PARTITION}",
    )


class WeeklySalesJob(CorrectedSalesJob):
    """Aggregates sales by week, product and region, using streamed entries only."""

    def __init__(self, workspace: Workspace) -> None:
        self._weeks = RunningTotals(
            workspace,
            "weekly_sales",
            keys={"week_start": WEEK_START, "sku": "sku", "region": "region"},
            summed=["units", "revenue", "promotions", "price_sum", "price_rows"],
            where="sale_date IS NOT NULL AND sku IS NOT NULL AND region IS NOT NULL",
            part=f"unix_date(week_start) DIV {_DAYS_PER_PARTITION}",
        )
        super().__init__(workspace, "weekly_sales", [self._weeks])

    def result(self) -> DataFrame:
        return self._weeks.read().selectExpr(
            "week_start",
            "sku",
            "region",
            "n_rows",
            "units",
            "double(revenue) AS revenue",
            "promotions",
            "try_divide(double(price_sum), price_rows) AS avg_price",
        )


class LiveKpisJob(CorrectedSalesJob):
    """Publishes the headline KPIs over historical and streamed sales after every micro-batch."""

    def __init__(self, workspace: Workspace, history_df: DataFrame) -> None:
        sum_columns = ["units", "revenue", "promotions", "price_sum", "price_rows"]
        self._days = RunningTotals(
            workspace, "live_kpis_days", {"sale_date": "sale_date"}, sum_columns
        )
        self._products = RunningTotals(
            workspace, "live_kpis_products", {"sku": "sku"}, part=_SKU_PARTITION_EXPR
        )
        self._published = workspace.versioned("live_kpis")
        super().__init__(
            workspace, "live_kpis", [self._days, self._products], history_df
        )

    def publish(self, changes_df: DataFrame) -> None:
        self._published.create(self._figures())

    def result(self) -> DataFrame:
        return self._published.read() if self._published.exists else self._figures()

    def _figures(self) -> DataFrame:
        sku_count_df = self._products.read().selectExpr("count(sku) AS n_skus")
        return with_scalar_columns(
            compute_volume_metrics(self._days.read()), sku_count_df
        ).select(
            "n_rows",
            "total_units",
            "total_revenue",
            "promotions",
            "avg_price",
            "n_skus",
            "latest_date",
            "growth_pct",
        )


class LiveProjectionJob(CorrectedSalesJob):
    """Maintains naive projections over historical and streamed sales, recomputing changed SKUs."""

    def __init__(self, workspace: Workspace, history_df: DataFrame) -> None:
        self._days = _create_daily_product_totals(workspace, "live_projection_days")
        self._published = workspace.versioned("live_projection")
        super().__init__(workspace, "live_projection", [self._days], history_df)

    def publish(self, changes_df: DataFrame) -> None:
        if not self._published.exists:
            self._published.create(self.result(), _SKU_PARTITION_EXPR)
            return
        changed_skus_df = scratch.checkpointed(changes_df.select("sku").distinct())
        daily_df = self._days.read().join(changed_skus_df, "sku", "left_semi")
        self._published.upsert(
            naive_projection(daily_df, ["sku"]), ["sku"], replacing=changed_skus_df
        )

    def result(self) -> DataFrame:
        if self._published.exists:
            return self._published.read()
        return naive_projection(self._days.read(), ["sku"])


class LiveForecastErrorsJob(CorrectedSalesJob):
    """Tracks each model's weekly forecast error against streamed sales from ``first_date`` on."""

    def __init__(
        self, workspace: Workspace, forecast_log_df: DataFrame, first_date: date
    ) -> None:
        self._log = forecast_log_df
        self._days = _create_daily_product_totals(
            workspace, "forecast_errors_days", f"sale_date >= DATE'{first_date}'"
        )
        self._published = workspace.versioned("forecast_errors")
        self._tracked = (first_date, date.max)
        super().__init__(workspace, "forecast_errors", [self._days])

    def publish(self, changes_df: DataFrame) -> None:
        if not self._published.exists:
            self._published.create(self.result())
            return
        tracked_df = changes_df.filter(is_in_period(self._tracked))
        [[first_week, last_week]] = tracked_df.selectExpr(
            f"min({WEEK_START})", f"max({WEEK_START})"
        ).collect()
        if first_week is not None:
            affected_period = (first_week, last_week + timedelta(days=6))
            unaffected_df = self._published.read().filter(
                ~is_in_period(affected_period, "week_start")
            )
            self._published.create(
                unaffected_df.unionByName(self._errors(affected_period))
            )

    def result(self) -> DataFrame:
        return (
            self._published.read()
            if self._published.exists
            else self._errors(self._tracked)
        )

    def _errors(self, period: tuple[date, date]) -> DataFrame:
        daily_df = self._days.read().filter(is_in_period(period))
        joined_df = join_actuals(
            get_latest_forecasts(self._log.filter(is_in_period(period, "ds"))),
            daily_df.selectExpr("sku", "sale_date AS ds", "units AS y"),
        )
        by_model_week = joined_df.withColumnRenamed("ds", "sale_date").groupBy(
            "model_name", expr(WEEK_START).alias("week_start")
        )
        return by_model_week.agg(
            expr("count(*) AS n_pairs"), *metric_columns("mae", "rmse", "bias")
        )
