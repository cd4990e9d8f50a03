"""Column expressions for date range filters, dataset splits and month names."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from tillcast.config import Periods

# The Monday on or before the sale date.
WEEK_START = "date_sub(sale_date, weekday(sale_date))"


def is_in_period(period: tuple[date, date], column: str = "sale_date") -> Column:
    """Return an inclusive date range predicate that can be pushed down to Parquet scans."""
    start_date, end_date = period
    return expr(f"{column} >= DATE'{start_date}' AND {column} <= DATE'{end_date}'")


def train_test_label(periods: Periods) -> Column:
    """Label sales in the study period as 'train' (including the validation months) or 'test'."""
    return expr(f"IF(sale_date <= DATE'{periods.train_end}', 'train', 'test')")


def train_validation_test_label(periods: Periods) -> Column:
    """Label sales in the study period as 'train', 'validation' or 'test', with no overlap."""
    return when(is_in_period(periods.validation), "validation").otherwise(
        train_test_label(periods)
    )


def month_name(column: str, short: bool = False) -> Column:
    """Return the English name for a month number, e.g. 'January', or 'Jan' if ``short``."""
    return expr(
        f"date_format(make_date(2000, {column}, 1), '{'MMM' if short else 'MMMM'}')"
    )
