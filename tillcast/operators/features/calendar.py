"""Calendar features and cyclical encodings of the sale date."""

from pyspark.sql import DataFrame

from tillcast.functions.columns import to_column_map

# Basic date parts. Monday is day 0 and weeks are ISO weeks.
DATE_PARTS = {
    "year": "year(sale_date)",
    "month": "month(sale_date)",
    "quarter": "quarter(sale_date)",
    "day_of_week": "weekday(sale_date)",
    "day_of_month": "dayofmonth(sale_date)",
    "week_of_year": "weekofyear(sale_date)",
}
CALENDAR_FEATURES = {
    **DATE_PARTS,
    "is_weekend": "int(weekday(sale_date) >= 5)",
    "is_month_start": "int(dayofmonth(sale_date) = 1)",
    "is_month_end": "int(sale_date = last_day(sale_date))",
    "is_quarter_start": "int(sale_date = trunc(sale_date, 'quarter'))",
    "is_quarter_end": "int(sale_date = last_day(sale_date) AND month(sale_date) % 3 = 0)",
    "sin_month": "sin(2 * pi() * month(sale_date) / 12)",
    "cos_month": "cos(2 * pi() * month(sale_date) / 12)",
    "sin_day_of_week": "sin(2 * pi() * weekday(sale_date) / 7)",
    "cos_day_of_week": "cos(2 * pi() * weekday(sale_date) / 7)",
}


def with_calendar_features(sales: DataFrame) -> DataFrame:
    """Add the ``CALENDAR_FEATURES`` columns, which are null where ``sale_date`` is null."""
    return sales.withColumns(to_column_map(CALENDAR_FEATURES))
