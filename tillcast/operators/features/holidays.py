"""Rule-based holiday calendars and holiday proximity features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    size,
    sort_array,
    when,
    year,
)

from tillcast.functions.columns import to_column_map
from tillcast.operators.skew import skew_join
from tillcast.schema import TABLE_SCHEMAS, to_ddl
from tillcast.sources import scratch
from tillcast.sources.tables import create_small_dataframe

NO_HOLIDAY = "No Holiday"
HOLIDAY_FEATURES = (
    "is_holiday",
    "holiday_name",
    "days_to_holiday",
    "days_after_holiday",
)

# Current US federal holidays: name, month, fixed day, weekday (Monday is 0), nth (-1 is last).
US_FEDERAL_HOLIDAYS = (
    ("New Year's Day", 1, 1, None, None),
    ("Martin Luther King Jr. Day", 1, None, 0, 3),
    ("Washington's Birthday", 2, None, 0, 3),
    ("Memorial Day", 5, None, 0, -1),
    ("Juneteenth National Independence Day", 6, 19, None, None),
    ("Independence Day", 7, 4, None, None),
    ("Labor Day", 9, None, 0, 1),
    ("Columbus Day", 10, None, 0, 2),
    ("Veterans Day", 11, 11, None, None),
    ("Thanksgiving Day", 11, None, 3, 4),
    ("Christmas Day", 12, 25, None, None),
)

_RULE_DAY_SQL = """
    CASE WHEN day_no IS NOT NULL THEN day_no
         WHEN weekday_no NOT BETWEEN 0 AND 6 THEN NULL
         WHEN nth > 0 THEN 1 + pmod(weekday_no - weekday(first), 7) + 7L * (nth - 1)
         WHEN nth = -1 THEN day(last_day(first)) - pmod(weekday(last_day(first)) - weekday_no, 7)
    END"""


def build_us_federal_rules(spark: SparkSession) -> DataFrame:
    """Return default holiday rules for US sellers without a custom calendar."""
    rules = [("US", *holiday, True) for holiday in US_FEDERAL_HOLIDAYS]
    return create_small_dataframe(spark, rules, to_ddl(TABLE_SCHEMAS["holiday_rules"]))


def build_holiday_calendar(rules: DataFrame, sales: DataFrame) -> DataFrame:
    """Return ``market``, ``holiday_date`` and ``holiday_name`` for every year with sales.

    A rule specifies a fixed day or the nth weekday of a month, and is skipped in years where that
    date does not exist. An ``observed`` holiday on a weekend also adds the nearest weekday.
    """
    years = (
        sales.selectExpr("year(sale_date) AS year").distinct().agg(collect_list("year"))
    )
    month_start_sql = (
        "IF(month_no BETWEEN 1 AND 12, make_date(year, month_no, 1), NULL)"
    )
    rule_dates = (
        rules.withColumn("years", years.scalar())
        .withColumn("year", explode("years"))
        .withColumn("first", expr(month_start_sql))
        .withColumn("day", expr(_RULE_DAY_SQL))
        .filter("day BETWEEN 1 AND day(last_day(first))")
        .withColumn("date", expr("date_add(first, int(day) - 1)"))
    )
    observed_offset_sql = (
        "IF(observed, CASE weekday(date) WHEN 5 THEN -1 WHEN 6 THEN 1 END, NULL)"
    )
    stack_sql = f"stack(2, date, holiday_name, date_add(date, {observed_offset_sql}), holiday_name || ' (observed)')"
    holidays = rule_dates.selectExpr(
        "market", f"{stack_sql} AS (holiday_date, holiday_name)"
    )
    return holidays.filter("holiday_date IS NOT NULL").distinct()


def with_holiday_features(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the ``HOLIDAY_FEATURES`` columns, which are null where ``sale_date`` is null.

    Days to the next and since the previous holiday are measured within the calendar year and are 0
    if there is no such holiday. Both holidays are precomputed per date from the calendar alone, so
    the sales table needs one lookup join and no shuffle.
    """
    holiday_lookup = scratch.checkpointed(_build_holiday_lookup(calendar))
    feature_exprs = {
        "is_holiday": "int(_names IS NOT NULL)",
        "holiday_name": f"coalesce(_names, '{NO_HOLIDAY}')",
        "days_to_holiday": "coalesce(datediff(_next, sale_date), 0)",
        "days_after_holiday": "coalesce(datediff(sale_date, _previous), 0)",
    }
    nullable_exprs = {
        name: f"IF(sale_date IS NULL, NULL, {sql})"
        for name, sql in feature_exprs.items()
    }
    joined = skew_join(sales, holiday_lookup, ["sale_date"])
    return joined.withColumns(to_column_map(nullable_exprs)).select(
        *sales.columns, *HOLIDAY_FEATURES
    )


def _build_holiday_lookup(calendar: DataFrame) -> DataFrame:
    """Return each date in the calendar's years with its holiday names and previous and next holiday."""
    year_starts = calendar.selectExpr("trunc(holiday_date, 'year') AS first").distinct()
    date_spine = year_starts.selectExpr(
        "explode(sequence(first, add_months(first, 12) - 1)) AS sale_date"
    )
    holidays = calendar.selectExpr("holiday_date AS sale_date", "holiday_name")
    names_by_date = (
        date_spine.unionByName(holidays, allowMissingColumns=True)
        .groupBy("sale_date")
        .agg(sort_array(collect_set("holiday_name")).alias("names"))
    )
    is_holiday = size("names") > 0
    holiday_date = when(is_holiday, col("sale_date"))
    year_window = Window.partitionBy(year("sale_date"))
    return names_by_date.select(
        "sale_date",
        when(is_holiday, array_join("names", "; ")).alias("_names"),
        F.max(holiday_date).over(year_window.orderBy("sale_date")).alias("_previous"),
        F.min(holiday_date).over(year_window.orderBy(desc("sale_date"))).alias("_next"),
    )
