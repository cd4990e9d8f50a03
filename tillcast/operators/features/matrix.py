"""Feature matrices: DataFrames whose ``features`` column is a numeric array without nulls.

Input names are stored in the column's metadata, which is preserved in Parquet.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillcast.concurrency import run_concurrently
from tillcast.config import Periods
from tillcast.functions.dates import is_in_period, train_validation_test_label
from tillcast.operators.features.calendar import DATE_PARTS
from tillcast.operators.features.encoding import Vocabulary, code_name
from tillcast.operators.features.history import lag_column_names, with_lags
from tillcast.operators.features.interactions import TARGET_DERIVED
from tillcast.schema import COVARIATE_COLUMNS, DIMENSION_COLUMNS, TARGET_COLUMN

# Ordered inputs that models stored as node or weight tables can reference.
SALES_LAGS = (1, 7, 14, 30)
NUMERIC_INPUTS = (
    *COVARIATE_COLUMNS,
    *DATE_PARTS,
    *lag_column_names(SALES_LAGS, ["sales"]),
)

_NUMERIC_INPUT_EXPRS = {name: DATE_PARTS.get(name, name) for name in NUMERIC_INPUTS}
_NON_INPUT_COLUMNS = ("split", "row_id", "sale_date", "holiday_name", TARGET_COLUMN)


def assemble_features(df: DataFrame, input_exprs: Mapping[str, str]) -> DataFrame:
    """Add a ``features`` array built from named SQL expressions, replacing nulls with 0."""
    elements_sql = ", ".join(
        f"coalesce(double({sql}), 0D)" for sql in input_exprs.values()
    )
    features = expr(f"array({elements_sql})").alias(
        "features", metadata={"inputs": list(input_exprs)}
    )
    return df.select("*", features)


def get_input_names(matrix: DataFrame) -> tuple[str, ...]:
    """Return the input names in the order of the ``features`` array."""
    return tuple(matrix.schema["features"].metadata["inputs"])


def build_numeric_matrix(sales: DataFrame) -> DataFrame:
    """Build a feature matrix of ``NUMERIC_INPUTS``. Lags are computed from the given rows only."""
    return assemble_features(
        with_lags(sales, SALES_LAGS, ["sales"]), _NUMERIC_INPUT_EXPRS
    )


def build_encoded_matrix(
    sales: DataFrame, periods: Periods
) -> tuple[DataFrame, Vocabulary]:
    """Build a feature matrix of label codes and ``NUMERIC_INPUTS`` for the study period.

    Splits are disjoint, but lags cross split boundaries. The vocabulary is fitted on rows before
    the validation period. A row's own units sold are its ``target`` and are never an input.
    """
    study_sales = sales.filter(is_in_period(periods.study)).withColumn(
        "split", train_validation_test_label(periods)
    )
    train = study_sales.filter(col("sale_date") < lit(periods.validation_start))
    vocabulary, lagged = run_concurrently(
        sales.sparkSession,
        lambda: Vocabulary.fit(train, DIMENSION_COLUMNS),
        lambda: with_lags(study_sales, SALES_LAGS, ["sales"]),
    )
    input_exprs = {
        name: code_name(name) for name in DIMENSION_COLUMNS
    } | _NUMERIC_INPUT_EXPRS
    return (
        _with_target(
            assemble_features(vocabulary.encode(lagged, DIMENSION_COLUMNS), input_exprs)
        ),
        vocabulary,
    )


def build_matrix_from_feature_table(
    feature_table: DataFrame, vocabulary: Vocabulary, allow_target_leakage: bool = False
) -> DataFrame:
    """Build a feature matrix from a stored feature table, label-encoding its categorical columns.

    Inputs derived from a row's own target are excluded unless ``allow_target_leakage`` is set.
    """

    def leaks_target(name: str) -> bool:
        return name in TARGET_DERIVED or (
            name.startswith("rolling_") and "_sales_" in name
        )

    input_exprs = {
        name: code_name(name) if name in DIMENSION_COLUMNS else name
        for name in feature_table.columns
        if name not in _NON_INPUT_COLUMNS
        and (allow_target_leakage or not leaks_target(name))
    }
    unencoded_columns = [
        name
        for name in DIMENSION_COLUMNS
        if code_name(name) not in feature_table.columns
    ]
    return _with_target(
        assemble_features(
            vocabulary.encode(feature_table, unencoded_columns), input_exprs
        )
    )


def _with_target(matrix: DataFrame) -> DataFrame:
    return matrix.withColumn("target", col(TARGET_COLUMN).cast("double"))
