"""Column names and schemas of the input tables."""

from collections.abc import Mapping

DIMENSION_COLUMNS = (
    "sku",
    "brand",
    "segment",
    "category",
    "channel",
    "region",
    "pack_type",
)
SERIES_KEY_COLUMNS = ("sku", "region")
TARGET_COLUMN = "units_sold"
# Metadata columns that a question can filter documents on.
FILTER_COLUMNS = ("year", "region", "category", "brand", "sku")

# Covariates describe the conditions of a sale. Together with the target they form the measures,
# listed in the order in which outliers are removed.
COVARIATE_COLUMNS = ("price_unit", "promotion_flag", "delivery_days", "stock_available")
MEASURE_COLUMNS = (*COVARIATE_COLUMNS, TARGET_COLUMN)

SALES_TYPES = {
    "sale_date": "date",
    **dict.fromkeys(DIMENSION_COLUMNS, "string"),
    "price_unit": "double",
    "promotion_flag": "int",
    "delivery_days": "int",
    "stock_available": "bigint",
    "units_sold": "bigint",
}
SALES_COLUMNS = tuple(SALES_TYPES)

TABLE_SCHEMAS = {
    "sales_facts": {"row_id": "bigint", **SALES_TYPES},
    "weekly_batches": {
        "entry_id": "bigint",
        "batch_date": "date",
        "sent_at": "timestamp_ntz",
        "row_id": "bigint",
        **SALES_TYPES,
    },
    "forecast_log": {
        "run_id": "bigint",
        "model_name": "string",
        "sku": "string",
        "issued_at": "timestamp_ntz",
        "ds": "date",
        "yhat": "double",
        "yhat_lower": "double",
        "yhat_upper": "double",
    },
    "vector_docs": {
        "doc_id": "bigint",
        "doc_scope": "string",
        "content": "string",
        "metadata": (
            "struct<year:int,month:int,region:string,category:string,brand:string,sku:string>"
        ),
        "embedding": "array<float>",
    },
    "analyst_questions": {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "question": "string",
        "filters": "struct<year:int,region:string,category:string,brand:string,sku:string>",
        "embedding": "array<float>",
    },
    "store_questions": {
        "question_id": "bigint",
        "question": "string",
        "doc_scope": "string",
        "year": "int",
        "month": "int",
        **dict.fromkeys(("region", "category", "brand", "sku"), "string"),
        "sale_date": "date",
    },
    "holiday_calendar": {"holiday_date": "date", "holiday_name": "string"},
    "holiday_rules": {
        "market": "string",
        "holiday_name": "string",
        "month_no": "int",
        "day_no": "int",
        "weekday_no": "int",
        "nth": "int",
        "observed": "boolean",
    },
    "model_trees": {
        "node_id": "bigint",
        "tree_id": "bigint",
        "node_depth": "int",
        "feature": "string",
        "threshold": "double",
        "yes_id": "bigint",
        "no_id": "bigint",
        "leaf_value": "double",
        "cover": "bigint",
    },
    "linear_weights": {"feature": "string", "weight": "double"},
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
