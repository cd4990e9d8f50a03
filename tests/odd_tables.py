"""Build a dirty dataset with extra nulls and edge cases. All edge-case values are synthetic."""

import math
import random
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import day, make_batch_entry, append_rows, make_sale
from tillcast.schema import SALES_COLUMNS

_NULLABLE_COLUMNS = {
    "sales_facts": SALES_COLUMNS,
    "weekly_batches": (),
    "forecast_log": (),
    "vector_docs": ("content", "metadata", "embedding"),
    "analyst_questions": ("question", "filters", "embedding"),
    "holiday_calendar": (),
    "holiday_rules": ("day_no", "weekday_no", "nth"),
}
# The last two labels sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_LABELS = ("", " ", "all", "it's 100% {odd}", "Ａ", "\U0001f33e")
_EDGE_CASE_PRICES = (math.inf, -math.inf, -0.0, 2.675)
_EDGE_CASE_VECTORS = (
    [math.inf] * 64,
    [-math.inf] + [0.0] * 63,
    [None] + [0.1] * 63,
    [0.0] * 64,
    [1.0],
)


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    edge_case_rows = _make_edge_case_rows()
    for name, nullable_columns in _NULLABLE_COLUMNS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            row | {column: None for column in nullable_columns if rng.random() < 0.04}
            for row in source_table.to_pylist()
        ] + edge_case_rows[name]
        rng.shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            append_rows(
                target_dir, name, pa.Table.from_pylist(file_rows, source_table.schema)
            )
    for name in ("model_trees", "linear_weights", "store_questions"):
        shutil.copyfile(source_dir / f"{name}.parquet", target_dir / f"{name}.parquet")


def _make_edge_case_rows() -> dict[str, list[dict]]:
    base_date = date(2023, 10, 1)
    sale_overrides = [
        dict.fromkeys(SALES_COLUMNS),
        *({"price_unit": price, "sale_date": base_date} for price in _EDGE_CASE_PRICES),
        *(
            dict.fromkeys(("sku", "brand", "region", "category"), label)
            for label in _EDGE_CASE_LABELS
        ),
        {"stock_available": -1, "promotion_flag": 2, "units_sold": -500},
        {
            "sale_date": date(2019, 12, 31),
            "units_sold": None,
            "price_unit": None,
            "region": None,
        },
        {
            "sale_date": date(2020, 2, 29),
            "brand": "One",
            "category": None,
            "stock_available": None,
        },
        *(
            {"sku": "flat", "sale_date": day(n, base_date), "price_unit": 0.1}
            for n in range(7)
        ),
        *(
            {
                "sku": "gappy",
                "sale_date": day(n),
                "units_sold": n if n in (3, 5, 70) else None,
            }
            for n in range(110)
        ),
    ]
    base_forecast = {
        "issued_at": datetime(2023, 9, 30),
        "sku": "flat",
        "yhat_upper": math.inf,
    }
    base_rule = {"market": "Odd", "holiday_name": "Odd Day", "observed": True}
    base_question = {"asked_at": datetime(2025, 2, 1), "question": "?!"}
    return {
        "sales_facts": [
            make_sale(-i, **overrides) for i, overrides in enumerate(sale_overrides)
        ],
        "weekly_batches": [
            *[make_batch_entry(-1, -1, price_unit=math.inf)] * 3,
            make_batch_entry(-2, -2, sku="loses the tie"),
            make_batch_entry(0, -2, sku="wins the tie", sale_date=date(2022, 5, 5)),
            make_batch_entry(-3, -5, **dict.fromkeys(SALES_COLUMNS)),
            *[make_batch_entry(-4, None)] * 2,
            make_batch_entry(-5, 10**15, sale_date=date(2025, 2, 1)),
        ],
        "forecast_log": [
            {
                **base_forecast,
                "run_id": -run,
                "model_name": model,
                "ds": day(n, base_date),
                "yhat": yhat,
            }
            for run, model in enumerate(["seasonal", "boosted", "other"])
            for n, yhat in enumerate([0.0, 4.0, 4.0, math.inf, 0.0])
        ],
        "vector_docs": [
            {"doc_id": -i, "content": "...", "embedding": vector}
            for i, vector in enumerate(_EDGE_CASE_VECTORS * 2)
        ],
        "analyst_questions": [
            {**base_question, "question_id": -i, "embedding": vector}
            for i, vector in enumerate(_EDGE_CASE_VECTORS)
        ],
        "holiday_calendar": [
            {"holiday_date": day(0), "holiday_name": name} for name in _EDGE_CASE_LABELS
        ],
        "holiday_rules": [
            {**base_rule, "rule_id": -1, "month_no": 13, "day_no": 1},
            {**base_rule, "rule_id": -2, "month_no": 4, "day_no": 31},
            {**base_rule, "rule_id": -3, "month_no": 4, "weekday_no": 7, "nth": 1},
            {**base_rule, "rule_id": -4, "month_no": 4, "weekday_no": 1, "nth": -2},
        ],
    }
