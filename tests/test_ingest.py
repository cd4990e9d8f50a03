"""Tests for ingesting a folder of CSV exports. The malformed files and lines are synthetic."""

from datetime import date

import pytest

from tests.rows import column, sales
from tillcast.errors import MissingInputError
from tillcast.operators.cleaning.csv_lines import append_exports
from tillcast.plans.ingest.jobs import export_file_audit, ingest_export_folder
from tillcast.schema import SALES_COLUMNS
from tillcast.sources.exports import read_lines

HEADER = ",".join(SALES_COLUMNS)
SAMPLE_LINE = "2023-01-02,tea,Leaf,Core,Drinks,Shop,North,Solo,2.5,0,2,100,10"
MAIN_LINES = [
    "",
    "\ufeff" + HEADER,
    '2024-02-29, tea ,"Leaf, ""Gold""",NA,N/A,NULL,"",NaN,-.5,+1,2,-1,7',
    "",
    "2023-01-02,short",
    HEADER,
    SAMPLE_LINE.replace("2023-01-02", "2023-02-29"),
    SAMPLE_LINE.replace("2023-01-02", "2023-1-2"),
    SAMPLE_LINE.replace("2.5", "1e3"),
    SAMPLE_LINE.replace(",0,2,", ",0,3000000000,"),
    SAMPLE_LINE + ".0",
    SAMPLE_LINE + " ",
]
CSV_FILES = {
    "sales_main.csv": "\n".join(MAIN_LINES),
    "a b+c%20é.csv": "\r\n".join(
        ",".join(line.split(",")[::-1]) for line in (HEADER, SAMPLE_LINE, SAMPLE_LINE)
    ),
    "only_header.csv": HEADER,
    "no_bytes.csv": "",
    "blank.csv": "\n\n",
    "upper.csv": HEADER.replace("sku", "SKU") + ",depot,depot\n" + SAMPLE_LINE,
    "twice.csv": HEADER + ",sku",
    "ragged.csv": f"{HEADER}\n{SAMPLE_LINE}\n{SAMPLE_LINE},",
    "backup.csv.bak": f"{HEADER}\n{SAMPLE_LINE}",
    "broken.csv.gz": "not an archive",
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("exports")
    for name, text in CSV_FILES.items():
        (export_dir / name).write_bytes(text.encode())
    return str(export_dir)


def test_audit_reports_status_of_each_file(spark, exports):
    assert {
        row[0]: tuple(row[1:]) for row in export_file_audit(spark, exports).collect()
    } == {
        "sales_main.csv": ("loaded", 9, [], []),
        "a b+c%20é.csv": ("loaded", 2, [], []),
        "only_header.csv": ("loaded", 0, [], []),
        "no_bytes.csv": ("empty", 0, [], []),
        "blank.csv": ("empty", 0, [], []),
        "upper.csv": ("other_columns", 1, ["sku"], ["SKU", "depot"]),
        "twice.csv": ("other_columns", 0, [], []),
        "ragged.csv": ("unreadable", 2, [], []),
        "backup.csv.bak": ("not_csv", 1, [], []),
        "broken.csv.gz": ("not_csv", 0, [], []),
    }


def test_ingest_parses_valid_lines_and_quarantines_invalid_lines(
    spark, exports, workspace
):
    loaded_df = ingest_export_folder(spark, exports, workspace.root)

    reordered_row = (date(2023, 1, 2), *SAMPLE_LINE.split(",")[1:8], 2.5, 0, 2, 100, 10)
    quoted_row = (
        date(2024, 2, 29),
        " tea ",
        'Leaf, "Gold"',
        *[None] * 5,
        -0.5,
        1,
        2,
        -1,
        7,
    )
    assert sorted(tuple(row) for row in loaded_df.collect()) == [
        ("a b+c%20é.csv", 2, *reordered_row),
        ("a b+c%20é.csv", 3, *reordered_row),
        ("sales_main.csv", 3, *quoted_row),
        ("sales_main.csv", 5, date(2023, 1, 2), "short", *[None] * 11),
    ]
    quarantine_df = workspace.load("export_quarantine")
    assert column(quarantine_df, "line_text", "line_no") == MAIN_LINES[5:]
    assert column(quarantine_df, "reason", "line_no")[-1] == "units_sold is no bigint"
    assert spark.read.json(workspace.report_path("skipped_exports")).count() == 7

    appended_df = append_exports(sales(spark, sku=["first", "second"]), loaded_df)
    assert column(appended_df, "sku") == [
        "first",
        "second",
        "tea",
        "tea",
        " tea ",
        "short",
    ]
    assert appended_df.select("row_id").distinct().count() == 6


def test_reads_files_with_hidden_or_special_character_names(spark, tmp_path):
    names = [
        "sales_main.csv",
        "_late.csv",
        ".x.csv",
        "s 10:30.csv",
        "[e\u0301]*.csv",
        "old.csv.gz",
    ]
    for name in names:
        (tmp_path / name).write_text(f"{HEADER}\n{SAMPLE_LINE}\n{SAMPLE_LINE}")
    audit_df = export_file_audit(spark, str(tmp_path))
    assert dict(audit_df.select("file_name", "data_lines").collect()) == dict.fromkeys(
        names, 2
    )
    counts_df = ingest_export_folder(spark, str(tmp_path)).groupBy("file_name").count()
    assert dict(counts_df.collect()) == dict.fromkeys(names[:-1], 2)


@pytest.mark.parametrize("name", ["parts.csv", "_parts.csv"])
def test_reads_directory_of_part_files_as_one_export(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("tillcast.sources.exports.RANGE_BYTES", 2)
    (tmp_path / name).mkdir()
    for part, text in {
        "part-0": "a\r\né\n\nlong one\r",
        "part-1": "b\n",
        "_SUCCESS": "x",
    }.items():
        (tmp_path / name / part).write_bytes(text.encode())
    lines_df = read_lines(spark, str(tmp_path)).filter("line_no > 0")
    assert column(lines_df, "line_text", "line_no") == ["a", "é", "", "long one", "b"]


def test_ingest_requires_main_export(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(HEADER)
    with pytest.raises(MissingInputError, match="main export not found"):
        ingest_export_folder(spark, str(tmp_path))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "\n".join(str(number) for number in range(1, 2001))
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_lines(small_split_session, str(tmp_path)).filter("line_no > 0")
    assert column(lines_df, "line_text", "line_no") == [
        str(number) for number in range(1, 2001)
    ]
    assert column(lines_df, "line_no", "line_no") == list(range(1, 2001))
