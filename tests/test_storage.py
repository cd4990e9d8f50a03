"""Tests that inputs are validated and that partially written outputs are treated as missing."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tests.rows import append_rows, sales
from tillcast.errors import MissingInputError, SettingsError
from tillcast.sources import files, scratch
from tillcast.sources.tables import read_sales


def test_missing_table_or_column_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="sales_facts not found"):
        read_sales(spark, str(tmp_path))
    append_rows(tmp_path, "sales_facts", sales(spark, units_sold=[1]).drop("brand"))
    with pytest.raises(MissingInputError, match="lacks the columns brand"):
        read_sales(spark, str(tmp_path))


def test_save_overwrites_all_partitions(spark, workspace):
    workspace.save(
        "numbers", spark.range(4).selectExpr("id % 2 = 0 AS even", "id"), ["even"]
    )
    workspace.save("numbers", spark.range(1).selectExpr("true AS even", "id"), ["even"])
    assert [tuple(row) for row in workspace.load("numbers").collect()] == [(True, 0)]


def test_table_is_treated_as_missing_after_failed_write(spark, workspace):
    workspace.save("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        workspace.save(
            "numbers", spark.range(3).filter("raise_error('disk on fire') IS NULL")
        )
    assert workspace.count("numbers") is None
    with pytest.raises(MissingInputError, match="no complete table"):
        workspace.load("numbers")


def test_report_is_strict_json_and_treated_as_missing_if_truncated(workspace):
    workspace.report_json("figures", {"name": "Żelna", "values": [float("nan"), 1.5]})
    path = Path(workspace.report_path("figures.json"))
    assert json.loads(path.read_text()) == {"name": "Żelna", "values": [None, 1.5]}
    files.write_text(workspace.spark, str(path), '{"name": ')
    assert workspace.read_report("figures") is None


def test_cluster_requires_checkpoint_dir():
    session = Mock(conf={})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)

    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    scratch.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.fixture
def numbers(spark, workspace):
    table = workspace.versioned("numbers")
    table.create(spark.range(30).withColumn("value", lit("old")), "id DIV 10")
    return table


def test_upsert_rewrites_only_affected_partitions(spark, workspace, numbers):
    files_before = set(numbers.read().inputFiles())
    numbers.upsert(spark.range(28, 32).withColumn("value", lit("new")), ["id"])

    stored_df = workspace.versioned("numbers").read()
    assert dict(stored_df.collect()) == {
        n: "old" if n < 28 else "new" for n in range(32)
    }
    assert {
        Path(path).parent.name for path in files_before - set(stored_df.inputFiles())
    } == {"part=2"}
    assert [Path(folder).name for folder in numbers.superseded_folders()] == ["part=2"]


def test_upsert_can_delete_all_rows_in_partition(spark, numbers):
    numbers.upsert(numbers.read().limit(0), ["id"], replacing=spark.range(10))
    assert numbers.read().agg(F.min("id"), count("id")).first() == (10, 20)


def test_failed_update_leaves_previous_version_readable(spark, workspace, numbers):
    with pytest.raises(Exception, match="lost"):
        numbers.update(
            spark.range(1), lambda df: df.filter("raise_error('lost') IS NULL")
        )
    reopened_table = workspace.versioned("numbers")
    assert (reopened_table.version, reopened_table.read().count()) == (1, 30)


def test_concurrent_writer_cannot_overwrite_commit(spark, workspace, numbers):
    concurrent_writer = workspace.versioned("numbers")
    numbers.update(spark.range(0), lambda df: df, {"by": "first"})
    with pytest.raises(FileExistsError):
        concurrent_writer.update(spark.range(0), lambda df: df, {"by": "second"})
    assert workspace.versioned("numbers").notes == {"by": "first"}
