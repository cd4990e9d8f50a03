"""Test that merges shuffle stored rows only when necessary."""

from pathlib import Path

from tests.compare import assert_rows_equal
from tests.rows import sales, table


def test_stored_rows_are_shuffled_only_if_not_clustered_by_partition(spark, workspace):
    def get_files_per_partition(table_name: str, partition_expr: str) -> float:
        versioned_table = workspace.versioned(table_name)
        versioned_table.create(spark.range(0, 400, 1, 10), partition_expr, stored=True)
        assert_rows_equal(versioned_table.read(), spark.range(400))
        data_files = versioned_table.read().inputFiles()
        return len(data_files) / len({Path(path).parent for path in data_files})

    assert get_files_per_partition("clustered", "id DIV 200") == 5
    assert get_files_per_partition("scattered", "id % 20") <= 4
