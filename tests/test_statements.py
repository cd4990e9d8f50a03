"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests.compare import assert_rows_equal, run_sql
from tillcast.catalog import JOBS
from tillcast.plans.statements import has_statement, load_statement


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql_without_cross_joins_or_row_udfs(
    spark, odd_dir, capsys, name
):
    result_df = JOBS[name](spark, odd_dir)
    assert_rows_equal(result_df, run_sql(load_statement(name), odd_dir))

    result_df.explain()
    plan = capsys.readouterr().out
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
