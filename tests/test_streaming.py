"""Tests that streaming jobs recover from mid-batch failures and handle out-of-order entries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal, run_sql
from tests.rows import column, make_batch_entry, append_rows, sales, table
from tillcast.config import Cleaning
from tillcast.plans.statements import load_statement
from tillcast.sources import files
from tillcast.streaming import base, intake, jobs, live_figures

# (job name, source stream, output written last in each micro-batch)
STREAMING_JOBS = [
    ("stream_ingest_batches", "weekly_batches", "intake_counts"),
    ("stream_clean_batches", "weekly_batches", "outlier_entries"),
    ("stream_weekly_sales", "weekly_batches", "weekly_sales_entries"),
    ("stream_live_kpis", "weekly_batches", "live_kpis_entries"),
    ("stream_naive_projection", "weekly_batches", "live_projection_entries"),
    ("stream_forecast_errors", "weekly_batches", "forecast_errors_entries"),
    ("stream_question_retrieval", "analyst_questions", "question_history"),
]


@pytest.mark.parametrize(
    ("name", "stream", "last_output"),
    STREAMING_JOBS,
    ids=[job[0] for job in STREAMING_JOBS],
)
def test_restart_after_failure_processes_rows_exactly_once(
    spark, odd_dir, tmp_path, workspace, monkeypatch, name, stream, last_output
):
    for path in Path(odd_dir).iterdir():
        if path.stem != stream:
            (tmp_path / path.name).symlink_to(path)
    rows = pq.read_table(Path(odd_dir, f"{stream}.parquet"))
    job = getattr(jobs, name)
    midpoint = len(rows) // 2
    original_write_json = files.write_json

    def fail_on_last_write(spark, path, content):
        if f"/{last_output}/" in path:
            raise OSError("power cut")
        original_write_json(spark, path, content)

    job(spark, append_rows(tmp_path, stream, rows.slice(0, midpoint)), workspace.root)
    data_dir = append_rows(tmp_path, stream, rows.slice(midpoint - 20))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "write_json", fail_on_last_write)
        job(spark, data_dir, workspace.root)

    # Duplicate entries are included in the ingestion counts, whereas questions are deduplicated.
    expected = run_sql(
        load_statement(name), data_dir if stream == "weekly_batches" else odd_dir
    )
    assert_rows_equal(job(spark, data_dir, workspace.root), expected)


def test_correction_retracts_previous_contribution_exactly(spark, tmp_path, workspace):
    batches = [
        [
            make_batch_entry(1, 1, price_unit=0.1),
            make_batch_entry(2, 2, price_unit=1e17),
            make_batch_entry(3, 3, region="Typo"),
        ],
        [
            make_batch_entry(4, 2, hour=1, price_unit=0.2),
            make_batch_entry(5, 3, hour=1, sku=None),
        ],
    ]
    landing_dir = tmp_path / "odd {name} [1]"
    for batch in batches:
        append_rows(
            landing_dir, "weekly_batches", table(spark, "weekly_batches", batch)
        )
    stream_df = base.read_landing_stream(
        spark, f"{landing_dir}/weekly_batches.parquet", "weekly_batches", 1
    )
    [week] = live_figures.WeeklySalesJob(workspace).catch_up(stream_df).collect()
    assert (week.region, week.n_rows, week.revenue, week.avg_price) == (
        "North",
        2,
        3.0,
        0.15,
    )


def test_late_batch_rewrites_only_affected_id_partitions(spark, workspace):
    def deduplicate_ids(batch_id, *entry_ids):
        batch_df = table(
            spark,
            "weekly_batches",
            [make_batch_entry(entry_id, 1) for entry_id in entry_ids],
        )
        return column(seen_ids.admit(batch_df, batch_id), "entry_id", "entry_id")

    seen_ids = base.SeenIdStore(workspace, "ids", "entry_id")
    for batch_id in range(12):
        assert deduplicate_ids(batch_id, 100_000 * batch_id) == [100_000 * batch_id]
    assert deduplicate_ids(12, 0, 1, 1) == deduplicate_ids(12, 0, 1, 1) == [1]
    superseded_folders = workspace.versioned("ids").superseded_folders()
    assert {folder.rpartition("/")[2] for folder in superseded_folders} == {"part=0"}


def test_ingestion_query_stores_accepted_entries_and_rejection_reasons(
    spark, tmp_path, workspace
):
    entries = [
        make_batch_entry(1, 1),
        make_batch_entry(1, 1),
        make_batch_entry(2, None),
        make_batch_entry(3, 3, sale_date=None),
    ]
    data_dir = append_rows(
        tmp_path, "weekly_batches", table(spark, "weekly_batches", entries)
    )
    job = intake.EntryIngestionJob(workspace)
    stream_df = base.read_landing_stream(
        spark, f"{data_dir}/weekly_batches.parquet", "weekly_batches"
    )
    query = job.start(stream_df, every="1 second")
    query.processAllAvailable()
    query.stop()
    assert column(job.accepted.read(), "entry_id") == [1]
    assert column(job.rejected.read(), "reason", "entry_id") == [
        "no row_id",
        "no sale_date",
    ]


def test_cleaning_rules_are_not_refitted_on_restart(spark, workspace):
    first_job = intake.EntryCleaningJob(
        workspace, sales(spark, units_sold=[1, 2, 3]), Cleaning()
    )
    restarted_job = intake.EntryCleaningJob(
        workspace, sales(spark, units_sold=[700]), Cleaning()
    )
    assert (
        restarted_job.rules == first_job.rules
        and first_job.rules.fills["units_sold"] == 2
    )
