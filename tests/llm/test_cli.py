"""Tests for the corpus job CLI."""

from tests.llm import texts
from tillcast.llm import cli
from tillcast.llm.token_shards import read_token_shards


def test_job_writes_result_and_files_and_refuses_to_overwrite(spark, tmp_path, capsys):
    docs = texts.documents(spark, [(2, texts.random_text(2, 30)), (1, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    argv = [
        "packed_tokens",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "tokens"),
    ]
    assert cli.main(argv) == 0
    assert cli.main(argv) == 2 and "exists already" in capsys.readouterr().err

    result_df = spark.read.parquet(str(tmp_path / "tokens/result")).drop("ids_crc32")
    shards_df = read_token_shards(spark, str(tmp_path / "tokens/files")).drop("ids")
    assert [row[:2] for row in texts.collect_sorted_rows(result_df)] == [(1, 0), (2, 1)]
    assert texts.collect_sorted_rows(result_df) == texts.collect_sorted_rows(shards_df)


def test_error_names_missing_input_table(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["page_texts", "--data", str(tmp_path), "--output", str(tmp_path / "x")]
        )
        == 2
    )
    assert "input table pages" in capsys.readouterr().err
