"""Tests for retrieval, prompts and answer generation. Questions, responses and API keys are fake."""

import io
import json
import shutil
import urllib.request
from decimal import Decimal
from unittest.mock import Mock
from urllib.error import HTTPError

import numpy as np
import pytest

from tests.compare import assert_rows_equal, run_sql
from tests.rows import column, append_rows
from tillcast.config import Answering, Retrieval
from tillcast.errors import SettingsError
from tillcast.functions.numbers import divide_half_even
from tillcast.operators.retrieval import answers, cell_index, lexical, tiles
from tillcast.operators.retrieval.lexical import TermStatistics
from tillcast.operators.retrieval.neighbours import nearest
from tillcast.plans.retrieval import jobs
from tillcast.plans.statements import load_statement
from tillcast.sources.tables import read_input, create_small_dataframe


def make_embeddings_df(spark, id_column, vectors):
    return create_small_dataframe(
        spark, enumerate(vectors), f"{id_column} bigint, embedding array<float>"
    )


def test_means_round_half_to_even_without_double_rounding(spark):
    cases = [
        ("5.35", 2),
        ("5.33", 2),
        ("-5.35", 2),
        ("2665000000.0001", 10**9),
        ("1", 0),
    ]
    df = create_small_dataframe(
        spark,
        [(row_id, Decimal(total), n) for row_id, (total, n) in enumerate(cases)],
        "row_id int, total decimal(38, 4), n bigint",
    )
    means = column(df.withColumn("mean", divide_half_even("total", "n", 2)), "mean")
    assert means == [*map(Decimal, ["2.68", "2.66", "-2.68", "2.67"]), None]


def test_nearest_ranks_by_squared_distance_then_id(spark):
    documents_df = make_embeddings_df(spark, "doc_id", [[3, 4], [1, 1], [0, 0], [1, 1]])
    hits_df = nearest(
        make_embeddings_df(spark, "question_id", [[0, 0]]), documents_df, k=10
    )
    assert column(hits_df, "doc_id", "rank_no") == [2, 1, 3, 0]
    assert column(hits_df, "distance", "rank_no") == [0, 2, 2, 25]


def test_hits_are_merged_across_arrow_batches(spark, odd_dir):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    expected = run_sql(load_statement("nearest_documents"), odd_dir)
    assert_rows_equal(jobs.nearest_documents(small_batch_session, odd_dir), expected)


@pytest.mark.parametrize("name", ["nearest_documents", "lexical_retrieval"])
def test_search_results_are_independent_of_tile_size(
    spark, odd_dir, large_data, monkeypatch, name
):
    monkeypatch.setattr(tiles, "QUESTIONS_PER_TILE", 70)
    monkeypatch.setattr(tiles, "DOCUMENTS_PER_TILE", 2)
    monkeypatch.setattr(lexical, "QUESTION_BLOCK_BYTES", 15_000)
    assert_rows_equal(
        getattr(jobs, name)(spark, odd_dir), run_sql(load_statement(name), odd_dir)
    )


def test_approximate_search_has_high_recall_with_few_probes(
    spark, medium_dir, workspace
):
    approx_df = jobs.find_approx_nearest_documents(spark, medium_dir, workspace.root)
    exact_pdf = run_sql(load_statement("nearest_documents"), medium_dir).to_pandas()
    approx_pdf = approx_df.toPandas()
    kth_distance = approx_pdf.question_id.map(
        exact_pdf.groupby("question_id").distance.max()
    )
    assert len(approx_pdf.drop_duplicates(["question_id", "doc_id"])) == len(exact_pdf)
    assert (approx_pdf.distance <= kth_distance + 1e-12).mean() >= 0.85

    index = cell_index.IVFIndex.load(spark, workspace.table_path("cell_index"))
    assert index.n_probes <= len(index.centres) / 3
    assert_rows_equal(jobs.find_approx_nearest_documents(spark, medium_dir), approx_df)


def test_ivf_index_is_reused_until_vector_store_changes(
    spark, small_dir, tmp_path, workspace, monkeypatch
):
    shutil.copy(f"{small_dir}/analyst_questions.parquet", tmp_path)
    documents_df = read_input(spark, small_dir, "vector_docs")
    monkeypatch.setattr(cell_index, "_cluster", Mock(wraps=cell_index._cluster))
    for parity in (0, 1):
        data_dir = append_rows(
            tmp_path, "vector_docs", documents_df.where(f"doc_id % 2 = {parity}")
        )
        for _ in range(2):
            jobs.find_approx_nearest_documents(spark, data_dir, workspace.root)
        assert cell_index._cluster.call_count == parity + 1


def test_ivf_index_splits_duplicates_across_tiles_and_returns_k_hits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiles, "DOCUMENTS_PER_TILE", 20)
    documents_df = make_embeddings_df(
        spark, "doc_id", [[0, 0]] * 200 + [[50 * n, 9] for n in range(1, 6)]
    )
    questions_df = make_embeddings_df(spark, "question_id", [[0, 1], [250, 9]])
    index_dir = str(tmp_path / "index")
    index = cell_index.IVFIndex.build(
        documents_df, questions_df.limit(1), Retrieval(top_k=3), index_dir
    )
    monkeypatch.setattr(tiles, "search_tiles", Mock(wraps=tiles.search_tiles))
    assert_rows_equal(
        index.nearest(questions_df, 3), nearest(questions_df, documents_df, 3)
    )
    searched_df = tiles.search_tiles.call_args.args[1]
    assert max(size for _, size in searched_df.groupBy("tile").count().collect()) <= 40


def test_reloaded_term_statistics_produce_same_vectors(spark, small_dir, workspace):
    vectors_df = jobs.build_document_term_vectors(spark, small_dir, workspace.root)
    reloaded_stats = TermStatistics.load(spark, workspace.model_path("term_statistics"))
    documents_df = read_input(spark, small_dir, "vector_docs")
    assert_rows_equal(
        reloaded_stats.vectors(documents_df, "doc_id", "content"), vectors_df
    )


def test_prompts_contain_full_context_and_end_with_question(spark, odd_dir, workspace):
    prompts_df = jobs.answer_questions(spark, odd_dir, workspace.root)
    expected = run_sql(load_statement("question_contexts"), odd_dir).drop_columns(
        "best_distance"
    )
    assert_rows_equal(prompts_df.drop("prompt", "fallback"), expected)
    questions_df = read_input(spark, odd_dir, "analyst_questions")
    for row in prompts_df.join(questions_df, "question_id").collect():
        if row.doc_ids:
            assert f"\n=== CONTEXT ===\n{row.context}" in row.prompt
            assert row.prompt.endswith(row.question or "") and row.fallback is None
        else:
            assert (row.prompt, row.fallback) == (None, answers.FALLBACK_ANSWER)
    assert (
        spark.read.json(workspace.report_path("prompts")).count() == expected.num_rows
    )


def test_missing_vector_store_returns_fallback_answers(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/analyst_questions.parquet", tmp_path)
    answers_df = jobs.generate_answers(
        spark, str(tmp_path), model=lambda prompt: "never asked"
    )
    assert answers_df.groupBy("answer").count().collect() == [
        (answers.FALLBACK_ANSWER, 200)
    ]


def test_retries_transient_errors_and_records_persistent_failures(spark):
    calls = []

    def flaky_model(prompt: str) -> str:
        calls.append(prompt)
        if prompt.isdigit():
            message = f"try {calls.count(prompt)}"
            raise HTTPError("https://example.invalid", int(prompt), message, {}, None)
        if calls.count(prompt) < 3:
            raise TimeoutError
        return " fine "

    prompt_rows = enumerate(["slow", "401", "429", "503", "400"])
    prompts_df = create_small_dataframe(
        spark, prompt_rows, "question_id int, prompt string"
    ).selectExpr(
        "*",
        "string(NULL) AS fallback",
        "array(1) AS doc_ids",
        "array('source') AS sources",
    )
    answers_df = answers.generate_answers(
        prompts_df, flaky_model, Answering(pause_seconds=0.0)
    )
    assert [
        (r.answer, r.failure, r.error, r.sources) for r in sorted(answers_df.collect())
    ] == [
        ("fine", None, None, ["source"]),
        (None, "credentials", "HTTP Error 401: try 1", ["source"]),
        (None, "rate_limit", "HTTP Error 429: try 5", ["source"]),
        (None, "connection", "HTTP Error 503: try 5", ["source"]),
        (None, "other", "HTTP Error 400: try 1", ["source"]),
    ]


def test_only_failed_or_changed_questions_are_reprocessed(spark, workspace):
    def collect_answers(prompts, model):
        prompts_df = create_small_dataframe(
            spark, enumerate(prompts), "question_id int, prompt string"
        ).selectExpr(
            "*",
            "string(NULL) AS fallback",
            "array(1) AS doc_ids",
            "array('source') AS sources",
        )
        table = workspace.versioned("answers")
        settings = Answering(questions_per_commit=2)
        answers_df = answers.generate_missing_answers(
            prompts_df, table, model, settings
        )
        return column(answers_df, "answer", "question_id")

    assert collect_answers(["1", "fails", "3"], lambda prompt: str(int(prompt))) == [
        "1",
        None,
        "3",
    ]
    assert collect_answers(["1", "fails", "4"], lambda prompt: "again") == [
        "1",
        "again",
        "again",
    ]


def test_chat_endpoint_sends_prompt_with_api_key_from_environment(monkeypatch):
    def fake_urlopen(request, timeout):
        text = f"{request.get_header('Authorization')}: {json.loads(request.data)['messages']}"
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": text}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    endpoint = answers.ChatEndpoint(
        Answering("https://example.invalid/chat", "any", "MODEL_KEY")
    )
    assert (
        endpoint("Why?") == "Bearer made-up-key: [{'role': 'user', 'content': 'Why?'}]"
    )


@pytest.mark.parametrize("job", [jobs.generate_answers, jobs.sentence_embeddings])
def test_missing_model_setting_raises_descriptive_error(spark, small_dir, job):
    with pytest.raises(
        SettingsError, match="set (answering.url|retrieval.sentence_model)"
    ):
        job(spark, small_dir)
