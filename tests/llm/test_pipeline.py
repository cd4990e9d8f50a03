"""End-to-end tests that each corpus pipeline stage transforms the previous stage's output."""

import corpus_pipeline
from tests.llm import texts
from tillcast.sources import scratch


def test_injected_cases_are_removed_at_expected_stages(spark, tmp_path):
    clean_rows = [
        (i, texts.random_text(i, 200), "en", "web" if i % 4 else None)
        for i in range(48)
    ]
    # Synthetic low-quality text, an exact duplicate, a near-duplicate line, and a duplicate
    # with different line breaks.
    injected_rows = [
        (100, texts.random_text(100, 200).replace(" ", "### ")),
        (101, clean_rows[1][1]),
        (102, f"{texts.random_text(102, 80)}\n{clean_rows[2][1]} more"),
        (103, clean_rows[3][1].replace(" ", "\n", 100).replace("\n", " ", 99)),
    ]
    edge_case_rows = [(None, text, None, None) for text in texts.EDGE_CASE_TEXTS]
    docs = texts.documents(
        spark, [*clean_rows, clean_rows[5], *injected_rows, *edge_case_rows]
    )
    docs = texts.with_conflicting_columns(docs, "key", "size", "ids", "fingerprint")
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            scratch.stage_as_parquet(stage(spark, results[-1], str(tmp_path)), name)
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    _, filtered, line_deduped, doc_deduped, mixed, encoded = (
        result.collect() for result in results
    )
    assert {row.doc_id for row in filtered} == {*range(48), 101, 102, 103}
    assert {row.doc_id for row in line_deduped} == {*range(48), 102, 103}
    expected = [row[:2] for row in clean_rows] + [(102, texts.random_text(102, 80))]
    assert sorted((row.doc_id, row.text) for row in doc_deduped) == expected
    assert abs(sum(len(texts.words(row.text)) for row in mixed) - 1.5 * 9_680) < 30
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)


def test_handles_empty_input(spark, tmp_path):
    texts.documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
