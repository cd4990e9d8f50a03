"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from tests.llm import texts
from tillcast.llm import line_dedup
from tillcast.llm.line_dedup import dedup_lines
from tillcast.llm.line_join import LineSimilarityJoin
from tillcast.llm.line_sketches import sketch_lines


def reference_dedup(rows, threshold):
    num, denom = Fraction(str(threshold)).as_integer_ratio()
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        kept_lines = []
        for line in (text or "").split("\n"):
            words = frozenset(texts.words(line))
            if not words or all(
                len(words & prev) * denom < num * len(words | prev) for prev in seen
            ):
                kept_lines.append(line)
            seen.add(words)
        result.append((doc_id, text and "\n".join(kept_lines)))
    return texts.sort_rows(result)


def make_boundary_lines(seed):
    """Build documents whose lines fall near the similarity threshold and size-class boundaries."""
    rng = random.Random(seed)
    lines = [
        " ".join(rng.sample("abcdefghijkl", rng.randint(1, 9))) for _ in range(250)
    ]
    for size in (4, 5, 10, 30, 70, 80, 90, 165, 700):
        for _ in range(40):
            words = texts.random_text(size, size).split()
            words = rng.sample(words, size - rng.randint(0, size // 6 + 1))
            extra = [
                f"x{rng.randrange(4 * size)}"
                for _ in range(rng.randint(0, size // 5 + 1))
            ]
            lines.append(" ".join(words + extra))
    lines += rng.sample(lines, 50) + ["", " "] * 5
    rng.shuffle(lines)
    docs = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    return list(enumerate(docs + texts.EDGE_CASE_TEXTS, -20))


@pytest.mark.parametrize("threshold", [0.8, 0.4, 1.0])
def test_dedup_matches_brute_force(spark, threshold):
    rows = make_boundary_lines(1)
    actual = dedup_lines(texts.documents(spark, rows), threshold)
    assert texts.collect_sorted_rows(
        actual.select("doc_id", "text")
    ) == reference_dedup(rows, threshold)


def test_sharded_postings_and_shuffle_joins_match_brute_force(
    spark, large_data, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_QUOTA_GROWTH", 4)
    rows = make_boundary_lines(2)
    actual = dedup_lines(texts.documents(spark, rows), shard_postings=6)
    assert texts.collect_sorted_rows(
        actual.select("doc_id", "text")
    ) == reference_dedup(rows, 0.8)


def test_candidate_count_is_linear_for_near_duplicates(spark):
    rows = [(i, f"{texts.random_text(0, 40)} serial{i}") for i in range(1500)]
    lines = texts.documents(spark, rows).selectExpr(
        "doc_id AS doc", "0 AS variant", "text"
    )
    threshold = Fraction(4, 5)
    join = LineSimilarityJoin(sketch_lines(lines, threshold, 10_000), threshold, 10_000)
    assert join.candidates(1).count() == len(rows) - 1


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a b\nc"),
        (1, "a b\nc"),
        (None, "b a\nlast"),
        (2, "c\n\na b"),
        (3, None),
        (4, " "),
    ]
    rows += [(5, "twin\nc"), (5, "other twin")]
    docs = texts.with_conflicting_columns(
        texts.documents(spark, rows), "doc", "_doc", "_lines"
    )
    actual = dedup_lines(docs, count_column="gone", drop_emptied=True)
    assert actual.columns == [*docs.columns, "gone"]
    assert texts.collect_sorted_rows(
        actual.select("doc_id", "text", "n_chars", "gone")
    ) == texts.sort_rows(
        [(1, "a b\nc", 5, 0)] * 2
        + [(None, "last", 4, 1), (3, None, None, 0), (4, " ", 1, 0)]
        + [(5, "twin", 4, 1), (5, "other twin", 10, 0)]
    )


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = " ".join(f"w{i}" for i in range(20_000))
    many_lines = "\n".join(f"n{i}" for i in range(70_000))
    rows = [
        (1, long_line),
        (2, f"{long_line} end"),
        (3, f"{many_lines}\nn69999 n69999"),
    ]
    actual = dict(
        dedup_lines(texts.documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert actual == {1: long_line, 2: "", 3: many_lines}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert (
        texts.collect_sorted_rows(
            dedup_lines(texts.documents(spark, rows)).select("doc_id", "text")
        )
        == rows
    )
