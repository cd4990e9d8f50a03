"""Test text statistics against plain Python, and the MCD fit against NumPy and known outliers."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm import texts
from tillcast.llm import chi_square, jobs
from tillcast.llm.quality import drop_rejected, evaluate_quality
from tillcast.llm.robust_fit import MinCovDetEstimator
from tillcast.sources.tables import create_small_dataframe


def reference_statistics(text):
    words = texts.words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if texts.words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def reference_distances(points, support=0.75):
    def compute_squared_mahalanobis(subset, fraction):
        correction = fraction / chi_square.cdf(chi_square.quantile(fraction, 3), 5)
        covariance = correction * np.cov(subset.T, bias=True) + np.eye(3)
        centred = points - subset.mean(axis=0)
        return (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)

    distances = np.square(points - np.median(points, axis=0)).sum(axis=1)
    for _ in range(50):
        nearest = np.argsort(distances)[: int(support * len(points))]
        distances = compute_squared_mahalanobis(points[nearest], support)
    return compute_squared_mahalanobis(
        points[distances <= chi_square.quantile(0.975, 3)], 0.975
    )


@pytest.mark.parametrize(
    "chance, degrees, value", [(0.95, 1, 3.841), (0.975, 6, 14.449)]
)
def test_chi_square_quantile_matches_published_values(chance, degrees, value):
    assert chi_square.quantile(chance, degrees) == pytest.approx(value, abs=1e-3)


def test_statistics_match_reference(spark):
    repeated_span = texts.random_text(1, 25)
    samples = [
        *texts.EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c y A b c",
        "same\nsame\n \n \nsame \n#*$%&|<>!",
        f"{repeated_span} {texts.random_text(2, 50)} {repeated_span}",
        f"{repeated_span} {texts.random_text(2, 49)} {repeated_span}",
        texts.random_text(3, 49),
        texts.random_text(3, 50),
        texts.random_text(4, 150_000),
    ]
    rows = [*enumerate(samples), (4, "one"), (None, "no id", None, None)]
    actual = evaluate_quality(texts.documents(spark, rows)).drop("distance")
    expected = [(row[0], *reference_statistics(row[1])) for row in rows]
    assert texts.collect_sorted_rows(actual) == texts.sort_rows(
        (*row, not row[-1]) for row in expected
    )


def test_fit_is_robust_to_outlier_masking(spark, large_data):
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(800, 3)) @ [[20, 18, 0], [0, 5, 0], [0, 0, 0]]
    points = np.concatenate([inliers, rng.normal([40, -40, 0], 2, (200, 3))])
    rows = [
        (s, i, *(p + 500 * s).tolist()) for s in (0, 1) for i, p in enumerate(points)
    ]
    df = create_small_dataframe(
        spark, rows, "stratum long, i long, x0 double, x1 double, x2 double"
    )
    estimator = MinCovDetEstimator(3)
    scored_df = estimator.with_distance(df, estimator.fit(df)).orderBy("stratum", "i")
    actual = scored_df.select("distance2").toArrow()[0].to_numpy().reshape(2, -1)
    np.testing.assert_allclose(
        actual, [reference_distances(points)] * 2, rtol=0.08, atol=0.05
    )
    assert actual[:, 800:].min() > 4 * actual[:, :800].max()


def test_detects_outliers_per_source(spark):
    # Synthetic outliers: a symbol between words, which is normal only in the "tables" source.
    def make_pipe_delimited_text(seed):
        return texts.random_text(seed, 120).replace(" ", " | ")

    rows = [(i, texts.random_text(i, 60 + 40 * i), "en", "web") for i in range(40)]
    rows += [(i, make_pipe_delimited_text(i), "en", "tables") for i in range(40, 80)]
    rows += [
        (i, texts.random_text(i, 90), None, f"small{i % 9}") for i in range(80, 120)
    ]
    bad_rows = [
        (200, make_pipe_delimited_text(0), "en", "web"),
        (201, texts.random_text(1, 90).upper(), None, None),
    ]
    bad_rows += [(5, "short"), (None, None)]
    docs = texts.documents(spark, rows + rows[:1] + bad_rows + bad_rows)
    docs = texts.with_conflicting_columns(docs, "key", "kept", "n_words", "_words")
    filtered_df = drop_rejected(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, *range(120)]


def test_rare_sources_and_languages_fall_back_to_broader_strata(spark):
    # Synthetic outliers: symbols between words, and uppercase text, which is normal only in "xx".
    def make_clean_text(seed):
        return texts.random_text(seed, 90)

    rows = [(i, make_clean_text(i), "en", "web") for i in range(300)]
    rows += [(i, make_clean_text(i).upper(), "xx", "web") for i in range(300, 340)]
    rows += [(i, make_clean_text(i).upper(), "xx", "rare") for i in range(340, 367)]
    rows += [(i, make_clean_text(i), "yy", "web") for i in range(367, 370)]
    outliers = [
        (400, make_clean_text(400).upper().replace(" ", "$$$ "), "xx", "rare"),
        (401, make_clean_text(401), "xx", "rare"),
        (402, make_clean_text(402).replace(" ", "$$$ "), "yy", "web"),
        (403, make_clean_text(403).upper(), None, None),
    ]
    results = evaluate_quality(texts.documents(spark, rows + outliers)).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == [400, 401, 402, 403]
    assert len(results) == 374 and all(row.distance is not None for row in results)


@pytest.mark.parametrize("n_clean, n_junk", [(1, 0), (12, 1)])
def test_scores_tiny_corpus(spark, n_clean, n_junk):
    rows = [(i, texts.random_text(i, 90)) for i in range(n_clean)]
    # Synthetic outliers.
    rows += [(-1, texts.random_text(99, 90).replace(" ", "&&& "))] * n_junk
    results = evaluate_quality(texts.documents(spark, rows)).collect()
    assert len(results) == len(rows)
    assert all(
        row.distance is not None and row.kept == (row.doc_id >= 0) for row in results
    )


def test_rejects_heavy_repetition_but_keeps_single_repeated_line(spark):
    # Synthetic texts: distinct ten-word lines followed by copies of one additional line.
    def make_row(seed, n_distinct, n_copies=0, words_per_copy=10):
        lines = [
            texts.random_text(1_000 * seed + n, 10) for n in range(1, n_distinct + 1)
        ]
        return seed, "\n".join(
            lines + [texts.random_text(1_000 * seed, words_per_copy)] * n_copies
        )

    rows = [make_row(i, 6 + i) for i in range(60)] + [
        make_row(60, 3, 2),
        make_row(61, 5, 2),
    ]
    outliers = [
        make_row(100, 60, 40),
        make_row(101, 26, 24),
        make_row(102, 60, 40, 1),
        make_row(103, 60, 2, 200),
    ]
    results = evaluate_quality(texts.documents(spark, rows + outliers)).collect()
    assert not any(row.base_failed for row in results)
    assert sorted(row.doc_id for row in results if not row.kept) == [100, 101, 102, 103]


def test_quality_predictions_match_labels(spark, medium_dir):
    labels_df = jobs.read_table(spark, medium_dir, "labels")
    scored_df = jobs.quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    counts = Counter(
        map(
            tuple,
            scored_df.join(labels_df, "doc_id").select("quality", "kept").collect(),
        )
    )
    assert counts[1, False] == 0 and counts[0, False] >= 10 * max(counts[0, True], 1)


def test_handles_empty_input(spark):
    assert evaluate_quality(texts.documents(spark, [])).count() == 0
