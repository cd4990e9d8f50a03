"""Quality filtering with two rule-based checks and robust outlier detection per language and source.

The baseline distribution is estimated from the corpus itself, using estimators that are robust to
the low-quality documents in it. Everything here uses Spark built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit, xxhash64

from tillcast.llm import chi_square, corpus
from tillcast.llm.robust_fit import MinCovDetEstimator
from tillcast.llm.text_statistics import compute_text_statistics
from tillcast.operators import skew
from tillcast.sources import scratch

# Maps each feature expression to its minimum scale, which applies even if a source has no variance.
# Length is excluded on purpose: long texts are not low quality. Repetition ratios are smoothed by
# 10 lines or 100 words, since one line repeated by chance is a large fraction of a short text.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "log1p(n_symbols / n_words)": 0.03,
    "log1p(n_dup_lines / (n_lines + 10))": 0.04,
    "log1p(n_repeat_words / (n_words + 100))": 0.04,
    "log1p(n_capitals / word_chars)": 0.04,
    "log1p(n_non_letters / word_chars)": 0.05,
}
_GLOBAL_STRATUM = 0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``.

    A text is an outlier if its distance is above the cutoff that a normally distributed sample
    exceeds with probability ``significance``. ``support`` is the fraction of each stratum that is
    assumed to be inliers.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    significance: float = 1e-6
    min_stratum: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return statistics and quality flags for each row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty
    ones. The rest are fitted per language and source, and ``kept`` unless their Mahalanobis
    ``distance`` is too large. Within a language, sources with fewer than ``min_stratum`` such
    texts are pooled. If the pool is still too small, it falls back to the fit for the whole
    language, and then to the fit for the whole corpus, regardless of its size.

    A null language or source is treated as a regular label. Duplicate rows are each counted and
    get the same result, and rows with null ids are evaluated too. Other columns are ignored, and
    empty input returns no rows.
    """
    return _compute_verdicts(docs, rules).selectExpr(
        "key.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "round(sqrt(distance2), 6) AS distance",
    )


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    key_col = corpus.unique_column_name(docs, "key")
    rejected_keys = (
        _compute_verdicts(docs, rules)
        .filter("NOT kept")
        .select(col("key").alias(key_col))
    )
    rejected_keys = scratch.stage_as_parquet(rejected_keys.distinct(), "rejected")
    keyed_docs = docs.withColumn(key_col, corpus.row_key(docs))
    return skew.skew_join(keyed_docs, rejected_keys, [key_col], "anti").drop(key_col)


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    keyed_docs = docs.select(
        corpus.row_key(docs).alias("key"),
        xxhash64(isnull("lang"), "lang").alias("language"),
        xxhash64(isnull("lang"), "lang", isnull("source"), "source").alias("origin"),
        "text",
    )
    stats_df = scratch.stage_as_parquet(
        compute_text_statistics(keyed_docs), "statistics"
    ).selectExpr(
        "*",
        f"n_words < {max(rules.min_words, 1)} "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
    )
    strata = _assign_strata(stats_df.filter("NOT base_failed"), rules.min_stratum)
    feature_cols = {
        f"x{axis}": expr(f"if(base_failed, NULL, {statistic} / {scale}D)")
        for axis, (statistic, scale) in enumerate(_STATISTICS.items())
    }
    points = skew.skew_join(stats_df, strata.select("origin", "stratum"), ["origin"])
    points = points.withColumns(feature_cols).fillna({"stratum": _GLOBAL_STRATUM})
    points = scratch.stage_as_parquet(points, "points")

    estimator = MinCovDetEstimator(len(_STATISTICS), rules.support)
    fits = estimator.fit(
        _expand_stratum_members(points.filter("NOT base_failed"), strata)
    )
    cutoff = chi_square.quantile(1 - rules.significance, len(_STATISTICS))
    passes_checks = expr(f"NOT base_failed AND distance2 <= {cutoff}D")
    return estimator.with_distance(points, fits).withColumn("kept", passes_checks)


def _assign_strata(valid_df: DataFrame, min_size: int) -> DataFrame:
    """Map each ``origin`` to the most specific ``stratum`` that has enough texts."""
    origin_counts = valid_df.groupBy("language", "origin").agg(count("*").alias("n"))
    origin_counts = scratch.stage_as_parquet(origin_counts, "origins")
    language_counts = origin_counts.groupBy("language").agg(
        expr("sum(n) AS n_language"), expr(f"sum(if(n < {min_size}, n, 0)) AS n_pool")
    )
    stratum_sql = f"""CASE WHEN n >= {min_size} THEN origin
                       WHEN n_pool >= {min_size} THEN xxhash64(language, 'pool')
                       WHEN n_language >= {min_size} THEN language
                       ELSE {_GLOBAL_STRATUM} END AS stratum"""
    strata = skew.skew_join(origin_counts, language_counts, ["language"]).selectExpr(
        "language", "origin", stratum_sql
    )
    return scratch.stage_as_parquet(strata, "strata")


def _expand_stratum_members(valid_df: DataFrame, strata: DataFrame) -> DataFrame:
    """Emit each point once per fit it contributes to: its own stratum and any fallback in use."""
    members = valid_df.filter(f"stratum NOT IN (language, {_GLOBAL_STRATUM})")
    fallback_languages = (
        strata.filter("stratum = language").select("language").distinct()
    )
    if not fallback_languages.isEmpty():
        language_points = skew.skew_join(
            valid_df,
            scratch.stage_as_parquet(fallback_languages, "languages"),
            ["language"],
            "semi",
        )
        members = members.unionByName(
            language_points.withColumn("stratum", col("language"))
        )
    if not strata.filter(f"stratum = {_GLOBAL_STRATUM}").isEmpty():
        members = members.unionByName(
            valid_df.withColumn("stratum", lit(_GLOBAL_STRATUM))
        )
    feature_cols = (f"x{axis}" for axis in range(len(_STATISTICS)))
    return scratch.stage_as_parquet(members.select("stratum", *feature_cols), "members")
