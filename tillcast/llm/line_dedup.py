"""Remove duplicate and near-duplicate lines using an exact set-similarity join.

Exact duplicates are reduced to their first occurrence before the join. One verified earlier match
is enough to remove a line, so the first round fetches a single candidate per prefix word. Lines
whose candidates all fail verification are retried with a larger quota until they match or run out
of candidates. A cluster of near-duplicates therefore costs about one pair per line instead of an
all-pairs comparison.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    get,
    isnotnull,
    lit,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
)

from tillcast.llm import corpus
from tillcast.llm.line_join import EARLIER_LINE_KEY, LineSimilarityJoin
from tillcast.llm.line_sketches import DOCUMENT_KEY, LINE_KEY, sketch_lines
from tillcast.operators import ranking, skew
from tillcast.sources import scratch

_QUOTA_GROWTH = 128
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    count_column: str | None = None,
    drop_emptied: bool = False,
    shard_postings: int = 20_000,
) -> DataFrame:
    """Remove lines from ``docs`` whose word set is similar to that of any earlier line.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by position. A line is removed if
    its Jaccard similarity to an earlier line, removed or not, is at least ``threshold``. Candidate
    filters use 40-bit word hashes; verification compares the actual words.

    Blank lines are kept, so null and empty texts are unchanged. A document that loses all its
    words keeps its row unless ``drop_emptied`` is set. Null ids sort last. Rows with the same id
    and text are treated as one document and get the same result; different texts with the same id
    are ordered by hash. Other columns are preserved, ``n_chars`` is recomputed, and empty input
    gives empty output. ``count_column`` names an output column for the number of removed lines.
    ``shard_postings`` affects only the execution plan, not the result.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError(f"threshold must be from 0.1 to 1, not {threshold}")
    corpus.limit_arrow_batch_size(docs)
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(*_document_key(), corpus.text_or_empty()).toDF(
        *DOCUMENT_KEY, "text"
    )
    sketches = sketch_lines(texts, ratio, shard_postings)
    deduped = ranking.get_top_n_per_key(
        sketches, ["digest", "size_class"], 1, *LINE_KEY
    )
    with _eager_shuffle_cleanup(docs.sparkSession):
        deduped = scratch.stage_as_parquet(
            deduped.drop("digest", "rank_no"), "sketches"
        )
        duplicates = _find_duplicate_lines(
            texts, LineSimilarityJoin(deduped, ratio, shard_postings), ratio
        )
    retained_lines = (
        deduped.filter("NOT is_guest")
        .select(*LINE_KEY)
        .join(duplicates, LINE_KEY, "anti")
    )
    return _rewrite_documents(
        docs, _group_by_document(retained_lines), count_column, drop_emptied
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each step's shuffle files once its result is written, instead of waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _document_key() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [doc_id, F.hash(corpus.text_or_empty())]


def _group_by_document(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy(*DOCUMENT_KEY).agg(collect_set("line_no").alias("line_nos"))
    return scratch.stage_as_parquet(grouped, "lines")


def _find_duplicate_lines(
    texts: DataFrame, join: LineSimilarityJoin, threshold: Fraction
) -> DataFrame:
    matches, quota = [], 1
    pending = None
    while pending is None or not pending.isEmpty():
        pairs = join.candidates(quota, pending)
        matches.append(
            scratch.stage_as_parquet(
                _verify_candidates(texts, pairs, threshold), "matches"
            )
        )
        incomplete = pairs.filter("has_more").select(*LINE_KEY)
        if pending is None:
            incomplete = incomplete.union(join.partly_searched())
        pending = scratch.stage_as_parquet(
            incomplete.distinct().join(matches[-1], LINE_KEY, "anti"), "open"
        )
        quota *= _QUOTA_GROWTH
    return reduce(DataFrame.union, matches)


def _verify_candidates(
    texts: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the keys of lines whose Jaccard similarity to any candidate meets ``threshold``."""
    required_lines = _group_by_document(
        pairs.select(*LINE_KEY).union(pairs.select(*EARLIER_LINE_KEY))
    )
    lines = (
        skew.skew_join(texts, required_lines, DOCUMENT_KEY, "inner")
        .withColumn("lines", split("text", "\n"))
        .selectExpr(
            *DOCUMENT_KEY,
            "inline(transform(line_nos, i -> (i AS line_no, get(lines, i) AS line)))",
        )
    )
    lines = scratch.stage_as_parquet(lines, "candidates")
    text_pairs = pairs.join(
        lines.toDF(*EARLIER_LINE_KEY, "earlier_line"), EARLIER_LINE_KEY
    ).join(lines, LINE_KEY)
    line_words = corpus.words(col("line"))
    earlier_words = corpus.words(col("earlier_line"))
    word_sets = text_pairs.select(
        *LINE_KEY, line_words.alias("own"), earlier_words.alias("other")
    )
    is_similar = expr(
        f"size(array_intersect(own, other)) * {threshold.denominator}L "
        f">= size(array_union(own, other)) * {threshold.numerator}L"
    )
    return (
        word_sets.groupBy(*LINE_KEY)
        .agg(F.max(is_similar).alias("found"))
        .filter("found")
        .drop("found")
    )


def _rewrite_documents(
    docs: DataFrame,
    retained_lines: DataFrame,
    count_column: str | None,
    drop_emptied: bool,
) -> DataFrame:
    temp_cols = [
        corpus.unique_column_name(docs, f"_{name}")
        for name in (*retained_lines.columns, "lines", "left")
    ]
    *key_cols, line_nos_col, lines_col, retained_col = temp_cols
    keyed = docs.withColumns(dict(zip(key_cols, _document_key(), strict=True)))
    df = skew.skew_join(keyed, retained_lines.toDF(*key_cols, line_nos_col), key_cols)
    if drop_emptied:
        df = df.filter(
            isnotnull(line_nos_col) | ~corpus.text_or_empty().rlike(corpus.WORD_PATTERN)
        )
    df = df.withColumn(lines_col, split("text", "\n"))
    blank_line_nos = transform(
        lines_col, lambda line, i: when(~line.rlike(corpus.WORD_PATTERN), i)
    )
    line_nos = concat(array_compact(blank_line_nos), coalesce(line_nos_col, array()))
    df = df.withColumn(
        retained_col, transform(sort_array(line_nos), lambda i: get(lines_col, i))
    )
    if count_column:
        n_removed = zeroifnull(array_size(lines_col) - array_size(retained_col))
        df = df.withColumn(count_column, n_removed.cast("long"))
    return corpus.replace_text(df, array_join(retained_col, "\n")).drop(*temp_cols)
