"""Retrieval evaluation: how often a search returns a question's ground-truth document."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, lit

from tillcast.functions.columns import to_aliased_columns
from tillcast.operators.ranking import add_row_number_sorted
from tillcast.operators.retrieval.answers import with_hits
from tillcast.operators.retrieval.documents import DOCUMENT_KEYS, document_id
from tillcast.operators.retrieval.lexical import TermStatistics, search_by_terms
from tillcast.operators.retrieval.neighbours import nearest
from tillcast.operators.skew import skew_join
from tillcast.plans.retrieval.store import SalesStore
from tillcast.sources import scratch

_SEARCH_METHODS = ("store", "term")


def graded_questions(store: SalesStore, questions_df: DataFrame, k: int) -> DataFrame:
    """Evaluate vector and lexical search on non-empty questions whose target is in the store.

    ``store_documents`` holds the results of searching the store's embeddings and ``term_documents``
    those of lexical search; ``store_hit`` and ``term_hit`` flag whether they include the target.
    Neither search uses the target label, and both break ties by ascending document text.
    """
    stored_df = (
        store.table.read()
        .withColumnRenamed("doc_id", "stored_id")
        .withColumn("all", lit(0))
    )
    documents_df = scratch.checkpointed(
        add_row_number_sorted(stored_df, "all", "content", "doc_id")
    )
    labelled_df = questions_df.filter("question != ''").withColumn(
        "stored_id", document_id()
    )
    evaluation_df = skew_join(
        labelled_df, documents_df.select("stored_id"), ["stored_id"], "left_semi"
    )
    evaluation_df = scratch.checkpointed(
        evaluation_df.select("question_id", "question", *DOCUMENT_KEYS)
    )

    queries_df = evaluation_df.select("question_id", "question")
    vector_hits_df = nearest(store.encoded(queries_df), documents_df, k)
    lexical_hits_df = search_by_terms(
        queries_df, documents_df, TermStatistics.fit(documents_df), k
    )
    contents_df = documents_df.select("doc_id", "stored_id", "content")
    for method, hits_df in zip(
        _SEARCH_METHODS, (vector_hits_df, lexical_hits_df), strict=True
    ):
        result_columns = {
            f"{method}_documents": col("hits.content"),
            f"{method}_hit": array_contains("hits.stored_id", document_id()),
        }
        evaluation_df = with_hits(
            evaluation_df, skew_join(hits_df, contents_df, ["doc_id"])
        )
        evaluation_df = evaluation_df.withColumns(result_columns).drop("hits")
    return evaluation_df


def compute_hit_rates(evaluation_df: DataFrame) -> DataFrame:
    """Aggregate ``graded_questions`` output into each method's hits and hit rate per ``doc_scope``."""
    agg_exprs = {"n_questions": "count(*)"}
    for method in _SEARCH_METHODS:
        agg_exprs[f"{method}_hits"] = f"count_if({method}_hit)"
        agg_exprs[f"{method}_hit_rate"] = f"count_if({method}_hit) / count(*)"
    return evaluation_df.groupBy("doc_scope").agg(*to_aliased_columns(agg_exprs))
