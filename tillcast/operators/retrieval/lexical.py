"""Lexical search over L2-normalised TF-IDF vectors."""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    posexplode,
    sqrt,
)

from tillcast.functions.columns import to_aliased_columns
from tillcast.functions.text import tokenize
from tillcast.operators.ranking import get_top_n_per_key
from tillcast.operators.skew import skew_join, estimate_size_bytes
from tillcast.sources import scratch, tables

QUESTION_BLOCK_BYTES = 32 * 2**20
# Round distances to this many decimals when ranking, so that duplicate texts always tie.
_DECIMALS = 9


@dataclass(frozen=True)
class TermStatistics:
    """A table of each ``term`` and its document frequency, ``doc_count``.

    The column metadata of ``doc_count`` stores the number of documents with at least one term.
    """

    table: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame) -> Self:
        distinct_terms = array_distinct(tokenize("content"))
        document_terms = documents.select(
            posexplode(distinct_terms).alias("nth", "term")
        )
        # Each non-empty document has one term at position 0, so the same scan counts documents.
        counts = document_terms.groupBy("term").agg(
            *to_aliased_columns({"n": "count(*)", "firsts": "count_if(nth = 0)"})
        )
        counts = scratch.checkpointed(counts)
        [[n_documents]] = counts.selectExpr("coalesce(sum(firsts), 0)").collect()
        doc_count = col("n").alias("doc_count", metadata={"n_documents": n_documents})
        return cls(counts.select("term", doc_count))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(tables.load_table(spark, folder))

    def save(self, folder: str) -> None:
        tables.save_table(self.table, folder)

    @property
    def n_documents(self) -> int:
        return self.table.schema["doc_count"].metadata["n_documents"]

    def vectors(self, texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
        """Return ``term_count``, ``doc_count`` and TF-IDF ``weight`` per text and known ``term``.

        Weights are L2-normalised per text. Texts are repartitioned by id before tokenising to keep
        the shuffle small. Counting and normalising both reuse that partitioning.
        """
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = texts.select(id_column, text_column).repartition(
            n_partitions, id_column
        )
        tokens = repartitioned.select(
            id_column, explode(tokenize(text_column)).alias("term")
        )
        counts = tokens.groupBy(id_column, "term").agg(expr("count(*) AS term_count"))
        tf_idf = expr(
            f"term_count * (ln({1 + self.n_documents}D / (1 + doc_count)) + 1)"
        )
        l2_norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy(id_column)))
        return skew_join(counts, self.table, ["term"], "inner").select(
            id_column,
            "term",
            "term_count",
            "doc_count",
            (tf_idf / l2_norm).alias("weight"),
        )


def search_by_terms(
    questions: DataFrame, documents: DataFrame, statistics: TermStatistics, k: int
) -> DataFrame:
    """Return each question's k nearest documents among those that share a term with it.

    Question vectors are broadcast-joined to document vectors, which are already partitioned by
    ``doc_id``. Dot products and a local top k are therefore computed within each partition, and
    frequent terms cause no shuffle. Questions too large for one broadcast are processed in
    sequential blocks.
    """
    question_vectors = statistics.vectors(questions, "question_id", "question")
    question_vectors = scratch.checkpointed(
        question_vectors.selectExpr("question_id", "term", "weight AS asked")
    )
    document_vectors = statistics.vectors(documents, "doc_id", "content").select(
        "doc_id", "term", "weight"
    )

    def search_block(block: DataFrame) -> DataFrame:
        pairs = document_vectors.join(broadcast(block), "term").groupBy(
            "doc_id", "question_id"
        )
        hits = pairs.agg(expr("greatest(2 - 2 * sum(asked * weight), 0) AS distance"))
        top_hits = get_top_n_per_key(
            hits, ["question_id"], k, F.round("distance", _DECIMALS), "doc_id"
        )
        return top_hits.select("question_id", "rank_no", "doc_id", "distance")

    n_blocks = math.ceil(estimate_size_bytes(question_vectors) / QUESTION_BLOCK_BYTES)
    if n_blocks <= 1:
        return search_block(question_vectors)
    block_no = expr(f"pmod(xxhash64(question_id), {n_blocks})")
    blocks = (question_vectors.filter(block_no == i) for i in range(n_blocks))
    return reduce(
        DataFrame.union,
        (scratch.stage_as_parquet(search_block(block), "hits") for block in blocks),
    )
