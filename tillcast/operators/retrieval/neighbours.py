"""Exact k-nearest-neighbour search by squared Euclidean distance between embeddings."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tillcast.functions.arrays import to_matrix
from tillcast.operators import skew
from tillcast.operators.ranking import get_top_n_per_key
from tillcast.operators.retrieval import tiles
from tillcast.sources import scratch

_QUESTION_BATCH_SIZE = 256
# Tolerance relative to the squared norms, well above the rounding error of a matrix product.
_ROUNDING_MARGIN = 1e-10


def filter_valid_embeddings(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose ``embedding`` has exactly ``dimensions`` values, all finite."""
    # array_contains is null if the array holds a null, and array_max ranks NaN above infinity.
    return df.filter(
        f"array_size(embedding) = {dimensions} AND array_max(embedding) < float('inf') "
        "AND NOT array_contains(embedding, float('-inf'))"
    )


def nearest(
    questions: DataFrame,
    documents: DataFrame,
    k: int,
    match: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``question_id``, ``rank_no``, ``doc_id`` and ``distance`` for each question's top k.

    Both inputs need valid embeddings of the same dimension. Ties are broken by lowest ``doc_id``.
    A question's non-null ``match`` columns act as equality filters on the documents. Document
    columns in ``carry`` are passed through to the result, avoiding a second scan of the store.

    If the questions are small enough, they are broadcast and the documents are not shuffled.
    Otherwise both inputs are partitioned into tiles.
    """
    search = VectorSearch(k, tuple(match), tuple(carry))
    questions = questions.select("question_id", "embedding", *match)
    documents = documents.select(
        "doc_id", "embedding", *dict.fromkeys([*match, *carry])
    )
    schema = search.schema(documents)
    if skew.is_broadcastable(questions):
        broadcast_questions = questions.sparkSession.sparkContext.broadcast(
            questions.toArrow()
        )
        hits = documents.mapInArrow(
            lambda batches: search.in_stream(broadcast_questions.value, batches), schema
        )
    else:
        row_counts = questions.count(), documents.count()
        hits = tiles.search_all_tiles(
            questions, documents, row_counts, search.for_tiles(), schema
        )
    return search.merge(hits)


def count_candidates(
    questions: DataFrame, documents: DataFrame, match: Sequence[str]
) -> DataFrame:
    """Add ``n_candidates``, the number of documents that pass each question's ``match`` filters.

    Documents are counted once per distinct set of filter columns used by the questions.
    """

    def build_filter_key(mask: Column) -> Column:
        values = (when(mask[i], col(name)).alias(name) for i, name in enumerate(match))
        return to_json(struct(mask.alias("restricted"), *values)).alias("_restriction")

    filter_mask = array(*map(isnotnull, match)).cast("array<boolean>")
    distinct_masks = [
        mask for (mask,) in questions.select(filter_mask).distinct().collect()
    ]
    exploded_documents = documents.select(
        *match, explode(lit(distinct_masks).cast("array<array<boolean>>"))
    )
    counts = exploded_documents.groupBy(build_filter_key(col("col"))).agg(
        expr("count(*) AS n_candidates")
    )
    keyed_questions = questions.select("*", build_filter_key(filter_mask))
    joined = skew.skew_join(
        keyed_questions, scratch.checkpointed(counts), ["_restriction"]
    )
    return joined.drop("_restriction").fillna({"n_candidates": 0})


@dataclass(frozen=True)
class VectorSearch:
    """Computes the top k hits within each task and merges them into a global top k."""

    k: int
    match: tuple[str, ...] = ()
    carry: tuple[str, ...] = ()

    def schema(self, documents: DataFrame) -> StructType:
        hit_schema = StructType.fromDDL(
            "question_id bigint, distance double, doc_id bigint"
        )
        return StructType(
            [*hit_schema, *documents.select(*self.carry).schema]
        ).toNullable()

    def merge(self, hits: DataFrame) -> DataFrame:
        top_hits = get_top_n_per_key(
            hits, ["question_id"], self.k, "distance", "doc_id"
        )
        return top_hits.select(
            "question_id", "rank_no", "doc_id", "distance", *self.carry
        )

    def for_tiles(self) -> tiles.TileSearch:
        return lambda questions, documents: self.in_table(questions, documents)

    def in_stream(
        self, questions: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each question's k nearest documents, holding one batch in memory at a time."""
        top_hits = None
        for batch in batches:
            hits = self.in_table(questions, pa.Table.from_batches([batch]))
            top_hits = (
                hits
                if top_hits is None
                else self._best_of(pa.concat_tables([top_hits, hits]))
            )
        if top_hits is not None:
            yield from top_hits.to_batches()

    def in_table(self, questions: pa.Table, documents: pa.Table) -> pa.Table:
        """Return each question's k nearest documents in an Arrow table."""
        question_vectors = to_matrix(questions["embedding"])
        document_vectors = to_matrix(documents["embedding"])
        doc_ids = documents["doc_id"].to_numpy()
        question_rows = []
        document_rows = []
        distances = []
        for row, candidates in self._shortlists(
            questions, documents, question_vectors, document_vectors
        ):
            exact_distances = np.square(
                document_vectors[candidates] - question_vectors[row]
            ).sum(axis=1)
            top_indices = np.lexsort((doc_ids[candidates], exact_distances))[: self.k]
            question_rows += [row] * len(top_indices)
            document_rows += candidates[top_indices].tolist()
            distances += exact_distances[top_indices].tolist()
        top_documents = documents.select(["doc_id", *self.carry]).take(
            pa.array(document_rows, pa.int64())
        )
        question_ids = questions["question_id"].take(
            pa.array(question_rows, pa.int64())
        )
        return pa.table(
            [question_ids, pa.array(distances, pa.float64()), *top_documents.columns],
            ["question_id", "distance", *top_documents.column_names],
        )

    def _shortlists(
        self,
        questions: pa.Table,
        documents: pa.Table,
        question_vectors: np.ndarray,
        document_vectors: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each question's row index and the indices of its top-k candidate documents.

        Matrix multiplication is fast, but identical vectors can round differently depending on
        their position. It is therefore used only to select candidates, with a tolerance, and the
        caller reranks them by exact distance.
        """
        for question_rows, document_rows in _iter_filter_groups(
            questions, documents, self.match
        ):
            vectors = document_vectors[document_rows]
            squared_norms = np.square(vectors).sum(axis=1)
            max_squared_norm = squared_norms.max()
            kth = min(self.k, len(vectors)) - 1
            for start in range(0, len(question_rows), _QUESTION_BATCH_SIZE):
                batch_rows = question_rows[start : start + _QUESTION_BATCH_SIZE]
                approx_scores = (
                    squared_norms - 2 * question_vectors[batch_rows] @ vectors.T
                )
                margins = _ROUNDING_MARGIN * (
                    max_squared_norm
                    + np.square(question_vectors[batch_rows]).sum(axis=1)
                )
                for row, scores, margin in zip(
                    batch_rows, approx_scores, margins, strict=True
                ):
                    yield row, document_rows[
                        scores <= np.partition(scores, kth)[kth] + margin
                    ]

    def _best_of(self, hits: pa.Table) -> pa.Table:
        hits = hits.sort_by(
            [(name, "ascending") for name in ("question_id", "distance", "doc_id")]
        )
        ids = hits["question_id"].to_numpy()
        return hits.filter(np.arange(len(ids)) - np.searchsorted(ids, ids) < self.k)


def _iter_filter_groups(
    questions: pa.Table, documents: pa.Table, match: Sequence[str]
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Group questions by filters and yield each group's question and matching document indices."""
    inverted_index = defaultdict(set)
    for name in match:
        for row, value in enumerate(documents[name].to_pylist()):
            inverted_index[name, value].add(row)
    question_rows_by_filters = defaultdict(list)
    for row, values in enumerate(questions.select(["question_id", *match]).to_pylist()):
        filters = tuple(
            (name, values[name]) for name in match if values[name] is not None
        )
        question_rows_by_filters[filters].append(row)
    for filters, question_rows in question_rows_by_filters.items():
        postings = [inverted_index[condition] for condition in filters]
        document_rows = (
            sorted(set.intersection(*postings)) if filters else range(len(documents))
        )
        if document_rows:
            yield question_rows, np.array(document_rows)
