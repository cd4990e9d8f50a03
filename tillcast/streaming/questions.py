"""Streaming document retrieval for incoming questions."""

from pyspark.sql import DataFrame

from tillcast.operators.retrieval.answers import N_SOURCES, with_hits
from tillcast.operators.retrieval.neighbours import nearest, filter_valid_embeddings
from tillcast.sources.workspace import Workspace
from tillcast.streaming.base import BatchLog, SeenIdStore, StreamJob


class QuestionRetrievalJob(StreamJob):
    """Retrieves and logs sources once per question, with one vector store scan per micro-batch."""

    def __init__(
        self, workspace: Workspace, documents_df: DataFrame, dimensions: int
    ) -> None:
        super().__init__(workspace)
        self.history = BatchLog(workspace, "question_history")
        self._documents = filter_valid_embeddings(
            documents_df.filter("content IS NOT NULL"), dimensions
        )
        self._dimensions = dimensions
        self._seen = SeenIdStore(workspace, "question_ids", "question_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        questions_df = self._seen.admit(batch_df.drop("filters"), batch_id)
        hits_df = nearest(
            filter_valid_embeddings(questions_df, self._dimensions),
            self._documents,
            N_SOURCES,
        )
        results_df = with_hits(questions_df, hits_df).selectExpr(
            "question_id",
            "asked_at",
            "question",
            "hits.doc_id AS source_ids",
            "get(hits.distance, 0) AS best_distance",
        )
        self.history.append(results_df, batch_id)

    def result(self) -> DataFrame:
        return self.history.read().select("question_id", "source_ids", "best_distance")
