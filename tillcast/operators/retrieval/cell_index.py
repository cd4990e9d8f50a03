"""Approximate nearest-neighbour search that probes only the cells closest to each question.

This is an inverted-file (IVF) index (Sivic and Zisserman 2003) whose cells are k-means clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, xxhash64

from tillcast.config import Retrieval
from tillcast.errors import MissingInputError
from tillcast.functions.arrays import to_matrix
from tillcast.operators.retrieval import tiles
from tillcast.operators.retrieval.neighbours import VectorSearch, nearest
from tillcast.operators.skew import skew_join
from tillcast.sources import files, scratch, tables

_KMEANS_ITERATIONS = 5
_CELLS_FILE = "_cells.json"


@dataclass(frozen=True)
class IVFIndex:
    """Documents clustered by ``cell``, with cell centroids, sizes and the number of cells to probe.

    ``source`` identifies the document version and settings that the index was built from.
    """

    documents: DataFrame
    centres: list[list[float]]
    sizes: list[int]
    n_probes: int
    source: str

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        questions: DataFrame,
        settings: Retrieval,
        folder: str,
        source: str = "",
    ) -> Self:
        """Write the index to ``folder`` and tune it on a sample of representative ``questions``.

        ``n_probes`` is set to the number of cells needed to reach the target ``recall`` on that
        sample.
        """
        clustered, centres = _cluster(documents.select("doc_id", "embedding"), settings)
        sorted_documents = clustered.hint("rebalance", "cell").sortWithinPartitions(
            "cell"
        )
        indexed_documents = tables.save_table(sorted_documents, folder)
        cell_sizes = dict(indexed_documents.groupBy("cell").count().collect())
        metadata = {
            "centres": centres.tolist(),
            "sizes": [cell_sizes.get(cell, 0) for cell in range(len(centres))],
            "n_probes": _estimate_n_probes(
                questions, indexed_documents, centres, settings
            ),
            "source": source,
        }
        files.write_json(documents.sparkSession, f"{folder}/{_CELLS_FILE}", metadata)
        return cls(indexed_documents, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        metadata = files.read_json(spark, f"{folder}/{_CELLS_FILE}")
        if metadata is None:
            raise MissingInputError(f"no complete cell index in {folder}")
        return cls(tables.load_table(spark, folder), **metadata)

    @classmethod
    def up_to_date(
        cls,
        documents: DataFrame,
        questions: DataFrame,
        settings: Retrieval,
        folder: str,
        version: str,
    ) -> Self:
        """Load the index in ``folder`` if ``version`` and settings match; otherwise rebuild it."""
        spark = documents.sparkSession
        source = f"{version} {settings}"
        if (files.read_json(spark, f"{folder}/{_CELLS_FILE}") or {}).get(
            "source"
        ) == source:
            return cls.load(spark, folder)
        return cls.build(documents, questions, settings, folder, source)

    def nearest(self, questions: DataFrame, k: int) -> DataFrame:
        """Find nearest documents like ``neighbours.nearest``, searching only the probed cells.

        Additional cells are probed until they contain at least k documents in total. Large cells
        are split across several tiles, and unprobed cells are not shuffled.
        """
        n_tiles = [size // tiles.DOCUMENTS_PER_TILE + 1 for size in self.sizes]
        tile_ranges = tables.create_small_dataframe(
            questions.sparkSession,
            zip(range(len(n_tiles)), accumulate(n_tiles, initial=0), n_tiles),
            "cell int, first_tile bigint, n_tiles bigint",
        )
        # Both lookup tables are small: at most one narrow row per cell.
        probes = skew_join(
            self._probes(questions, k), tile_ranges, ["cell"], "inner", known_small=True
        )
        probes = scratch.checkpointed(probes)
        probed_cells = probes.select(*tile_ranges.columns).distinct()
        candidates = skew_join(
            self.documents, probed_cells, ["cell"], "inner", known_small=True
        )

        question_tiles = expr("explode(sequence(first_tile, first_tile + n_tiles - 1))")
        document_tile = expr("first_tile + pmod(xxhash64(doc_id), n_tiles)")
        search = VectorSearch(k)
        hits = tiles.search_tiles(
            probes.select("question_id", "embedding", question_tiles.alias("tile")),
            candidates.select("doc_id", "embedding", document_tile.alias("tile")),
            search.for_tiles(),
            search.schema(candidates),
        )
        return search.merge(hits)

    def _probes(self, questions: DataFrame, k: int) -> DataFrame:
        """Explode each question into one row per probed ``cell``."""
        centres = np.array(self.centres)
        sizes = np.array(self.sizes)
        n_probes = self.n_probes

        @arrow_udf("array<int>")
        def cells_to_probe(vectors: pa.Array) -> pa.Array:
            probes = [
                cells[: max(n_probes, np.searchsorted(np.cumsum(sizes[cells]), k) + 1)]
                for cells in _rank_cells_by_distance(to_matrix(vectors), centres)
            ]
            return pa.array(probes, pa.list_(pa.int32()))

        return questions.withColumn("cell", explode(cells_to_probe("embedding")))


def _cluster(documents: DataFrame, settings: Retrieval) -> tuple[DataFrame, np.ndarray]:
    """Fit k-means on a sample and return all documents with their ``cell``, plus the centroids."""
    n_documents = documents.count()
    if not n_documents:
        return documents.withColumn("cell", lit(0)), np.empty(0)
    n_cells = max(2, math.ceil(settings.cells_per_root * math.sqrt(n_documents)))
    sample_modulus = max(
        1, n_documents // (n_cells * settings.training_documents_per_cell)
    )
    vectors = documents.withColumn("features", array_to_vector(col("embedding")))
    # The block solver fails when duplicates leave fewer distinct initial centroids than cells.
    kmeans = KMeans(
        k=n_cells, maxIter=_KMEANS_ITERATIONS, initMode="random", seed=0, solver="row"
    )
    model = kmeans.fit(vectors.filter(f"pmod(xxhash64(doc_id), {sample_modulus}) = 0"))
    clustered = model.setPredictionCol("cell").transform(vectors).drop("features")
    return clustered, np.array(model.clusterCenters())


def _rank_cells_by_distance(
    points: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cell indices for each point, sorted by ascending distance to the centroid."""
    centres = centres.reshape(-1, points.shape[1])
    squared_norms = np.square(centres).sum(axis=1)
    for point in points:
        yield np.argsort(squared_norms - 2 * (centres @ point), kind="stable")


def _estimate_n_probes(
    questions: DataFrame,
    indexed_documents: DataFrame,
    centres: np.ndarray,
    settings: Retrieval,
) -> int:
    sample_questions = questions.orderBy(xxhash64("question_id")).limit(
        settings.tuning_questions
    )
    exact_hits = nearest(
        sample_questions, indexed_documents, settings.top_k, carry=["cell"]
    )
    exact_hits = exact_hits.join(sample_questions, "question_id").toArrow()
    if not len(exact_hits):
        return len(centres)
    cell_rankings = _rank_cells_by_distance(to_matrix(exact_hits["embedding"]), centres)
    required_probes = [
        ranking.tolist().index(cell) + 1
        for ranking, cell in zip(
            cell_rankings, exact_hits["cell"].to_pylist(), strict=True
        )
    ]
    return int(np.quantile(required_probes, settings.recall, method="higher"))
