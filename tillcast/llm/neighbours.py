"""Approximate Euclidean nearest neighbours using Gaussian projections (SRS; Sun et al., 2014).

Under m projections, a pair's projected squared distance is its true squared distance times a
chi-square variable with m degrees of freedom. A query scans the projected points nearest first and
computes their exact distances. It stops once any point closer than its k-th best would already
have been seen with the requested confidence. No training is needed, and each true neighbour is
found with at least that probability on any data; only the cost depends on how well separated the
neighbours are.

Vectors are hash-partitioned into shards by id, so duplicates and dense regions cannot skew a task.
Each shard has its own kd-tree and is cogrouped with each block of queries. Shards are searched in
rounds of increasing size, and each query uses its k-th best distance from earlier rounds as its
search radius. The stopping condition therefore tightens as the index grows, and a shard returns
only candidates that can improve the result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tillcast.llm import chi_square
from tillcast.llm.kd_tree import KdTree, compute_tree_order
from tillcast.operators import ranking, skew
from tillcast.sources import scratch
from tillcast.sources.tables import create_small_dataframe

_TILE_KEY = ("length", "shard", "block")
_HITS_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_HITS_SCHEMA = "query_id long, vec_id long, score double"
_VERIFY_BATCH_SIZE = 512
_BATCH_GROWTH_FACTOR = 8
_VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"""


@dataclass(frozen=True)
class ProjectionIndex:
    """A persisted index with one row per shard, holding its ids and vectors in kd-tree order.

    Rows are excluded, both as candidates and as queries, if their id is null or their vector is
    null, empty or zero or has a null or non-finite component. Rows are deduplicated by id, keeping
    the greatest vector. Only vectors of equal length are compared. Other columns are ignored.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: str,
        projections: int = 10,
        shard_values: int = 2**20,
        seed: int = 42,
    ) -> "ProjectionIndex":
        """Index ``vectors`` (vec_id, embedding) and write the index to a new folder.

        Each shard holds about ``shard_values`` vector components.
        """
        build_shard = partial(_build_shard_index, projections=projections, seed=seed)
        shards = (
            _partition_vectors(vectors, "shard", shard_values)[0]
            .groupBy("length", "shard")
            .applyInArrow(
                lambda rows: build_shard(rows),
                "length int, shard long, vec_ids array<long>, components array<double>",
            )
        )
        settings = {"projections": lit(projections), "seed": lit(seed)}
        shards.withColumns(settings).write.parquet(folder, compression="zstd")
        return cls.load(vectors.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ProjectionIndex":
        """Load an index written by ``build``."""
        return cls(spark.read.parquet(folder))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = 0.95,
        block_values: int = 2**18,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours as (query_id, rank, vec_id, score).

        ``queries`` has the same columns as the indexed vectors, and a query never matches its own
        id. ``score`` is the exact distance, with ties broken by the smaller id. A query with fewer
        than ``k`` candidates returns all of them, so one with no candidates produces no rows.
        """
        blocks, block_counts = _partition_vectors(queries, "block", block_values)
        search_fn = partial(_search_tile, k=k, confidence=confidence)
        [n_shards] = self.shards.agg(zeroifnull(F.max("shard") + 1)).first()
        top_k = create_small_dataframe(
            queries.sparkSession, [], f"{_HITS_SCHEMA}, rank_no int"
        )
        start, end = 0, _BATCH_GROWTH_FACTOR
        while start < n_shards:
            radii = top_k.filter(f"rank_no = {k}").selectExpr(
                "query_id vec_id", "score radius"
            )
            shard_batch = self.shards.filter(col("shard").between(start, end - 1))
            hits = _search_tiles(
                shard_batch,
                blocks.join(radii, "vec_id", "left"),
                block_counts,
                search_fn,
            )
            candidates = top_k.drop("rank_no").union(hits)
            top_k = ranking.get_top_n_per_key(
                candidates, ["query_id"], k, "score", "vec_id"
            )
            top_k = scratch.stage_as_parquet(top_k, "nearest")
            start, end = end, end * _BATCH_GROWTH_FACTOR
        return top_k.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def _search_tiles(
    shards: DataFrame,
    blocks: DataFrame,
    block_counts: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Apply ``search_fn`` to every shard and query block pair with the same vector length."""
    shard_ranges = shards.groupBy("length").agg(
        F.min("shard").alias("low"), F.max("shard").alias("high")
    )
    query_side = skew.skew_join(blocks, shard_ranges, ["length"], "inner")
    query_side = query_side.withColumn("shard", explode(sequence("low", "high"))).drop(
        "low", "high"
    )
    index_side = skew.skew_join(shards, block_counts, ["length"], "inner")
    index_side = index_side.withColumn(
        "block", expr("explode(sequence(0, n_parts - 1))")
    )
    tiles = index_side.groupBy(*_TILE_KEY).cogroup(query_side.groupBy(*_TILE_KEY))
    return tiles.applyInArrow(
        lambda shard, block: search_fn(shard, block), _HITS_SCHEMA
    )


def _partition_vectors(
    rows: DataFrame, part_col: str, part_size: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition the valid, deduplicated vectors into parts of about ``part_size`` components.

    Return the vectors with their part number in ``part_col``, and ``n_parts`` per ``length``.
    """
    typed = rows.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) vector"
    )
    deduped = ranking.get_latest_per_key(
        typed.filter(_VALID_VECTOR_FILTER), ["vec_id"], ["vector"]
    )
    deduped = scratch.stage_as_parquet(
        deduped.withColumn("length", size("vector")), "vectors"
    )
    counts = deduped.groupBy("length").agg(
        ceil(F.sum("length") / part_size).alias("n_parts")
    )
    part_id = pmod(xxhash64("vec_id"), "n_parts")
    return (
        skew.skew_join(deduped, counts, ["length"])
        .withColumn(part_col, part_id)
        .drop("n_parts"),
        counts,
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _project_vectors(vectors: np.ndarray, projections: int, seed: int) -> np.ndarray:
    directions = np.random.RandomState(seed).standard_normal(
        (projections, vectors.shape[1])
    )
    # Unlike a matrix product, this rounds equal vectors identically regardless of row position.
    return np.column_stack(
        [(vectors * direction).sum(axis=1) for direction in directions]
    )


def _build_shard_index(rows: pa.Table, projections: int, seed: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows["vector"])
    order = compute_tree_order(_project_vectors(vectors, projections, seed))
    return pa.table(
        {
            "length": rows["length"][:1],
            "shard": rows["shard"][:1],
            "vec_ids": [rows["vec_id"].to_numpy()[order]],
            "components": [vectors[order].ravel()],
        }
    )


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, confidence: float
) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return _HITS_ARROW_SCHEMA.empty_table()
    projections = shard["projections"][0].as_py()
    seed = shard["seed"][0].as_py()
    ids = shard["vec_ids"][0].values.to_numpy()
    vectors = shard["components"][0].values.to_numpy().reshape(len(ids), -1)
    tree = KdTree(_project_vectors(vectors, projections, seed))
    chi2_quantile = chi_square.quantile(confidence, projections)

    def find_nearest(
        query_id: int, query: np.ndarray, projected_query: np.ndarray, radius: float
    ) -> tuple[np.ndarray, ...]:
        hit_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        max_distance = radius
        for candidates, projected_sq_dists in tree.nearest_first(
            projected_query, chi2_quantile * radius**2
        ):
            for start in range(0, len(candidates), _VERIFY_BATCH_SIZE):
                if projected_sq_dists[start] > chi2_quantile * max_distance**2:
                    return hit_ids, scores
                indices = candidates[start : start + _VERIFY_BATCH_SIZE]
                distances = np.sqrt(np.square(vectors[indices] - query).sum(axis=1))
                is_hit = (distances <= max_distance) & (ids[indices] != query_id)
                hit_ids = np.concatenate([hit_ids, ids[indices[is_hit]]])
                scores = np.concatenate([scores, distances[is_hit]])
                top_k = np.lexsort((hit_ids, scores))[:k]
                hit_ids, scores = hit_ids[top_k], scores[top_k]
                max_distance = scores[-1] if len(scores) == k else radius
        return hit_ids, scores

    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["vector"])
    radii = block["radius"].fill_null(np.inf).to_numpy()
    results = map(
        find_nearest,
        query_ids,
        queries,
        _project_vectors(queries, projections, seed),
        radii,
    )
    hit_ids, scores = zip(*results, strict=True)
    hit_query_ids = np.repeat(query_ids, [len(hits) for hits in hit_ids])
    return pa.table(
        [hit_query_ids, np.concatenate(hit_ids), np.concatenate(scores)],
        schema=_HITS_ARROW_SCHEMA,
    )
