"""Test projection-based approximate nearest neighbour search against brute-force search."""

import numpy as np
import pytest

from tests.llm import texts
from tillcast.llm import jobs
from tillcast.llm.kd_tree import KdTree, compute_tree_order
from tillcast.llm.neighbours import ProjectionIndex
from tillcast.sources.tables import create_small_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(hits, vectors):
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    recalls = []
    for query_id in {hit.query_id for hit in hits}:
        distances = dict(zip(ids, np.linalg.norm(points - vectors[query_id], axis=1)))
        del distances[query_id]
        query_hits = sorted(
            (hit.rank, hit.vec_id, hit.score)
            for hit in hits
            if hit.query_id == query_id
        )
        ranks, hit_ids, scores = zip(*query_hits)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx([distances[i] for i in hit_ids], rel=1e-12)
        recalls.append(
            len(set(hit_ids) & set(sorted(distances, key=distances.get)[:10])) / 10
        )
    return np.mean(recalls)


@pytest.mark.parametrize("count", [1, 64, 65, 1500])
def test_kd_tree_yields_all_points_in_distance_order(count):
    points = np.random.default_rng(count).integers(0, 12, (count, 3)).astype(float)
    points = points[compute_tree_order(points)]
    query = np.array([3.2, 20, 5])
    indices, distances = map(np.concatenate, zip(*KdTree(points).nearest_first(query)))
    assert sorted(indices) == list(range(count)) and (np.diff(distances) >= 0).all()
    np.testing.assert_allclose(
        distances, np.square(points[indices] - query).sum(axis=1)
    )


@pytest.mark.parametrize("limit", [0, 81, 100])
def test_kd_tree_respects_distance_limit(limit):
    points = np.random.default_rng(0).integers(0, 12, (1500, 3)).astype(float)
    points = points[compute_tree_order(points)]
    query = np.array([3.0, 20, 5])
    indices, _ = map(np.concatenate, zip(*KdTree(points).nearest_first(query, limit)))
    assert (
        sorted(indices)
        == np.flatnonzero(np.square(points - query).sum(axis=1) <= limit).tolist()
    )


def test_recall_increases_with_confidence(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(9_000, 32)).astype(np.float32)
    vectors = dict(enumerate(points.tolist()))
    df = create_small_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    ProjectionIndex.build(df, str(tmp_path / "index"), shard_values=100_000)
    index = ProjectionIndex.load(spark, str(tmp_path / "index"))
    queries = df.filter("vec_id % 100 = 0")
    default_hits = index.search(queries, block_values=1_000).collect()
    low_confidence_hits = index.search(queries, confidence=0.2).collect()
    assert len(default_hits) == len(low_confidence_hits) == 900
    assert (
        0.2
        <= recall(low_confidence_hits, vectors)
        < 0.95
        <= recall(default_hits, vectors)
    )


def test_finds_clusters_across_three_search_rounds_of_small_shards(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(100, 8)), 12, axis=0) + rng.normal(
        0, 0.01, (1_200, 8)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    df = create_small_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    index = ProjectionIndex.build(df, str(tmp_path / "index"), shard_values=100)
    hits = index.search(df.filter("vec_id % 20 = 0")).collect()
    assert index.shards.count() > 64 and len(hits) == 600
    assert recall(hits, vectors) >= 0.95


def test_recall_on_sample_dataset(spark, medium_dir):
    df = jobs.read_table(spark, medium_dir, "embeddings").select("vec_id", "embedding")
    hits = jobs.nearest_embeddings(spark, medium_dir, query_every=20).collect()
    assert recall(hits, dict(df.collect())) >= 0.95


@pytest.mark.parametrize("shard_values", [2**20, 60])
def test_handles_ties_duplicates_and_invalid_vectors(spark, tmp_path, shard_values):
    rows = [(i, [0.1, 0.7]) for i in range(100, 1300)] + [
        (100, [0.1, 0.7]),
        (None, [0.1, 0.7]),
    ]
    rows += [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [1, None]),
        (5, [1, np.nan]),
        (6, [np.inf, 1]),
    ]
    rows += [(7, [3, 0, 0]), (8, [0, 4, 0]), (9, [1])]
    df = texts.with_conflicting_columns(
        create_small_dataframe(spark, rows, VECTORS_SCHEMA), "vector", "shard"
    )
    index = ProjectionIndex.build(
        df, str(tmp_path / "index"), shard_values=shard_values
    )
    actual = index.search(df.filter("vec_id < 10 OR vec_id = 101"), k=2)
    expected = [(101, 1, 100, 0.0), (101, 2, 102, 0.0), (7, 1, 8, 5.0), (8, 1, 7, 5.0)]
    assert texts.collect_sorted_rows(actual) == expected


def test_handles_empty_input(spark, tmp_path):
    empty_df = create_small_dataframe(spark, [], VECTORS_SCHEMA)
    assert (
        ProjectionIndex.build(empty_df, str(tmp_path / "index"))
        .search(empty_df)
        .collect()
        == []
    )
