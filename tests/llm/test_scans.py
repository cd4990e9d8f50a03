"""Test prefix scans and graph algorithms against results computed in plain Python."""

import random

from pyspark.sql.functions import col

from tests.llm import texts
from tillcast.llm import graphs
from tillcast.llm.scans import with_prefix_aggregates
from tillcast.sources.tables import create_small_dataframe


def test_prefix_aggregates_span_range_partitions_for_hot_key(spark, many_partitions):
    rng = random.Random(0)
    rows = [
        (rng.choice("abbbbbbc"), pos, rng.choice([None, None, pos % 97]))
        for pos in range(400)
    ]
    df = create_small_dataframe(spark, rows, "k string, at long, v long")
    actual = with_prefix_aggregates(
        df, ["k"], ["at"], {"total": col("v")}, {"most": col("v")}
    )
    expected = []
    for key, pos, value in rows:
        preceding = [v for k, _, v in rows[:pos] if k == key and v is not None]
        expected.append((key, pos, value, sum(preceding), max(preceding, default=None)))
    assert texts.collect_sorted_rows(actual) == texts.sort_rows(expected)


def test_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(71, 70)]
    actual = dict(
        graphs.connected_components(
            create_small_dataframe(spark, edges, "high long, low long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | {71: 70}


def test_finds_roots_and_depths_in_chain_and_star_graphs(spark):
    edges = [(n, n - 1) for n in range(1, 20)] + [(n, 100) for n in range(101, 110)]
    actual = graphs.find_tree_roots(
        create_small_dataframe(spark, edges, "node long, parent long")
    )
    expected = [(n, 0, n) for n in range(1, 20)] + [
        (n, 100, 1) for n in range(101, 110)
    ]
    assert texts.collect_sorted_rows(actual) == texts.sort_rows(expected)
