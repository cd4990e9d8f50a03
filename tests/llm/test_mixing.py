"""Test source mixing against hand-computed targets, Sainte-Lague quotas and output word counts."""

import math
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm import texts
from tillcast.llm.mixing import (
    MixConfig,
    mix_sources,
    weights_by_source,
    round_robin_weights,
)

RECIPE = MixConfig(volume=1.5, max_epochs=2, shard_blocks=100)
WEIGHTS = (3, 1, 2)
# Word count per source, in code point order. "B" hits the epoch cap immediately; the null source
# hits it only after the excess is first redistributed.
SOURCE_SIZES = {"B": 1_000, "a": 12_000, "é": 18_000, None: 9_000}
TARGETS = {"B": 2_000, "a": 40_000 / 3, "é": 80_000 / 3, None: 18_000}


def make_corpus_rows():
    lengths = [
        (s, n) for s, size in SOURCE_SIZES.items() for n in (3, 97, 400) * (size // 500)
    ]
    rows = [
        (i, texts.random_text(i, n), "en", source)
        for i, (source, n) in enumerate(lengths)
    ]
    rows[3], rows[6] = rows[0], (None, *rows[6][1:])
    return [*rows, (-1, None, None, "a"), (-2, " ", "en", None)]


@pytest.fixture(scope="module")
def mix(spark):
    docs = texts.documents(spark, make_corpus_rows())
    docs = texts.with_conflicting_columns(docs, "key", "spans", "size", "spaced")
    return mix_sources(docs, round_robin_weights(*WEIGHTS), RECIPE)


def test_source_totals_are_within_one_block_of_targets(mix):
    report = mix.report().collect()
    assert len(report) == len(make_corpus_rows()) and mix.block_words > 1
    assert all(0 <= row.taken <= 2 * row.size for row in report)
    assert {row.source: row.source_size for row in report} == SOURCE_SIZES
    assert {row.source: row.target for row in report} == pytest.approx(TARGETS)
    for source, target in TARGETS.items():
        sampled_words = sum(row.taken for row in report if row.source == source)
        assert abs(sampled_words - target) <= mix.block_words


@pytest.mark.parametrize("shard_blocks", [RECIPE.shard_blocks, 3])
def test_quotas_match_sequential_sainte_lague_allocation(mix, shard_blocks):
    config = replace(RECIPE, shard_blocks=shard_blocks)
    mix = mix_sources(mix.docs, round_robin_weights(*WEIGHTS), config)
    targets = dict(
        mix.sources.orderBy("source_no").select("source", "target").collect()
    )
    allocated, expected = Counter(), Counter()
    required = {
        name: math.ceil(target / RECIPE.block_words) for name, target in TARGETS.items()
    }
    for block_index in range(sum(required.values())):
        candidates = [name for name in targets if allocated[name] < required[name]]
        source = max(
            candidates, key=lambda name: targets[name] / (2 * allocated[name] + 1)
        )
        allocated[source] += 1
        expected[block_index // shard_blocks, source] += 1
    assert {
        (row.shard, row.source): row.n_blocks for row in mix.quotas().collect()
    } == expected


def test_output_documents_match_reported_word_counts(mix):
    mixed_df = mix.documents()
    assert mixed_df.columns == mix.docs.columns
    original_words = {
        row[0]: Counter(texts.words(row[1])) for row in make_corpus_rows()
    }
    actual_counts = Counter()
    reported_counts = Counter()
    for row in mixed_df.collect():
        assert Counter(texts.words(row.text)) <= original_words[row.doc_id]
        assert (row.n_chars, row.spans) == (len(row.text), "mine")
        actual_counts[row.doc_id] += len(texts.words(row.text))
    for row in mix.report().collect():
        reported_counts[row.doc_id] += row.taken
    assert actual_counts == reported_counts


def test_sampling_is_independent_of_partitioning_and_join_strategy(
    spark, mix, large_data
):
    docs = texts.documents(spark, make_corpus_rows()[::-1], partitions=7)
    repartitioned_mix = mix_sources(docs, round_robin_weights(*WEIGHTS), RECIPE)
    assert texts.collect_sorted_rows(
        repartitioned_mix.report()
    ) == texts.collect_sorted_rows(mix.report())


def test_targets_for_many_sources_match_iterative_redistribution(
    spark, many_partitions
):
    sizes = {f"site{i:03}": 20 + i * 37 % 300 for i in range(200)}
    weights = {source: (0.3, 0.1, 0.2)[i % 3] for i, source in enumerate(sizes)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        scale = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: capped.get(source, weight * scale)
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source for source in sizes if targets[source] > 2 * sizes[source]
            ]
        ):
            break
        capped |= {source: 2 * sizes[source] for source in over_cap}

    rows = [
        (i, texts.random_text(i, n), "en", source)
        for i, (source, n) in enumerate(sizes.items())
    ]
    mixed = mix_sources(
        texts.documents(spark, rows), round_robin_weights(0.3, 0.1, 0.2), RECIPE
    )
    report = mixed.report().collect()
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert all(abs(row.taken - row.target) <= mixed.block_words for row in report)


def test_excludes_unweighted_sources_and_truncates_long_texts(spark):
    rows = [
        (1, texts.random_text(1, 60_000), "en", "books"),
        (2, texts.random_text(2, 20_000), "en", "spam"),
    ]
    mixed = mix_sources(
        texts.documents(spark, rows), weights_by_source({"books": 1}), MixConfig(0.5)
    )
    [row] = mixed.documents().collect()
    assert (row.doc_id, len(texts.words(row.text))) == (1, 40_000)


def test_tiny_sources_meet_targets_without_reducing_block_size(spark):
    sizes = {"books": 50_000, "note": 7, "trace": 40}
    rows = [
        (i, texts.random_text(i, n), "en", source)
        for i, (source, n) in enumerate(sizes.items())
    ]
    weights = weights_by_source({"trace": 1e-6}, others=1)
    mixed = mix_sources(texts.documents(spark, rows), weights, MixConfig(0.4))
    sampled_words = {row.source: row.taken for row in mixed.report().collect()}
    assert sampled_words == {"books": 20_012, "note": 7, "trace": 1}
    assert mixed.block_words == MixConfig().block_words
    assert texts.collect_sorted_rows(mixed.quotas()) == [
        (0, "books", 10),
        (0, "note", 1),
        (0, "trace", 1),
    ]


def test_source_is_exhausted_before_words_repeat(spark):
    rows = [(i, texts.random_text(i, 500), "en", f"site{i % 8}") for i in range(80)]
    mixed = mix_sources(
        texts.documents(spark, rows), round_robin_weights(1), MixConfig(1, max_epochs=2)
    )
    assert [row.taken for row in mixed.report().collect()] == [500] * 80


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_words(spark, rows):
    mixed = mix_sources(
        texts.documents(spark, rows), round_robin_weights(*WEIGHTS), RECIPE
    )
    assert texts.collect_sorted_rows(mixed.report()) == [
        (1, 0, 0, 0.0, 0, "web")
    ] * len(rows)
