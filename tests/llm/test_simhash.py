"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm import texts
from tillcast.llm import graphs, simhash
from tillcast.sources.tables import create_small_dataframe


def reference_fingerprint(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
        for w in texts.words(text)
    ]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(fingerprints, max_distance):
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for a, b in combinations(list(groups), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def make_near_duplicate_rows():
    rows = list(enumerate(texts.EDGE_CASE_TEXTS))
    for seed in range(4):
        words = texts.random_text(seed, 400).split()
        for edit in range(15):
            words[random.Random(edit).randrange(400)] = f"edit{edit}"
            rows.append((1000 - len(rows), " ".join(words)))
    return [*rows, rows[20], (None, rows[30][1]), (5, texts.random_text(9, 40_000))]


def test_groups_match_brute_force(spark):
    rows = [*make_near_duplicate_rows(), (None, "alone without an id")]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints, 3)
    rows_with_id = [
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ]
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min((i for i, v in rows_with_id if v in groups[fp]), default=None),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert max(map(len, groups.values())) > 3
    actual = simhash.near_duplicate_groups(texts.documents(spark, rows))
    assert texts.collect_sorted_rows(actual) == texts.sort_rows(expected)


@pytest.mark.parametrize("distance, bucket_size", [(3, 1024), (3, 25), (1, 2), (4, 60)])
def test_splitting_oversized_buckets_preserves_components(spark, distance, bucket_size):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(900)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in masks}
    df = create_small_dataframe(spark, zip(fingerprints), "fingerprint long")
    roots = dict(
        graphs.connected_components(
            simhash.find_spanning_edges(df, distance, bucket_size)
        ).collect()
    )
    groups = reference_groups(fingerprints, distance)
    assert {fp: roots.get(fp, fp) for fp in fingerprints} == {
        fp: min(groups[fp]) for fp in fingerprints
    }


def test_keeps_exactly_one_row_per_group(spark):
    text = texts.random_text(1, 50)
    other_text = texts.random_text(2, 50)
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (7, text.upper()),
        (3, other_text),
        (9, None),
        (8, ""),
    ]
    docs = texts.with_conflicting_columns(
        texts.documents(spark, rows), "key", "copy_no", "leader"
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(3, text, "mine"), (3, other_text, "mine"), (8, "", "mine")]
    assert texts.collect_sorted_rows(
        deduped_df.select("doc_id", "text", "key")
    ) == texts.sort_rows(expected)


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(texts.documents(spark, [])).count() == 0
