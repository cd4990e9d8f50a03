"""Test Simple-8b against a naive reference packer and token shards against the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import texts
from tillcast.errors import MalformedModelError
from tillcast.llm import jobs, simple8b
from tillcast.llm.byte_pairs import BytePairEncoder
from tillcast.llm.token_shards import ShardReader, read_token_shards, write_token_shards

VALUE_STRATEGY = st.integers(0, 64).flatmap(
    lambda bits: st.sampled_from([2**bits - 1, 2**bits // 2])
)
RUNS_STRATEGY = st.lists(
    st.tuples(VALUE_STRATEGY, st.sampled_from([1, 1, 2, 7, 61, 250])), max_size=12
)
TEXT_PART_STRATEGY = st.sampled_from(
    [*" \n\t\r\xa0 \x1f\x85a1.é'", "  ", "'s", "🙂", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(jobs.resolve_tokenizer_path(jobs.BPE_MODEL_FILE)))


@pytest.fixture(scope="module")
def forgetful():
    return BytePairEncoder(
        jobs.resolve_tokenizer_path(jobs.BPE_MODEL_FILE), 2, memory_bytes=2_000
    )


@pytest.fixture
def encoder():
    return BytePairEncoder(jobs.resolve_tokenizer_path(jobs.BPE_MODEL_FILE), 2)


def reference_token_ids(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4").tobytes()


def reference_simple8b_words(values):
    values = [min(value, 2**60 - 1) for value in values]
    while values:
        for selector, count in enumerate(simple8b.SELECTOR_COUNTS.tolist()):
            if count <= len(values) and max(values[:count]) < 2 ** (60 // count):
                break
        yield selector << 60 | sum(
            v << 60 // count * i for i, v in enumerate(values[:count])
        )
        values = values[count:]


@given(RUNS_STRATEGY, st.sampled_from([1, 5, 256, 10_000]))
@settings(deadline=None, database=None)
def test_blocks_are_packed_greedily_and_decode_independently(runs, block_size):
    values = [value for value, count in runs for _ in range(count)]
    words, escapes, blocks = simple8b.encode(np.array(values, np.uint64), block_size)
    assert simple8b.decode(words, escapes).tolist() == values
    for n_values, n_words, n_escapes in blocks[:20]:
        assert words[:n_words].tolist() == list(
            reference_simple8b_words(values[:n_values])
        )
        assert (
            simple8b.decode(words[:n_words], escapes[:n_escapes]).tolist()
            == values[:n_values]
        )
        values = values[n_values:]
        words = words[n_words:]
        escapes = escapes[n_escapes:]


@given(
    st.lists(
        st.lists(TEXT_PART_STRATEGY, max_size=10).map("".join), min_size=1, max_size=20
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(library, forgetful, batch):
    assert forgetful(pa.array(batch)).to_pylist() == [
        reference_token_ids(library, t) for t in batch
    ]


def test_shards_round_trip_all_token_ids_in_order(
    spark, library, encoder, tmp_path, many_partitions
):
    samples = [
        *texts.EDGE_CASE_TEXTS,
        texts.random_text(0, 250_000),
        *(texts.random_text(i, i) for i in range(60)),
    ]
    rows = [(None, "no id"), (-9, "a"), (-9, "a"), (-9, "b"), *enumerate(samples)]
    docs_df = texts.with_conflicting_columns(
        texts.documents(spark, rows[::-1]), "start", "shard"
    )
    shard_dir = tmp_path / "token shards é"
    write_token_shards(docs_df, encoder, str(shard_dir))
    assert len(list(shard_dir.glob("*.s8b"))) > 1
    (shard_dir / "shard-000000-of-a-lost-attempt.s8b").write_bytes(b"cut")

    expected, start = [], 0
    for doc_id, text in rows:
        ids = reference_token_ids(library, text)
        expected.append((doc_id, start, len(ids) // 4, ids))
        start += len(ids) // 4
    assert texts.collect_sorted_rows(
        read_token_shards(spark, str(shard_dir))
    ) == texts.sort_rows(expected)
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, encoder, str(shard_dir))


def test_packed_token_checksums_match_reference(spark, library, small_dir):
    docs = jobs.read_table(spark, small_dir, "documents").collect()
    checksums = dict(
        jobs.packed_tokens(spark, small_dir).select("doc_id", "ids_crc32").collect()
    )
    assert checksums == {
        row.doc_id: zlib.crc32(reference_token_ids(library, row.text)) for row in docs
    }


def test_empty_input_round_trips(spark, encoder, tmp_path):
    write_token_shards(texts.documents(spark, []), encoder, str(tmp_path))
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_rejects_unsupported_shard_and_tokenizer_files():
    with pytest.raises(ValueError, match="not a token shard"):
        ShardReader(pa.BufferReader(bytes(100)))
    with pytest.raises(MalformedModelError):
        BytePairEncoder(jobs.resolve_tokenizer_path("word_bpe_49k.json"), 2)
