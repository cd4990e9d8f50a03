"""Test encoding via a distinct-word lookup table against SentencePiece run on whole texts."""

import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm import texts
from tillcast.llm import jobs
from tillcast.llm.pieces import PieceModel


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(jobs.resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel(spark, jobs.resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))


def round_trip(processor, text):
    ids = processor.encode(text or "", add_bos=True, add_eos=True)
    return np.array(ids, "<u4").tobytes(), processor.decode(ids)


@pytest.mark.parametrize("block_bytes, buckets", [(2**24, None), (3_000, 7)])
def test_ids_and_decoded_text_match_sentencepiece(
    spark, library, model, block_bytes, buckets
):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r",
        "▁",
        "the",
        "é",
        ");",
        "12",
        "🙂",
        "\xa0",
    ]
    fuzz_texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)]
    rows = [
        *enumerate([*texts.EDGE_CASE_TEXTS, *fuzz_texts, texts.random_text(0, 60_000)])
    ]
    rows += [rows[5], (5, "another text"), (None, "no id")]
    docs = texts.with_conflicting_columns(texts.documents(spark, rows), "ids", "block")
    actual = model.encode(docs, block_bytes, buckets).select("*", model.decoded("ids"))
    assert texts.collect_sorted_rows(actual) == texts.sort_rows(
        (i, *round_trip(library, t)) for i, t in rows
    )


def test_handles_duplicate_and_empty_blocks(spark, library, model):
    rows = [(1, "again")] * 4 + [(2, None), (3, "")]
    actual = model.encode(texts.documents(spark, rows), block_bytes=1)
    assert texts.collect_sorted_rows(actual) == [
        (i, round_trip(library, text)[0]) for i, text in rows
    ]


def test_digests_match_sentencepiece_on_sample_dataset(spark, library, small_dir):
    expected = []
    for row in jobs.read_table(spark, small_dir, "documents").collect():
        ids, decoded = round_trip(library, row.text)
        digests = (
            hashlib.sha256(value).hexdigest() for value in (ids, decoded.encode())
        )
        expected.append((row.doc_id, len(ids) // 4, *digests))
    assert texts.collect_sorted_rows(
        jobs.piece_digests(spark, small_dir)
    ) == texts.sort_rows(expected)


def test_handles_empty_input(spark):
    assert jobs.sentencepiece_round_trip(texts.documents(spark, [])).collect() == []
