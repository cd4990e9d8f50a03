"""Test document separator indexing against a sequential scan of the tokens."""

from itertools import pairwise

import numpy as np
import pytest

from tillcast.llm.separators import index_token_files

END_ID = 2


@pytest.mark.parametrize(
    "id_type, block_tokens, tail", [("<u2", 7, 30), (">u4", 1000, 0)]
)
def test_documents_span_blocks_and_files(
    spark, tmp_path, many_partitions, id_type, block_tokens, tail
):
    # 512 is END_ID byte-swapped as a 16-bit integer.
    lengths = [0, 5, 0, 0, 4, 100, 6, 13, 1, 40]
    stream = [token for length in lengths for token in [512] * length + [END_ID]] + [
        9
    ] * tail
    file_boundaries = [0, 7, 7, 60, 61, 150, len(stream)]
    token_dir = tmp_path / "flat tokens"
    token_dir.mkdir()
    locations = []
    for file_index, (start, end) in enumerate(pairwise(file_boundaries)):
        np.array(stream[start:end], id_type).tofile(token_dir / f"{file_index}.bin")
        locations += [(f"{file_index}.bin", offset) for offset in range(end - start)]

    expected, start = [], 0
    for pos, token in enumerate(stream):
        if token == END_ID:
            expected.append((len(expected), start, pos + 1 - start, *locations[pos]))
            start = pos + 1
    expected += [(len(expected), start, tail, None, None)] * bool(tail)
    index = index_token_files(
        spark, str(token_dir), END_ID, id_type, block_tokens
    ).orderBy("doc_no")
    actual = index.selectExpr(
        *index.columns[:3], "substring_index(end_file, '/', -1)", "end_offset"
    )
    assert list(map(tuple, actual.collect())) == expected


def test_handles_empty_directory_and_missing_separator(spark, tmp_path):
    assert index_token_files(spark, str(tmp_path), END_ID).collect() == []
    np.arange(3, 9, dtype="<u2").tofile(tmp_path / "a.bin")
    assert index_token_files(spark, str(tmp_path), END_ID).collect() == [
        (0, 0, 6, None, None)
    ]


def test_error_names_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(5))
    with pytest.raises(Exception, match="cut.bin stops within a token id"):
        index_token_files(spark, str(tmp_path), END_ID)
