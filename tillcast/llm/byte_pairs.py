"""Byte-level BPE using the ``tokenizers`` library, with a cache to avoid re-encoding words."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.errors import MalformedModelError
from tillcast.llm import buffers
from tillcast.llm.buffers import TOKEN_ID_DTYPE
from tillcast.llm.chunks import Chunks, find_word_ends

# Safe split points: the byte-level pre-tokenizer never joins a character to trailing whitespace.
_SEPARATORS = b" \n"
_WORDS_PER_CALL = 256


class BytePairEncoder:
    """Encodes a batch of texts as packed token ids, appending ``end_id`` to each text.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)``. Broadcast the encoder so
    that each worker caches up to ``memory_bytes`` of encoded words across tasks.
    """

    def __init__(
        self, tokenizer_path: str | Path, end_id: int, memory_bytes: int = 64 * 2**20
    ):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        _require_byte_level(json.loads(self._definition), tokenizer_path)
        self._end = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        self._memory_bytes = memory_bytes
        self._words = self._ids = pa.array([], pa.binary())
        self._tokenizer = self._token_bytes = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks = Chunks.of(texts, _SEPARATORS)
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        batch_indices = (
            pc.index_in(self._words, chunks.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks.distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            words = chunks.distinct.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encoded(words)])
            self._words = pa.concat_arrays([self._words, words])
        return pc.binary_join_element_wise(
            chunks.joined(self._ids.take(cache_indices)), self._end, b""
        )

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Encode runs of concatenated words, then split the ids per word by byte offset."""
        if self._tokenizer is None:
            self._load()
        data, offsets = buffers.to_flat_bytes(words)
        is_run_start = ~np.isin(
            offsets, find_word_ends(data, _SEPARATORS), kind="table"
        )
        is_run_start[::_WORDS_PER_CALL] = True
        runs = (
            buffers.from_flat_bytes(data, offsets[is_run_start])
            .cast(pa.string())
            .to_pylist()
        )
        encode = self._tokenizer.encode_batch_fast
        ids = np.concatenate(
            [
                np.array(encode([run], add_special_tokens=False)[0].ids, TOKEN_ID_DTYPE)
                for run in runs
            ]
        )
        bounds = np.searchsorted(
            buffers.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return buffers.from_flat_bytes(ids, bounds * TOKEN_ID_DTYPE.itemsize)

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        self._token_bytes = np.zeros(max(sizes) + 1, np.int32)
        self._token_bytes[list(sizes)] = list(sizes.values())


def _require_byte_level(definition: dict, path: str | Path) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = pre_tokenizer.get("add_prefix_space") or any(
        definition.get(step) for step in ("normalizer", "truncation", "padding")
    )
    has_cross_word_tokens = any(
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in definition.get("added_tokens", [])
    )
    if not splits_words or modifies_text or has_cross_word_tokens:
        raise MalformedModelError(f"{path} is not a plain byte-level tokenizer")
