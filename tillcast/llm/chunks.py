"""Split texts into word chunks that can be tokenized independently."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillcast.llm.buffers import from_flat_bytes, to_flat_bytes, iter_row_ranges

# Marks the UTF-8 byte pairs that can end a whitespace character (U+3000 is the highest one).
_WHITESPACE_END_TABLE = np.zeros((256, 256), bool)
for _space in (chr(code).encode() for code in range(0x3001) if chr(code).isspace()):
    _WHITESPACE_END_TABLE[
        _space[-2] if len(_space) > 1 else slice(None), _space[-1]
    ] = True


@dataclass(frozen=True)
class Chunks:
    """A batch of texts stored as dictionary-encoded chunks.

    ``distinct`` is the dictionary, ``codes`` holds the dictionary index of each chunk in order,
    and ``bounds`` holds the offsets that split ``codes`` into texts.
    """

    distinct: pa.Array
    codes: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Chunks":
        """Split the texts at the positions returned by ``find_word_ends``."""
        data, offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[find_word_ends(data, separators)] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = from_flat_bytes(data, chunk_offsets).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices, np.searchsorted(chunk_offsets, offsets)
        )

    def pieces(self, size: int) -> Iterator[tuple[slice, "Chunks"]]:
        """Yield row slices and sub-batches of about ``size`` chunks that share the dictionary."""
        for start, end in iter_row_ranges(self.bounds, size):
            bounds = self.bounds[start : end + 1]
            codes = self.codes[bounds[0] : bounds[-1]]
            yield slice(start, end), Chunks(self.distinct, codes, bounds - bounds[0])

    def joined(self, values: pa.Array) -> pa.Array:
        """Concatenate each text's chunk values, given one binary value per distinct chunk."""
        data, offsets = to_flat_bytes(values.take(self.codes))
        return from_flat_bytes(data, offsets[self.bounds])


def find_word_ends(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Return the positions of ``separators`` in UTF-8 data that are not preceded by whitespace."""
    positions = (
        np.flatnonzero(np.logical_or.reduce([data[1:] == byte for byte in separators]))
        + 1
    )
    return positions[~_WHITESPACE_END_TABLE[data[positions - 2], data[positions - 1]]]
