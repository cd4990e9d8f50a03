"""NumPy views of Arrow batches for vectorized byte-level operations on text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

# Token ids are stored as one binary value per document so Spark's hash functions work on them.
TOKEN_ID_DTYPE = np.dtype("<u4")

_ROW_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch once a string or binary column reaches ``size`` bytes."""
    pending, remaining_bytes = [], size
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                np.diff(to_flat_bytes(batch[column])[1]) + _ROW_BYTES
            )
            count = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            pending.append(batch.slice(0, count))
            batch = batch.slice(count)
            remaining_bytes = remaining_bytes - cumulative_bytes[count - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], size
    if pending:
        yield pa.concat_batches(pending)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and zero-based value offsets of a string or binary array."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32, count)[
        values.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def from_flat_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data; the inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_row_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield half-open ``(start, end)`` row ranges that each span about ``size`` offset units."""
    _, start_rows = np.unique(offsets[:-1] // size, return_index=True)
    return pairwise([*start_rows.tolist(), len(offsets) - 1])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, vectorized over eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.astype(np.uint64) * _GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, counts)
        block_offsets = 8 * concat_ranges(1, counts)
        tails = blocks[starts[span_indices] + block_offsets]
        tails &= _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
        tails = _mix_hash_bits(
            tails + block_offsets.astype(np.uint64) * _GOLDEN_RATIO_64
        )
        hashes[long_spans] += np.add.reduceat(tails, lengths_to_offsets(counts)[:-1])
    return _mix_hash_bits(hashes)


def pack_records(records: np.ndarray) -> bytes:
    """Transpose fixed-size records into byte planes and compress them for a shuffle."""
    planes = records.view(np.uint8).reshape(len(records), records.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack_records(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress the output of ``pack_records`` into records of ``dtype``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return planes.T.copy().view(dtype).ravel()


def pack_strings(values: pa.Array) -> bytes:
    """Compress a string or binary array for a shuffle. The array must not contain nulls."""
    data, offsets = to_flat_bytes(values)
    lengths = pack_records(np.diff(offsets).astype("<u4"))
    return (
        len(lengths).to_bytes(4, "little")
        + lengths
        + zstandard.compress(data.tobytes())
    )


def unpack_strings(packed: bytes) -> pa.Array:
    """Decompress the output of ``pack_strings`` into a binary array."""
    data_start = 4 + int.from_bytes(packed[:4], "little")
    lengths = unpack_records(packed[4:data_start], np.dtype("<u4"))
    return from_flat_bytes(
        zstandard.decompress(packed[data_start:]), lengths_to_offsets(lengths)
    )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    # SplitMix64 finalizer.
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
