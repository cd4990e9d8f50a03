"""Moving batches of equal-length vectors between Arrow and NumPy inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equal-length lists as a matrix of doubles, one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(
        len(vectors), len(values) // max(len(vectors), 1)
    )


def coalesce_batches(
    batches: Iterable[pa.Array], n_rows: int
) -> Iterator[pa.ChunkedArray]:
    """Consecutive batches, joined until they have ``n_rows`` or run out."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= n_rows:
            yield pa.chunked_array(waiting)
            waiting = []
    if waiting:
        yield pa.chunked_array(waiting)


def apply_coalesced(
    compute: Callable[[np.ndarray], np.ndarray],
    batches: Iterable[pa.Array],
    n_rows: int,
) -> Iterator[np.ndarray]:
    """Each batch's rows of what ``compute`` makes of a matrix, which is ``gathered`` for it."""
    for vectors in coalesce_batches(batches, n_rows):
        ends = np.cumsum([len(batch) for batch in vectors.chunks])
        yield from np.split(compute(to_matrix(vectors)), ends[:-1])


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
