"""Binary files opened inside tasks, by a full URI of any file system that Arrow reaches."""

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem


def open_input(uri: str) -> pa.NativeFile:
    """A file that can be read at any place."""
    system, path = _resolve_uri(uri)
    return system.open_input_file(path)


def create(uri: str) -> pa.NativeFile:
    """A new file, in a folder that is made if need be."""
    system, path = _resolve_uri(uri)
    system.create_dir(path.rpartition("/")[0])
    return system.open_output_stream(path, compression=None)


def read_array(
    file: pa.NativeFile, kind: np.dtype | str, count: int, at: int
) -> np.ndarray:
    """``count`` values from byte ``at`` on; fails if the file ends before them."""
    size = int(count) * np.dtype(kind).itemsize
    return np.frombuffer(file.read_at(size, int(at)), kind, int(count))


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@%"))
