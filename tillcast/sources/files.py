"""I/O helpers for small files (reports, markers, model metadata) on Hadoop-compatible file systems."""

import json
import math
import uuid
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from tillcast.errors import MissingInputError, SettingsError


class FileEntry(NamedTuple):
    """A file, or a folder with its immediate entries in ``children``."""

    name: str
    size: int
    uri: str
    children: "list[Entry] | None"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return _to_uri(fs.makeQualified(hadoop_path))


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if the path does not exist, describing the input as ``what``."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} not found: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's contents two levels deep, including hidden entries, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)

    def list_recursive(parent, max_depth: int) -> list[FileEntry]:
        entries = []
        for status in fs.listStatus(parent) if max_depth else ():
            path = status.getPath()
            children = (
                list_recursive(path, max_depth - 1) if status.isDirectory() else None
            )
            entries.append(
                FileEntry(path.getName(), status.getLen(), _to_uri(path), children)
            )
        return sorted(entries)

    return list_recursive(hadoop_path, 2)


def create_scratch_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a uniquely named temporary folder that is deleted when the application exits."""
    path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file, creating parent folders as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read an entire file, raising if it is larger than ``limit`` bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if limit is not None and fs.getFileStatus(hadoop_path).getLen() > limit:
        raise SettingsError(f"{path} is larger than {limit} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a UTF-8 file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read an entire UTF-8 file."""
    return read_bytes(spark, path).decode()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write strict JSON, serialising dates as ISO strings and non-finite numbers as null."""
    text = json.dumps(
        _replace_non_finite(content), indent=2, default=str, ensure_ascii=False
    )
    write_text(spark, path, text + "\n")


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Parse a JSON file, returning ``None`` if it is missing, truncated or malformed."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else None
    except (json.JSONDecodeError, UnicodeDecodeError):
        return None


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically, raising ``FileExistsError`` if the path already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has published {path}")


def _to_uri(hadoop_path) -> str:
    # Java's URI escaping also applies Unicode normalisation, so it could point to a different file.
    return quote(hadoop_path.toUri().toString(), safe=":/@%")


def _replace_non_finite(content: Any) -> Any:
    if isinstance(content, dict):
        return {key: _replace_non_finite(value) for key, value in content.items()}
    if isinstance(content, list | tuple):
        return [_replace_non_finite(value) for value in content]
    return (
        None if isinstance(content, float) and not math.isfinite(content) else content
    )
