"""Read a folder of text exports into a DataFrame of numbered lines.

Spark's text source skips names that start with a dot or an underscore, fails on colons, expands
glob patterns, and decompresses files based on their extension. Files are therefore listed through
the file system API, and those with such special names are read in byte ranges with Arrow instead.
"""

import io
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillcast.operators.ranking import add_row_number_by_block
from tillcast.operators.skew import skew_join
from tillcast.sources import files
from tillcast.sources.tables import create_small_dataframe

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
RANGE_BYTES = 64 * 2**20

_BLOCK_SCHEMA = "file_name string, _block bigint, line_text string"
_SPECIAL_PATH_PATTERN = re.compile(
    r"(^|/)[._]|[:*?\[\]{}\\]|\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)$",
    re.IGNORECASE,
)
_LINES_PER_BATCH = 10_000


class _ExportPart(NamedTuple):
    """A file holding a whole export, or the part of it that starts at byte ``offset``."""

    file_name: str
    offset: int
    size: int
    uri: str
    is_awkward: bool


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines of all exports, with their ``file_name`` and 1-based ``line_no``.

    An export is a single file or a Spark-style folder of part files, concatenated in name order.
    Large files are split across tasks. Each export also gets an empty line 0, so that zero-byte
    exports still appear in the result.
    """
    files.require_path(spark, folder, "export folder")
    exports = files.list_entries(spark, folder)
    parts = [part for export in exports for part in _parts_of(export) if part.size]
    lines_df = create_small_dataframe(spark, [], _BLOCK_SCHEMA)
    if regular_parts := [part for part in parts if not part.is_awkward]:
        lines_df = lines_df.union(_read_as_text(spark, regular_parts))
    if special_parts := [part for part in parts if part.is_awkward]:
        lines_df = lines_df.union(_read_byte_ranges(spark, special_parts))
    numbered_df = add_row_number_by_block(lines_df, "file_name", "place")
    return numbered_df.selectExpr(
        "file_name", "place + 1 AS line_no", "line_text"
    ).unionByName(
        create_small_dataframe(
            spark, [(export.name, 0, "") for export in exports], LINE_SCHEMA
        )
    )


def _parts_of(export: files.FileEntry) -> Iterator[_ExportPart]:
    offset = 0
    for entry in [export] if export.children is None else export.children:
        if (
            entry is export
            or entry.children is None
            and not entry.name.startswith((".", "_"))
        ):
            has_special_path = bool(
                _SPECIAL_PATH_PATTERN.search(f"{export.name}/{entry.name}")
            )
            yield _ExportPart(
                export.name, offset, entry.size, entry.uri, has_special_path
            )
            offset += entry.size


def _read_as_text(spark: SparkSession, parts: Sequence[_ExportPart]) -> DataFrame:
    path_expr = "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B')) AS path"
    text_df = spark.read.text([unquote(part.uri) for part in parts])
    lines_df = text_df.selectExpr(
        path_expr, "_metadata.file_block_start AS start", "value"
    )
    part_rows = [
        (unquote(urlsplit(part.uri).path), part.file_name, part.offset)
        for part in parts
    ]
    parts_df = create_small_dataframe(
        spark, part_rows, "path string, file_name string, offset bigint"
    )
    return skew_join(lines_df, parts_df, ["path"]).select(
        "file_name", expr("offset + start"), "value"
    )


def _read_byte_ranges(spark: SparkSession, parts: Sequence[_ExportPart]) -> DataFrame:
    ranges = [
        (part.file_name, part.offset + start, part.uri, start, start + RANGE_BYTES)
        for part in parts
        for start in range(0, part.size, RANGE_BYTES)
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, block, *file_range in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            lines = _iter_lines_in_range(*file_range)
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                columns = [[file_name] * len(chunk), [block] * len(chunk), chunk]
                yield pa.record_batch(columns, ["file_name", "_block", "line_text"])

    ranges_df = create_small_dataframe(
        spark, ranges, "name string, block long, uri string, start long, end long"
    )
    return ranges_df.repartition(len(ranges)).mapInArrow(read_partition, _BLOCK_SCHEMA)


def _iter_lines_in_range(uri: str, start: int, end: int) -> Iterator[str]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        position = file.seek(max(start - 1, 0))
        # Latin-1 decodes each byte to one character, so string lengths equal byte counts.
        reader = io.TextIOWrapper(file, "latin-1", newline="")
        position += len(reader.readline()) if start else 0
        while position < end and (line := reader.readline()):
            position += len(line)
            yield line.rstrip("\r\n").encode("latin-1").decode(errors="replace")
