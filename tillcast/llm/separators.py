"""Index flat token files in which documents are delimited only by an end-of-document token.

Files of any size are split into blocks that tasks scan independently. Prefix scans over one summary
row per block then give each block the number of preceding tokens and documents, and the start
offset of its first document. The tokens themselves are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from tillcast.llm import task_files
from tillcast.llm.scans import with_prefix_aggregates
from tillcast.sources import scratch

_BLOCK_KEY = ["path", "first"]
_BLOCKS_PER_TASK = 16


def index_token_files(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = 2**21,
) -> DataFrame:
    """Return one row per document in the files under ``path``, read as one stream in name order.

    ``doc_no`` is zero-based and ``start`` is the number of tokens before the document.
    ``n_tokens`` includes the ``end_id`` token, which is at token offset ``end_offset`` in
    ``end_file``. A document may span any number of blocks and files, and two consecutive end
    tokens delimit an empty document. Tokens after the last end token form a document with null
    ``end_file`` and ``end_offset``. Empty files are skipped, a path with no files returns no
    rows, and a file truncated in the middle of a token id raises an error.
    """
    blocks = scratch.stage_as_parquet(
        _scan_blocks(spark, path, end_id, id_type, block_tokens), "ends"
    )
    summaries = blocks.select(*_BLOCK_KEY, "length", "n_ends", "last_end")
    count_cols = {"tokens_before": col("length"), "docs_before": col("n_ends")}
    block_offsets = scratch.stage_as_parquet(
        with_prefix_aggregates(summaries, [], _BLOCK_KEY, sums=count_cols), "blocks"
    )
    next_doc_start = expr("tokens_before + last_end + 1")
    blocks_with_doc_start = with_prefix_aggregates(
        block_offsets, [], _BLOCK_KEY, maxima={"open_since": next_doc_start}
    )

    terminated_docs = (
        blocks_with_doc_start.join(blocks.select(*_BLOCK_KEY, "ends"), _BLOCK_KEY)
        .selectExpr(
            "* EXCEPT (ends)",
            "inline(transform(ends, (at, i) -> (i AS i, at AS at, get(ends, i - 1) AS previous)))",
        )
        .selectExpr(
            "*", "coalesce(tokens_before + previous + 1, open_since, 0) AS start"
        )
        .selectExpr(
            "docs_before + i AS doc_no",
            "start",
            "tokens_before + at + 1 - start AS n_tokens",
            "path AS end_file",
            "first + at AS end_offset",
        )
    )
    trailing_start = zeroifnull(F.max(next_doc_start))
    trailing_doc = block_offsets.agg(
        F.sum("n_ends").alias("doc_no"),
        trailing_start.alias("start"),
        (F.sum("length") - trailing_start).alias("n_tokens"),
    )
    return terminated_docs.unionByName(
        trailing_doc.filter("n_tokens > 0"), allowMissingColumns=True
    )


def _scan_blocks(
    spark: SparkSession, path: str, end_id: int, id_type: str, block_tokens: int
) -> DataFrame:
    bytes_per_token = np.dtype(id_type).itemsize
    files_df = spark.read.format("binaryFile").load(path).filter("length > 0")
    blocks = (
        files_df.selectExpr(
            "path",
            f"if(length % {bytes_per_token} = 0, length DIV {bytes_per_token}, "
            "raise_error(path || ' stops within a token id')) AS n",
        )
        .selectExpr("*", f"explode(sequence(0L, n - 1, {block_tokens}L)) AS first")
        .selectExpr(*_BLOCK_KEY, f"least(n - first, {block_tokens}) AS length")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, blocks.count() // _BLOCKS_PER_TASK
    )
    scanned_blocks = blocks.repartition(num_partitions, *_BLOCK_KEY).mapInArrow(
        partial(_find_separators, end_id=end_id, id_type=np.dtype(id_type)),
        "path string, first long, length long, ends array<int>",
    )
    return scanned_blocks.selectExpr(
        "*", "size(ends) AS n_ends", "try_element_at(ends, -1) AS last_end"
    )


def _find_separators(
    batches: Iterator[pa.RecordBatch], end_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            with task_files.open_input(block["path"]) as file:
                byte_offset = block["first"] * id_type.itemsize
                tokens = task_files.read_array(
                    file, id_type, block["length"], byte_offset
                )
            end_offsets = pa.array(
                [np.flatnonzero(tokens == end_id)], pa.list_(pa.int32())
            )
            yield batch.slice(row_index, 1).append_column("ends", end_offsets)
