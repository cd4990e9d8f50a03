"""Tiled search for when neither the questions nor the documents fit in a single task.

Questions are hash-partitioned into blocks and documents into shards. A tile pairs one block with
one shard and emits only each question's top hits, so the full cross join is never materialised.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr
from pyspark.sql.types import StructType

QUESTIONS_PER_TILE = 20_000
DOCUMENTS_PER_TILE = 20_000

TileSearch = Callable[[pa.Table, pa.Table], pa.Table]


def search_all_tiles(
    questions: DataFrame,
    documents: DataFrame,
    sizes: tuple[int, int],
    search: TileSearch,
    schema: StructType | str,
) -> DataFrame:
    """Search each question-document pair in exactly one tile. ``sizes`` holds both row counts."""
    n_questions, n_documents = sizes
    n_blocks = max(1, math.ceil(n_questions / QUESTIONS_PER_TILE))
    n_shards = max(1, math.ceil(n_documents / DOCUMENTS_PER_TILE))
    block_offset = f"pmod(xxhash64(question_id), {n_blocks}) * {n_shards}"
    shard = f"pmod(xxhash64(doc_id), {n_shards})"
    question_tiles = f"sequence({block_offset}, {block_offset} + {n_shards - 1})"
    document_tiles = f"sequence({shard}, {n_blocks * n_shards - 1}L, {n_shards}L)"
    return search_tiles(
        questions.withColumn("tile", explode(expr(question_tiles))),
        documents.withColumn("tile", explode(expr(document_tiles))),
        search,
        schema,
    )


def search_tiles(
    questions: DataFrame,
    documents: DataFrame,
    search: TileSearch,
    schema: StructType | str,
) -> DataFrame:
    """Run ``search`` on the questions and documents of each ``tile``; either may be empty."""
    return (
        questions.groupBy("tile")
        .cogroup(documents.groupBy("tile"))
        .applyInArrow(search, schema)
    )
