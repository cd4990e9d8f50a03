"""Jobs that run the corpus operators on the ``documents``, ``pages`` and ``embeddings`` tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from tillcast.errors import SettingsError
from tillcast.llm import line_dedup, mixing, quality, simhash, style_tree, token_shards
from tillcast.llm.buffers import TOKEN_ID_DTYPE
from tillcast.llm.byte_pairs import BytePairEncoder
from tillcast.llm.neighbours import ProjectionIndex
from tillcast.llm.pieces import PieceModel
from tillcast.sources import files, scratch, tables

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_MODEL_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    path = tables.input_path(data_dir, name)
    files.require_path(spark, path, f"input table {name}")
    return spark.read.parquet(path)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a file name against ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def build_default_mix(docs: DataFrame) -> mixing.MixResult:
    """Mix sources with round-robin weights 3, 1, 2 at 1.5x corpus size and at most two epochs."""
    config = mixing.MixConfig(volume=1.5, max_epochs=2)
    return mixing.mix_sources(docs, mixing.round_robin_weights(3, 1, 2), config)


def sentencepiece_round_trip(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ``ids`` with digests of the ids and decoded text."""
    model = PieceModel(
        docs.sparkSession,
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    return model.encode(docs, decode=True).select(
        "doc_id",
        expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return style_tree.extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and whether it is suitable for training."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and count the lines removed per document."""
    docs = read_table(spark, data_dir, "documents")
    return line_dedup.dedup_lines(docs, count_column="n_removed_lines")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default source mix takes from each document."""
    return build_default_mix(read_table(spark, data_dir, "documents")).report()


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's SentencePiece token count and digests for round-trip checks."""
    return sentencepiece_round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read them back to report offsets and checksums."""
    shard_dir = output_dir or scratch.new_scratch_path(spark, "token-shards")
    encoder = BytePairEncoder(
        resolve_tokenizer_path(BPE_MODEL_FILE, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    token_shards.write_token_shards(
        read_table(spark, data_dir, "documents"), encoder, shard_dir
    )
    stored = token_shards.read_token_shards(spark, shard_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query_every: int = 100,
) -> DataFrame:
    """Index all embeddings and find the 10 nearest for each id divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = ProjectionIndex.build(
        vectors, output_dir or scratch.new_scratch_path(spark, "kd-shards")
    )
    return index.search(vectors.filter(col("vec_id") % query_every == 0))
