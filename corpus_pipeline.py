"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes a Spark session, the previous stage's output and the data directory. All stages
but the last preserve the input schema. Nulls, duplicate rows and extra columns are handled as
documented by each operator, and empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import jobs, line_dedup, quality, simhash
from tillcast.sources import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return quality.drop_rejected(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left blank as a result."""
    return line_dedup.dedup_lines(docs, drop_emptied=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the smallest id, per SimHash cluster linked by Hamming distance <= 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, truncate or repeat documents to meet each source's target. Repeats keep their id."""
    return jobs.build_default_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, with digests of the ids and the decoded text."""
    return jobs.sentencepiece_round_trip(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
