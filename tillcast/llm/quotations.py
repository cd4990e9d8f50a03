"""Reconstruct conversations from quoted text in messages that have no reply headers.

Each quoted passage is joined to the latest earlier message that contains it as original text. This
as-of join is implemented as a prefix scan, so even a passage that appears in a third of all messages
yields one row per quote. The parent message is then chosen by a vote weighted by passage length.

Nested quotes grow quadratically with thread length, so only the outermost quote level is resolved
at first. Deeper levels are resolved only for messages that still have no parent.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    format_string,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillcast.llm import corpus, graphs
from tillcast.llm.quoted_text import split_message
from tillcast.llm.scans import with_prefix_aggregates
from tillcast.operators import ranking, skew
from tillcast.sources import scratch

_PARSED_MESSAGE_SCHEMA = (
    "text string, passages array<struct<level int, passage long, length int>>"
)


def link_conversations(messages: DataFrame, min_match_ratio: float = 0.5) -> DataFrame:
    """Assign each message (message_id, sent_at, role, text) to a conversation, one row per message.

    ``parent_id`` is the earlier message that contributed most of the outermost quote level; ties
    go to the later message. A level is used only if at least ``min_match_ratio`` of it matches
    original text, so if the parent is missing, the next level links to an older ancestor.
    ``quote_level`` records the level used. ``conversation_id`` is the id of the root message.
    ``turn`` numbers a conversation's messages from 0 by ``depth``, then time, so a reply always
    follows its parent. ``text`` has quotes removed.

    Messages are ordered by ``sent_at`` (nulls first), then by id. A message without a linked
    quote starts a conversation. Null text is treated as empty and a null role stays null. Rows
    with a null id are dropped, and duplicate ids keep the first row by time, role and text.
    Other columns are ignored, and empty input returns no rows.
    """
    corpus.limit_arrow_batch_size(messages)
    parsed = _deduplicate_by_id(
        scratch.stage_as_parquet(_parse_messages(messages), "messages")
    )
    parents = _find_parents(parsed, min_match_ratio)
    roots = graphs.find_tree_roots(
        parents.selectExpr("message_id AS node", "parent_id AS parent")
    )
    threads = (
        parsed.select("message_id", "sent_at")
        .join(parents, "message_id", "left")
        .join(roots.withColumnRenamed("node", "message_id"), "message_id", "left")
        .withColumn("conversation_id", coalesce("root", "message_id"))
        .fillna({"depth": 0})
    )
    turns = with_prefix_aggregates(
        scratch.stage_as_parquet(threads, "threads"),
        ["conversation_id"],
        ["depth", "sent_at", "message_id"],
        sums={"turn": lit(1)},
    )
    return turns.join(parsed.select("message_id", "role", "text"), "message_id").select(
        "conversation_id",
        "turn",
        "message_id",
        "parent_id",
        "depth",
        "quote_level",
        "role",
        "text",
    )


def format_chat_turn(
    template: str = "<|%s|>\n%s<|end|>\n", default_role: str = "user"
) -> Column:
    """Format a ``link_conversations`` row as training text; turns concatenate with no separator."""
    return format_string(template, coalesce("role", lit(default_role)), "text")


def _parse_messages(messages: DataFrame) -> DataFrame:
    arrow_type = to_arrow_type(StructType.fromDDL(_PARSED_MESSAGE_SCHEMA))

    @arrow_udf(_PARSED_MESSAGE_SCHEMA)
    def split_message_udf(texts: pa.Array) -> pa.Array:
        return pa.array([split_message(text.as_py()) for text in texts], arrow_type)

    parsed = messages.where("message_id IS NOT NULL").select(
        "message_id",
        "sent_at",
        "role",
        split_message_udf(corpus.text_or_empty()).alias("parts"),
    )
    quote_levels = F.filter("parts.passages.level", lambda level: level > 0)
    level_bounds = array_min(quote_levels).alias("outermost"), array_max(
        quote_levels
    ).alias("deepest")
    return parsed.select("message_id", "sent_at", "role", "parts.*", *level_bounds)


def _deduplicate_by_id(parsed: DataFrame) -> DataFrame:
    """Keep the first message for each id. Only rows with duplicate ids are ranked."""
    duplicate_ids = (
        parsed.groupBy("message_id").count().where("count > 1").select("message_id")
    )
    duplicate_ids = scratch.stage_as_parquet(duplicate_ids, "shared-ids")
    if duplicate_ids.isEmpty():
        return parsed
    duplicate_rows, unique_rows = (
        skew.skew_join(parsed, duplicate_ids, ["message_id"], how)
        for how in ("semi", "anti")
    )
    first_rows = ranking.get_top_n_per_key(
        duplicate_rows, ["message_id"], 1, "sent_at", "role", "text", "passages"
    )
    return scratch.stage_as_parquet(
        unique_rows.unionByName(first_rows.drop("rank_no")), "messages"
    )


def _find_parents(parsed: DataFrame, min_match_ratio: float) -> DataFrame:
    outer_passages = _explode_passages(parsed, "level IN (0, outermost)")
    direct_parents = scratch.stage_as_parquet(
        _select_best_parents(outer_passages, min_match_ratio), "parents"
    )
    orphan_ids = parsed.where("deepest > outermost").select("message_id")
    orphan_ids = scratch.stage_as_parquet(
        orphan_ids.join(direct_parents, "message_id", "anti"), "orphans"
    )
    if orphan_ids.isEmpty():
        return direct_parents
    nested_quotes = _explode_passages(
        skew.skew_join(parsed, orphan_ids, ["message_id"], "semi"), "level > outermost"
    )
    nested_quotes = scratch.stage_as_parquet(nested_quotes, "quotes")
    quoted_hashes = scratch.stage_as_parquet(
        nested_quotes.select("passage").distinct(), "passages"
    )
    originals = skew.skew_join(
        _explode_passages(parsed, "level = 0"), quoted_hashes, ["passage"], "semi"
    )
    indirect_parents = _select_best_parents(
        nested_quotes.unionByName(scratch.stage_as_parquet(originals, "originals")),
        min_match_ratio,
    )
    return direct_parents.union(scratch.stage_as_parquet(indirect_parents, "parents"))


def _explode_passages(parsed: DataFrame, condition: str) -> DataFrame:
    passages = parsed.selectExpr(
        "sent_at", "message_id", "outermost", "inline(passages)"
    )
    return passages.where(condition).drop("outermost")


def _select_best_parents(passages: DataFrame, min_match_ratio: float) -> DataFrame:
    """Select a parent for each message whose quotes match enough original text in ``passages``."""
    source_message = when(col("level") == 0, struct("sent_at", "message_id"))
    # Sort a message's quotes before its original passages so that it cannot match itself.
    passages_with_origin = with_prefix_aggregates(
        passages,
        ["passage"],
        ["sent_at", "message_id", desc("level")],
        maxima={"origin": source_message},
    )
    votes = passages_with_origin.where("level > 0").groupBy(
        "message_id", "level", "origin"
    )
    votes = votes.agg(F.sum("length").alias("length"))
    level_window = Window.partitionBy("message_id", "level")
    matched_length = F.sum(when(isnotnull("origin"), col("length"))).over(level_window)
    candidates = (
        votes.repartition("message_id")
        .withColumn("found", matched_length / F.sum("length").over(level_window))
        .where(isnotnull("origin") & (col("found") >= min_match_ratio))
    )
    best_candidates = ranking.get_top_n_per_key(
        candidates, ["message_id"], 1, "level", desc("length"), desc("origin")
    )
    return best_candidates.selectExpr(
        "message_id", "origin.message_id AS parent_id", "level AS quote_level"
    )
