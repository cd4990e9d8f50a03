"""Mix sources to target weights by Sainte-Lague apportionment, using only built-in functions.

Each source's documents are concatenated in seeded order, once per allowed epoch, and split into
fixed-size blocks. Slots in the mix (the apportionment's "seats") go to the highest quotients
target / 1, target / 3, target / 5, ... until each source has enough slots to cover its target.
Consecutive slots form a shard, so every shard has integer quotas and every prefix of the shard
sequence is itself a fair apportionment. Each source then fills its slots with blocks in seeded
order, finishing one epoch before the next, and its last block is truncated to the target.

All offsets and ranks come from prefix scans, so neither a large source nor a long list of
sources is ever sorted in a single task.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.llm import corpus
from tillcast.llm.scans import with_prefix_aggregates
from tillcast.operators import skew
from tillcast.sources import scratch


@dataclass(frozen=True)
class MixConfig:
    """Size, sharding and seed settings for ``mix_sources``.

    The mix has ``volume`` times the corpus word count and uses each word at most ``max_epochs``
    times. A shard has ``shard_blocks`` blocks of ``block_words`` words; only a source's last block
    may be shorter.
    """

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 42

    def __post_init__(self):
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"sizes and counts must be positive in {self}")


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``seats`` holds the shard slots allocated to each source, and ``takes`` holds the word spans
    sampled from each document.
    """

    docs: DataFrame
    sources: DataFrame
    seats: DataFrame
    takes: DataFrame
    block_words: int

    def quotas(self) -> DataFrame:
        """Return ``n_blocks`` for each ``shard`` and ``source`` pair with at least one block."""
        counts = self.seats.groupBy("shard", "source_no").agg(
            count("*").alias("n_blocks")
        )
        joined = skew.skew_join(counts, self.sources, ["source_no"])
        return joined.select("shard", "source", "n_blocks")

    def report(self) -> DataFrame:
        """Return each input row's word count, source size and target, and words ``taken``."""
        joined = skew.skew_join(self.takes, self.sources, ["source_no"])
        return joined.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per document and epoch in which it was sampled.

        Rows keep their original id. A partially sampled text is trimmed to its selected blocks.
        """
        key_col, spans_col = (
            corpus.unique_column_name(self.docs, stem) for stem in ("key", "spans")
        )
        epochs = self.takes.selectExpr(
            "*", "explode(array_distinct(spans.epoch)) AS epoch"
        )
        epochs = epochs.selectExpr(
            "key", "size", "filter(spans, s -> s.epoch = epoch) AS spans"
        )
        selected_spans = epochs.selectExpr(
            f"key AS {key_col}",
            f"if(aggregate(spans, 0L, (n, s) -> n + s.n_words) < size, spans, NULL) AS {spans_col}",
        )
        sampled = corpus.deduplicate_with_row_key(self.docs, key_col).join(
            selected_spans, key_col
        )
        words_col = corpus.unique_column_name(sampled, "spaced")
        pattern = lit(f"{corpus.WORD_PATTERN}{corpus.WHITESPACE_PATTERN}*")
        sampled = sampled.withColumn(
            words_col,
            when(isnotnull(spans_col), regexp_extract_all("text", pattern, 0)),
        )
        slices = transform(
            spans_col, lambda s: F.slice(words_col, s.first_word + 1, s.n_words)
        )
        text = when(isnull(words_col), col("text")).otherwise(
            concat_ws("", flatten(slices))
        )
        return corpus.replace_text(sampled, text).drop(key_col, spans_col, words_col)


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Column:
    """Build a weight column for ``mix_sources`` by source name, defaulting to ``others``."""
    cases = (
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    )
    return coalesce(*cases, lit(others))


def round_robin_weights(*weights: float) -> Column:
    """Build a weight column for ``mix_sources`` that assigns ``weights`` round-robin.

    Sources are ordered by code point, with null last.
    """
    return lit(list(weights))[col("source_no") % len(weights)]


def mix_sources(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixResult:
    """Sample words from ``docs`` (doc_id, text, source) to build a weighted mix.

    A source's target is its weighted share of the volume, capped at ``max_epochs`` times its size.
    Any excess is redistributed to the other sources by weight. Each source contributes its target
    rounded to the nearest word, and at least one word if the target is positive. The sample
    depends only on the rows and the seed.

    A null source is treated like any other. Null and blank texts have no words and are never
    sampled. Duplicate rows and rows with a null id count as separate documents. Quotient ties go
    to the earlier source. Other columns are passed through, and empty input gives an empty mix.
    """
    doc_sizes = docs.select(
        corpus.row_key(docs).alias("key"),
        to_json(struct("source")).alias("label"),
        col("source").cast("string"),
        regexp_count(corpus.text_or_empty(), lit(corpus.WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = scratch.stage_as_parquet(doc_sizes, "sizes")
    sources = scratch.stage_as_parquet(
        _compute_targets(doc_sizes, weight, config), "targets"
    )
    block_words = config.block_words

    with_targets = skew.skew_join(
        doc_sizes, sources.select("label", "source_no", "target"), ["label"]
    )
    doc_offsets = with_prefix_aggregates(
        with_targets.select("key", "source_no", "target", "size"),
        ["source_no"],
        [xxhash64(lit(config.seed), "key.doc_id"), "key"],
        sums={"start": col("size")},
    )
    doc_offsets = skew.skew_join(
        doc_offsets, sources.select("source_no", "source_size"), ["source_no"]
    )
    doc_offsets = scratch.stage_as_parquet(doc_offsets, "layout")
    spans = _compute_block_spans(doc_offsets, block_words, config.max_epochs)
    blocks = spans.filter("opens_block AND target > 0")

    slots = _allocate_shard_slots(blocks, block_words, config.shard_blocks)
    # Force sort-merge joins: block numbers compress so well that Spark would broadcast too many rows.
    shuffled = _shuffle_blocks(blocks, config.seed)
    selected_blocks = shuffled.join(slots.hint("merge"), ["source_no", "turn"])
    selected_blocks = selected_blocks.select("source_no", "block", "room")
    sampled = (
        spans.join(selected_blocks.hint("merge"), ["source_no", "block"])
        .withColumn("n_words", expr("int(least(n_words, room - words_before))"))
        .filter("n_words > 0")
        .groupBy("source_no", "start", "size")
        .agg(
            F.sum("n_words").alias("taken"),
            sort_array(collect_list(struct("epoch", "first_word", "n_words"))).alias(
                "spans"
            ),
        )
    )
    doc_samples = doc_offsets.drop("target", "source_size").join(
        sampled, sampled.columns[:3], "left"
    )
    return MixResult(
        docs, sources, slots, doc_samples.fillna({"taken": 0}), block_words
    )


def _compute_targets(
    doc_sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources saturate in order of capacity per unit weight; the rest share a common fill level.
    """
    source_sizes = doc_sizes.groupBy("label", "source").agg(
        F.sum("size").alias("source_size")
    )
    numbered = with_prefix_aggregates(
        scratch.stage_as_parquet(source_sizes, "sources"),
        [],
        [asc_nulls_last("source")],
        {"source_no": lit(1)},
    )
    # Cast weights to decimal so that their sum does not depend on summation order.
    exact_weight = greatest(weight, lit(0)).cast("decimal(27, 12)").alias("weight")
    capacity = (col("source_size") * config.max_epochs).alias("capacity")
    sources = scratch.stage_as_parquet(
        numbered.select("*", exact_weight, capacity), "weights"
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cumulative = with_prefix_aggregates(
        sources.filter("weight > 0"),
        [],
        [expr("capacity / double(weight)"), "source_no"],
        {"full_words": col("capacity"), "full_weight": col("weight")},
    )
    remaining_words = float(config.volume * (total_size or 0)) - col("full_words")
    remaining_weight = float(total_weight or 0) - col("full_weight")
    [fill_level] = cumulative.agg(
        zeroifnull(F.max(try_divide(remaining_words, remaining_weight)))
    ).first()
    target = least(col("capacity").cast("double"), col("weight") * fill_level).alias(
        "target"
    )
    return sources.select("label", "source", "source_no", "source_size", target)


def _compute_block_spans(
    doc_offsets: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split each document into word spans, one per epoch and source ``block`` that it overlaps."""
    return (
        doc_offsets.filter("size > 0")
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr(
            "*", "start + epoch * source_size AS at", f"{block_words}L AS width"
        )
        .selectExpr(
            "*", "explode(sequence(at DIV width, (at + size - 1) DIV width)) AS block"
        )
        .selectExpr(
            "source_no",
            "target",
            "start",
            "size",
            "epoch",
            "block",
            "block * width >= at AS opens_block",
            "(block + 1) * width > (epoch + 1) * source_size AS overhangs",
            "greatest(at - block * width, 0) AS words_before",
            "int(greatest(block * width - at, 0)) AS first_word",
            "int(least((block + 1) * width, at + size) - greatest(block * width, at)) AS n_words",
        )
    )


def _allocate_shard_slots(
    blocks: DataFrame, block_words: int, shard_blocks: int
) -> DataFrame:
    """Assign a ``shard`` and a word capacity (``room``) to each slot (``turn``) of a source."""
    quotients = blocks.selectExpr(
        "source_no",
        "block AS turn",
        "target / (2 * block + 1) AS quotient",
        f"greatest(bigint(round(target)), 1) - block * {block_words} AS missing",
    ).filter("missing > 0")
    ranked = with_prefix_aggregates(
        quotients, [], [desc("quotient"), "source_no"], sums={"seat": lit(1)}
    )
    shard_expr = f"seat DIV {shard_blocks} AS shard"
    capacity_expr = f"least(missing, {block_words}) AS room"
    return scratch.stage_as_parquet(
        ranked.selectExpr("source_no", "turn", shard_expr, capacity_expr), "seats"
    )


def _shuffle_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Number each source's blocks in seeded random order, one epoch at a time.

    A block that extends past the end of its epoch sorts last in that epoch, because it is either
    short or repeats words.
    """
    order = ["epoch", "overhangs", xxhash64(lit(seed), "source_no", "block"), "block"]
    blocks = blocks.select("source_no", "epoch", "overhangs", "block")
    return with_prefix_aggregates(blocks, ["source_no"], order, sums={"turn": lit(1)})
