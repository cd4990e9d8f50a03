"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, stored as a table with one row per container node.
Each node gets two importance scores from 0 to 1, computed over the m pages that contain it:

- presentation: the base-m entropy of the arrangements of its children;
- content: one minus the mean entropy of its text blocks' distribution across pages.

Boilerplate has the same structure and text on every page, so it scores low. Low-importance
subtrees are then pruned from each page. Entropy cannot distinguish an article from comments or
rotating ads, and gives no signal for single-page hosts, so scores are weighted by markup role.

The tree is built with aggregations, so a large host's pages are never collected in one place, and
pruning is computed once per page layout.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    length,
    lower,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.functions.columns import to_aliased_columns
from tillcast.llm import buffers, corpus
from tillcast.llm.page_trees import ARTICLE, FURNITURE, UNMARKED, hash_text, parse_page
from tillcast.operators import skew
from tillcast.sources import scratch

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_PARSED_PAGE_SCHEMA = """layout long, nodes array<struct<node long, parent int, role int>>, styles array<long>,
    features array<struct<node long, feature long, chars int, link_chars int>>,
    places array<int>, blocks array<string>"""
_HTML_BATCH_BYTES = 2 * 2**20
_DIGITS = b"0123456789"
# The share of a subtree's importance that comes from its contents, applied once per node style.
_ATTENUATION = 0.9
# Prior importance of a node by role, and the weight of that prior as a pseudo-count of pages.
_PRIOR_IMPORTANCE = {ARTICLE: 1.0, UNMARKED: 0.5, FURNITURE: 0.0}
_PRIOR_PAGES = 1.0
_OUTSIDE_ARTICLE_PRIOR = 0.25


def extract_main_text(pages: DataFrame, min_importance: float = 0.3) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with ``\\n``. Null, empty and textless pages yield an empty string. Malformed markup is parsed on
    a best-effort basis and pages are never truncated. A page whose URL has no host is treated as
    its own site. Duplicate rows and null ids are preserved, and duplicating a page does not cause
    its text to be classified as boilerplate. Other columns are ignored; empty input yields no rows.
    """
    parsed = scratch.stage_as_parquet(_parse_pages(pages), "pages")
    layout_nodes = parsed.selectExpr("layout", "posexplode(nodes) AS (place, entry)")
    layout_nodes = scratch.stage_as_parquet(
        layout_nodes.select("layout", "place", "entry.*").distinct(), "layouts"
    )
    scored = skew.skew_join(
        layout_nodes,
        scratch.stage_as_parquet(_build_style_tree(parsed), "tree"),
        ["node"],
    )
    node_struct = struct("place", *scored.drop("layout", "place", "node").columns)
    layouts = scored.groupBy("layout").agg(
        sort_array(collect_list(node_struct)).alias("nodes")
    )

    @arrow_udf("array<boolean>")
    def compute_keep_masks(trees: pa.Array) -> pa.Array:
        masks = [_select_content_nodes(tree.as_py(), min_importance) for tree in trees]
        return pa.array(masks, pa.list_(pa.bool_()))

    keep_masks = scratch.stage_as_parquet(
        layouts.select("layout", compute_keep_masks("nodes").alias("kept")), "cuts"
    )
    text_sql = (
        "array_join(filter(blocks, (block, i) -> kept[places[i]]), '\\n') AS text"
    )
    extracted = skew.skew_join(parsed, keep_masks, ["layout"]).selectExpr(
        "page_id", "url", text_sql
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _parse_pages(pages: DataFrame) -> DataFrame:
    html = corpus.text_or_empty("html")
    host = regexp_extract(lower(corpus.text_or_empty("url")), _HOST_PATTERN, 1)
    site = xxhash64(when(host != "", host).otherwise(html))
    inputs = pages.select("page_id", "url", site.alias("site"), html.alias("html"))
    parsed_schema = StructType.fromDDL(_PARSED_PAGE_SCHEMA)
    arrow_schema = to_arrow_schema(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.rebatch_by_bytes(batches, "html", _HTML_BATCH_BYTES):
            rows = map(
                _build_page_row, batch["html"].to_pylist(), batch["site"].to_pylist()
            )
            trees = pa.RecordBatch.from_pylist(list(rows), arrow_schema)
            columns = [batch["page_id"], batch["url"], *trees.columns]
            yield pa.record_batch(columns, ["page_id", "url", *arrow_schema.names])

    return inputs.mapInArrow(
        parse_batches, StructType([*inputs.schema[:2], *parsed_schema])
    )


def _build_page_row(html: str, site: int) -> dict:
    nodes, blocks = parse_page(html, site)
    features = defaultdict(lambda: [0, 0])
    for block in blocks:
        # Strip digits so that dates and counters do not make boilerplate lines look unique.
        normalized = (
            block.text.encode(errors="replace").translate(None, _DIGITS).decode()
        )
        is_mostly_digits = 2 * len(normalized) <= len(block.text)
        char_counts = features[
            nodes[block.place].key,
            hash_text(block.text if is_mostly_digits else normalized),
        ]
        char_counts[0] += len(block.text)
        char_counts[1] += block.link_chars
    return {
        "layout": hash_text(repr([node.key for node in nodes])),
        "nodes": [(node.key, node.parent, node.role) for node in nodes],
        "styles": [node.style for node in nodes],
        "features": [
            (*feature, *char_counts) for feature, char_counts in features.items()
        ],
        "places": [block.place for block in blocks],
        "blocks": [block.text for block in blocks],
    }


def _build_style_tree(parsed: DataFrame) -> DataFrame:
    """Compute page and style counts, importance scores and text statistics per node of each site."""
    style_stats = (
        parsed.selectExpr("inline(arrays_zip(nodes.node, styles)) AS (node, style)")
        .groupBy("node", "style")
        .agg(count("*").alias("n"))
        .groupBy("node")
        .agg(
            *to_aliased_columns(
                {
                    "pages": "sum(n)",
                    "n_styles": "count(*)",
                    "sameness": "sum(n * ln(n))",
                }
            )
        )
    )
    char_aggs = {"chars": "sum(chars)", "link_chars": "sum(link_chars)"}
    content_stats = (
        parsed.selectExpr("inline(features)")
        .groupBy("node", "feature")
        .agg(*to_aliased_columns(char_aggs | {"n": "count(*)"}))
        .groupBy("node")
        .agg(*to_aliased_columns(char_aggs | {"spread": "sum(chars * ln(n))"}))
    )
    return style_stats.join(content_stats, "node", "left").selectExpr(
        "node",
        "pages",
        "n_styles",
        "1 - zeroifnull(try_divide(sameness, pages * ln(pages))) AS presentation",
        "1 - zeroifnull(try_divide(spread, chars * ln(pages))) AS content",
        "zeroifnull(chars / pages) AS chars",
        "zeroifnull(link_chars / chars) AS link_share",
    )


def _select_content_nodes(nodes: list[dict], threshold: float) -> list[bool]:
    """Return a mask marking the nodes of a layout whose direct text should be kept.

    Text is kept if the node's content score meets the threshold and it is not in a pruned subtree.
    The most informative node is always kept, unless all nodes are boilerplate (``FURNITURE``).
    """
    content_scores, style_scores = _compute_importances(nodes)
    information = [
        score * node["chars"] for score, node in zip(content_scores, nodes, strict=True)
    ]
    main_idx = (
        max(range(len(nodes)), key=information.__getitem__)
        if any(information)
        else None
    )
    chars = [node["chars"] for node in nodes]
    keep_subtree = [False] * len(nodes)
    main_path_idx = main_idx
    for idx, node in reversed(list(enumerate(nodes))):
        mean_score = information[idx] / chars[idx] if chars[idx] else 0.0
        attenuation = _ATTENUATION ** node["n_styles"]
        subtree_score = (1 - attenuation) * style_scores[idx] + attenuation * mean_score
        keep_subtree[idx] = subtree_score >= threshold or idx == main_path_idx
        if idx == main_path_idx:
            main_path_idx = node["parent"]
        if idx:
            information[node["parent"]] += subtree_score * chars[idx]
            chars[node["parent"]] += chars[idx]
    for idx, node in enumerate(nodes[1:], 1):
        keep_subtree[idx] &= keep_subtree[node["parent"]]
    return [
        keep_subtree[i] and (content_scores[i] >= threshold or i == main_idx)
        for i in range(len(nodes))
    ]


def _compute_importances(nodes: list[dict]) -> tuple[list[float], list[float]]:
    """Return each node's content and presentation importance, adjusted for its markup role.

    Pages count as evidence of a template only to the extent that their content differs.
    """
    text_nodes = [node for node in nodes if node["chars"] and node["role"] != FURNITURE]
    article_nodes = [node for node in text_nodes if node["role"] == ARTICLE]
    novelty = max(
        (node["content"] for node in article_nodes or text_nodes if node["pages"] > 1),
        default=0,
    )
    role_weights = {
        ARTICLE: 1.0,
        UNMARKED: _OUTSIDE_ARTICLE_PRIOR if article_nodes else 1.0,
        FURNITURE: 0.0,
    }

    def apply_prior(node: dict, observed: float) -> float:
        effective_pages = (node["pages"] - 1) * max(novelty, 0)
        weighted_sum = (
            effective_pages * observed + _PRIOR_PAGES * _PRIOR_IMPORTANCE[node["role"]]
        )
        return (
            role_weights[node["role"]] * weighted_sum / (effective_pages + _PRIOR_PAGES)
        )

    return (
        [
            apply_prior(node, node["content"]) * (1 - node["link_share"])
            for node in nodes
        ],
        [apply_prior(node, node["presentation"]) for node in nodes],
    )
