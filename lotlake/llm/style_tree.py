"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, where each node represents the same DOM branch across
pages. Text that repeats at the same position is boilerplate, and text that varies is content:

- A node's presentation importance is the entropy of its child layouts across pages.
- A block's importance is 1 minus the entropy of its distribution over the node's pages. A node's
  content importance is the mean block importance over all text in its subtree.

Both entropies use the node's page count as the logarithm base, and a single-page node has
importance 1. Entropy can't detect ads or comments that change on every page, so link text and
text that the markup identifies as boilerplate get zero importance.

The tree is never collected on one machine. It is a table of nodes, built by partial aggregation.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotlake.llm.batches import iter_chunks
from lotlake.llm.dom import Page, text_hash
from lotlake.operators.groups import (
    salted_join,
    collect_salt_bitmask,
    with_group_totals,
)
from lotlake.session import materialize_for_join

# The weight of presentation in a node's importance; content gets the remaining weight.
PRESENTATION_WEIGHT = 0.2

_HOST_PATTERN = re.compile(r"\s*(?:[^/?#]*//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)")
_LONG = pa.int64()
_FEATURE_TYPE = pa.struct(
    {"node": _LONG, "feature": _LONG, "chars": _LONG, "plain_chars": _LONG}
)
_OUTLINES_SCHEMA = pa.schema(
    {
        "page_id": _LONG,
        "layout": _LONG,
        "paths": pa.list_(pa.list_(_LONG)),
        "features": pa.list_(_FEATURE_TYPE),
    }
)
_BLOCKS_SCHEMA = pa.schema(
    {
        "page_id": _LONG,
        "url": pa.string(),
        "layout": _LONG,
        "blocks": pa.list_(pa.struct({"leaf": _LONG, "text": pa.string()})),
    }
)


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.4, min_content_share: float = 0.2
) -> DataFrame:
    """Return `page_id`, `url` and main `text` for each input row of `page_id`, `url` and `html`.

    A branch below `min_importance` is removed from all pages of its host, unless it holds at least
    `min_content_share` of the host's important text. The remaining blocks are joined by newlines,
    with character references decoded and whitespace collapsed. Null or empty HTML yields empty
    text. A page without a host is treated as its own site, and duplicate pages are counted once.
    Duplicate rows are preserved in the result, and other columns are dropped.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    outlines = materialize_for_join(
        pages.mapInArrow(_extract_outlines, from_arrow_schema(_OUTLINES_SCHEMA))
    )
    layouts = outlines.groupBy("layout", "paths").agg(collect_salt_bitmask("page_id"))
    leaves = materialize_for_join(
        layouts.withColumn("path", F.explode("paths")).drop("paths")
    )

    has_low_share = F.col("important_chars") < min_content_share * F.col("site_chars")
    boilerplate_nodes = _build_site_style_tree(outlines, leaves).where(
        (F.col("importance") < min_importance)
        & (has_low_share | (F.col("plain_chars") == 0))
    )
    removed_leaves = materialize_for_join(
        leaves.withColumn("node", F.explode("path"))
        .join(boilerplate_nodes, "node", "semi")
        .groupBy("layout", "salts")
        .agg(F.collect_set(F.element_at("path", -1)).alias("removed"))
    )

    def is_content(block: Column) -> Column:
        return F.col("removed").isNull() | ~F.array_contains("removed", block.leaf)

    blocks = pages.mapInArrow(_extract_blocks, from_arrow_schema(_BLOCKS_SCHEMA))
    return salted_join(blocks, removed_leaves, "layout", "page_id", "left").select(
        "page_id",
        "url",
        F.array_join(F.filter("blocks", is_content).text, "\n").alias("text"),
    )


def _build_site_style_tree(outlines: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the `importance` and character counts of every `node` with text in its subtree.

    If `c` of a node's `m` pages have a feature, its distribution has entropy `log(c) / log(m)`.
    The style entropy is 1 minus the mean of that value over the pages' styles.
    """
    page_count = F.col("count")
    is_style = F.col("chars") == 0
    nodes = (
        outlines.select("features")
        .distinct()
        .select(F.inline("features"))
        .groupBy(*_FEATURE_TYPE.names)
        .count()
        .groupBy("node")
        .agg(
            F.sum(F.when(is_style, page_count)).alias("pages"),
            F.sum(F.when(is_style, page_count * F.log(page_count))).alias(
                "style_spread"
            ),
            F.sum(page_count * F.col("chars")).alias("chars"),
            F.sum(page_count * F.col("plain_chars")).alias("plain_chars"),
            F.sum(page_count * F.col("plain_chars") * F.log(page_count)).alias(
                "text_spread"
            ),
        )
    )

    def weighted_entropy(spread_column: str) -> Column:
        return F.coalesce(F.try_divide(spread_column, F.log("pages")), F.lit(0.0))

    count_columns = ["chars", "plain_chars", "important_chars"]
    nodes = materialize_for_join(
        nodes.withColumns(
            {
                "presentation": 1 - weighted_entropy("style_spread") / F.col("pages"),
                "important_chars": F.round(
                    F.col("plain_chars") - weighted_entropy("text_spread")
                ),
            }
        )
    )
    branches = (
        leaves.select("path")
        .distinct()
        .join(nodes, F.element_at("path", -1) == F.col("node"))
        .select(
            F.col("path")[0].alias("site"),
            F.explode("path").alias("node"),
            *count_columns
        )
        .groupBy("site", "node")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .join(nodes.select("node", "presentation"), "node")
    )
    content = F.coalesce(F.try_divide("important_chars", "chars"), F.lit(0.0))
    importance = (
        PRESENTATION_WEIGHT * F.col("presentation")
        + (1 - PRESENTATION_WEIGHT) * content
    )
    return with_group_totals(
        branches.withColumn("importance", importance),
        ["site"],
        ["node"],
        site_chars=(F.max, "important_chars"),
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[dict, Page]]:
    """Yield each row, with a `layout` hash added, and its parsed page."""
    for row in batch.to_pylist():
        markup = row["html"] or ""
        page = Page(markup, _HOST_PATTERN.match(row["url"] or "")[1].lower() or markup)
        yield row | {
            "layout": text_hash(str([branch.key for branch in page.branches]))
        }, page


def _extract_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's leaf paths and features: branch styles (zero `chars`) and text blocks."""
    for batch in iter_chunks(batches, "html"):
        rows = []
        for row, page in _parse_pages(batch):
            styles = {
                branch.key: text_hash(str(branch.style.items()))
                for branch in page.branches
            }
            features = {(node, style, 0, 0) for node, style in styles.items()} | {
                (leaf.key, text_hash(text), len(text), plain_chars)
                for leaf, text, plain_chars in page.blocks
                if not leaf.is_furniture
            }
            paths = [branch.leaf.path for branch in page.branches if branch.leaf]
            rows.append(row | {"paths": sorted(paths), "features": sorted(features)})
        yield pa.RecordBatch.from_pylist(rows, _OUTLINES_SCHEMA)


def _extract_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "html"):
        rows = [
            row | {"blocks": [(block.leaf.key, block.text) for block in page.blocks]}
            for row, page in _parse_pages(batch)
        ]
        yield pa.RecordBatch.from_pylist(rows, _BLOCKS_SCHEMA)
