"""Detect boilerplate that is only visible at host level: notices among a few large pages, and large ad rotations.

Slots are identified by DOM path, and texts by a hash of the text and its path, so no raw text is shuffled.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from cohort_release.llm.dom import PROSE_TAGS, Node, parse
from cohort_release.llm.frames import map_texts
from cohort_release.llm.wrappers import (
    CONSTANT_TEXT_THRESHOLD,
    MIN_PROSE_SUPPORT,
    ROTATING_TEXT_THRESHOLD,
    digest,
    hash_node_paths,
    iter_text_nodes,
    extract_title,
)
from cohort_release.operators.joins import join_lookup
from cohort_release.session import stored

# Table cells, list items and code have few distinct values, which recur on a large host without being ads.
_NON_BOILERPLATE_TAGS = PROSE_TAGS - {"p"} | {"td", "th"}

_PAGE_FINGERPRINT_SCHEMA = "page long, title long, blocks array<struct<slot long, text long, size long, is_first boolean, may_rotate boolean>>"


def fingerprint_pages(pages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return ``keep_columns`` plus hashes of the content, title and text blocks of each page's ``html``."""
    return map_texts(
        pages, keep_columns, "html", _fingerprint_batch, _PAGE_FINGERPRINT_SCHEMA
    )


def find_template_texts(fingerprints: DataFrame) -> DataFrame:
    """Return, per ``host`` and ``group``, the ``text`` hashes that are boilerplate across the whole host.

    ``is_constant`` distinguishes constant text from rotating content such as ads.
    """
    blocks = stored(fingerprints, "page-blocks").select(
        "host", "group", "page", "title", inline("blocks")
    )
    occurrences = stored(_count_slot_texts(blocks), "sightings")

    # Texts that occur only once have a null hash here and are counted together.
    support = F.sum(when(col("text").isNull(), col("count")).otherwise(1)).alias(
        "witnesses"
    )
    text_counts = stored(
        occurrences.groupBy("host", "slot", "text", "may_rotate").agg(support),
        "text-counts",
    )
    is_recurring = col("text").isNotNull() & (col("witnesses") > 1)
    recurring_share = (
        F.sum(when(is_recurring, col("witnesses"))) / F.sum("witnesses")
    ).alias("recurring_share")
    slots = occurrences.groupBy("host", "slot").agg(
        count_distinct("witness").alias("pages")
    )
    slots = slots.filter(col("pages") >= MIN_PROSE_SUPPORT)
    slots = stored(
        slots.join(
            text_counts.groupBy("host", "slot").agg(recurring_share), ["host", "slot"]
        ),
        "slot-counts",
    )

    is_constant = col("witnesses") >= greatest(
        lit(MIN_PROSE_SUPPORT), CONSTANT_TEXT_THRESHOLD * col("pages")
    )
    is_rotating = col("may_rotate") & (
        col("recurring_share") >= ROTATING_TEXT_THRESHOLD
    )
    template = join_lookup(
        text_counts.filter(is_recurring), slots, ["host", "slot"]
    ).filter(is_constant | is_rotating)
    template = stored(
        template.select("host", "text", is_constant.alias("is_constant")), "template"
    )
    return join_lookup(
        blocks.select("host", "group", "text"), template, ["host", "text"]
    ).distinct()


def _count_slot_texts(blocks: DataFrame) -> DataFrame:
    """Count each slot's texts per canonical page (``witness``), the page where most of a page's text first appears.

    Duplicates and near-duplicates therefore share a canonical page. Text that always fills its slot, across
    different titles, is ignored when detecting duplicates.
    """
    text_stats = blocks.groupBy("host", "slot", "text").agg(
        count("*").alias("found"),
        F.min("page").alias("source"),
        (F.min("title") != F.max("title")).alias("spans_titles"),
    )
    slot_counts = (
        blocks.filter("is_first")
        .groupBy("host", "slot")
        .agg(count("*").alias("filled"))
        .filter("filled > 1")
    )
    repeated_texts = join_lookup(
        text_stats.filter("found > 1"),
        stored(slot_counts, "filled-slots"),
        ["host", "slot"],
    )
    is_fixed = (col("spans_titles") & (col("found") == col("filled"))).alias("is_fixed")
    repeated_texts = stored(
        repeated_texts.select("host", "text", "source", is_fixed), "repeated-texts"
    )
    blocks = join_lookup(blocks, repeated_texts, ["host", "text"], "left")

    content_blocks = blocks.filter("is_fixed IS NOT TRUE").withColumn(
        "source", coalesce("source", "page")
    )
    sources = content_blocks.groupBy("host", "page", "source").agg(
        F.sum("size").alias("size")
    )
    canonical = sources.groupBy("host", "page").agg(
        F.max(struct("size", "source"))["source"].alias("witness")
    )
    blocks = join_lookup(
        blocks,
        stored(canonical.filter("witness != page"), "near-copies"),
        ["host", "page"],
        "left",
    )
    text = when(col("source").isNotNull(), col("text")).alias("text")
    return blocks.groupBy(
        "host", "slot", text, "may_rotate", coalesce("witness", "page").alias("witness")
    ).count()


def _fingerprint_batch(pages: pa.Array) -> list[pa.Array]:
    page_hashes, title_hashes, blocks = [], [], []
    for markup in pages.cast(pa.large_binary()).fill_null(b"").to_pylist():
        page = parse(markup.decode(errors="replace"))
        blocks.append(_fingerprint_blocks(page))
        page_hashes.append(digest(str([block[1] for block in blocks[-1]])))
        title_hashes.append(
            digest(title) if (title := extract_title(page)) else page_hashes[-1]
        )
    fields = [(name, pa.int64()) for name in ("slot", "text", "size")]
    block_type = pa.struct(
        [*fields, ("is_first", pa.bool_()), ("may_rotate", pa.bool_())]
    )
    return [
        pa.array(page_hashes, pa.int64()),
        pa.array(title_hashes, pa.int64()),
        pa.array(blocks, pa.list_(block_type)),
    ]


def _fingerprint_blocks(page: Node) -> list[tuple[int, int, int, bool, bool]]:
    paths, blocks = hash_node_paths(page), []
    for node, weight in iter_text_nodes(page):
        may_rotate = node.tag not in _NON_BOILERPLATE_TAGS and (
            node.tag != "p" or bool(node.words)
        )
        for index, text in enumerate(dict.fromkeys(text for _, text in node.blocks)):
            blocks.append(
                (
                    paths[node],
                    digest(text, paths[node]),
                    round(len(text) * weight),
                    not index,
                    may_rotate,
                )
            )
    return blocks
