"""Extract the main text of web pages using wrapper induction over pages from the same host.

Each page contributes to the wrapper used to extract it. Pages are compressed and shuffled once into single-host
groups of bounded size. A large host is split into many groups, each of which induces its own wrapper and receives
the hashes of its texts that are boilerplate across the whole host.
"""

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from cohort_release.llm.dom import parse
from cohort_release.llm.frames import map_texts, build_output_schema
from cohort_release.llm.host_templates import fingerprint_pages, find_template_texts
from cohort_release.llm.wrappers import main_texts
from cohort_release.operators.joins import Lookup, prefilter_by_keys
from cohort_release.session import stored

# Target number of pages per wrapper induction group. Groups hold fewer pages if they would exceed GROUP_BYTES.
GROUP_PAGES = 64
GROUP_BYTES = 16 * 1024**2

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_texts(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Return each row's ``key``, ``url`` and article ``text``, with one block per line.

    Character references are decoded and whitespace within a block is collapsed. Null or empty HTML yields empty
    text, and malformed markup is parsed on a best-effort basis. A page with no host, or whose host has no other
    distinct pages, is extracted from its own markup alone. Keys may be null, duplicate rows are preserved, and
    other columns are ignored.
    """
    host = coalesce(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))
    rows = pages.select(
        col(key).alias("key"),
        col(url).alias("url"),
        host.alias("host"),
        col(html).alias("html"),
    )
    load = greatest(count("*") / GROUP_PAGES, F.sum(octet_length("html")) / GROUP_BYTES)
    large_hosts = stored(
        rows.groupBy("host").agg(ceil(load).alias("groups")).filter("groups > 1"),
        "large-hosts",
    )

    rows = rows.withColumn("draw", xxhash64("key", "url", "html"))
    group_counts = Lookup(large_hosts, "host")

    def assign_groups(df: DataFrame, how: str) -> DataFrame:
        group = pmod("draw", coalesce("groups", lit(1)))
        return (
            group_counts.join(df, how).withColumn("group", group).drop("draw", "groups")
        )

    large_host_pages = prefilter_by_keys(
        rows.filter("host != ''"), large_hosts.select("host")
    )
    template = find_template_texts(
        assign_groups(fingerprint_pages(large_host_pages, ["host", "draw"]), "inner")
    )
    compressed = assign_groups(
        map_texts(
            rows,
            ["key", "url", "host", "draw"],
            "html",
            _compress_pages,
            "packed binary",
        ),
        "left",
    )
    groups = compressed.groupBy("host", "group").cogroup(
        template.groupBy("host", "group")
    )
    return groups.applyInArrow(
        _extract_group_texts, build_output_schema(rows, ["key", "url"], "text string")
    ).toDF(key, url, "text")


def _compress_pages(pages: pa.Array) -> list[pa.Array]:
    contents = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [pa.array(map(zstandard.ZstdCompressor().compress, contents), pa.binary())]


def _extract_group_texts(group: pa.Table, template: pa.Table) -> pa.Table:
    host_template = dict(
        zip(template["text"].to_pylist(), template["is_constant"].to_pylist())
    )
    contents = map(zstandard.ZstdDecompressor().decompress, group["packed"].to_pylist())
    trees = [parse(content.decode(errors="replace")) for content in contents]
    sites = [trees] if group["host"][0].as_py() else [[tree] for tree in trees]
    texts = pa.array(
        [text for site in sites for text in main_texts(site, host_template)],
        pa.string(),
    )
    return pa.table([group["key"], group["url"], texts], ["key", "url", "text"])
