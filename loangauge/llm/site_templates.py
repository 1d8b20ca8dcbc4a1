"""Extract the main text from web pages by removing each site's boilerplate template.

Menus, banners and footers are detected by their repetition across a host's pages, regardless of how they
are named. The first pass hashes every block's subtree and counts the hashes per host; the second removes
recurring subtrees. Only hashes are shuffled for the count.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.llm.batches import map_texts
from loangauge.llm.frames import pack_row, to_valid_text, unpack_row
from loangauge.llm.html_tree import BLOCK_TAGS, parse
from loangauge.llm.main_text import Page
from loangauge.operators.joins import lookup_join
from loangauge.session import materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"

# Emitted once per page, so its count is the host's page count. Real fingerprints are never negative.
PAGE_COUNT_SENTINEL = -1


def learn_site_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.02,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Build a ``template`` per ``host`` that maps each recurring subtree to the fraction of pages containing it.

    A subtree is recurring if it appears on at least ``min_pages`` pages and at least ``min_share`` of the host's
    pages, which bounds a template at ``1 / min_share`` times the host's average page size. Pages with identical
    fingerprints are deduplicated, and pages without a host are ignored.
    """
    fingerprints = map_texts(
        to_valid_text("html"), _compute_fingerprints, "array<long>"
    )
    counts_df = materialize(
        pages.select(_extract_host(url).alias("host"), F.col(html).alias("html"))
        .filter("host != ''")
        .select("host", fingerprints.alias("subtrees"))
        .distinct()
        .select("host", F.explode_outer("subtrees").alias("fingerprint"))
        .groupBy("host", "fingerprint")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    is_total = F.col("fingerprint") == PAGE_COUNT_SENTINEL
    host_totals_df = counts_df.filter(is_total).select(
        "host", F.col("pages").alias("host_pages")
    )
    return (
        lookup_join(counts_df.filter(~is_total), host_totals_df, ["host"])
        .withColumn("share", F.col("pages") / F.col("host_pages"))
        .filter(F.col("share") >= min_share)
        .groupBy("host")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("fingerprint", "share"))).alias(
                "template"
            )
        )
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    sitewide_share: float = 0.8,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add each page's article as ``text``, with one block per line and character references decoded.

    ``templates`` is the output of ``learn_site_templates`` and is learned from ``pages`` by default. Recurring
    subtrees are removed. Because articles can also share sentences, a paragraph inside the article is removed
    only if it appears on at least ``sitewide_share`` of the host's pages. Boilerplate that varies between pages,
    such as ads and reader comments, is detected from its markup, as is all boilerplate on hosts with few pages.

    Null or empty HTML yields empty text, and a null URL falls back to markup alone. Ties between candidate
    articles go to the first. Pages are parsed in full regardless of length or depth, and duplicate rows are
    retained. Other columns are preserved, and empty input returns an empty DataFrame.
    """

    def extract_batch(
        hosts: pa.Array, sources: pa.Array, templates: pa.Array
    ) -> pa.Array:
        template_cache, texts = {}, []
        for host, source, template in zip(hosts.to_pylist(), sources, templates):
            if host not in template_cache:
                template_cache[host] = dict(template.as_py() or ())
            texts.append(
                Page(
                    parse(source.as_py()), template_cache[host], sitewide_share
                ).main_text()
            )
        return pa.array(texts, pa.string())

    if templates is None:
        templates = learn_site_templates(pages, url=url, html=html)
    joined_df = lookup_join(
        pack_row(pages, host=_extract_host(url)), templates, ["host"]
    )
    return unpack_row(
        joined_df,
        text=F.arrow_udf(extract_batch, "string")(
            "host", to_valid_text(F.col("row")[html]), "template"
        ),
    )


def _extract_host(url: str) -> Column:
    return F.lower(F.regexp_extract(to_valid_text(url), HOST_PATTERN, 1))


def _compute_fingerprints(sources: list[str]) -> pa.Array:
    def fingerprint_page(source: str) -> list[int]:
        root, *elements = parse(source)
        block_fingerprints = {
            element.fingerprint
            for element in elements
            if element.size and element.tag in BLOCK_TAGS
        }
        return sorted({PAGE_COUNT_SENTINEL, root.fingerprint, *block_fingerprints})

    return pa.array(map(fingerprint_page, sources), pa.list_(pa.int64()))
