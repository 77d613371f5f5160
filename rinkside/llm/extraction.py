"""Extract the main text of web pages by removing each site's template.

Every element is hashed, with and without its text, and the hashes are counted per host. Those that
recur across many of a host's pages form its template. Pages are parsed once to count and again to
extract, which is cheaper than persisting every parsed page between the two passes.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.llm.article import SiteTemplate, extract_article_text, page_hashes
from rinkside.llm.batches import Columns, map_texts
from rinkside.llm.frames import aggregate_by_key, sanitize_text
from rinkside.llm.markup import Page
from rinkside.session import MAX_BROADCAST_ROWS, materialize

# Captures the host of a URL, excluding the scheme, user info, "www." and port.
HOST = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and fraction of a host's pages on which a subtree must appear."""

    pages: int
    share: float


def extract_main_text(
    pages: DataFrame,
    recurring: RecurrenceThreshold = RecurrenceThreshold(3, 0.02),
    sitewide: RecurrenceThreshold = RecurrenceThreshold(5, 0.6),
    well_known_pages: int = 30,
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` from each row's `html`, one block per line.

    The article is the page minus its host's template: `recurring` subtrees (article paragraphs only
    if they are `sitewide`), and elements whose text varies but whose structure or slot recurs.
    Markup identifying menus, ads and comments is enough on its own to remove them only on hosts
    with fewer than `well_known_pages` pages. Scripts, styles and hidden text are removed, character
    references are decoded, and whitespace within a block is collapsed to a single space.

    Pages with the same article, such as duplicate rows, count once per host, but each gets an
    output row. A null, empty or textless page produces an empty text, and long pages are never
    truncated. A page without a host has no template. Extra columns are ignored, and empty input
    gives an empty result.
    """
    hostname = F.regexp_extract(F.lower(F.col("url").cast("string")), HOST, 1)
    pages_with_host = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.when(hostname != "", F.xxhash64(hostname)).alias("host"),
        sanitize_text("html").alias("text"),
    )
    templates = materialize(build_site_templates(pages_with_host, recurring, sitewide))
    if (
        templates.agg(F.sum(F.size("recurring"))).first()[0] or 0
    ) <= MAX_BROADCAST_ROWS:
        templates = F.broadcast(templates)
    is_well_known = F.zeroifnull("pages") >= well_known_pages
    joined = pages_with_host.join(templates, "host", "left").withColumn(
        "is_well_known", is_well_known
    )
    return map_texts(
        joined, _extract_articles, "page_id bigint, url string, text string"
    )


def build_site_templates(
    pages_with_host: DataFrame,
    recurring: RecurrenceThreshold,
    sitewide: RecurrenceThreshold,
) -> DataFrame:
    """Return the page count and the `recurring` and `sitewide` hashes per `host` with a template.

    Regardless of a host's page count, the list length is bounded by its mean number of hashes per
    page divided by `recurring.share`.
    """
    hashed = map_texts(
        pages_with_host.select("host", "text").dropna(subset="host"),
        _hash_subtrees,
        "host bigint, article bigint, subtrees array<bigint>",
    )
    occurrences = materialize(
        hashed.select(
            "host", "article", F.explode("subtrees").alias("subtree")
        ).distinct()
    )
    page_counts = aggregate_by_key(
        occurrences.select("host", "article").distinct(),
        "host",
        F.count("*").alias("pages"),
    )

    def meets_threshold(threshold: RecurrenceThreshold) -> Column:
        return F.col("count") >= F.greatest(
            F.lit(threshold.pages), threshold.share * F.col("pages")
        )

    # Materialize so the join can split a skewed host before its few frequent subtrees are collected.
    subtree_counts = (
        occurrences.groupBy("host", "subtree")
        .count()
        .filter(F.col("count") >= recurring.pages)
    )
    frequent = materialize(
        subtree_counts.join(page_counts, "host").filter(meets_threshold(recurring))
    )
    return frequent.groupBy("host").agg(
        F.max("pages").alias("pages"),
        F.collect_list("subtree").alias("recurring"),
        F.collect_list(F.when(meets_threshold(sitewide), F.col("subtree"))).alias(
            "sitewide"
        ),
    )


def _hash_subtrees(batch: pa.RecordBatch) -> Columns:
    pages = map(Page, batch["text"].to_numpy(zero_copy_only=False))
    return batch["host"], *map(list, zip(*map(page_hashes, pages), strict=True))


def _extract_articles(batch: pa.RecordBatch) -> Columns:
    templates, texts = {}, []
    pages = zip(batch["host"].to_pylist(), batch["text"].to_pylist(), strict=True)
    for row, (host, html) in enumerate(pages):
        if host not in templates:
            recurring, sitewide, is_well_known = (
                batch[field][row].as_py() for field in SiteTemplate._fields
            )
            templates[host] = SiteTemplate(
                set(recurring or ()), set(sitewide or ()), is_well_known
            )
        texts.append(extract_article_text(Page(html), templates[host]))
    return batch["page_id"], batch["url"], texts
