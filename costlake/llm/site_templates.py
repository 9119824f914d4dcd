"""Extract the main text of web pages by removing boilerplate that recurs across pages of the same host.

One pass hashes the element subtrees of every page, and Spark counts them per host. Recurring subtrees are kept in a
DataFrame. Extraction joins each page's hashes to it and removes the matches, so the HTML is shuffled at most once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from costlake.llm.columns import null_to_empty, url_host
from costlake.llm.html_tree import Page
from costlake.llm.joins import lookup_join
from costlake.llm.main_text import content_digest, extract_main_text, subtree_digests
from costlake.llm.tasks import iter_chunks, with_arrow_batch_limit
from costlake.sources.folders import materialize


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number (``pages``) and fraction (``share``) of a host's pages that a subtree must appear on."""

    pages: int
    share: float


MIN_RECURRING_PAGES = 3
SITEWIDE_THRESHOLD = RecurrenceThreshold(pages=8, share=0.9)


def learn_templates(
    pages: DataFrame,
    min_pages: int = MIN_RECURRING_PAGES,
    sitewide: RecurrenceThreshold = SITEWIDE_THRESHOLD,
) -> DataFrame:
    """Return each ``host`` and ``subtree`` digest found on at least ``min_pages`` pages, with a ``sitewide`` flag.

    Pages are deduplicated by content so that a copied article is not mistaken for a template. Pages whose URL is null
    or has no host are ignored.
    """
    with_host = _with_host(pages).filter(col("host") != "").select("host", "html")
    hashed = materialize(
        with_host.mapInArrow(
            _hash_subtrees, "host string, content long, subtrees array<long>"
        )
    )
    deduplicated = hashed.groupBy("host", "content").agg(
        F.min("subtrees").alias("subtrees")
    )
    counts = (
        deduplicated.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    pages_per_host = hashed.groupBy("host").agg(
        count_distinct("content").alias("host_pages")
    )
    recurring = lookup_join(
        counts.filter(col("count") >= min_pages),
        pages_per_host,
        ["host"],
        spread_by="subtree",
    )
    is_sitewide = col("count") >= greatest(
        sitewide.share * col("host_pages"), lit(sitewide.pages)
    )
    return recurring.select("host", "subtree", is_sitewide.alias("sitewide"))


def extract_text(
    pages: DataFrame, templates: DataFrame, use_markup: bool = True
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, ``n_chars`` and the character count removed per step.

    Template subtrees are removed first (``template_chars``). With ``use_markup``, content marked up as boilerplate or
    located outside the article is removed next (``markup_chars``); see ``extract_main_text``. Blocks are joined with a
    single space. Null or empty HTML yields an empty string; malformed HTML yields roughly what a browser would show.
    """
    # Pages of the same host whose hashes collide also get each other's templates, which is harmless.
    keyed = _with_host(pages).withColumn("page", xxhash64("page_id", "url", "html"))
    joined = lookup_join(keyed, _templates_by_page(keyed, templates), ["host", "page"])
    template_cols = (
        coalesce(name, array()).alias(name) for name in ("recurring", "sitewide")
    )
    schema = "page_id long, url string, text string, n_chars long, template_chars long, markup_chars long"

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html"):
            rows = zip(
                *(chunk[name].to_pylist() for name in ("html", "recurring", "sitewide"))
            )
            results = (
                extract_main_text(Page(html), set(recurring), set(sitewide), use_markup)
                for html, recurring, sitewide in rows
            )
            texts, template_chars, markup_chars = zip(*results)
            columns = [
                chunk["page_id"],
                chunk["url"],
                texts,
                list(map(len, texts)),
                template_chars,
                markup_chars,
            ]
            yield pa.record_batch(
                columns,
                ["page_id", "url", "text", "n_chars", "template_chars", "markup_chars"],
            )

    return joined.select("page_id", "url", "html", *template_cols).mapInArrow(
        extract_batches, schema
    )


def _with_host(pages: DataFrame) -> DataFrame:
    html = make_valid_utf8(null_to_empty("html")).alias("html")
    host = url_host(col("url")).alias("host")
    return with_arrow_batch_limit(pages).select(
        col("page_id").cast("long"), "url", host, html
    )


def _hash_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        pages = map(Page, chunk["html"].to_pylist())
        content_hashes, subtree_hashes = zip(
            *((content_digest(page), sorted(subtree_digests(page))) for page in pages)
        )
        columns = [
            chunk["host"],
            pa.array(content_hashes, pa.int64()),
            pa.array(subtree_hashes, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["host", "content", "subtrees"])


def _templates_by_page(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect the ``recurring`` subtrees of each ``host`` and ``page``, and the subset that is ``sitewide``."""
    with_host = pages.filter(col("host") != "").select("host", "page", "html")
    hashed = materialize(
        with_host.mapInArrow(
            _list_subtrees, "host string, page long, subtrees array<long>"
        )
    )
    page_subtrees = hashed.select("host", "page", explode("subtrees").alias("subtree"))
    matches = lookup_join(
        page_subtrees, templates, ["host", "subtree"], spread_by="page", how="inner"
    )
    return matches.groupBy("host", "page").agg(
        collect_set("subtree").alias("recurring"),
        collect_set(when(col("sitewide"), col("subtree"))).alias("sitewide"),
    )


def _list_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        digests = [
            sorted(subtree_digests(Page(html))) for html in chunk["html"].to_pylist()
        ]
        yield chunk.select(["host", "page"]).append_column(
            "subtrees", pa.array(digests, pa.list_(pa.int64()))
        )
