"""Extract the main text of web pages by removing the template shared by a site's pages.

The first pass fingerprints every element subtree and counts the pages per host that contain each
fingerprint. The second pass removes the recurring subtrees. Parsing twice is cheaper than
shuffling the pages, since only the fingerprints need to be shuffled.

Ads and user comments vary between pages, and a host with few pages has no detectable template, so
anything that a page's markup identifies as outside the article is also removed.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    explode,
    length,
    sort_array,
    when,
    xxhash64,
)

from swellcast.llm.hashing import iter_utf8_texts
from swellcast.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADLINE,
    MAIN,
    Page,
    Subtree,
    parse_page,
)
from swellcast.llm.joins import lookup_join
from swellcast.llm.urls import url_host
from swellcast.runtime import materialize


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum page frequency for a subtree to count as part of its host's template."""

    min_pages: int = 3
    min_share: float = 0.01
    """Kept low because a site's menus and notices often differ between sections."""
    min_share_in_article: float = 0.8
    """Replaces ``min_share`` for subtrees inside the article, because articles quote each other."""


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, along with ``n_chars`` and ``n_template_blocks``.

    The text consists of the remaining blocks, one per line, with character references decoded and
    whitespace collapsed. ``n_template_blocks`` counts the blocks that match the host's template.

    Null or empty pages yield empty text. Long, deeply nested and malformed pages are parsed in
    full. No template is applied if the URL is null or has no host. Identical pages are counted
    once, so duplicate rows each keep their text. Thresholds are inclusive. Empty input yields empty
    output, and existing columns with the output names are overwritten.
    """
    host = url_host(F.col(url_column))
    html = F.col(html_column)
    templates = find_templates(
        pages.select(host.alias("host"), html.alias("html")), thresholds
    )
    extract_udf = arrow_udf(_extract_text_batch, "text string, n_template_blocks long")

    def build_output_columns(template: Column) -> dict[str, Column]:
        result = extract_udf(html, template["common"], template["constant"])
        return {name: result[name] for name in ("text", "n_template_blocks")}

    extracted = lookup_join(
        pages, host, templates, build_output_columns, spread=xxhash64(url_column, html)
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def find_templates(pages: DataFrame, thresholds: TemplateThresholds) -> DataFrame:
    """Return the template fingerprints for each host, with the host in the ``key`` column.

    The sorted arrays ``common`` and ``constant`` hold the fingerprints that meet ``min_share`` and
    those that also meet ``min_share_in_article``. Regardless of a host's page count, their length
    is bounded by its average number of subtrees per page divided by the share threshold.
    """
    fingerprint_udf = arrow_udf(_compute_fingerprints, "array<long>")
    fingerprinted = pages.filter("host != ''").select(
        "host",
        xxhash64("html").alias("page"),
        fingerprint_udf("html").alias("fingerprints"),
    )
    distinct_pages = materialize(fingerprinted.distinct(), "page-fingerprints")
    host_page_counts = distinct_pages.groupBy(F.col("host").alias("key")).agg(
        count("*").alias("pages")
    )
    recurring = (
        distinct_pages.select("host", explode("fingerprints").alias("fingerprint"))
        .groupBy("host", "fingerprint")
        .agg(count("*").alias("pages"))
        .filter(F.col("pages") >= thresholds.min_pages)
    )
    shares = lookup_join(
        recurring,
        F.col("host"),
        materialize(host_page_counts, "host-sizes"),
        lambda host: {"share": F.col("pages") / host["pages"]},
        spread=F.col("fingerprint"),
    )
    template_columns = {
        "common": F.col("fingerprint"),
        "constant": when(
            F.col("share") >= thresholds.min_share_in_article, F.col("fingerprint")
        ),
    }
    templates = (
        shares.filter(F.col("share") >= thresholds.min_share)
        .groupBy(F.col("host").alias("key"))
        .agg(
            *(
                sort_array(collect_list(col)).alias(name)
                for name, col in template_columns.items()
            )
        )
    )
    return materialize(templates, "templates")


def main_text(
    page: Page, common: ArrayLike = (), constant: ArrayLike = ()
) -> tuple[str, int]:
    """Return a page's text without template or boilerplate, and its template block count.

    ``common`` and ``constant`` are the host's sorted fingerprints from :func:`find_templates`.
    """
    is_content = ~_block_mask(page, _boilerplate_subtrees(page))
    is_common = _block_mask(page, _subtrees_with_fingerprint(page, common))
    is_headline = is_content & _block_mask(page, _subtrees_with_role(page, HEADLINE))
    is_article = is_content & _marked_article_mask(page, is_headline)
    if is_article.any():
        is_content = is_article
    else:
        is_content = _remove_navigation(page, is_content, is_headline)
        is_specific = is_content & ~is_common
        if (is_headline & is_specific).any() and (
            container := _find_main_container(
                page, is_specific, is_headline & is_specific
            )
        ):
            is_content = is_article = is_content & _block_mask(page, [container])
        else:
            is_article = is_content & _infer_article_mask(page, is_specific)
    is_template = np.where(
        is_article,
        _block_mask(page, _subtrees_with_fingerprint(page, constant)),
        is_common,
    )
    # Fall back to the article if all content is template, e.g. one article served at every URL.
    keep_mask = (
        is_content & ~is_template if (is_content & ~is_template).any() else is_article
    )
    return "\n".join(page.blocks[i].text for i in np.flatnonzero(keep_mask)), int(
        is_template.sum()
    )


def _marked_article_mask(page: Page, is_headline: np.ndarray) -> np.ndarray:
    """Return a mask of the blocks marked up as articles.

    If any article has a headline, those without one are excluded as teasers or comments.
    """
    titled, untitled = [], []
    for tree in _subtrees_with_role(page, ARTICLE):
        (titled if is_headline[tree.start : tree.end].any() else untitled).append(tree)
    return (
        _block_mask(page, titled) & ~_block_mask(page, untitled)
        if titled
        else _block_mask(page, untitled)
    )


def _remove_navigation(
    page: Page, is_content: np.ndarray, is_headline: np.ndarray
) -> np.ndarray:
    """Limit content to the main element, if any, and drop link-heavy blocks except headlines."""
    is_main = is_content & _block_mask(page, _subtrees_with_role(page, MAIN))
    is_prose = np.array([not block.is_mostly_links for block in page.blocks], bool)
    return (is_main if is_main.any() else is_content) & (is_prose | is_headline)


def _find_main_container(
    page: Page, is_specific: np.ndarray, is_anchor: np.ndarray
) -> Subtree | None:
    """Find the innermost subtree containing most of the page-specific text and an anchor block."""
    offsets = _cumulative_lengths(page, is_specific)
    for tree in page.subtrees:
        span = slice(tree.start, tree.end)
        has_most_text = 2 * (offsets[tree.end] - offsets[tree.start]) > offsets[-1]
        is_proper_subtree = tree.end - tree.start < len(page.blocks)
        if (
            has_most_text
            and is_proper_subtree
            and is_specific[span].sum() > 1
            and is_anchor[span].any()
        ):
            return tree
    return None


def _infer_article_mask(page: Page, is_specific: np.ndarray) -> np.ndarray:
    """Infer the article blocks of a page without a headline.

    Uses the main container, falling back to the range from the first to last page-specific block.
    """
    if container := _find_main_container(page, is_specific, is_specific):
        return _block_mask(page, [container])
    return (
        np.logical_or.accumulate(is_specific)
        & np.logical_or.accumulate(is_specific[::-1])[::-1]
    )


def _cumulative_lengths(page: Page, mask: np.ndarray | bool = True) -> np.ndarray:
    """Return prefix sums of block text lengths, starting at 0 and counting only ``mask`` blocks."""
    return np.append(
        0, np.cumsum(np.array([len(block.text) for block in page.blocks]) * mask)
    )


def _subtrees_with_fingerprint(
    page: Page, sorted_fingerprints: ArrayLike
) -> Iterable[Subtree]:
    fingerprints = np.array([tree.fingerprint for tree in page.subtrees], np.int64)
    lookup = np.asarray(sorted_fingerprints, np.int64)
    return compress(
        page.subtrees,
        lookup.searchsorted(fingerprints) < lookup.searchsorted(fingerprints, "right"),
    )


def _subtrees_with_role(page: Page, role: str) -> list[Subtree]:
    return [tree for tree in page.subtrees if tree.role == role]


def _boilerplate_subtrees(page: Page) -> list[Subtree]:
    """Return boilerplate subtrees, except forms and layout containers that wrap the content."""
    offsets = _cumulative_lengths(page)
    is_core = _block_mask(
        page, _subtrees_with_role(page, HEADLINE) + _subtrees_with_role(page, MAIN)
    )
    core_counts = np.append(0, is_core.cumsum())

    def wraps_content(tree: Subtree) -> bool:
        contains_core = (
            core_counts[tree.end] - core_counts[tree.start] == core_counts[-1] > 0
        )
        return (
            contains_core
            and offsets[tree.end] - offsets[tree.start] > 0.8 * offsets[-1]
        )

    return [
        tree for tree in _subtrees_with_role(page, FURNITURE) if not wraps_content(tree)
    ]


def _block_mask(page: Page, subtrees: Iterable[Subtree]) -> np.ndarray:
    mask = np.zeros(len(page.blocks), bool)
    for tree in subtrees:
        mask[tree.start : tree.end] = True
    return mask


def _parse_pages(html: pa.Array) -> Iterable[Page]:
    return (
        parse_page(source.decode(errors="replace")) for source in iter_utf8_texts(html)
    )


def _compute_fingerprints(html: pa.Array) -> pa.Array:
    fingerprints = [
        sorted({tree.fingerprint for tree in page.subtrees})
        for page in _parse_pages(html)
    ]
    return pa.array(fingerprints, pa.list_(pa.int64()))


def _extract_text_batch(
    html: pa.Array, common: pa.Array, constant: pa.Array
) -> pa.Array:
    results = [
        main_text(
            page, *(hashes.values.to_numpy() for hashes in template if hashes.is_valid)
        )
        for page, *template in zip(_parse_pages(html), common, constant)
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})
    )
