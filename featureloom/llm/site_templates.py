"""Main text extraction from web pages by removing site templates and boilerplate.

The subtrees of every page are hashed and counted per host, and those that recur on many of a
host's pages are removed. Frequency counts cannot detect content that varies between pages, such as
ads and reader comments, or templates on hosts with few pages. Elements whose markup identifies
them as boilerplate are therefore removed as well.
"""

import re
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    lit,
    when,
)
from xxhash import xxh3_64_intdigest

from featureloom.llm.arrays import split_batches
from featureloom.llm.html_outline import BLOCK_TAGS, PROSE_TAGS, Element, Outline
from featureloom.llm.steps import broadcast_if_small, stored, text_bytes
from featureloom.llm.url_filter import url_host

# Tags and class, id or role keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript select svg template".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsor sponsored "
    "subscribe".split()
)
# Boilerplate markers that can also appear on page-level layout wrappers.
_LAYOUT_MARKERS = frozenset("ads form sidebar".split())

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_ATTRIBUTE_WORD_PATTERN = re.compile("[a-z]+")
# Sentinel signature added to every page, so the same aggregation also counts pages per host.
_PAGE = -1
_BATCH_BYTES = 1 << 20


class RecurrenceThreshold(NamedTuple):
    """Minimum number and fraction of a host's pages on which a subtree must occur."""

    pages: int
    share: float


def find_templates(
    pages_df: DataFrame,
    layout: RecurrenceThreshold = RecurrenceThreshold(3, 0.2),
    prose: RecurrenceThreshold = RecurrenceThreshold(8, 0.9),
) -> DataFrame:
    """Return the subtree signatures that meet the `layout` and `prose` thresholds for each `host`.

    Paragraphs and everything inside an article use the stricter `prose` threshold, since articles
    can legitimately share a sentence. Pages with the same article count once, so duplicates are not
    mistaken for templates. The number of signatures per host is at most its average subtree count
    per page divided by the threshold's `share`.
    """

    def extract_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", _BATCH_BYTES):
            article_hashes, subtrees = [], []
            for outline in _parse_outlines(batch):
                article_hashes.append(xxh3_64_intdigest(main_text(outline)[0]) >> 1)
                signatures = {
                    element.signature
                    for element in outline.elements
                    if element.tag in BLOCK_TAGS
                }
                subtrees.append([_PAGE, *signatures])
            yield pa.record_batch(
                {"host": batch["host"], "article": article_hashes, "subtrees": subtrees}
            )

    counts_df = (
        _with_hosts(pages_df)
        .filter(col("host") != "")
        .select("host", "html")
        .mapInArrow(
            extract_signatures, "host string, article long, subtrees array<long>"
        )
        .select("host", "article", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count_distinct("article").alias("n"))
    )
    counts_df = stored(
        counts_df.filter(col("n") >= min(layout.pages, prose.pages)), "subtree-counts"
    )
    hosts_df = counts_df.filter(col("subtree") == _PAGE).select(
        "host", col("n").alias("n_pages")
    )

    def collect_recurring(threshold: RecurrenceThreshold) -> Column:
        meets_threshold = col("n") >= greatest(
            lit(threshold.pages), threshold.share * col("n_pages")
        )
        return collect_list(when(meets_threshold, col("subtree")))

    templates_df = counts_df.filter(col("subtree") != _PAGE).join(
        broadcast_if_small(hosts_df), "host"
    )
    templates_df = templates_df.groupBy("host").agg(
        collect_recurring(layout).alias("layout"),
        collect_recurring(prose).alias("prose"),
    )
    return stored(templates_df, "templates")


def extract_main_text(pages_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return page_id, url, `text` and `n_templates` (template subtrees removed) for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by blank lines. Null or empty HTML produces empty text. No template applies to a page whose URL
    is null or has no host. Duplicate rows and rows with null ids are preserved. Empty input returns
    no rows. Other columns are ignored.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", _BATCH_BYTES):
            layout, prose = (
                (set(signatures or ()) for signatures in batch[name].to_pylist())
                for name in ("layout", "prose")
            )
            texts, counts = zip(*map(main_text, _parse_outlines(batch), layout, prose))
            columns = {"text": list(texts), "n_templates": list(counts)}
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"]} | columns
            )

    joined_df = _with_hosts(pages_df).join(
        broadcast_if_small(templates_df), "host", "left"
    )
    return joined_df.mapInArrow(
        extract, "page_id long, url string, text string, n_templates long"
    )


def _with_hosts(pages_df: DataFrame) -> DataFrame:
    host = url_host("url").alias("host")
    html = text_bytes("html").alias("html")
    return pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), host, html
    )


def _parse_outlines(batch: pa.RecordBatch) -> Iterator[Outline]:
    return (
        Outline(page.decode(errors="replace")) for page in batch["html"].to_pylist()
    )


def main_text(
    outline: Outline, layout: Collection[int] = (), prose: Collection[int] = ()
) -> tuple[str, int]:
    """Return the page text without templates or boilerplate, and the template subtree count."""
    boilerplate = _find_boilerplate(outline)
    if not (articles := _find_articles(outline, boilerplate)):
        boilerplate = _exclude_page_wrappers(outline, boilerplate)
    start = min((article.start for article in articles), default=0)
    stop = max((article.stop for article in articles), default=len(outline.pieces))

    def in_article(element: Element) -> bool:
        return bool(articles) and start <= element.start < stop

    def contains_article(element: Element) -> bool:
        return bool(articles) and element.start <= start and stop <= element.stop

    templates = [
        element
        for element in outline.elements
        if element.signature
        in (prose if element.tag in PROSE_TAGS or in_article(element) else layout)
        and not contains_article(element)
    ]
    # Keep headers inside an article: they hold the article's title rather than the site's.
    boilerplate = [
        element
        for element in boilerplate
        if not contains_article(element)
        and not (in_article(element) and _boilerplate_markers(element) == {"header"})
    ]
    removed_spans = [
        (element.start, element.stop) for element in templates + boilerplate
    ]
    return outline.text([(0, start), *removed_spans, (stop, len(outline.pieces))]), len(
        templates
    )


def _find_boilerplate(outline: Outline) -> list[Element]:
    """Return elements with boilerplate markers, ignoring syntax-highlighting spans inside code."""
    code_elements = (
        element for element in outline.elements if element.tag in ("code", "pre")
    )
    in_code = _coverage_mask(
        outline, [(element.start + 1, element.stop) for element in code_elements]
    )
    return [
        element
        for element in outline.elements
        if _boilerplate_markers(element)
        and not (element.tag == "span" and in_code[element.start])
    ]


def _boilerplate_markers(element: Element) -> set[str]:
    markers = {element.tag} & BOILERPLATE_TAGS
    if element.attributes and element.tag not in ("body", "html", "main"):
        for attribute, value in _ATTRIBUTE_PATTERN.findall(element.attributes.lower()):
            # Skip heading ids, which are link anchors derived from the heading text.
            if not (attribute == "id" and element.tag in _HEADINGS):
                markers |= BOILERPLATE_KEYWORDS.intersection(
                    _ATTRIBUTE_WORD_PATTERN.findall(value)
                )
    return markers


def _coverage_mask(outline: Outline, spans: Iterable[tuple[int, int]]) -> bytearray:
    """Return a mask of the outline pieces covered by `spans`, which must be nested or disjoint."""
    mask, max_stop = bytearray(len(outline.pieces)), 0
    for start, stop in sorted(spans):
        if stop > max_stop:
            mask[start:stop], max_stop = b"\1" * (stop - start), stop
    return mask


def _count_page_chars(outline: Outline) -> int:
    return sum(len(piece.strip()) for piece in outline.pieces if piece)


def _exclude_page_wrappers(
    outline: Outline, boilerplate: list[Element]
) -> list[Element]:
    """Exclude wrappers (e.g. a form or has-sidebar class) containing an h1 and most of the page."""
    n_chars = _count_page_chars(outline)
    h1_starts = sorted(
        element.start for element in outline.elements if element.tag == "h1"
    )

    def is_wrapper(element: Element) -> bool:
        return (
            2 * element.n_chars > n_chars
            and _boilerplate_markers(element) <= _LAYOUT_MARKERS
            and bisect_left(h1_starts, element.start)
            < bisect_left(h1_starts, element.stop)
        )

    return [element for element in boilerplate if not is_wrapper(element)]


def _find_articles(outline: Outline, boilerplate: list[Element]) -> list[Element]:
    """Return the `article` elements outside boilerplate, falling back to `main` elements.

    If there are none, boilerplate containing most of the page, such as a page-wide form, is treated
    as a wrapper and searched as well.
    """
    n_chars = _count_page_chars(outline)
    for excluded in (
        boilerplate,
        [element for element in boilerplate if 2 * element.n_chars <= n_chars],
    ):
        excluded_mask = _coverage_mask(
            outline, [(element.start, element.stop) for element in excluded]
        )
        for tag in ("article", "main"):
            matches = [
                element
                for element in outline.elements
                if element.tag == tag and not excluded_mask[element.start]
            ]
            if matches:
                return matches
    return []
