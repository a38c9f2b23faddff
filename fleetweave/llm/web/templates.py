"""Extract the main text of web pages by removing site templates and other boilerplate.

Every block element's subtree is hashed, and Spark counts the distinct pages per host and hash.
Recurring subtrees are treated as the site's template and removed, regardless of their names.
Frequency cannot detect boilerplate that varies between pages, such as reader comments, or any
boilerplate on a host with few pages. Elements that the markup identifies as boilerplate are
therefore also removed, and text is extracted from the element with most of the remaining content.
"""

from collections.abc import Callable, Iterator, Mapping, Set
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from fleetweave.llm.common.frames import materialize, text_or_empty
from fleetweave.llm.common.tasks import map_rows
from fleetweave.llm.web.outline import PROSE_TAGS, Element, Outline
from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import StagedTable, discard

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# Sentinel digest added to every page, so its count equals the host's total page count.
_WHOLE_PAGE = -1
_ROW_KEY = ["host", "row_hash"]
_MAIN_TEXT_SHARE = 2 / 3
_MENU_LINK_SHARE = 0.8
# Recurring text keeps a small weight in case a host has many near-duplicates of an article.
_RECURRING_WEIGHT = 0.02
_NON_CONTENT_TAGS = ("aside", "footer", "header", "nav")
_CELL_TAGS = ("td", "th")
_ARTICLE_CONTENT_TAGS = PROSE_TAGS | {"tr", *_CELL_TAGS}


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for template detection.

    A subtree is *recurring* if it appears on at least ``min_pages`` pages and at least
    ``min_share`` of its host's pages. The share threshold is waived at ``many_pages`` pages or
    more, because each section of a large host may have its own template.

    Articles also repeat sentences, headings and table values. A plain paragraph, heading, list,
    row or cell is therefore removed only if it is *pervasive*, meaning it also meets
    ``min_prose_pages`` and ``min_prose_share``.
    """

    min_pages: int = 3
    min_share: float = 0.05
    min_prose_pages: int = 8
    min_prose_share: float = 0.7
    many_pages: int = 200


def learn_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return the ``host``, ``digest`` and ``pervasive`` flag of each recurring subtree.

    Pages are deduplicated by main text, so an article served at many URLs is not mistaken for
    a template.
    """
    subtrees = _stage_page_subtrees(pages)
    templates = _find_recurring_subtrees(subtrees.frame, settings)
    discard(subtrees)
    return templates


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the main text from each row's full ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Blocks are joined with a single space in
    document order. If ``templates`` is omitted, it is learned from ``pages``. When articles on a
    page tie for length, the first is used.

    Null ``html`` produces an empty string. If ``url`` is null or has no host, only the page's
    markup is used. Duplicate rows produce identical results, ``page_id`` is nullable, extra columns
    are ignored, and empty input produces empty output.
    """
    subtrees = _stage_page_subtrees(pages)
    if templates is None:
        templates = _find_recurring_subtrees(subtrees.frame, TemplateSettings())
    matches = _match_templates(subtrees.frame, templates)
    discard(subtrees)
    schema = "page_id bigint, url string, host string, row_hash bigint, outline binary"
    outlines = map_rows(_with_row_key(pages), _with_outline, schema)
    # Matches have one row per page, so avoid a broadcast join. The raw HTML is not shuffled.
    joined = outlines.join(matches.hint("merge"), _ROW_KEY, "left")
    texts = map_rows(
        joined, _extract_text_row, "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(
    page: Outline, recurring: Set[int] = frozenset(), pervasive: Set[int] = frozenset()
) -> str:
    """Extract one page's text, excluding its host's template and page-level boilerplate."""
    if not page.blocks:
        return ""
    lengths = [len(block) for block in page.blocks]
    text_length = _make_subtree_sum(lengths)
    link_length = _make_subtree_sum(page.linked)
    non_recurring_mask = _build_keep_mask(
        page, lambda element: element.digest in recurring
    )
    weights = [
        (length - link_chars) * (1 if is_non_recurring else _RECURRING_WEIGHT)
        for length, link_chars, is_non_recurring in zip(
            lengths, page.linked, non_recurring_mask
        )
    ]
    wraps_article = _make_wrapper_predicate(page, weights)
    content_mask = _build_keep_mask(
        page, lambda element: element.furniture and not wraps_article(element)
    )
    weight = _make_subtree_sum(
        [value * is_content for value, is_content in zip(weights, content_mask)]
    )
    main = _find_main_element(page, weight)

    def is_template(element: Element) -> bool:
        if (
            _contains(element, main)
            or element.tag in _ARTICLE_CONTENT_TAGS
            and not element.named
        ):
            return element.digest in pervasive
        return element.digest in recurring and weight(
            element
        ) <= _MAIN_TEXT_SHARE * weight(main)

    def is_menu(element: Element) -> bool:
        is_value_cell = element.tag in _CELL_TAGS and element.end - element.first == 1
        may_be_menu = element.tag in ("ul", "ol") or not (
            element.tag in PROSE_TAGS or is_value_cell
        )
        is_link_dense = link_length(element) > _MENU_LINK_SHARE * text_length(element)
        return may_be_menu and is_link_dense and not _contains(element, main)

    keep_mask = _build_keep_mask(
        page, lambda element: is_template(element) or is_menu(element)
    )
    return " ".join(
        page.blocks[i]
        for i in range(main.first, main.end)
        if content_mask[i] and keep_mask[i]
    )


def _find_main_element(page: Outline, weight: Callable[[Element], float]) -> Element:
    """Find the article or main landmark, or else the innermost container with most of the text."""
    candidates = [element for element in page.elements if weight(element) > 0]
    total_weight = weight(page.elements[0])
    headline = next((element for element in candidates if element.tag == "h1"), None)
    for landmark in ("article", "main"):
        best = max(
            (e for e in candidates if e.landmark == landmark), key=weight, default=None
        )
        if best and (
            weight(best) >= (1 - _MAIN_TEXT_SHARE) * total_weight
            or headline
            and _contains(best, headline)
        ):
            return best
    containers = [
        element
        for element in candidates
        if element.tag not in PROSE_TAGS
        and element.end - element.first > 1
        and weight(element) >= _MAIN_TEXT_SHARE * total_weight
        and (headline is None or _contains(element, headline))
    ]
    return containers[-1] if containers else page.elements[0]


def _make_wrapper_predicate(
    page: Outline, weights: list[float]
) -> Callable[[Element], bool]:
    """Build a predicate that checks whether an element wraps the main article.

    Some sites put the whole article inside a form, or in an element named like boilerplate.
    """
    weight = _make_subtree_sum(weights)
    marker_indices = {
        element.first for element in page.elements if element.tag in ("h1", "main")
    }
    marker_count = _make_subtree_sum(
        [index in marker_indices for index in range(len(weights))]
    )
    threshold = _MAIN_TEXT_SHARE * weight(page.elements[0])
    return (
        lambda e: e.tag not in _NON_CONTENT_TAGS
        and marker_count(e) > 0
        and weight(e) > threshold
    )


def _contains(outer: Element, inner: Element) -> bool:
    return outer.first <= inner.first and inner.end <= outer.end


def _make_subtree_sum(block_values: list[float]) -> Callable[[Element], float]:
    prefix_sums = [0, *accumulate(block_values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _build_keep_mask(
    page: Outline, should_remove: Callable[[Element], bool]
) -> list[bool]:
    """Return a per-block mask that is false inside any subtree matching ``should_remove``."""
    keep_mask = [True] * len(page.blocks)
    removed_end = 0
    for element in page.elements:
        if element.first >= removed_end and should_remove(element):
            keep_mask[element.first : element.end] = [False] * (
                element.end - element.first
            )
            removed_end = element.end
    return keep_mask


def _with_row_key(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    host = nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))
    html = text_or_empty("html")
    page_id = col("page_id").cast("bigint")
    pages_with_host = pages.select(page_id, url, html.alias("html"), host.alias("host"))
    return pages_with_host.withColumn("row_hash", xxhash64("page_id", "url", "html"))


def _stage_page_subtrees(pages: DataFrame) -> StagedTable:
    pages_with_host = (
        _with_row_key(pages).filter("host IS NOT NULL").select(*_ROW_KEY, "html")
    )
    schema = "host string, row_hash bigint, page bigint, digests array<bigint>"
    return materialize(map_rows(pages_with_host, _extract_subtree_digests, schema))


def _find_recurring_subtrees(
    subtrees: DataFrame, settings: TemplateSettings
) -> DataFrame:
    digest_counts = materialize(
        subtrees.select("host", "page", explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .agg(count_distinct("page").alias("pages"))
        .filter(col("pages") >= settings.min_pages)
    )
    is_total = col("digest") == _WHOLE_PAGE
    page_count = col("pages")
    host_totals = digest_counts.frame.filter(is_total).selectExpr(
        "host", "pages AS total"
    )
    share = page_count / col("total")
    pervasive = (page_count >= settings.min_prose_pages) & (
        share >= settings.min_prose_share
    )
    templates = materialize(
        salted_join(digest_counts.frame.filter(~is_total), host_totals, ["host"])
        .filter((share >= settings.min_share) | (page_count >= settings.many_pages))
        .select("host", "digest", pervasive.alias("pervasive"))
    )
    discard(digest_counts)
    return templates.frame


def _match_templates(subtrees: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect the ``recurring`` and ``pervasive`` digests found on each page.

    Aggregating per page keeps the array sizes independent of the size of the host.
    """
    digests = subtrees.select(*_ROW_KEY, explode("digests").alias("digest"))
    by_page = salted_join(digests, templates, ["host", "digest"]).groupBy(*_ROW_KEY)
    pervasive = collect_set(when(col("pervasive"), col("digest"))).alias("pervasive")
    return materialize(
        by_page.agg(collect_set("digest").alias("recurring"), pervasive)
    ).frame


def _extract_subtree_digests(row: Mapping) -> Iterator[dict]:
    page = Outline(row["html"])
    text_hash = xxh3_64_intdigest(extract_page_text(page).encode()) >> 1
    digests = {_WHOLE_PAGE, *(element.digest for element in page.elements)}
    yield {key: row[key] for key in _ROW_KEY} | {
        "page": text_hash,
        "digests": list(digests),
    }


def _with_outline(row: Mapping) -> Iterator[dict]:
    passthrough_fields = {key: row[key] for key in ("page_id", "url", *_ROW_KEY)}
    yield passthrough_fields | {"outline": Outline(row["html"]).packed()}


def _extract_text_row(row: Mapping) -> Iterator[dict]:
    template_digests = set(row["recurring"] or ()), set(row["pervasive"] or ())
    text = extract_page_text(Outline.unpacked(row["outline"]), *template_digests)
    yield {"page_id": row["page_id"], "url": row["url"], "text": text}
