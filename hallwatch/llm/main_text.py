"""Main content extraction from web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010)."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hallwatch.llm.arrays import lengths_to_offsets, text_bytes
from hallwatch.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Line,
    Page,
    parse_page,
)

SIGMA = 1.5

_LINK_DENSITY_THRESHOLD = 0.7
# When scoring article containers, downweight text in the low-ratio cluster and boost text that follows the headline.
_SPARSE_WEIGHT = 0.25
_HEADLINE_WEIGHT = 10
_MAX_HEADLINE_DISTANCE = 4
_MIN_LEAD_LENGTH = 80


def main_text(html: Column | str, sigma: float = SIGMA) -> Column:
    """Extract each page's article text, removing menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with blank lines
    in document order. Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a
    best-effort basis. Rows are processed independently and never truncated. ``sigma`` is the smoothing width in lines.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_text(page.decode(errors="replace"), sigma)
                for page in text_bytes(pages)
            ],
            pa.string(),
        )

    return F.arrow_udf(extract, "string")(html)


def extract_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the main text from a single page.

    Each line's text-to-tag ratio is its characters per tag, excluding links and flagged boilerplate. Lines whose
    smoothed ratio falls in the higher of two clusters are classified as content and determine the article's
    containers. All prose in those containers is kept, so headings and short final paragraphs are not dropped.
    """
    page = parse_page(html.removeprefix("\ufeff"))
    if not page.lines:
        return ""
    lengths, link_lengths, tag_counts = np.array(
        [(len(line.text), line.linked, line.tags) for line in page.lines]
    ).T
    is_heading = np.array([line.block.tag in HEADING_TAGS for line in page.lines])
    is_boilerplate = _boilerplate_mask(page, lengths - link_lengths)
    is_link = (link_lengths >= _LINK_DENSITY_THRESHOLD * lengths) & ~is_heading
    is_prose = ~is_boilerplate & ~is_link
    char_counts = (lengths - link_lengths) * is_prose
    if not char_counts.any():
        return ""

    ratios = np.sqrt(_smooth(char_counts / np.maximum(tag_counts, 1), sigma))
    is_content = is_prose & ~is_heading & (ratios >= _compute_kmeans_threshold(ratios))
    in_article = _article_mask(
        page,
        is_prose,
        is_content,
        char_counts * np.where(is_content, 1, _SPARSE_WEIGHT),
    )

    line_indices = np.flatnonzero(
        in_article & (is_prose | _content_link_mask(page, is_link) & ~is_boilerplate)
    )
    return "\n\n".join(page.lines[i].text for i in line_indices)


def _content_link_mask(page: Page, is_link: np.ndarray) -> np.ndarray:
    """Return a mask of link lines that count as content: isolated paragraphs, list items and table cells.

    Consecutive link lines are treated as a menu, and a table containing only a link is treated as an ad.
    """
    padded = np.pad(is_link, 1)
    is_isolated = (
        is_link
        & ~padded[:-2]
        & ~padded[2:]
        & [line.block.tag in ("p", "li", "td") for line in page.lines]
    )
    ad_lines = [
        block.first
        for block in page.blocks
        if block.tag == "table" and block.stop - block.first == 1
    ]
    is_isolated[ad_lines] = False
    return is_isolated


def _boilerplate_mask(page: Page, char_counts: np.ndarray) -> np.ndarray:
    """Return a mask of boilerplate lines, exempting article headings and flagged elements that wrap the article."""
    offsets = lengths_to_offsets(char_counts)
    headlines = _find_headline_candidates(page, np.ones(len(char_counts), bool))
    main_blocks = [block for block in page.blocks if block.tag == "main"][:1]

    def wraps_article(block: Element) -> bool:
        has_most_text = (
            2 * (offsets[block.stop] - offsets[block.first]) > offsets[-1]
            and block.tag in CONTAINER_TAGS
        )
        has_main = any(
            block.first <= main.first and main.stop <= block.stop
            for main in main_blocks
        )
        return has_main or has_most_text and _contains_any_line(block, headlines)

    def is_article_header(block: Element) -> bool:
        names = f"{block.tag} {block.classes}".lower()
        in_article = block.container.tag in ("article", "main", "section")
        return "header" in names and (
            in_article or any(word in names for word in ("article", "entry", "post"))
        )

    boilerplate = [
        block for block in page.blocks if block.furniture and not wraps_article(block)
    ]
    header_counts = _count_enclosing_blocks(
        list(filter(is_article_header, boilerplate)), len(char_counts)
    )
    return _count_enclosing_blocks(boilerplate, len(char_counts)) > header_counts * [
        line.block.tag in HEADING_TAGS for line in page.lines
    ]


def _contains_any_line(block: Element, line_indices: list[int]) -> bool:
    return bisect_left(line_indices, block.stop) > bisect_left(
        line_indices, block.first
    )


def _count_enclosing_blocks(blocks: list[Element], num_lines: int) -> np.ndarray:
    """Count how many of ``blocks`` enclose each line."""
    deltas = np.zeros(num_lines + 1, np.int64)
    for block in blocks:
        deltas[block.first] += 1
        deltas[block.stop] -= 1
    return deltas.cumsum()[:-1]


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def _compute_kmeans_threshold(values: np.ndarray) -> float:
    """Compute the threshold between two k-means clusters.

    The lower centroid is fixed at 0 because a page may consist entirely of content.
    """
    threshold = 0.0
    while (new_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = new_threshold
    return threshold


def _find_headline_candidates(page: Page, is_prose: np.ndarray) -> list[int]:
    """Return candidate headline indices: the longest heading found in the page title, falling back to all h1 lines."""
    headings = {
        i: line
        for i, line in enumerate(page.lines)
        if is_prose[i] and line.block.tag in HEADING_TAGS
    }
    title_match = max(
        (line.text for line in headings.values() if line.text in page.title),
        key=len,
        default="",
    )
    if 3 * len(title_match) > len(page.title):
        return [i for i, line in headings.items() if line.text == title_match]
    return [i for i, line in headings.items() if line.block.tag == "h1"]


def _find_article_scope(
    page: Page, weights: np.ndarray, headlines: list[int]
) -> Element:
    """Return the article or main element that contains a headline or most of the text, falling back to the body."""
    prefix_sums = np.append(0, weights.cumsum())

    def score_block(block: Element) -> tuple[bool, float]:
        return (
            _contains_any_line(block, headlines),
            (prefix_sums[block.stop] - prefix_sums[block.first]) / prefix_sums[-1],
        )

    for tag in ("article", "main"):
        best = max(
            (block for block in page.blocks if block.tag == tag),
            key=score_block,
            default=None,
        )
        if best and score_block(best) > (False, 0.5):
            return best
    return page.blocks[-1]


def _find_container(line: Line) -> Element:
    """Return the container that a line's text is attributed to.

    A container with a single line of bare text acts as a paragraph, and a single-line cell is part of a data table.
    In both cases the parent container is used instead.
    """
    element = line.block if line.block.tag in CONTAINER_TAGS else line.block.container
    is_paragraph = element.stop - element.first == 1 and (
        element is line.block or element.tag == "td"
    )
    return element.container or element if is_paragraph else element


def _article_mask(
    page: Page, is_prose: np.ndarray, is_content: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a mask of article lines: the headline and the range spanned by the text of the article's containers.

    Comment threads and teaser lists nest their text one level deeper. Their outer container therefore has no direct
    content and is excluded even when it is not flagged as boilerplate.
    """
    headlines = _find_headline_candidates(page, is_prose)
    scope = _find_article_scope(page, weights, headlines)
    lines_by_container = defaultdict(list)
    for line_index in scope.first + np.flatnonzero(is_prose[scope.first : scope.stop]):
        lines_by_container[_find_container(page.lines[line_index])].append(line_index)

    def find_headline(container: Element, min_index: int | None = None) -> int | None:
        """Return the last headline between ``min_index`` and the container's highest-weighted line, if any.

        By default, the search starts shortly before the container.
        """
        if min_index is None:
            min_index = max(
                container.first - _MAX_HEADLINE_DISTANCE,
                (container.container or container).first,
            )
        nearest = (
            bisect_right(
                headlines, max(lines_by_container[container], key=weights.item)
            )
            - 1
        )
        return (
            headlines[nearest]
            if nearest >= 0 and headlines[nearest] >= min_index
            else None
        )

    def score_container(container: Element) -> float:
        return weights[lines_by_container[container]].sum() * (
            1 if find_headline(container) is None else _HEADLINE_WEIGHT
        )

    main = max(lines_by_container, key=score_container)
    headline = find_headline(main, None if scope.tag == "body" else scope.first)
    roots = {main, scope} if scope.tag == "article" else {main}
    merge_siblings = (
        main.classes
        or main.tag == "section"
        or headline is not None
        and headline < main.first
    )

    article_lines = []
    for container, line_indices in lines_by_container.items():
        is_matching_sibling = (
            container.container,
            container.tag,
            container.classes,
        ) == (main.container, main.tag, main.classes)
        if container in roots and container.tag == "body":
            article_lines += [
                i
                for i in line_indices
                if is_content[i] or page.lines[i].block.tag in PARAGRAPH_TAGS
            ] or line_indices
        elif (
            container in roots
            or is_matching_sibling
            and merge_siblings
            or container.container in roots
            and is_content[line_indices].any()
        ):
            article_lines += line_indices
    in_article = np.zeros(len(page.lines), bool)
    in_article[min(article_lines) : max(article_lines) + 1] = True
    if headline is not None:
        lead_lines = [
            i
            for i in range(headline, min(article_lines))
            if len(page.lines[i].text) >= _MIN_LEAD_LENGTH
        ]
        in_article[[headline, *lead_lines]] = True
    return in_article
