"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

Prose has many characters per tag, while boilerplate has few. Each line's ratio is smoothed over its
neighbours, k-means clustering finds the threshold between content and boilerplate, and the content
lines determine which element is the article. Short lines in that element are also kept, since the ratio
alone would drop headings and one-word paragraphs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import replace
from itertools import takewhile
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.llm.html_lines import (
    CONTAINER_TAGS,
    PARAGRAPH_TAGS,
    MAX_TITLE_DISTANCE,
    Element,
    Line,
    Page,
)
from shelfrank.llm.words import to_valid_text

# Weight of text outside the element that the page declares as its article.
_UNDECLARED_WEIGHT = 0.1
# Weight of a container without a title, so that a long comment does not outscore a short article.
_UNTITLED_WEIGHT = 0.2
_KMEANS_ITERATIONS = 50
_ROOT_TAGS = ("html", "body")


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with a standard deviation of ``sigma`` lines."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]


def content_threshold(values: np.ndarray) -> float:
    """Return the upper boundary of the lowest of three k-means clusters, whose centroid is fixed at 0."""
    centroids = np.array([0.0, np.median(values[values > 0]), values.max()])
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.searchsorted((centroids[:-1] + centroids[1:]) / 2, values)
        sizes = np.bincount(labels, minlength=3)
        sums = np.bincount(labels, values * (labels > 0), 3)
        centroids, prev_centroids = (
            np.divide(sums, sizes, out=centroids.copy(), where=sizes > 0),
            centroids,
        )
        if (centroids == prev_centroids).all():
            break
    return centroids[1] / 2


def _score_containers(
    page: Page, content_indices: np.ndarray, weighted_lengths: np.ndarray
) -> Counter[Element]:
    """Score containers by content length. A single-line container counts towards its enclosing one."""
    container_by_element = {None: page.elements[0]}
    for element in page.elements:
        is_container = element.article is element or (
            element.tag in CONTAINER_TAGS and element.stop > element.first + 1
        )
        container_by_element[element] = (
            element if is_container else container_by_element[element.parent]
        )
    scores: Counter[Element] = Counter()
    for i in content_indices:
        scores[container_by_element[page.lines[i].block]] += weighted_lengths[i]
    return scores


def _select_content_region(page: Page, scores: Counter[Element]) -> Element:
    """Return the highest-scoring container, expanded to its enclosing article or to similar siblings."""

    def is_titled(element: Element) -> bool:
        leading_lines = page.lines[
            element.first : min(element.first + MAX_TITLE_DISTANCE, element.stop)
        ]
        return element.tag not in _ROOT_TAGS and bool(
            _distance_to_title(leading_lines) or _find_title_above(page, element)
        )

    best = max(
        scores,
        key=lambda element: scores[element]
        * (1 if is_titled(element) else _UNTITLED_WEIGHT),
    )
    if best.article and (best.article.tag == "article" or not is_titled(best)):
        return best.article
    if best.tag == "section" or (best.tag == "div" and best.kind):
        sibling_key = attrgetter("tag", "kind", "parent")
        siblings = [
            element for element in scores if sibling_key(element) == sibling_key(best)
        ]
        return replace(best, first=siblings[0].first, stop=siblings[-1].stop)
    return best


def _distance_to_title(lines: Iterable[Line]) -> int:
    """Return the 1-based position of the first title not preceded by a link line, or 0 if there is none."""
    lines_before_links = takewhile(
        lambda line: line.block.tag == "h1" or not line.is_links, lines
    )
    title_positions = (
        n
        for n, line in enumerate(lines_before_links, 1)
        if line.block.tag == "h1" and not line.block.is_furniture
    )
    return next(title_positions, 0)


def _find_title_above(page: Page, region: Element) -> int:
    """Return how many lines above the region a title is, or 0 if there is none or it has its own."""
    preceding_lines = page.lines[
        max(region.first - MAX_TITLE_DISTANCE, 0) : region.first
    ]
    return 0 if region.has_title else _distance_to_title(reversed(preceding_lines))


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page; see ``main_text``."""
    page = Page(html)
    lines = page.lines
    is_paragraph = np.array([line.block.tag in PARAGRAPH_TAGS for line in lines], bool)
    is_prose = np.array([not line.block.is_furniture for line in lines], bool)
    is_prose &= is_paragraph | np.array([not line.is_links for line in lines], bool)
    if not is_prose.any():
        return ""
    weights = is_prose * [
        1.0 if line.block.article else _UNDECLARED_WEIGHT for line in lines
    ]
    weighted_lengths = weights * [len(line.text) for line in lines]
    smoothed = (
        smooth(weighted_lengths / [max(line.tags, 1) for line in lines], sigma)
        * is_prose
    )
    content_indices = np.flatnonzero(smoothed > content_threshold(smoothed))
    region = _select_content_region(
        page, _score_containers(page, content_indices, weighted_lengths)
    )
    start, stop = region.first - _find_title_above(page, region), region.stop
    if region.tag in _ROOT_TAGS:
        # No element wraps only the article, so extend the content lines through adjacent paragraphs.
        boundaries = np.flatnonzero(~(is_prose & is_paragraph))
        start = boundaries[boundaries < content_indices[0]].max(initial=-1) + 1
        stop = boundaries[boundaries > content_indices[-1]].min(initial=len(lines))
    return "\n".join(lines[i].text for i in range(start, stop) if is_prose[i])


def main_text(html_col: str = "html", sigma: float = 1.0) -> Column:
    """Extract each page's article text: one block per line, in document order, with whitespace collapsed.

    Character references are decoded, and ``<br>`` ends a block. Scripts, styles, hidden text and link
    lists are removed, as is anything marked as a menu, header, footer, sidebar, notice, advert, form
    or comment. An unterminated tag or HTML comment consumes the rest of the page, as in a browser.

    Null or empty pages and pages without prose produce an empty string. Ties between containers go to
    the first. The result depends only on ``html_col``, so duplicate rows get the same text.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py(), sigma) for html in pages], pa.string()
        )

    return F.arrow_udf(extract_batch, "string")(to_valid_text(html_col))
