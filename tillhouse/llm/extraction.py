"""Main content extraction from web pages using text-to-tag ratios.

1. Compute each line's ratio of characters to tags, excluding link text and text the page marks as boilerplate.
2. Apply Gaussian smoothing, which raises a short line among long ones and lowers an isolated long line.
3. Cluster the smoothed ratios with k-means (k=2) to find the threshold between content and boilerplate.
4. Expand lines above the threshold to their containing elements, so headings and short paragraphs are retained.

See Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios", WWW 2010.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.columns import elementwise_udf, sanitize_text
from tillhouse.llm.page_lines import TextLine, ElementContext, extract_text_lines

# Lines with a higher link density are treated as navigation, unless they fall within the main content.
MAX_LINK_SHARE = 0.5


def extract_text(
    pages: DataFrame, html_column: str = "html", sigma: float = 1.5
) -> DataFrame:
    """Add a ``blocks`` column with the headings, paragraphs and other blocks of each page's main text, in page order.

    ``sigma`` is the standard deviation of the Gaussian kernel, in lines. Null, empty and boilerplate-only pages have no
    blocks. Malformed HTML is parsed on a best-effort basis, and run time is linear in page length at any nesting depth.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    offsets = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    kernel = np.exp(-0.5 * (offsets / sigma) ** 2)
    extract_udf = elementwise_udf(
        lambda: lambda page: extract_main_blocks(
            extract_text_lines(page), kernel / kernel.sum()
        ),
        "array<string>",
    )
    return pages.withColumn("blocks", extract_udf(sanitize_text(html_column)))


def extract_main_blocks(lines: list[TextLine], kernel: np.ndarray) -> list[str]:
    """Return the text of the lines classified as main content."""
    ratios = text_to_tag_ratios(lines)
    if not ratios.any():
        return []
    # The square root prevents a single very long paragraph from forming its own cluster.
    density = np.sqrt(ratios)
    smoothed = np.convolve(density, kernel)[len(kernel) // 2 :][: len(lines)]
    threshold = min(cluster_threshold(smoothed), np.minimum(smoothed, density).max())
    # Smoothing inflates lines adjacent to content, so locate it using only lines whose raw density also qualifies.
    dense_indices = np.flatnonzero((smoothed >= threshold) & (density >= threshold))
    containers = _find_content_containers(
        lines, [lines[index].place for index in dense_indices]
    )

    def is_content(index: int, line: TextLine) -> bool:
        if line.place.furniture:
            return False
        is_prose = line.link_chars <= MAX_LINK_SHARE * len(line.text)
        in_content_range = dense_indices[0] <= index <= dense_indices[-1]
        if line.place.container in containers:
            return is_prose or in_content_range or line.place.in_article
        return (
            is_prose
            and in_content_range
            and ratios[index] > 0
            and smoothed[index] >= threshold
        )

    return [line.text for index, line in enumerate(lines) if is_content(index, line)]


def _find_content_containers(
    lines: list[TextLine], dense_contexts: list[ElementContext]
) -> set[int]:
    """Return the containers of the dense lines.

    If several are single-line containers with the same parent, also include that parent and its other single-line children.
    """
    line_counts = Counter(line.place.container for line in lines)
    dense_child_counts = Counter(
        context.outer_container
        for context in dense_contexts
        if line_counts[context.container] == 1
    )
    parents = {
        container for container, count in dense_child_counts.items() if count > 1
    }
    single_line_contexts = (
        line.place for line in lines if line_counts[line.place.container] == 1
    )
    siblings = {
        context.container
        for context in single_line_contexts
        if context.outer_container in parents
    }
    return {context.container for context in dense_contexts} | parents | siblings


def text_to_tag_ratios(lines: list[TextLine]) -> np.ndarray:
    """Return each line's non-link characters per tag: zero for boilerplate, and outside the article if the page has one."""
    ratios = np.array(
        [(len(line.text) - line.link_chars) / max(line.tags, 1) for line in lines]
    )
    ratios *= [not line.place.furniture for line in lines]
    article_ratios = ratios * [line.place.in_article for line in lines]
    return article_ratios if article_ratios.any() else ratios


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at zero.

    Fixing the centroid prevents a page that contains only content from being split in two.
    """
    upper_cluster = values[values > 0]
    while (
        next_cluster := upper_cluster[upper_cluster >= upper_cluster.mean() / 2]
    ).size < upper_cluster.size:
        upper_cluster = next_cluster
    return upper_cluster.mean() / 2
