"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each block of text is a *line*, whose ratio is its non-link character count divided by the number of
tags since the previous line. Ratios are weighted by :mod:`.html_priors` and smoothed with a
Gaussian kernel within each region of the page. Two-means clustering gives a threshold, and every
region that reaches it is content. The article spans from its title to the last content region, so
headings, tables and short paragraphs are retained despite their low ratios.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from soundshelf.llm.html_lines import HEADING_TAGS, Block, Page, parse_page
from soundshelf.llm.html_priors import DOUBTFUL, Layout, is_article_block
from soundshelf.llm.texts import run_starts, slices_by_size

SIGMA = 1.0
# Minimum density for a low-prior region, even if the page has no better candidate.
LEAST_DENSITY = 0.3
_WHOLE_PAGE = ("body", "html")


def extract_main_text(html: Column | str, sigma: float = SIGMA) -> Column:
    """Extract each page's article, removing menus, notices, ads, comments, scripts and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A single line break counts as whitespace, and two in a row end a block.
    Pages are parsed in full, however long or malformed, and tied regions are all kept. A null,
    empty or boilerplate-only page yields an empty string. Rows are processed independently, so
    duplicates and other columns have no effect, and empty input gives empty output.

    Args:
        sigma: The width of the smoothing kernel, in lines.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for chunk in slices_by_size(pages):
                texts = [
                    extract_article(page or "", sigma)
                    for page in pages[chunk].to_pylist()
                ]
                yield pa.array(texts, pa.string())

    return extract(html)


def extract_article(html: str, sigma: float = SIGMA) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    if not page.lines:
        return ""
    layout = Layout(page)
    line_indices = _select_article_lines(
        page, layout, find_content_regions(page, layout, sigma)
    )
    return "\n\n".join(page.lines[i].text for i in line_indices)


def find_content_regions(page: Page, layout: Layout, sigma: float = SIGMA) -> set[int]:
    """Return the regions whose smoothed text-to-tag ratios reach the content threshold."""
    ratios = np.array([line.prose_chars / max(1, line.tags) for line in page.lines])
    priors = np.array(layout.priors)
    regions = np.array(layout.regions)
    # The square root stops one huge paragraph from making ordinary ones look like boilerplate.
    densities = smooth(priors * np.sqrt(ratios), regions, sigma) * (priors > 0)
    is_dense = densities >= content_threshold(densities)
    return set(
        regions[is_dense & (densities > LEAST_DENSITY * (priors < DOUBTFUL))].tolist()
    )


def smooth(values: np.ndarray, regions: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing within each region, treating values outside it as zero."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    # Concatenate the regions with zero padding so that they do not affect each other.
    order = np.argsort(regions, kind="stable")
    positions = np.empty(len(values), np.int64)
    positions[order] = np.arange(len(values)) + radius * np.cumsum(
        run_starts(regions[order])
    )
    return np.convolve(np.bincount(positions, values), kernel / kernel.sum())[
        positions + radius
    ]


def content_threshold(values: np.ndarray) -> float:
    """Return the two-means decision boundary with the lower centroid fixed at zero.

    Fixing the centroid allows a prose-only page to be classified entirely as content.
    """
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _select_article_lines(page: Page, layout: Layout, content: set[int]) -> list[int]:
    """Return the indices of content lines, plus high-prior lines from the title to their end."""
    priors = layout.priors
    regions = layout.regions
    tags = layout.tags
    content_lines = [
        i for i, region in enumerate(regions) if region in content and priors[i]
    ]
    if not content_lines:
        return []
    start = (
        min(content_lines[0], layout.start)
        if tags[layout.start] == "h1"
        else content_lines[0]
    )
    while start and tags[start - 1] in HEADING_TAGS and priors[start - 1] == 1:
        start -= 1
    article_blocks = _find_enclosing_article_blocks(page, layout, content_lines[0])
    start = min([start, *(block.first for block in article_blocks)])
    # Extend the selection to the end of each container, unless it wraps the whole page.
    blocks = [*article_blocks, *(page.blocks[region] for region in content)]
    ends = [
        block.end
        for block in blocks
        if block.first >= start and block.tag not in _WHOLE_PAGE
    ]
    selected = [
        i
        for i in range(start, max([content_lines[-1] + 1, *ends]))
        if priors[i] >= DOUBTFUL or priors[i] and regions[i] in content
    ]
    # Trim leading and trailing links, which are navigation rather than content.
    prose = [
        i for i in selected if not page.lines[i].is_link or tags[i] in HEADING_TAGS
    ] or selected
    return [i for i in selected if prose[0] <= i <= prose[-1]]


def _find_enclosing_article_blocks(
    page: Page, layout: Layout, place: int
) -> list[Block]:
    """Return the blocks that enclose line ``place`` and start with a heading, innermost first.

    After the first match, only article blocks qualify. None may contain a prior below 1.
    """
    low_prior_counts = np.cumsum([0, *(prior < 1 for prior in layout.priors)])
    ancestors = []
    block = page.blocks[page.lines[place].block]
    while (
        block.tag not in _WHOLE_PAGE
        and low_prior_counts[block.first] == low_prior_counts[block.end]
    ):
        if layout.tags[block.first] in HEADING_TAGS and (
            not ancestors or is_article_block(block)
        ):
            ancestors.append(block)
        block = page.blocks[block.parent]
    return ancestors
