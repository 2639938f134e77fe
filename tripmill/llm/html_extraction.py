"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios", 2010. Pages are split
into lines by block element rather than by line break, so minified pages work too.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.llm.arrays import lengths_to_offsets
from tripmill.llm.corpus import apply_arrow_udf, text_bytes
from tripmill.llm.html_lines import PROSE_TAGS, Element, Line, parse_lines

# The content region is the innermost container with at least this share of the text in dense lines.
_REGION_SHARE = 0.85

# A page's only <article> has a lower threshold, as unmarked reader comments may contain more text.
_SOLE_ARTICLE_SHARE = 0.25


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    ``sigma`` is the Gaussian smoothing width, in lines. Pages are processed independently, without
    a shuffle.

    A null page, or one without content, yields an empty string. Missing end tags are implied,
    unmatched ones are ignored, and invalid UTF-8 is replaced with U+FFFD.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [
                extract_article_text(page.as_py().decode(errors="replace"), sigma)
                for page in batch
            ]
            yield pa.array(texts, pa.string())

    return pages.withColumn(
        "text", apply_arrow_udf(extract_batches, "string", text_bytes(html_col))
    )


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Extract one page's article text. Links and boilerplate do not count towards text density."""
    lines, elements = parse_lines(html)
    char_counts = np.array(
        [max(len(line.text) - line.link_chars, 0) for line in lines], int
    )
    is_boilerplate = np.zeros(len(lines), bool)
    for element in elements:
        if element.is_furniture:
            is_boilerplate[element.first_line : element.end_line] = True
    char_counts[is_boilerplate] = 0
    if not char_counts.any():
        return ""

    # Use a log scale so that one very long paragraph does not dominate.
    ratios = np.log1p(char_counts / np.array([max(line.tags, 1) for line in lines]))
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = min(two_means_threshold(smoothed), smoothed[char_counts > 0].max())
    is_dense = (smoothed >= threshold) & (char_counts > 0)
    is_content = (
        _expand_content_mask(
            is_dense, lines, _find_content_region(elements, char_counts * is_dense)
        )
        & ~is_boilerplate
    )
    return "\n\n".join(line.text for line, keep in zip(lines, is_content) if keep)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Replace each value with the Gaussian-weighted mean of its neighbourhood."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (np.convolve(values, kernel) / weights)[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Split the values with 2-means clustering and return the minimum of the upper cluster.

    The lower centroid is fixed at zero to avoid splitting a page that is all content.
    """
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[explained_sum_squares.argmax()]


def _find_content_region(
    elements: list[Element], dense_char_counts: np.ndarray
) -> Element:
    """Return the page's only <article>, or the dense lines' container or enclosing <article>."""
    char_offsets = lengths_to_offsets(dense_char_counts)

    def share(element: Element) -> float:
        return (
            char_offsets[element.end_line] - char_offsets[element.first_line]
        ) / char_offsets[-1]

    articles = [
        element
        for element in elements
        if element.tag == "article" and share(element) > 0
    ]
    if len(articles) == 1 and share(articles[0]) >= _SOLE_ARTICLE_SHARE:
        return articles[0]
    candidates = [element for element in elements if share(element) >= _REGION_SHARE]
    article_candidates = [element for element in candidates if element.tag == "article"]
    multiline = [
        element for element in candidates if element.end_line > element.first_line + 1
    ]
    return (article_candidates or multiline or candidates)[0]


def _expand_content_mask(
    is_dense: np.ndarray, lines: list[Line], region: Element
) -> np.ndarray:
    """Return a mask of the region's dense lines plus their related headings and short blocks.

    Adds the blocks between dense lines and any adjacent prose, unless they are mostly link text.
    """
    line_range = range(region.first_line, region.end_line)
    first, last = region.first_line + np.flatnonzero(is_dense[line_range])[[0, -1]]
    is_link = np.array([2 * line.link_chars > len(line.text) for line in lines])

    def can_expand_to(index: int) -> bool:
        return index in line_range and (
            region.tag == "article" or lines[index].block in PROSE_TAGS
        )

    while can_expand_to(int(first) - 1):
        first -= 1
    while can_expand_to(int(last) + 1):
        last += 1
    is_content = np.zeros(len(lines), bool)
    is_content[first : last + 1] = (is_dense | ~is_link)[first : last + 1]
    if first > 0 and lines[first - 1].block == "h1":
        is_content[first - 1] = True
    return is_content
