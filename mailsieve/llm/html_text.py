"""Extract the main text of web pages using text-to-tag ratios, following Weninger, Hsu and Han, "CETR" (2010).

A text-to-tag ratio is computed for every line of a page. The ratios are smoothed with a Gaussian kernel and split into
a low and a high cluster. Lines in the high cluster identify the content regions, which are then extracted in full so
that headings and short paragraphs are retained. Boilerplate names such as 'sidebar' only down-weight an element's
ratios, so they never remove the page's main dense region.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from mailsieve.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Line,
    parse_lines,
)

# Fraction of the dense text that the headline's container needs to take precedence over a longer comment thread.
_HEADLINE_RATIO = 0.2
# Weight applied to the text of an element whose tag, class or id suggests boilerplate.
_BOILERPLATE_WEIGHT = 0.02
_MAX_LINK_DENSITY = 0.7


def extract_main_text(
    pages: DataFrame, html_col: str = "html", smoothing: float = 1.0
) -> DataFrame:
    """Add or replace the ``text`` column with the article's blocks in document order, joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed to one space; ``<br>`` ends a block.
    ``smoothing`` is the Gaussian's standard deviation, in lines. Null, empty and contentless pages yield an empty
    string, and malformed markup is parsed on a best-effort basis. Each row is processed independently and without
    truncation, so there is no shuffle, duplicates are preserved and empty input yields empty output.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(html.as_py() or "", smoothing) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", extract(html_col))


def find_dense_lines(
    n_characters: np.ndarray, n_tags: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return a mask of the lines that reach the threshold between the two clusters of smoothed text-to-tag ratios.

    A line also qualifies on its unsmoothed ratio, so that smoothing cannot hide a paragraph surrounded by boilerplate.
    """
    radius = int(np.ceil(2 * smoothing))
    kernel = (
        np.exp(-0.5 * (np.arange(-radius, radius + 1) / smoothing) ** 2)
        if radius
        else np.ones(1)
    )
    # Use a log scale so that clustering separates markup from prose, not one very long paragraph from the rest.
    ratios = np.log1p(n_characters / np.maximum(n_tags, 1))
    smoothed = np.convolve(ratios, kernel / kernel.sum())[radius:][: len(ratios)]
    return np.maximum(smoothed, ratios) >= min(
        _two_means_threshold(smoothed), ratios.max()
    )


def _extract_page_text(html: str, smoothing: float) -> str:
    lines, blocks = parse_lines(html)
    has_text = np.array([bool(line.text) for line in lines], bool)
    is_prose = has_text & ~np.array([_is_menu(line) for line in lines], bool)
    boilerplate = _find_boilerplate_blocks(blocks)
    weights = is_prose * np.array(
        [max(len(line.text) - line.n_link_characters, 0) for line in lines], float
    )
    weights[_block_line_mask(boilerplate, len(lines))] *= _BOILERPLATE_WEIGHT
    if not weights.any():
        return ""

    dense_weights = weights * find_dense_lines(
        weights, np.array([line.n_tags for line in lines]), smoothing
    )
    is_body = [line.block.tag not in HEADING_TAGS for line in lines]
    median_idx = _weighted_median_index(
        next(
            w
            for w in (dense_weights * is_body, weights * is_body, dense_weights)
            if w.any()
        )
    )
    exempt = {
        block
        for block in boilerplate
        if _contains_line(block, median_idx)
        or _is_article_header(block, lines, median_idx)
    }
    is_eligible = ~_block_line_mask(boilerplate - exempt, len(lines))
    dense_weights = is_eligible * np.where(
        _block_line_mask(exempt, len(lines)),
        weights / _BOILERPLATE_WEIGHT,
        dense_weights,
    )
    is_content = (
        is_eligible
        & has_text
        & _find_content_region(lines, blocks, dense_weights, is_eligible & is_prose)
    )
    return "\n".join(
        line.text
        for line in _drop_menu_lines([lines[i] for i in np.flatnonzero(is_content)])
    )


def _is_menu(line: Line) -> bool:
    is_prose = line.block.tag == "p" or line.block.tag in HEADING_TAGS
    return not is_prose and line.n_link_characters > _MAX_LINK_DENSITY * len(line.text)


def _drop_menu_lines(lines: list[Line]) -> Iterator[Line]:
    """Drop link-heavy lines, except items of lists that contain prose or have prose both before and after them."""
    prose_indices = [i for i, line in enumerate(lines) if not _is_menu(line)]
    prose_parents = {lines[i].block.parent for i in prose_indices}
    for i, line in enumerate(lines):
        is_embedded = bool(prose_indices) and (
            line.block.parent in prose_parents
            or prose_indices[0] < i < prose_indices[-1]
        )
        if not _is_menu(line) or line.block.tag == "li" and is_embedded:
            yield line


def _find_boilerplate_blocks(blocks: list[Element]) -> set[Element]:
    main_ancestors = {
        ancestor
        for block in blocks
        if block.tag == "main"
        for ancestor in _ancestors(block)
    }
    return {block for block in blocks if block.is_suspect} - main_ancestors


def _is_article_header(block: Element, lines: list[Line], median_idx: int) -> bool:
    """Check whether a suspected boilerplate block is the article header: the last ``h1`` before the body, no menu."""
    if (
        block.stop > median_idx
        or not _contains_line(block.parent, median_idx)
        or block.parent.tag in ("html", "body")
    ):
        return False
    block_lines = lines[block.first : block.stop]
    if not any(line.block.tag == "h1" for line in block_lines) or any(
        line.block.tag in ("li", "nav") for line in block_lines
    ):
        return False
    return not any(line.block.tag == "h1" for line in lines[block.stop : median_idx])


def _two_means_threshold(values: np.ndarray) -> float:
    """Return the split that minimises within-cluster variance. A zero is appended, since a page may be all content."""
    sorted_values = np.sort(np.append(values, 0))
    n_below = np.arange(1, len(sorted_values))
    between_variance = (sorted_values - sorted_values.mean()).cumsum()[:-1] ** 2 / (
        n_below * n_below[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


def _find_content_region(
    lines: list[Line],
    blocks: list[Element],
    dense_weights: np.ndarray,
    is_text: np.ndarray,
) -> np.ndarray:
    """Return a line mask that expands the dense lines, weighted by character count, to their enclosing elements."""
    prefix_sums = np.append(0, dense_weights.cumsum())

    def find_container(line_idx: int, min_fraction: float) -> Element:
        """Return the line's innermost container with over ``min_fraction`` of the dense text, or an article with any."""
        for ancestor in _ancestors(lines[line_idx].block):
            if ancestor.tag in CONTAINER_TAGS and _sum_over_block(
                prefix_sums, ancestor
            ) > (0 if ancestor.tag == "article" else min_fraction * prefix_sums[-1]):
                return ancestor
        return blocks[0]

    median_idx = _weighted_median_index(dense_weights)
    is_thread = _find_thread_lines(lines, blocks)
    main_block = find_container(median_idx, 0.5)
    headline_indices = [
        i for i in np.flatnonzero(is_text) if lines[i].block.tag == "h1"
    ]
    fallback_idx = next(
        (i for i in np.flatnonzero(is_text[:median_idx]) if lines[i].block.tag == "h2"),
        median_idx,
    )
    headline_idx = min(
        headline_indices,
        key=lambda i: (i > median_idx, abs(i - median_idx)),
        default=fallback_idx,
    )
    headline_container = (
        find_container(headline_idx, _HEADLINE_RATIO)
        if headline_indices
        else main_block
    )
    if headline_container not in _ancestors(main_block) and (
        _find_enclosing_article(headline_container) or is_thread[median_idx]
    ):
        main_block = headline_container
    main_block = _find_enclosing_article(main_block) or main_block

    is_content = (
        _extend_content_region(
            lines, blocks, dense_weights * ~is_thread, main_block, headline_idx
        )
        & ~is_thread
    )
    for block in blocks:
        if (
            block is main_block
            or _is_continuation(block, main_block)
            and _sum_over_block(prefix_sums, block)
        ):
            is_content[block.first : block.stop] = True
    if main_block.tag in ("html", "body"):
        first, last = np.flatnonzero(dense_weights)[[0, -1]]
        is_content &= [
            line.block.tag in PARAGRAPH_TAGS or first <= i <= last
            for i, line in enumerate(lines)
        ]
    if not is_content[headline_indices].any():
        is_content[[i for i in headline_indices if i < main_block.first][-1:]] = True
    return is_content


def _extend_content_region(
    lines: list[Line],
    blocks: list[Element],
    dense_weights: np.ndarray,
    main_block: Element,
    headline_idx: int,
) -> np.ndarray:
    """Return a mask of the body text around ``main_block``, extended to the headline and other mostly dense blocks.

    Explicit ``<article>`` and ``<main>`` boundaries are respected. On pages without them, an isolated block outside
    the element that contains the headline and body is treated as a notice and excluded, regardless of its length.
    """
    ancestors = list(_ancestors(main_block))
    other_blocks = set(blocks).difference(ancestors)
    margin_sums = np.append(
        0, (2 * dense_weights - [len(line.text) for line in lines]).cumsum()
    )
    dense_blocks = [
        block
        for block in other_blocks
        if _count_lines(block) > 1 and _sum_over_block(margin_sums, block) > 0
    ]
    prefix_sums = np.append(
        0,
        (
            dense_weights * _block_line_mask([main_block, *dense_blocks], len(lines))
        ).cumsum(),
    )
    if main_block.tag == "article":
        start = (
            min(headline_idx, main_block.first)
            if lines[headline_idx].block.tag == "h1"
            else main_block.first
        )
        stop = main_block.stop
    else:
        common_ancestors = [
            ancestor for ancestor in ancestors if _contains_line(ancestor, headline_idx)
        ]
        covering_block = next(
            ancestor
            for ancestor in common_ancestors
            if prefix_sums[ancestor.first] == 0
            and prefix_sums[ancestor.stop] == prefix_sums[-1]
        )
        region = next(
            (ancestor for ancestor in common_ancestors if ancestor.tag == "main"),
            covering_block,
        )
        start, stop = region.first, region.stop

    is_content = (dense_weights > 0) | [
        line.block.tag in PARAGRAPH_TAGS for line in lines
    ]
    is_content |= _block_line_mask(
        dense_blocks
        + [block for block in other_blocks if _contains_line(block, headline_idx)],
        len(lines),
    )
    is_content[:start] = is_content[stop:] = False
    return is_content


def _find_thread_lines(lines: list[Line], blocks: list[Element]) -> np.ndarray:
    """Return a mask of comments and teasers: siblings with the same tag and classes that start with a link or name."""

    def is_label(line: Line) -> bool:
        return (
            _is_menu(line)
            or line.block.tag not in PARAGRAPH_TAGS
            and line.text[-1:].isalnum()
        )

    sibling_groups = defaultdict(list)
    for block in blocks:
        if (
            block.tag in ("div", "article", "li")
            and _count_lines(block) > 1
            and is_label(lines[block.first])
        ):
            if not is_label(lines[block.first + 1]):
                sibling_groups[block.parent, block.tag, block.classes].append(block)
    return _block_line_mask(
        [
            sibling
            for group in sibling_groups.values()
            if len(group) > 1
            for sibling in group
        ],
        len(lines),
    )


def _is_continuation(block: Element, main_block: Element) -> bool:
    """Check whether a block is a sibling of ``main_block`` with the same tag and classes, as when ads split an article."""
    is_matching_sibling = block.parent is main_block.parent and (
        block.tag,
        block.classes,
    ) == (main_block.tag, main_block.classes)
    return (
        is_matching_sibling
        and main_block.tag != "article"
        and (main_block.tag == "section" or bool(main_block.classes))
    )


def _find_enclosing_article(block: Element) -> Element | None:
    return next(
        (ancestor for ancestor in _ancestors(block) if ancestor.tag == "article"), None
    )


def _block_line_mask(blocks: Iterable[Element], n_lines: int) -> np.ndarray:
    depth_deltas = np.zeros(n_lines + 1, int)
    for block in blocks:
        depth_deltas[block.first] += 1
        depth_deltas[block.stop] -= 1
    return depth_deltas.cumsum()[:-1] > 0


def _weighted_median_index(weights: np.ndarray) -> int:
    return int(np.searchsorted(weights.cumsum(), weights.sum() / 2))


def _contains_line(block: Element, line_idx: int) -> bool:
    return block.first <= line_idx < block.stop


def _sum_over_block(prefix_sums: np.ndarray, block: Element) -> float:
    return prefix_sums[block.stop] - prefix_sums[block.first]


def _count_lines(block: Element) -> int:
    return block.stop - block.first


def _ancestors(block: Element | None) -> Iterator[Element]:
    while block:
        yield block
        block = block.parent
