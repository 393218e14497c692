"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Articles have a high text-to-tag ratio
and boilerplate has a low one. Per-line ratios are smoothed with a Gaussian kernel and split into two clusters; the
upper cluster is content. This implementation adds two extensions:

- Link text, and text that the page marks as boilerplate (menus, ads and so on), is treated as markup.
- Each content region is expanded to its container element, including its short lines, so headings, list items and
  one-word paragraphs at the boundary are preserved. Only reply threads and layout labels are excluded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.html_lines import HEADINGS, Block, Line, parse_lines
from ridelake.llm.text import lengths_to_offsets, map_text_slices

# Elements that form part of an article's text and are never treated as its container.
_TEXT_BLOCK_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure ol p pre table tbody thead tr ul".split()
)
_CELL_TAGS = frozenset(["li", "td", "th"])
_ROOT_TAGS = frozenset(["", "html", "body"])
_MENU_LINK_DENSITY = 0.7
# A byline (author and date) has fewer characters per tag than this.
_BYLINE_RATIO = 5
# Length limit for layout labels, which are shorter than a sentence.
_LABEL_CHARS = 60


def with_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column by applying ``extract_main_text`` to each row's full ``html``.

    Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a best-effort basis. Rows
    are processed independently with no shuffle, so duplicates get the same text and empty input yields an empty result.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, sigma) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_text_slices(extract_batch, "STRING", "html"))


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    HTML entities are decoded and whitespace is collapsed. ``sigma`` is the width of the smoothing kernel, in lines.
    """
    lines, blocks = parse_lines(html)
    markers = _propagate_markers(lines, blocks)
    ratios = np.array(
        [
            0 if markers[line.block] else line.plain_chars / max(line.tags, 1)
            for line in lines
        ],
        float,
    )
    for tag in ("main", "article"):
        tag_mask = _build_line_mask(
            [block for block in blocks if block.tag == tag], len(lines)
        )
        if ratios[tag_mask].sum() > ratios.sum() / 4:
            ratios *= tag_mask
    if not ratios.any():
        return ""

    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    content_indices = np.flatnonzero(
        (ratios > 0)
        & (smoothed >= min(cluster_threshold(smoothed), smoothed[ratios > 0].max()))
    )
    keep_mask = np.zeros(len(lines), bool)
    for start, end in _find_content_regions(lines, blocks, ratios, content_indices):
        has_title = (
            start
            and lines[start - 1].block.tag == "h1"
            and not markers[lines[start - 1].block]
        )
        keep_mask[start - 1 if has_title else start : end] = True

    def is_article_line(line: Line) -> bool:
        return not markers[line.block] or (
            markers[line.block] == {"header"} and line.block.tag in HEADINGS
        )

    return "\n\n".join(
        line.text
        for line in _drop_menu_lines(
            [line for line in compress(lines, keep_mask) if is_article_line(line)]
        )
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel truncated at three sigma, padding with the edge values."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split that minimizes within-cluster variance (exact 2-means)."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


def _propagate_markers(
    lines: list[Line], blocks: list[Block]
) -> dict[Block, frozenset[str]]:
    """Return each block's boilerplate markers, including those inherited from its ancestors.

    Markers on page-level wrappers, such as ``<div class="with-sidebar">`` or an unclosed menu, are ignored. A wrapper
    is a block that contains ``<main>``, or contains the title or first article along with most of the text.
    """
    char_offsets = lengths_to_offsets([line.plain_chars for line in lines])
    wrappers = set()
    for tag in ("main", "article", "h1"):
        block = next(
            (
                block
                for block in blocks
                if block.tag == tag and (tag != "article" or not block.marks)
            ),
            None,
        )
        for ancestor in _iter_self_and_ancestors(block):
            has_most_text = (
                2 * (char_offsets[ancestor.end] - char_offsets[ancestor.first])
                > char_offsets[-1]
            )
            if tag == "main" or (
                has_most_text and not ancestor.marks & {"header", "comments"}
            ):
                wrappers.add(ancestor)

    markers: dict[Block | None, frozenset[str]] = {None: frozenset()}
    for block in blocks:
        markers[block] = (
            markers[block.parent]
            if block in wrappers
            else markers[block.parent] | block.marks
        )
    return markers


def _iter_self_and_ancestors(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent


def _build_line_mask(blocks: list[Block], num_lines: int) -> np.ndarray:
    mask = np.zeros(num_lines, bool)
    for block in blocks:
        mask[block.first : block.end] = True
    return mask


def _find_content_regions(
    lines: list[Line],
    blocks: list[Block],
    ratios: np.ndarray,
    content_indices: np.ndarray,
) -> set[tuple[int, int]]:
    """Return each content container's ``(start, end)`` line range, expanded to its article or sibling sections."""
    container_lines: dict[Block, list[int]] = {}
    container_cache: dict[Block, Block] = {}
    for i in content_indices:
        container_lines.setdefault(
            _find_container(lines[i].block, container_cache), []
        ).append(i)
    main_container = max(
        container_lines,
        key=lambda container: sum(
            lines[i].plain_chars for i in container_lines[container]
        ),
    )
    replies = (
        _find_reply_blocks(lines, blocks, container_lines[main_container][-1])
        if len(container_lines) > 1
        else set()
    )
    labels = {
        container
        for container in container_lines
        if container is not main_container
        and _is_label(lines, container, container_lines[container])
    }
    signature_counts = Counter(map(_block_signature, container_lines))
    article_by_block: dict[Block | None, Block | None] = {None: None}
    for block in blocks:
        article_by_block[block] = (
            block if block.tag == "article" else article_by_block[block.parent]
        )

    def get_region_block(container: Block) -> Block:
        is_section = (
            bool(container.classes)
            or container.tag == "section"
            or container.end - container.first == 1
        )
        parent_has_content = (
            container.parent in container_lines
            and container.parent.tag not in _ROOT_TAGS
        )
        has_siblings = is_section and signature_counts[_block_signature(container)] > 1
        return article_by_block[container] or (
            container.parent if parent_has_content or has_siblings else container
        )

    regions, fallback_indices = set(), []
    for container in container_lines.keys() - replies - labels:
        region_block = get_region_block(container)
        if region_block.tag not in _ROOT_TAGS:
            regions.add((region_block.first, region_block.end))
        if (
            region_block.tag in _ROOT_TAGS
            or get_region_block(main_container).tag in _ROOT_TAGS
        ):
            fallback_indices += container_lines[container]
    return (
        regions | {_find_fallback_region(lines, ratios, np.sort(fallback_indices))}
        if fallback_indices
        else regions
    )


def _block_signature(block: Block) -> tuple[Block | None, str, str]:
    return block.parent, block.tag, block.classes


def _is_label(lines: list[Line], container: Block, content_indices: list[int]) -> bool:
    """Return whether a container's content is a layout label: a few words in table cells or next to a menu."""
    if sum(lines[i].plain_chars for i in content_indices) >= _LABEL_CHARS:
        return False
    if all(lines[i].block.tag == "td" for i in content_indices):
        return True
    context_lines = lines[
        max(content_indices[0] - 3, container.first) : min(
            content_indices[-1] + 4, container.end
        )
    ]
    return container.tag not in _ROOT_TAGS and len(
        list(_drop_menu_lines(context_lines))
    ) < len(context_lines)


def _find_reply_blocks(
    lines: list[Line], blocks: list[Block], after_line: int
) -> set[Block]:
    """Return the blocks in unmarked reply threads that start after ``after_line``.

    A thread is a set of similar sibling elements that each begin with a byline: a line with a low text-to-tag ratio
    that is not a heading, paragraph or cell. Articles are never treated as replies.
    """

    def has_byline(block: Block) -> bool:
        if block.end - block.first < 2 or block.tag == "article":
            return False
        first_line = lines[block.first]
        return (
            first_line.block.tag not in _TEXT_BLOCK_TAGS | _CELL_TAGS
            and first_line.plain_chars < _BYLINE_RATIO * first_line.tags
        )

    candidates = [block for block in blocks[1:] if block.parent.first > after_line]
    byline_blocks = {block for block in candidates if has_byline(block)}
    signature_counts = Counter(map(_block_signature, byline_blocks))
    replies = set()
    for block in candidates:
        if block.tag != "article" and (
            block.parent in replies
            or (
                block in byline_blocks and signature_counts[_block_signature(block)] > 1
            )
        ):
            replies.add(block)
    return replies


def _find_container(block: Block, cache: dict[Block, Block]) -> Block:
    """Return the nearest element at or above ``block`` that is not a text block or a single-line cell."""
    visited = []
    while block not in cache and (
        block.tag in _TEXT_BLOCK_TAGS
        or (block.tag in _CELL_TAGS and block.end - block.first == 1)
    ):
        visited.append(block)
        block = block.parent
    container = cache.get(block, block)
    cache.update(dict.fromkeys(visited, container))
    return container


def _find_fallback_region(
    lines: list[Line], ratios: np.ndarray, content_indices: np.ndarray
) -> tuple[int, int]:
    """Return the range of content lines plus adjacent headings and paragraphs, for articles with no container."""

    def is_prose(i: int) -> bool:
        return (
            0 <= i < len(lines)
            and ratios[i] > 0
            and lines[i].block.tag in _TEXT_BLOCK_TAGS | _CELL_TAGS
        )

    start = content_indices[0]
    end = content_indices[-1] + 1
    while is_prose(start - 1):
        start -= 1
    while is_prose(end):
        end += 1
    return start, end


def _drop_menu_lines(lines: list[Line]) -> Iterator[Line]:
    """Drop runs of consecutive link-dense lines that contain three or more links in total."""

    def is_mostly_links(line: Line) -> bool:
        link_density = line.link_chars / (line.link_chars + line.plain_chars)
        return link_density > _MENU_LINK_DENSITY and line.block.tag not in HEADINGS

    for mostly_links, group in groupby(lines, is_mostly_links):
        run = list(group)
        if not mostly_links or sum(line.links for line in run) < 3:
            yield from run
