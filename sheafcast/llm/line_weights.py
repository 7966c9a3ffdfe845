"""Compute the weight of each line in the line-block distribution: its length, or zero.

A line has zero weight if it is mostly links, is marked as boilerplate, belongs to reader comments, lies outside
the page's marked content, or is a menu heading.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate

from sheafcast.llm.html_lines import CELL_TAGS, HEADING_TAGS, Element, Line, Page

LineRange = tuple[int, int]
# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING_RE = re.compile(
    r"(\d+ )?((reader )?comments?|kommentare?|commentaires?|comentarios?)( ?\(\d+\))? ?:?"
    r"|\d+ (responses?|repl(y|ies))|leave a (comment|reply)",
    re.IGNORECASE,
)
_POST_TAGS = frozenset("div li section article".split())
_MAX_BYLINE_LENGTH = 80


def flag_title_lines(page: Page) -> list[bool]:
    """Flag title lines: non-boilerplate headings that are h1, have a title class or id, or match the page title.

    If there are none, fall back to the first h2 in marked content.
    """

    def is_title(line: Line) -> bool:
        matches_page_title = (
            2 * len(line.text) >= len(page.title) and line.text in page.title
        )
        return (
            line.holder.tag == "h1"
            or matches_page_title
            or (line.holder.named_title and not line.attributed)
        )

    in_boilerplate = count_line_coverage(
        len(page.lines),
        block_line_ranges(block for block in page.blocks if block.furniture),
    )
    heading_flags = [
        line.holder.tag in HEADING_TAGS and not coverage
        for line, coverage in zip(page.lines, in_boilerplate)
    ]
    title_flags = [
        is_heading and is_title(line)
        for line, is_heading in zip(page.lines, heading_flags)
    ]
    if any(title_flags):
        return title_flags
    in_content = count_line_coverage(
        len(title_flags),
        block_line_ranges(block for block in page.blocks if block.content),
    )
    h2_indices = (
        idx
        for idx, line in enumerate(page.lines)
        if heading_flags[idx] and line.holder.tag == "h2"
    )
    first_h2_idx = next((idx for idx in h2_indices if in_content[idx]), None)
    return [idx == first_h2_idx for idx in range(len(title_flags))]


def compute_line_weights(page: Page, is_title: list[bool]) -> list[int]:
    """Return the length of each line that may belong to the article, and 0 for all other lines."""
    # A link in the same row as a plain-text cell is table data, not navigation.
    text_blocks = (line.holder for line in page.lines if line.text and not line.is_menu)
    data_rows = {block.parent for block in text_blocks if block.tag in CELL_TAGS}
    weights = [
        0 if line.is_menu and line.holder.parent not in data_rows else len(line.text)
        for line in page.lines
    ]
    weights = _zero_out_ranges(
        weights, block_line_ranges(block for block in page.blocks if block.furniture)
    )
    weights = _zero_out_ranges(weights, _find_comments_by_heading(page, weights))
    title_counts = sum_by_block(page, is_title)
    weights = _drop_suspected_boilerplate(page, weights, title_counts)
    weights = _zero_out_ranges(
        weights, _find_comments_by_byline(page, weights, title_counts)
    )
    if content_blocks := _find_marked_content(page, weights, title_counts):
        weights = [
            weight if coverage else 0
            for weight, coverage in zip(
                weights,
                count_line_coverage(len(weights), block_line_ranges(content_blocks)),
            )
        ]
    return _zero_out_ranges(weights, _find_menu_headings(page, weights, is_title))


def count_line_coverage(n_lines: int, ranges: Iterable[LineRange]) -> list[int]:
    """Count the ranges that cover each line."""
    deltas = [0] * (n_lines + 1)
    for start, end in ranges:
        deltas[start] += 1
        deltas[end] -= 1
    return list(accumulate(deltas))


def sum_by_block(page: Page, values: Iterable[int]) -> dict[Element, int]:
    """Sum per-line values over each block's lines."""
    prefix_sums = [0, *accumulate(values)]
    return {
        block: prefix_sums[block.end] - prefix_sums[block.first]
        for block in page.blocks
    }


def block_line_ranges(blocks: Iterable[Element]) -> list[LineRange]:
    """Return the half-open line range of each block."""
    return [(block.first, block.end) for block in blocks]


def next_weighted_line_indices(weights: list[int]) -> list[int]:
    """For each index up to and including the end, return the first line at or after it with nonzero weight.

    The result is ``len(weights)`` where there is no such line.
    """
    end = len(weights)
    candidates = (idx if weights[idx] else end for idx in reversed(range(end)))
    return list(accumulate(candidates, min, initial=end))[::-1]


def _zero_out_ranges(weights: list[int], ranges: Iterable[LineRange]) -> list[int]:
    return [
        0 if coverage else weight
        for weight, coverage in zip(weights, count_line_coverage(len(weights), ranges))
    ]


def _find_comments_by_heading(page: Page, weights: list[int]) -> list[LineRange]:
    """Return the range from each comment section heading to the end of its enclosing block.

    If another heading of the same level follows in that block, the match is treated as a regular article section.
    """
    starts: dict[tuple[Element, str], int] = {}
    for idx, line in enumerate(page.lines):
        if weights[idx] and line.holder.tag in HEADING_TAGS and line.holder.tag != "h1":
            section_key = line.holder.parent, line.holder.tag
            if _COMMENTS_HEADING_RE.fullmatch(line.text):
                starts.setdefault(section_key, idx)
            else:
                starts.pop(section_key, None)
    return [(start, block.end) for (block, _), start in starts.items()]


def _find_comments_by_byline(
    page: Page, weights: list[int], title_counts: dict[Element, int]
) -> list[LineRange]:
    """Find comment threads: similar sibling blocks that all start with a byline and follow a titled article.

    A thread needs at least two blocks and must come after the article's last paragraph. If no paragraph precedes
    it, as in a forum, the thread is the main content and is not returned.
    """
    next_weighted = next_weighted_line_indices(weights)
    next_non_empty = next_weighted_line_indices([len(line.text) for line in page.lines])
    cumulative_h2s = [0, *accumulate(line.holder.tag == "h2" for line in page.lines)]

    def is_post(block: Element) -> bool:
        byline_idx = next_non_empty[block.first]
        byline = page.lines[byline_idx]
        is_byline = (
            byline.attributed
            and len(byline.text) <= _MAX_BYLINE_LENGTH
            and byline.holder.tag not in HEADING_TAGS
        )
        has_heading = (
            title_counts[block]
            or cumulative_h2s[block.end] > cumulative_h2s[block.first]
        )
        return (
            is_byline and next_weighted[byline_idx + 1] < block.end and not has_heading
        )

    siblings = defaultdict(list)
    for block in page.blocks:
        if block.tag in _POST_TAGS and next_weighted[block.first] < block.end:
            siblings[block.parent, block.tag, block.classes.partition(" ")[0]].append(
                block
            )
    threads = [
        posts
        for posts in siblings.values()
        if len(posts) > 1 and all(map(is_post, posts))
    ]
    if not threads or not title_counts[page.blocks[0]]:
        return []
    is_paragraph = (
        bool(weight) and line.holder.tag == "p"
        for line, weight in zip(page.lines, weights)
    )
    cumulative_paragraphs = [0, *accumulate(is_paragraph)]
    article_end: dict[Element, int] = {}
    for block in page.blocks:
        article_end[block] = (
            block.end
            if title_counts[block] or block.parent is None
            else article_end[block.parent]
        )
    return [
        (first_post.first, last_post.end)
        for first_post, *_, last_post in threads
        if cumulative_paragraphs[first_post.first]
        and cumulative_paragraphs[last_post.end]
        == cumulative_paragraphs[article_end[last_post]]
    ]


def _find_menu_headings(
    page: Page, weights: list[int], is_title: list[bool]
) -> list[LineRange]:
    """Find headings whose section contains only links."""
    next_weighted = next_weighted_line_indices(weights)
    cumulative_menus = [0, *accumulate(line.is_menu for line in page.lines)]
    heading_ranges = []
    for idx, line in enumerate(page.lines):
        if weights[idx] and line.holder.tag in HEADING_TAGS and not is_title[idx]:
            end = min(next_weighted[idx + 1], line.holder.parent.end)
            has_no_body = (
                end == line.holder.parent.end
                or page.lines[end].holder.tag == line.holder.tag
            )
            if has_no_body and cumulative_menus[end] > cumulative_menus[idx]:
                heading_ranges.append((idx, idx + 1))
    return heading_ranges


def _drop_suspected_boilerplate(
    page: Page, weights: list[int], title_counts: dict[Element, int]
) -> list[int]:
    """Zero out suspected boilerplate blocks, unless they wrap the article.

    A block wraps the article if it outweighs all non-suspect text and contains either a title or most of the first
    block whose class or id marks it as the article body.
    """
    suspect_blocks = [block for block in page.blocks if block.suspect]
    block_chars = sum_by_block(page, weights)
    non_suspect_chars = sum(
        _zero_out_ranges(weights, block_line_ranges(suspect_blocks))
    )
    body_start, body_end = next(
        iter(
            block_line_ranges(
                block
                for block in page.blocks
                if block.named_body and block_chars[block]
            )
        ),
        (0, 0),
    )
    body_chars = sum_by_block(
        page, _zero_out_ranges(weights, [(0, body_start), (body_end, len(weights))])
    )

    def wraps_article(block: Element) -> bool:
        contains_body = 2 * body_chars[block] > body_chars[page.blocks[0]]
        return (contains_body or title_counts[block] > 0) and block_chars[
            block
        ] > non_suspect_chars

    return _zero_out_ranges(
        weights,
        block_line_ranges(
            block for block in suspect_blocks if not wraps_article(block)
        ),
    )


def _find_marked_content(
    page: Page, weights: list[int], title_counts: dict[Element, int]
) -> list[Element]:
    """Return the blocks that the page marks as content, excluding implausible ones.

    If an article has a title, untitled blocks are treated as teasers or comments. The same applies to all marked
    blocks if the title and most of the text lie outside them.
    """
    block_chars = sum_by_block(page, weights)
    root = page.blocks[0]
    content_blocks = [
        block for block in page.blocks if block.content and block_chars[block]
    ]
    if titled_blocks := [block for block in content_blocks if title_counts[block]]:
        return [
            block for block in titled_blocks if block.tag == "article"
        ] or content_blocks
    outside_weights = _zero_out_ranges(weights, block_line_ranges(content_blocks))
    has_title_outside = any(
        weight and line.holder.tag == "h1"
        for line, weight in zip(page.lines, outside_weights)
    )
    return (
        []
        if has_title_outside and 2 * sum(outside_weights) > block_chars[root]
        else content_blocks
    )
