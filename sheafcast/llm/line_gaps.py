"""Compute the gaps between a page's lines in the line-block distribution.

Stripping markup leaves a blank line for each container boundary and each boilerplate line, and a full window of
blank lines ends a text range. HTML source only approximates the rendered layout, so gaps are adjusted where the
markup is unambiguous:

* Gaps inside an article are removed, however much markup a figure or an ad adds.
* Titles, layout table columns and possible boilerplate containers are preceded by the maximum gap.
* Gaps are widened between a container of paragraphs and one with unwrapped text, little text or its own minor heading.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise

from sheafcast.llm.html_lines import (
    CONTAINER_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    Element,
    Page,
)
from sheafcast.llm.line_weights import (
    LineRange,
    count_line_coverage,
    block_line_ranges,
    sum_by_block,
)

# Allow for a byline and a date between a title and its body text.
_MAX_LINES_BELOW_TITLE = 3


class LineLayout:
    """A page's lines with nonzero weight and their containers (``boxes``), the innermost enclosing non-prose blocks."""

    def __init__(
        self, page: Page, weights: list[int], is_title: list[bool], long_line_chars: int
    ):
        self.page, self.is_title = page, is_title
        self.is_long = [weight >= long_line_chars for weight in weights]
        self.weighty = [idx for idx, weight in enumerate(weights) if weight]
        line_counts = sum_by_block(page, map(bool, weights))
        layout_columns = {
            block
            for block in page.blocks
            if block.tag in CELL_TAGS and line_counts[block] > 1
        }
        container_by_block: dict[Element, Element] = {}
        for block in page.blocks:
            container_by_block[block] = (
                block
                if block.tag in CONTAINER_TAGS or block in layout_columns
                else container_by_block[block.parent]
            )
        self.boxes = [container_by_block[line.holder] for line in page.lines]
        container_chars = Counter()
        for idx in self.weighty:
            container_chars[self.boxes[idx]] += weights[idx]
        self._wordy_boxes = {
            container
            for container, n_chars in container_chars.items()
            if n_chars >= long_line_chars
        }
        isolated_blocks = [
            block
            for block in page.blocks
            if line_counts[block] and (block.doubtful or block in layout_columns)
        ]
        self._n_walls = count_line_coverage(
            len(weights),
            [
                (boundary, len(weights))
                for span in block_line_ranges(isolated_blocks)
                for boundary in span
            ],
        )
        self._n_texts = list(accumulate(bool(line.text) for line in page.lines))
        self._in_content = count_line_coverage(
            len(weights),
            block_line_ranges(block for block in page.blocks if block.content),
        )

    def rows(self, max_gap: int) -> list[int | None]:
        """Return the indices of lines with nonzero weight, with None for each blank line between them."""
        articles = (
            block
            for block in self.page.blocks
            if block.named_body or (block.content and block.tag != "main")
        )
        gapless_ranges = [
            *block_line_ranges(articles),
            *self._runs_of_prose(),
            *self._titles_with_their_text(),
        ]
        # Remove a gap if one of these ranges starts before it and ends after it.
        max_end = [0] * (len(self.boxes) + 1)
        for start, end in gapless_ranges:
            max_end[start] = max(max_end[start], end)
        max_end = list(accumulate(max_end, max))
        rows = self.weighty[:1]
        for prev_idx, idx in pairwise(self.weighty):
            rows += [
                *[None]
                * (0 if max_end[prev_idx] > idx else self._gap(prev_idx, idx, max_gap)),
                idx,
            ]
        return rows

    def carries_on(self, prev_idx: int, idx: int) -> bool:
        """Return whether only markup separates two lines and the second is a long paragraph or a section heading."""
        line = self.page.lines[idx]
        is_adjacent = (
            self._n_texts[idx] - self._n_texts[prev_idx] == 1
            and self._n_walls[idx] == self._n_walls[prev_idx]
        )
        is_section_heading = line.holder.tag == "h2" and not line.attributed
        return is_adjacent and (
            is_section_heading or (self.is_long[idx] and not self._is_loose(idx))
        )

    def _gap(self, prev_idx: int, idx: int, max_gap: int) -> int:
        line = self.page.lines[idx]
        containers = {self.boxes[prev_idx], self.boxes[idx]}
        is_prose = self.is_long[idx] or not (self._is_loose(idx) or line.attributed)
        in_same_container = len(containers) == 1 and self.boxes[idx].parent
        if in_same_container or (
            is_prose and self._in_content[prev_idx] and self._in_content[idx]
        ):
            return 0
        starts_section = (
            line.holder.tag in HEADING_TAGS
            and self.boxes[idx].parent is self.boxes[prev_idx]
        )
        crosses_boundary = (
            self._n_walls[idx] > self._n_walls[prev_idx] and not starts_section
        )
        if crosses_boundary or (self.is_title[idx] and len(containers) > 1):
            return max_gap
        # The root is the only container whose boundary leaves no blank line, so add one to compensate.
        extra_gap = 1 + any(container.parent is None for container in containers)
        layout_changes = (
            len(
                {
                    (self._is_loose(i), self.boxes[i] in self._wordy_boxes)
                    for i in (prev_idx, idx)
                }
            )
            > 1
        )
        layout_changes |= (
            line.holder.tag in HEADING_TAGS - {"h2"} and not starts_section
        )
        return min(
            idx - prev_idx - 1 + extra_gap * (layout_changes and len(containers) > 1),
            max_gap,
        )

    def _is_loose(self, idx: int) -> bool:
        line = self.page.lines[idx]
        return line.holder is self.boxes[idx] and not line.is_time

    def _runs_of_prose(self) -> Iterator[LineRange]:
        """Yield the line range of each container with multiple long lines.

        Sections and containers with a class are grouped together if they share the same tag and class path.
        """
        path_ids: dict[tuple, int] = {}
        path_id_by_block: dict[Element | None, int] = {None: -1}
        for block in self.page.blocks:
            path_id_by_block[block] = path_ids.setdefault(
                (path_id_by_block[block.parent], block.tag, block.classes),
                len(path_ids),
            )
        runs = defaultdict(list)
        for idx in self.weighty:
            if (container := self.boxes[idx]).parent:
                runs[
                    (
                        path_id_by_block[container]
                        if container.classes or container.tag == "section"
                        else container
                    )
                ].append(idx)
        return (
            (run[0], run[-1] + 1)
            for run in runs.values()
            if sum(self.is_long[i] for i in run) > 1
        )

    def _titles_with_their_text(self) -> Iterator[LineRange]:
        """Yield the range from each title to the first long line below it.

        A title followed by another title, or by a menu and a heading, is treated as the site name and skipped.
        """
        for position, title_idx in enumerate(self.weighty):
            for idx in (
                self.weighty[position + 1 : position + 1 + _MAX_LINES_BELOW_TITLE]
                if self.is_title[title_idx]
                else ()
            ):
                is_heading = self.page.lines[idx].holder.tag in HEADING_TAGS
                if self.is_title[idx] or (
                    is_heading
                    and any(line.is_menu for line in self.page.lines[title_idx:idx])
                ):
                    break
                if self.is_long[idx]:
                    yield title_idx, idx + 1
                    break
