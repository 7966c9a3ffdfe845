"""Extract the main text of web pages using the line-block distribution (text density over windows of lines).

Once markup is stripped, an article is a dense run of long lines, while boilerplate is short lines separated by
blank ones. Line lengths are summed over a sliding window. The article starts where that sum rises to a
threshold (a *surge*) and ends where it drops to zero.

Markup is only used to adjust the distribution: clear boilerplate gets zero weight (see :mod:`line_weights`), and
gaps between lines reflect the layout (see :mod:`line_gaps`). The result always consists of whole ranges, each from
a surge to the next drop to zero. Extraction is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from sheafcast.llm.batches import make_text_udf
from sheafcast.llm.html_lines import parse_html
from sheafcast.llm.line_gaps import LineLayout
from sheafcast.llm.line_weights import LineRange, compute_line_weights, flag_title_lines


@dataclass(frozen=True)
class LineBlockConfig:
    """The sliding window size in lines, and the character threshold for a surge.

    Pages that never reach ``surge_chars`` use their maximum window sum as the threshold.
    """

    window: int = 3
    surge_chars: int = 120

    def __post_init__(self):
        if min(self.window, self.surge_chars) < 1:
            raise ValueError(
                "A window needs at least one line, and a surge one character."
            )

    def stretches(self, weights: Sequence[int]) -> list[LineRange]:
        """Return the half-open line range of each run of nonzero window sums that reaches the threshold.

        Each range starts at the run's first line with nonzero weight.
        """
        prefix_sums = [0, *accumulate([*weights, *[0] * self.window])]
        window_sums = [
            end_sum - start_sum
            for start_sum, end_sum in zip(prefix_sums, prefix_sums[self.window :])
        ]
        threshold = min(self.surge_chars, max(window_sums))
        ranges, start, reached_threshold = [], None, False
        for idx, window_sum in enumerate(window_sums):
            if not window_sum:
                if reached_threshold:
                    ranges.append((start, idx))
                start, reached_threshold = None, False
            elif weights[idx]:
                start = idx if start is None else start
                reached_threshold = reached_threshold or window_sum >= threshold
        return ranges


def extract_main_text(
    pages_df: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add the article ``text`` extracted from each full ``html`` page, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in document order. Null, empty or text-free HTML yields an empty string; malformed or truncated HTML is
    parsed on a best-effort basis. Ties between ranges of equal weight go to the earlier one. Duplicate rows and other
    columns are preserved; existing ``text`` and ``n_chars`` columns are overwritten. Empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, blocks) for html in html_batch.to_pylist()], pa.string()
        )

    extracted_df = pages_df.withColumn(
        "text", make_text_udf(extract_batch, "string")("html")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, blocks: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text of a single page. See :func:`extract_main_text`."""
    page = parse_html(html)
    is_title = flag_title_lines(page)
    weights = compute_line_weights(page, is_title)
    layout = LineLayout(page, weights, is_title, blocks.surge_chars)
    rows = layout.rows(blocks.window)
    row_ranges = blocks.stretches([0 if idx is None else weights[idx] for idx in rows])
    candidates = [
        [idx for idx in rows[start:end] if idx is not None] for start, end in row_ranges
    ]
    return "\n".join(
        page.lines[idx].text
        for selected in _select_article_ranges(candidates, weights, layout)
        for idx in selected
    )


def _select_article_ranges(
    candidates: list[list[int]], weights: list[int], layout: LineLayout
) -> Iterator[list[int]]:
    """Yield the article's primary range and the ranges that belong with it.

    The primary range is the titled candidate with the most long lines or, if no titled candidate has any, the
    highest-weight one. Other candidates are included if they share a container with it, or if they have multiple
    long lines and directly continue a selected range. A title with a single long line may be just a summary, so in
    that case the highest-weight candidate is also included if it has multiple long lines.
    """

    def count_long_lines(candidate: list[int]) -> int:
        return sum(layout.is_long[idx] for idx in candidate)

    top_candidate = max(
        candidates,
        key=lambda candidate: sum(weights[idx] for idx in candidate),
        default=[],
    )
    titled_candidates = (
        candidate
        for candidate in candidates
        if count_long_lines(candidate)
        and any(layout.is_title[idx] for idx in candidate)
    )
    primary = max(titled_candidates, key=count_long_lines, default=top_candidate)
    last_selected_idx = None
    primary_containers = {layout.boxes[idx] for idx in primary}
    is_summary = count_long_lines(primary) == 1
    for candidate in candidates:
        follows_selected = last_selected_idx is not None and layout.carries_on(
            last_selected_idx, candidate[0]
        )
        is_continuation = count_long_lines(candidate) > 1 and (
            follows_selected or (is_summary and candidate is top_candidate)
        )
        if (
            is_continuation
            or layout.boxes[max(candidate, key=weights.__getitem__)]
            in primary_containers
        ):
            last_selected_idx = candidate[-1]
            yield candidate
