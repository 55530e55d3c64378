"""Column expressions for finding, extracting and replacing text spans.

Offsets are zero-based code point positions, and ends are exclusive. Spark's string functions scan
from the start of the text and its array functions copy their input, so naive expressions take
quadratic time on a long text with many spans. These run in O(n log n).
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.llm.expressions import let, prefix_scan

_PAGE_SIZE = 1024


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost, non-overlapping match."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            matches,
            prefix_scan(strides, add),
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def split_into_pages(text: Column) -> Column:
    """Split the text into fixed-size pages for :func:`paged_substring`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Extract the text from a non-negative ``start`` to ``end``, clamped to the text's length."""
    first_page = (start / _PAGE_SIZE).cast("int")
    length = F.greatest(end - start, F.lit(0))
    page_text = F.array_join(
        F.slice(pages, first_page + 1, (length / _PAGE_SIZE).cast("int") + 2), ""
    )
    return F.substring(page_text, start - first_page * _PAGE_SIZE + 1, length)


def running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` before each span, then the overall one. Sort by start first."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``mask``. Spans must be sorted and may overlap."""

    def apply_masks(pages: Column, max_ends: Column) -> Column:
        def concat_gap_and_mask(span: Column, index: Column) -> Column:
            return F.concat(
                paged_substring(pages, F.get(max_ends, index), span["start"]),
                span["mask"],
            )

        suffix = paged_substring(pages, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, concat_gap_and_mask), ""), suffix
        )

    def mask_pages(pages: Column) -> Column:
        return let(
            running_max_end(spans), lambda max_ends: apply_masks(pages, max_ends)
        )

    return F.when(F.size(spans) > 0, let(split_into_pages(text), mask_pages)).otherwise(
        text
    )
