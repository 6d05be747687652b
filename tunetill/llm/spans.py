"""Column expressions for text spans.

A span is a struct with zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive).
All expressions operate within a single row, in near-linear time in the length of its text.
"""

import codecs
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32
_SCAN_BLOCK_SIZE = 64
_FIXED_WIDTH, _BYTES_PER_CHAR = "UTF-32", 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the exclusive prefix scan (a sum by default) of an integer array, starting from 0.

    Appending to an array copies it, so the scan runs in blocks and carries their totals forward.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_total(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.slice(
            F.aggregate(items, F.array(initial), append_total), 1, F.size(items)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(
                block, F.lit(0), lambda acc, item: combine(acc, item)
            ),
        )
        return F.flatten(F.zip_with(blocks, scan(block_totals, F.lit(0)), scan))

    def split_into_blocks(items: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.array_size(items), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            offsets, lambda offset: F.slice(items, offset + 1, _SCAN_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a regex, which must not match the empty string.

    Each span has (start, end, kind, value), plus up to ``CONTEXT_CHARS`` characters of context in
    ``before`` and ``after``. The context never extends into an adjacent match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(gap_start: Column, index: Column) -> Column:
            start = gap_start + F.length(gaps[index])
            return F.struct(
                start.alias("start"),
                (start + F.length(matches[index])).alias("end"),
                F.lit(kind).alias("kind"),
                matches[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(exclusive_scan(segment_lengths), build_span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another and sort by start. For identical ranges, keep the first."""

    def filter_outermost(sorted_spans: Column) -> Column:
        max_ends = exclusive_scan(sorted_spans["end"], F.greatest)
        outermost = F.zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: F.when(span["end"] > max_end, span),
        )
        return F.filter(outermost, lambda span: span.isNotNull())

    def sort_key(span: Column, index: Column) -> Column:
        return F.struct(span["start"], -span["end"], index, span.alias("span"))

    return let(F.sort_array(F.transform(spans, sort_key))["span"], filter_outermost)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span."""

    def slice_spans(encoded: Column) -> Column:
        return F.transform(
            spans, lambda span: _slice_fixed_width(encoded, span["start"], span["end"])
        )

    return let(F.encode(text, _FIXED_WIDTH), slice_spans)


def redact_spans(
    text: Column, spans: Column, mask: Callable[[Column], Column]
) -> Column:
    """Replace each outermost span with ``mask(span)``. Text without spans is returned unchanged."""

    def replace_spans(encoded: Column, sorted_spans: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(sorted_spans, index - 1)["end"], F.lit(0))
            return F.concat(
                _slice_fixed_width(encoded, prev_end, span["start"]), mask(span)
            )

        text_length = (F.length(encoded) / _BYTES_PER_CHAR).cast("int")
        suffix = _slice_fixed_width(
            encoded, F.element_at(sorted_spans, -1)["end"], text_length
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_redactions(sorted_spans: Column) -> Column:
        redacted = let(
            F.encode(text, _FIXED_WIDTH),
            lambda encoded: replace_spans(encoded, sorted_spans),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return let(drop_nested_spans(spans), apply_redactions)


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(
    spans: Column, kinds: Sequence[str], sort_fields: Sequence[str]
) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries.

    Entries are ordered by ``sort_fields``; the ``kind`` field sorts by its position in ``kinds``.
    """

    def build_sortable_entry(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(kinds)), span["kind"])
        sort_keys = [
            (kind_rank if field == "kind" else span[field]).alias(field)
            for field in sort_fields
        ]
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(*sort_keys, label.alias("label"))

    return F.array_join(
        F.sort_array(F.transform(spans, build_sortable_entry))["label"], ","
    )


def _slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Extract a substring from ``_FIXED_WIDTH`` bytes. UTF-8 would need a scan from the start."""
    byte_count = _BYTES_PER_CHAR * F.greatest(end - start, F.lit(0))
    byte_slice = F.substring(encoded, _BYTES_PER_CHAR * start + 1, byte_count)
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), _FIXED_WIDTH)
