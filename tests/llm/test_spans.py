import itertools
import random
import re

from pyspark.sql import functions as F

from tests.support import make_df
from tunetill.llm.spans import (
    format_spans,
    find_matches,
    drop_nested_spans,
    exclusive_scan,
    redact_spans,
    extract_span_texts,
)

SPANS_SCHEMA = "spans array<struct<start: int, end: int, kind: string>>"


def test_exclusive_scan_computes_prefix_sums_and_maxima_across_blocks(spark):
    rng = random.Random(1)
    arrays = [
        [rng.randrange(100) for _ in range(size)] for size in (0, 1, 63, 64, 65, 500)
    ]
    df = make_df(spark, zip(arrays), "v array<int>")
    for values, sums, maxima in df.select(
        "v", exclusive_scan(F.col("v")), exclusive_scan(F.col("v"), F.greatest)
    ).collect():
        assert sums == list(itertools.accumulate(values, initial=0))[:-1]
        assert maxima == list(itertools.accumulate(values, max, initial=0))[:-1]


def test_find_matches_returns_code_point_offsets_and_context(spark):
    texts = ["", "none", "12", "🙂 12é34 🙂🙂 5", "7 " * 300]
    df = make_df(spark, zip(texts), "text string")
    spans_by_text = dict(
        df.select("text", find_matches(F.col("text"), "number", "[0-9]+")).collect()
    )
    for text, spans in spans_by_text.items():
        expected = [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        assert [(span.start, span.end, span.value) for span in spans] == expected
    assert [(span.before, span.after) for span in spans_by_text[texts[3]]] == [
        ("🙂 ", "é"),
        ("é", " 🙂🙂 "),
        (" 🙂🙂 ", ""),
    ]


def test_nested_equal_and_overlapping_spans(spark):
    spans = [(4, 8, "b"), (1, 5, "a"), (2, 3, "c"), (1, 5, "c"), (9, 10, "a")]
    text_col = F.col("text")
    spans_col = F.col("spans")
    outer_spans, redacted, extracted, formatted = (
        make_df(spark, [("0🙂23456789x", spans)], f"text string, {SPANS_SCHEMA}")
        .select(
            drop_nested_spans(spans_col),
            redact_spans(text_col, spans_col, lambda span: F.upper(span["kind"])),
            extract_span_texts(text_col, spans_col),
            format_spans(spans_col, ["c", "b", "a"], ["start", "kind"]),
        )
        .first()
    )
    assert list(map(tuple, outer_spans)) == [(1, 5, "a"), (4, 8, "b"), (9, 10, "a")]
    assert redacted == "0AB8Ax"
    assert extracted == ["4567", "🙂234", "2", "🙂234", "9"]
    assert formatted == "c:1:5,a:1:5,c:2:3,b:4:8,a:9:10"


def test_extraction_and_redaction_preserve_special_unicode_characters(spark):
    text = "\ufeffa\ufeff\ufeff\x00\ufffe🙂\U0010ffffé"
    ranges = list(itertools.combinations(range(len(text) + 1), 2))
    df = make_df(
        spark,
        [(text, [(*bounds, "a")]) for bounds in ranges],
        f"text string, {SPANS_SCHEMA}",
    )
    text_col = F.col("text")
    spans_col = F.col("spans")
    redacted_col = redact_spans(text_col, spans_col, lambda _: F.lit("#"))
    result_df = df.select(
        spans_col, extract_span_texts(text_col, spans_col), redacted_col
    )
    for [(start, end, _)], [extracted], redacted in result_df.collect():
        assert (extracted, redacted) == (
            text[start:end],
            f"{text[:start]}#{text[end:]}",
        )
