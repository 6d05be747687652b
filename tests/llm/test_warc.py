# The pages and archives in this file are synthetic test data; some are deliberately corrupted.

import base64
import gzip
import hashlib
import io
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_df, get_physical_plan
from tunetill.llm.corpus import CORPUS_TABLES
from tunetill.llm.warc_format import MalformedWarcError, encode_record, read_records
from tunetill.llm.warc_pages import archive_pages, page_inventory
from tunetill.llm.warc_source import WarcReader, WarcWriter, read_warc, write_warc

SCHEMA = StructType().add("record_type", "string").add("payload", "binary")


def encoded(headers, block, style):
    """Encode a WARC record in the given compression style.

    "plain" is uncompressed, "stated" is gzip with an embedded length, and "foreign" is standard
    gzip as written by other tools.
    """
    record = encode_record(headers, block, compress=style == "stated")
    return gzip.compress(record) if style == "foreign" else record


def read_rows(reader):
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


@given(
    st.lists(st.tuples(st.binary(max_size=40), st.integers(0, 400), st.booleans())),
    st.sampled_from(["plain", "stated", "foreign"]),
)
def test_records_round_trip_regardless_of_skipped_blocks(contents, style):
    blocks = [
        (prefix + b"\r\n\r\nWARC/1.1\r\n") * repeats for prefix, repeats, _ in contents
    ]
    data = b"".join(
        encoded({"Note": "é" * len(block)}, block, style) for block in blocks
    )
    records = read_records(io.BytesIO(data), 0, len(data))
    for record, block, (_, _, should_read) in zip(
        records, blocks, contents, strict=True
    ):
        assert record.headers["note"] == "é" * len(block)
        assert not should_read or record.read_block() == block


@pytest.mark.parametrize("style", ["plain", "stated", "foreign"])
@pytest.mark.parametrize("kept", [10, -30])
def test_truncated_archive_raises(style, kept):
    data = encoded({}, random.Random(20).randbytes(5000), style)[:kept]
    with pytest.raises(MalformedWarcError):
        list(read_records(io.BytesIO(data), 0, len(data)))


def test_whole_file_gzip_raises_instead_of_dropping_records():
    data = gzip.compress(encoded({}, b"a", "plain") * 2)
    with pytest.raises(MalformedWarcError):
        list(read_records(io.BytesIO(data), 0, len(data)))


def test_predicate_pushdown_and_column_pruning_skip_payload_decoding(tmp_path):
    request_record = encoded(
        {"WARC-Type": "request"}, random.Random(21).randbytes(9000), "stated"
    )
    resource_record = encoded({"WARC-Type": "resource"}, b"ok", "stated")
    (tmp_path / "a.warc.gz").write_bytes(
        request_record[:-500] + bytes(500) + resource_record
    )
    reader = WarcReader(str(tmp_path), SCHEMA, 1 << 20)
    with pytest.raises(Exception, match="decompressing"):
        read_rows(reader)
    payload_filter = datasource.IsNotNull(("payload",))
    residual_filters = reader.pushFilters(
        [datasource.EqualTo(("record_type",), "resource"), payload_filter]
    )
    assert residual_filters == [payload_filter]
    assert read_rows(reader) == [{"record_type": "resource", "payload": b"ok"}]
    assert len(read_rows(WarcReader(str(tmp_path), SCHEMA[:1], 1 << 20))) == 2


def test_reader_splits_large_files_packs_small_files_and_ignores_uncommitted_writes(
    tmp_path,
):
    rng = random.Random(22)
    writer = WarcWriter(str(tmp_path), compress=True)
    large_payloads = [rng.randbytes(300_000) for _ in range(40)]
    payloads_per_file = [large_payloads, *[[bytes([i])] for i in range(8)]]

    def write_payloads(payloads):
        return writer.write(iter([pa.record_batch({"payload": payloads})]))

    write_payloads([b"from a lost executor"])
    writer.abort([write_payloads([b"from a failed job"]), None])
    writer.commit([write_payloads(payloads) for payloads in payloads_per_file])
    reader = WarcReader(str(tmp_path), SCHEMA, 4 << 20)
    range_counts = [len(partition.ranges) for partition in reader.partitions()]
    assert sum(range_counts) == 8 + 3 and max(range_counts) > 1
    assert sorted(row["payload"] for row in read_rows(reader)) == sorted(
        sum(payloads_per_file, [])
    )


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    rows = [
        ("response", "http://a.test/x", b"12345"),
        ("request", "http://b.test/", b"1"),
    ]
    rows += [("revisit", None, b""), (None, "https://a.test/y", b"123")]
    source_df = make_df(
        spark, rows, "record_type string, target_uri string, payload binary"
    )
    write_warc(source_df.coalesce(2), str(tmp_path / "my archives"), compress=False)
    for condition in [
        "record_type IN ('response', 'request') AND target_uri LIKE '%a.test%'",
        "record_type != 'request' AND target_uri IS NULL",
        "NOT record_type <=> 'response' AND target_uri LIKE 'http%' AND content_length > 1",
    ]:
        filtered_df = read_warc(spark, str(tmp_path / "my archives"), where=condition)
        assert not re.search(
            "Condition : .*(record_type|target_uri)", get_physical_plan(filtered_df)
        )
        expected_df = source_df.filter(
            condition.replace("content_length", "length(payload)")
        )
        assert (
            to_multiset(filtered_df.select(source_df.columns))
            == to_multiset(expected_df)
            != to_multiset([])
        )


def test_scan_can_be_reused_with_different_predicates(spark, tmp_path):
    rows = [("response", b"a"), ("request", b"b"), ("request", b"c")]
    write_warc(make_df(spark, rows, SCHEMA).coalesce(1), str(tmp_path))
    records_df = read_warc(spark, str(tmp_path), SCHEMA.names)
    responses_df, requests_df = (
        records_df.filter(records_df.record_type == kind)
        for kind in ("response", "request")
    )
    assert to_multiset(responses_df) == to_multiset(rows[:1])
    assert to_multiset(records_df) == to_multiset(rows)
    assert to_multiset(responses_df.union(requests_df)) == to_multiset(rows)


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_pages_round_trip_through_warc(spark, tmp_path, min_revisit_bytes):
    page = "<p>é🙂</p>\r\n\r\nWARC/1.1\r\n"
    long_page = "<br>" * 500_000
    rows = [
        (5, "http://a.test/\r\nWARC-Type: x", page),
        (2, None, page),
        (2, None, page),
    ]
    rows += [(None, "u", page), (3, "u", None), (4, "u", ""), (6, "u", long_page)]
    pages_df = with_conflicting_columns(make_df(spark, rows, CORPUS_TABLES["pages"]))
    archive_pages(pages_df.coalesce(2), str(tmp_path), min_revisit_bytes)

    def make_entry(page_id, html, refers_to=None):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        return page_id, len(html.encode()), digest, record_type, refers_to

    expected = [
        make_entry(5, page, 2),
        make_entry(2, page),
        make_entry(2, page),
        make_entry(None, page, 2),
    ]
    expected += [
        make_entry(3, ""),
        make_entry(4, "", None if min_revisit_bytes else 3),
        make_entry(6, long_page),
    ]
    assert to_multiset(page_inventory(spark, str(tmp_path))) == to_multiset(expected)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(page.encode()) == 2
    dates = re.findall(rb"\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r", decompressed)
    assert len(dates) == len(rows)
