"""Tests for HTTP messages in WARC records and file pruning by path predicates."""

import pytest

from tests.support import to_multiset
from tunetill.llm.warc_format import encode_record
from tunetill.llm.warc_source import read_warc, write_warc

RESPONSE_HEADERS = {
    "WARC-Type": "response",
    "Content-Type": "application/http; msgtype=response",
}


def test_null_and_crlf_header_values_do_not_corrupt_payload(spark, tmp_path):
    # Synthetic CRLF injection: unescaped, the Link value would end the header section early.
    headers = {"Server": None, "Link": "a\r\n\r\nb", "Age": "3"}
    schema = "content_type string, http_status int, http_headers map<string,string>, payload binary"
    row = (RESPONSE_HEADERS["Content-Type"], 200, headers, b"body")
    write_warc(spark.createDataFrame([row], schema), str(tmp_path))
    (record,) = read_warc(spark, str(tmp_path), ["http_headers", "payload"]).collect()
    assert tuple(record) == ({"link": "a%0D%0A%0D%0Ab", "age": "3"}, b"body")


@pytest.mark.parametrize(
    "line_end, blank", [(b"\n", b"\n"), (b"\n", b"\r\n"), (b"\r\n", b"\n")]
)
def test_parses_http_headers_with_bare_lf_line_endings(
    spark, tmp_path, line_end, blank
):
    body = b"\nfirst\r\n\r\nsecond\n\nthird"
    head = line_end.join([b"HTTP/1.0 404 Not Found", b"Server: old", b" one", b""])
    (tmp_path / "old.warc").write_bytes(
        encode_record(RESPONSE_HEADERS, head + blank + body, False)
    )
    (record,) = read_warc(
        spark, str(tmp_path), ["http_status", "http_headers", "payload"]
    ).collect()
    assert tuple(record) == (404, {"server": "old one"}, body)


@pytest.mark.parametrize(
    "where", ["path LIKE '%sound.warc'", "path NOT LIKE '%damaged.warc'"]
)
def test_path_predicate_prunes_files_without_opening_them(spark, tmp_path, where):
    (tmp_path / "sound.warc").write_bytes(
        encode_record({"WARC-Type": "resource"}, b"text", False)
    )
    # Deliberately corrupted for this test: opening it fails the job.
    (tmp_path / "damaged.warc").write_bytes(b"not an archive")
    records_df = read_warc(spark, str(tmp_path), ["path", "record_type"], where=where)
    assert to_multiset(records_df.select("record_type")) == to_multiset([("resource",)])
