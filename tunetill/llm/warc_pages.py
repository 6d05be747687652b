"""Store web pages in WARC archives with payload deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.llm.joins import lookup_join
from tunetill.llm.warc_source import read_warc, write_warc
from tunetill.llm.words import null_to_empty
from tunetill.operators.skew import salted_join
from tunetill.sources.scratch import materialize

PAGE_ID_HEADER = "Page-ID"
PAGE_TYPE = "text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per (page_id, url, html) row to the directory at ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record, and the others become revisit records that refer to it and store no payload.

    Null HTML is treated as empty, and a null URL becomes ``about:blank``. Duplicates of a response
    row are also written as responses. Null ids sort last. Other columns are ignored.
    """
    payload = null_to_empty("html").cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    originals = (
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    original_id = F.col("original_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    profile = F.when(is_revisit, REVISIT_PROFILE)
    headers = {PAGE_ID_HEADER: F.col("page_id"), "WARC-Profile": profile}
    http_headers = {
        "Content-Type": F.lit(PAGE_TYPE),
        "Content-Length": F.length("payload"),
    }
    records = lookup_join(hashed, originals, ["sha1"], "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page_id")).alias("record_id"),
        _now_in_utc().alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.when(is_revisit, _record_id(original_id)).alias("refers_to"),
        F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))).alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        _to_string_map(headers).alias("headers"),
        F.lit(200).alias("http_status"),
        _to_string_map(http_headers).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) per archived page.

    Sizes and digests are recomputed from the stored payloads, not taken from the headers. A revisit
    gets the size and digest of the response it references, with that page's id in ``refers_to``.
    """
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id")

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        return read_warc(
            spark, path, ["record_type", "headers", *columns], where=type_filter
        )

    responses = read_by_type("response", "record_id", "payload").select(
        page_id,
        "record_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
        "record_type",
    )
    responses = materialize(responses, "warc_responses")
    revisits = read_by_type("revisit", "refers_to").select(
        page_id, F.col("refers_to").alias("record_id"), "record_type"
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = salted_join(
        materialize(revisits, "warc_revisits"), originals, ["record_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _hex_to_base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _record_id(page_id: Column) -> Column:
    """Derive a UUID from the page id and payload hash, so a revisit can reference its response."""
    digest = F.md5(F.concat_ws(":", page_id, "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _now_in_utc() -> Column:
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return F.regexp_replace(now.cast("string"), r" ([0-9:]+).*", "T$1Z")


def _to_string_map(entries: dict[str, Column]) -> Column:
    string_values = [value.cast("string") for value in entries.values()]
    return F.map_from_arrays(F.lit(list(entries)), F.array(*string_values))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to RFC 4648 base32. Every 10 hex digits map to 8 base32 characters."""
    groups = [
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
