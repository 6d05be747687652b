"""Python data source for WARC archives: ``spark.read.format("warc")`` and its writer.

The reader plans partitions from file sizes and evaluates pushed-down predicates against file paths
and record headers. A content block is decoded only if the record matches and a selected column
requires it.
"""

import operator
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunetill.llm.warc_format import (
    Record,
    encode_head,
    encode_record,
    parse_http,
    read_records,
)
from tunetill.sources.filesystem import qualify_path

# Columns that each map to a single WARC header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
BLOCK_COLUMNS = {
    "http_status": "int",
    "http_headers": "map<string,string>",
    "payload": "binary",
}
COLUMNS = {
    "path": "string",
    "offset": "long",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "headers": "map<string,string>",
    **BLOCK_COLUMNS,
}
DEFAULT_PARTITION_BYTES = 32 << 20

# Suffix of the sidecar file listing the record offsets at which an archive can be split.
_SPLITS_SUFFIX = ".splits"
_SPLIT_INTERVAL_BYTES = 1 << 20
_OPEN_COST_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_PUSHDOWN_COLUMNS = {*HEADER_COLUMNS, "path", "offset", "content_length"}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves formats in the thread's active session, not the DataFrame's session.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    partition_bytes: int = DEFAULT_PARTITION_BYTES,
) -> DataFrame:
    """Read records from an archive, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Select only the required ``columns``: content is read only for ``BLOCK_COLUMNS``. Header
    predicates in ``where`` are evaluated before any content is read. Missing headers are null, and
    ``headers`` holds all headers by lowercase name. ``payload`` is the raw body for HTTP messages
    and the whole block otherwise. A directory without archives returns no rows; a corrupt archive
    fails the job.
    """
    register_warc(spark)
    schema = ", ".join(f"`{name}` {COLUMNS[name]}" for name in columns)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("partition_bytes", partition_bytes)
    )
    # Spark 4.1 applies the filters last pushed into a Python source to every use of the same
    # load. A nondeterministic filter blocks further pushdown, so the result is safe to reuse.
    return (
        reader.load(qualify_path(spark, path))
        .where(where)
        .where(F.spark_partition_id() >= 0)
    )


def write_warc(records: DataFrame, path: str, compress: bool = True) -> None:
    """Append one archive per partition to a directory, committing them once all tasks succeed.

    ``records`` may contain any of the ``HEADER_COLUMNS``, additional ``headers``, and a ``payload``
    (null is treated as empty). A row with an ``http_status`` is written as an HTTP response with
    its ``http_headers``. Null headers and other columns are omitted.
    """
    spark = records.sparkSession
    register_warc(spark)
    projected = records.select(*[name for name in COLUMNS if name in records.columns])
    writer = projected.write.format("warc").mode("append").option("compress", compress)
    writer.save(qualify_path(spark, path))


class WarcDataSource(datasource.DataSource):
    """WARC data source. Options: ``path``, ``partition_bytes`` (read) and ``compress`` (write)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"`{name}` {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(
            self.options.get("partition_bytes", DEFAULT_PARTITION_BYTES)
        )
        return WarcReader(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(
            self.options["path"], self.options.get("compress", "true") == "true"
        )


@dataclass
class WarcPartition(datasource.InputPartition):
    """An input partition of (file, start, end) byte ranges, each starting at a record boundary."""

    ranges: list[tuple[str, int, int]] = field(default_factory=list)
    cost: int = 0


@dataclass
class WarcReader(datasource.DataSourceReader):
    """Reads the columns of ``schema`` from the records that pass all ``filters``."""

    path: str
    schema: StructType
    partition_bytes: int
    filters: list[datasource.Filter] = field(default_factory=list)

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down supported predicates on record metadata and return the rest to Spark."""
        self.filters = [condition for condition in filters if _can_push_down(condition)]
        return [condition for condition in filters if not _can_push_down(condition)]

    def partitions(self) -> list[WarcPartition]:
        """Split large files at their sidecar offsets and pack small ones into shared partitions."""
        partitions = [WarcPartition()]
        for path, start, end in self._ranges():
            cost = end - start + _OPEN_COST_BYTES
            if (
                partitions[-1].ranges
                and partitions[-1].cost + cost > self.partition_bytes
            ):
                partitions.append(WarcPartition())
            partitions[-1].ranges.append((path, start, end))
            partitions[-1].cost += cost
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in self._rows(partition):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, partition: WarcPartition) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self.path)
        needs_block = not BLOCK_COLUMNS.keys().isdisjoint(self.schema.names)
        for path, start, end in partition.ranges:
            with filesystem.open_input_file(path) as file:
                for record in read_records(file, start, end):
                    row = _extract_header_columns(path, record)
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        yield (
                            row | _extract_block_columns(record) if needs_block else row
                        )

    def _may_match(self, archive: fs.FileInfo) -> bool:
        path_filters = [
            f for f in self.filters if _unwrap_not(f).attribute[0] == "path"
        ]
        return all(
            _evaluate_filter(condition, {"path": archive.path})
            for condition in path_filters
        )

    def _ranges(self) -> Iterator[tuple[str, int, int]]:
        filesystem, root = _resolve_filesystem(self.path)
        if (info := filesystem.get_file_info(root)).is_file:
            archives = [info]
        else:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            archives = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        for archive in sorted(filter(self._may_match, archives), key=lambda f: f.path):
            start = 0
            splits_path = archive.path + _SPLITS_SUFFIX
            if (
                archive.size > self.partition_bytes
                and filesystem.get_file_info(splits_path).is_file
            ):
                with filesystem.open_input_file(splits_path) as file:
                    offsets = map(int, file.read().split())
                for offset in offsets:
                    if offset - start >= self.partition_bytes:
                        yield archive.path, start, offset
                        start = offset
            yield archive.path, start, archive.size


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """Maps the temporary files written by one task to their final paths."""

    renames: dict[str, str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes a temporary archive per task attempt and renames it to its final path on commit."""

    folder: str
    compress: bool

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        rows = (row for batch in batches for row in _iter_batch_rows(batch))
        row = next(rows, None)
        if row is None:
            return WarcCommitMessage({})
        filesystem, output_dir = _resolve_filesystem(self.folder)
        filesystem.create_dir(output_dir)
        archive_path = posixpath.join(
            output_dir, f"{uuid.uuid4().hex}.warc{'.gz' * self.compress}"
        )
        splits_path = archive_path + _SPLITS_SUFFIX
        offsets = [0]
        with filesystem.open_output_stream(
            f"{archive_path}.open", buffer_size=_BATCH_BYTES
        ) as file:
            while row is not None:
                if file.tell() - offsets[-1] >= _SPLIT_INTERVAL_BYTES:
                    offsets.append(file.tell())
                file.write(
                    encode_record(_build_headers(row), _build_block(row), self.compress)
                )
                row = next(rows, None)
        with filesystem.open_output_stream(f"{splits_path}.open") as file:
            file.write("\n".join(map(str, offsets)).encode())
        return WarcCommitMessage(
            {f"{path}.open": path for path in (splits_path, archive_path)}
        )

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.folder)
        filesystem.create_dir(output_dir)
        self._for_each_file(messages, filesystem.move)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, _ = _resolve_filesystem(self.folder)
        self._for_each_file(
            messages, lambda temp_path, _: filesystem.delete_file(temp_path)
        )

    @staticmethod
    def _for_each_file(
        messages: list[WarcCommitMessage | None], action: Callable[[str, str], None]
    ) -> None:
        for message in filter(None, messages):
            for temp_path, final_path in message.renames.items():
                action(temp_path, final_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), posixpath.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _unwrap_not(condition: datasource.Filter) -> datasource.Filter:
    return (
        _unwrap_not(condition.child)
        if isinstance(condition, datasource.Not)
        else condition
    )


def _can_push_down(condition: datasource.Filter) -> bool:
    condition = _unwrap_not(condition)
    supported = (
        *_COMPARISONS,
        datasource.IsNull,
        datasource.IsNotNull,
        datasource.EqualNullSafe,
    )
    return (
        isinstance(condition, supported) and condition.attribute[0] in _PUSHDOWN_COLUMNS
    )


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _extract_header_columns(path: str, record: Record) -> dict:
    row = {
        name: record.headers.get(header.lower())
        for name, header in HEADER_COLUMNS.items()
    }
    row.update(path=path, offset=record.offset, headers=record.headers)
    return row | {"content_length": int(record.headers["content-length"])}


def _extract_block_columns(record: Record) -> dict:
    block = record.read_block()
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": block}
    status, headers, payload = parse_http(block)
    return {"http_status": status, "http_headers": headers, "payload": payload}


def _iter_batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 64):
        yield from batch.slice(start, 64).to_pylist()


def _build_headers(row: dict) -> dict[str, str]:
    standard = {header: row.get(name) for name, header in HEADER_COLUMNS.items()}
    reserved = {
        "content-length",
        *(name.lower() for name in standard if standard[name] is not None),
    }
    extra = {
        name: value
        for name, value in row.get("headers") or ()
        if name.lower() not in reserved
    }
    return {
        name: value for name, value in (standard | extra).items() if value is not None
    }


def _build_block(row: dict) -> bytes:
    payload = row.get("payload") or b""
    if row.get("http_status") is None:
        return payload
    return (
        encode_head(f"HTTP/1.1 {row['http_status']} ", row.get("http_headers") or ())
        + payload
    )
