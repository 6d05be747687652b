"""Validate raw lines against the declared schema of their feed.

Validation keeps the input columns and adds ``feed``, ``reason`` (null for a valid line),
``culprit`` (the first field with a type mismatch) and one struct per feed, named after the feed,
which holds the typed row of a valid line. Only invalid lines retain their raw text. Lines are
parsed once, inside the JVM and without a shuffle.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tunetill.functions.csv_text import parse_csv_values
from tunetill.functions.json_text import parse_json_tokens, token_value
from tunetill.functions.text import strict_cast
from tunetill.schemas import MUSIC_FEEDS, RETAIL_FEEDS, STRING
from tunetill.sources.lines import (
    SOURCE_FOLDER,
    compute_block_line_offsets,
    with_block_sequence,
)
from tunetill.sources.scratch import materialize

FeedSchemas = Mapping[str, StructType]


def is_source_file(extension: str) -> Column:
    """Check whether ``path`` is under ``source/``, at any depth, and has the given extension."""
    path = F.col("path")
    return path.startswith(f"{SOURCE_FOLDER}/") & path.endswith(f".{extension}")


def feed_name() -> Column:
    """Return the feed name: the file stem for CSV, the top-level folder for JSON, else null."""
    file_name = F.substring_index("path", "/", -1)
    return F.when(
        is_source_file("csv"), F.left(file_name, F.length(file_name) - len(".csv"))
    ).when(is_source_file("json"), F.split_part("path", F.lit("/"), F.lit(2)))


def is_csv_data() -> Column:
    """Check whether a CSV line is a data line, i.e. neither the header nor empty."""
    return ~F.col("line_no").eqNullSafe(1) & (F.col("line") != "")


def validate_csv_lines(
    lines: DataFrame, feeds: FeedSchemas = RETAIL_FEEDS
) -> DataFrame:
    """Validate the feeds' CSV data lines. Fields are mapped by position; empty fields are null.

    The reason is ``shape`` if the line is not a single RFC 4180 record with the declared number of
    fields, or else ``type`` if a value cannot be cast to its column's type.
    """
    return _validate_csv(lines.filter(is_csv_data()), feeds)


def validate_json_lines(
    lines: DataFrame, feeds: FeedSchemas = MUSIC_FEEDS
) -> DataFrame:
    """Validate the feeds' non-empty JSON lines. Missing and extra fields are allowed.

    The reason is ``malformed`` if the line is not exactly one standard JSON object, or else
    ``type`` if a numeric field holds a value of another type.
    """
    return _validate_json(lines.filter(F.col("line") != ""), feeds)


def validate_csv_blocks(
    blocks: DataFrame, feeds: FeedSchemas = RETAIL_FEEDS
) -> DataFrame:
    """Validate unnumbered lines as in :func:`validate_csv_lines`, then materialize them once."""
    return _materialize_data_lines(
        _validate_csv(with_block_sequence(blocks), feeds), has_header=True
    )


def validate_json_blocks(blocks: DataFrame) -> DataFrame:
    """Validate unnumbered lines as in :func:`validate_json_lines`, then materialize them once."""
    return _materialize_data_lines(
        _validate_json(with_block_sequence(blocks), MUSIC_FEEDS), has_header=False
    )


def get_valid_rows(validated: DataFrame, feed: str, *extra_cols: str) -> DataFrame:
    """Return a feed's valid rows, typed and with lower-case column names, plus ``extra_cols``."""
    valid = validated.filter((F.col("feed") == feed) & F.col("reason").isNull())
    return valid.select(f"`{feed}`.*", *extra_cols)


def get_invalid_lines(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return (path, line_no, line, reason, culprit) for invalid lines, plus ``extra_cols``."""
    invalid = validated.filter(F.col("reason").isNotNull())
    return invalid.select("path", "line_no", "line", "reason", "culprit", *extra_cols)


def _validate_csv(lines: DataFrame, feeds: FeedSchemas) -> DataFrame:
    return _validate_lines(
        lines, "csv", feeds, parse_csv_values(F.col("line")), strict_cast, "shape"
    )


def _validate_json(lines: DataFrame, feeds: FeedSchemas) -> DataFrame:
    values = _case_by_feed(
        feeds, lambda feed: parse_json_tokens(F.col("line"), feeds[feed].names)
    )
    return _validate_lines(lines, "json", feeds, values, token_value, "malformed")


def _materialize_data_lines(validated: DataFrame, has_header: bool) -> DataFrame:
    """Materialize validated blocks and return data lines. Only invalid lines get a ``line_no``."""
    validated = materialize(validated, "checked_lines")
    offsets = compute_block_line_offsets(validated)
    valid = validated.filter("reason IS NULL")
    invalid = validated.filter("reason IS NOT NULL AND line <> ''")
    invalid = invalid.join(offsets, ["path", "block"]).withColumn(
        "line_no", F.expr("serial + shift")
    )
    if has_header:
        headers = offsets.filter("block = 0").selectExpr("1 - shift AS serial")
        valid = valid.join(headers, "serial", "left_anti")
        invalid = invalid.filter("line_no > 1")
    return invalid.unionByName(valid, allowMissingColumns=True).drop(
        "block", "serial", "shift"
    )


def _validate_lines(
    lines: DataFrame,
    extension: str,
    feeds: FeedSchemas,
    values: Column,
    convert: Callable[[Column, DataType], Column],
    parse_error_reason: str,
) -> DataFrame:
    """Validate each line's positional raw ``values``; ``convert`` returns null on type mismatch."""
    feed, raw = F.col("feed"), F.col("values")
    is_parsed = F.array_size(raw).eqNullSafe(
        _case_by_feed(feeds, lambda name: len(feeds[name]))
    )

    def build_typed_row(name: str) -> Column:
        def cast_fields(row: Column) -> Column:
            fields = enumerate(feeds[name])
            return F.struct(
                *[convert(row[i], f.dataType).alias(f.name.lower()) for i, f in fields]
            )

        # Inlining every feed's casts would generate a single method too large to JIT-compile.
        return F.when(
            (feed == name) & is_parsed, F.transform(F.array(raw), cast_fields)[0]
        )

    def find_first_mismatch(name: str) -> Column:
        mismatches = [
            F.when(
                raw[index].isNotNull() & F.col(name)[field.name.lower()].isNull(),
                field.name,
            )
            for index, field in enumerate(feeds[name])
            if field.dataType != STRING
        ]
        return F.coalesce(*mismatches)

    reason = F.when(~is_parsed, parse_error_reason).when(
        F.col("culprit").isNotNull(), "type"
    )
    return (
        lines.withColumn("feed", feed_name())
        .filter(is_source_file(extension) & feed.isin(*feeds))
        # The generator blocks predicate pushdown, so parsing is never duplicated into a filter.
        .withColumn("values", F.explode(F.array(values)))
        .withColumns({name: build_typed_row(name) for name in feeds})
        .withColumn(
            "culprit", F.when(is_parsed, _case_by_feed(feeds, find_first_mismatch))
        )
        .withColumn("reason", reason)
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .drop("values")
    )


def _case_by_feed(
    feeds: Iterable[str], build_expr: Callable[[str], Column | int]
) -> Column:
    return F.coalesce(
        *[F.when(F.col("feed") == feed, build_expr(feed)) for feed in feeds]
    )
