"""Declared schemas of the feeds and of the archive tables. Every field is nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


SONG_SCHEMA = build_schema(
    song_id=STRING,
    title=STRING,
    artist_id=STRING,
    year=BIGINT,
    duration=DOUBLE,
    artist_name=STRING,
    artist_location=STRING,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
)

# Field names match the source JSON logs. Tables use the same names in lowercase.
LOG_JSON_SCHEMA = build_schema(
    ts=BIGINT,
    page=STRING,
    userId=STRING,
    firstName=STRING,
    lastName=STRING,
    gender=STRING,
    level=STRING,
    artist=STRING,
    song=STRING,
    length=DOUBLE,
    sessionId=BIGINT,
    userAgent=STRING,
)
LOG_SCHEMA = build_schema(
    **{field.name.lower(): field.dataType for field in LOG_JSON_SCHEMA}
)

CUSTOMER_SCHEMA = build_schema(
    customer_id=BIGINT, cust_name=STRING, city=STRING, grade=BIGINT, salesman_id=BIGINT
)
SALESMAN_SCHEMA = build_schema(
    salesman_id=BIGINT, name=STRING, city=STRING, commission=DOUBLE
)
ORDER_SCHEMA = build_schema(
    order_id=BIGINT,
    purch_amt=DOUBLE,
    order_date=DATE,
    customer_id=BIGINT,
    salesman_id=BIGINT,
)

CUSTOMER_FEEDS = ("customer_lo", "customer_ny")
SALESMAN_FEEDS = ("salesman_lo", "salesman_ny")
REGIONAL_FEEDS = dict.fromkeys(CUSTOMER_FEEDS, CUSTOMER_SCHEMA) | dict.fromkeys(
    SALESMAN_FEEDS, SALESMAN_SCHEMA
)
RETAIL_FEEDS = REGIONAL_FEEDS | {"orders": ORDER_SCHEMA}
MUSIC_FEEDS = {"song-data": SONG_SCHEMA, "log-data": LOG_JSON_SCHEMA}

LINE_SCHEMA = build_schema(path=STRING, line_no=BIGINT, line=STRING)

ARCHIVE_TABLES = REGIONAL_FEEDS | {
    "retail_orders": build_schema(ORDER_SCHEMA, file_date=DATE),
    "customer_snapshots": build_schema(CUSTOMER_SCHEMA, shard=STRING, file_date=DATE),
    "song_data": build_schema(SONG_SCHEMA, shard=STRING, file_date=DATE),
    "log_data": build_schema(LOG_SCHEMA, file_date=DATE),
    "csv_lines": build_schema(LINE_SCHEMA, file_date=DATE),
    "json_lines": build_schema(LINE_SCHEMA, file_date=DATE),
    "arrival_markers": build_schema(path=STRING, arrived_at=TIMESTAMP),
}
