"""Strict RFC 4180 parsing of CSV lines.

Spark's CSV reader tolerates unclosed and unescaped quotes, so it cannot identify malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match one quoted or unquoted field. Possessive quantifiers keep matching linear on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def parse_csv_fields(line: Column) -> Column:
    """Return a line's unquoted, untrimmed fields, or null if it is not a single valid record."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    can_split_on_comma = ~(
        line.contains('"') | line.contains("\r") | line.contains("\n")
    )
    return F.when(can_split_on_comma, F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def parse_csv_values(line: Column) -> Column:
    """Parse a line with :func:`parse_csv_fields`, replacing empty fields with null."""
    return F.transform(parse_csv_fields(line), lambda field: F.when(field != "", field))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
