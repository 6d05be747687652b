"""Text normalization for name matching, and strict casting of strings to typed values."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# Accepted literal format for each type. Casts alone would also accept leading or trailing spaces,
# "NaN", "1d", "2025-2" or "yes".
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}


def is_non_empty(text: Column) -> Column:
    """Return whether text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def trim_and_lower(text: Column) -> Column:
    """Trim leading and trailing spaces and lowercase text using Unicode rules."""
    return F.lower(F.trim(text))


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC.

    Spark has no built-in equivalent, so a pandas UDF processes the text in Arrow batches. ASCII
    text is already normalized and stays in the JVM.
    """

    @F.pandas_udf(StringType())
    def nfc(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFC")

    non_ascii_text = F.when(F.octet_length(text) > F.length(text), text)
    return F.coalesce(nfc(non_ascii_text), text)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null for invalid formats or out-of-range values."""
    if data_type == StringType():
        return text
    pattern = _TYPE_PATTERNS[data_type.simpleString()]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
