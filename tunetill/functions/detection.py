"""Infer a string column's type as the first of ``DETECTED_TYPES`` compatible with all its values.

Each value's compatible types form a bitmask. A column's mask is the ``bit_and`` of those masks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

from tunetill.functions.text import strict_cast
from tunetill.schemas import BIGINT, DATE, DOUBLE, INT, STRING

DETECTED_TYPES = (INT, BIGINT, DOUBLE, DATE, BooleanType(), STRING)
# Exclude int for tables whose schema must also accommodate larger values in later files.
WIDE_TYPES = DETECTED_TYPES[1:]


def type_mask(*types: DataType) -> int:
    """Return the bitmask for the given types."""
    return sum(1 << DETECTED_TYPES.index(dtype) for dtype in types)


def compatible_type_mask(text: Column) -> Column:
    """Return the bitmask of types compatible with a value, or null if the value is null."""
    bigint_value = strict_cast(text, BIGINT)
    is_int = bigint_value.between(-(2**31), 2**31 - 1).cast("int")
    fallback_masks = [
        F.when(
            strict_cast(text, dtype).isNotNull(), type_mask(dtype) | type_mask(STRING)
        )
        for dtype in DETECTED_TYPES[2:]
    ]
    return F.coalesce(
        is_int * type_mask(INT) + type_mask(BIGINT, DOUBLE, STRING), *fallback_masks
    )


def first_type(
    mask: int | None, types: tuple[DataType, ...] = DETECTED_TYPES
) -> DataType:
    """Return the first of ``types`` set in a column's mask, or string if it has no values."""
    return (
        STRING
        if mask is None
        else next(dtype for dtype in types if mask & type_mask(dtype))
    )


def first_type_name(mask: Column) -> Column:
    """Return the name of the type :func:`first_type` selects for each mask in a column."""
    type_names = [
        F.when(mask.bitwiseAND(type_mask(dtype)) > 0, dtype.simpleString())
        for dtype in DETECTED_TYPES
    ]
    return F.coalesce(*type_names, F.lit(STRING.simpleString()))
