"""Join narrow lookup tables back onto wide rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetill.operators.skew import salted_join
from tunetill.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20


def lookup_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join a wide ``df`` to a narrow lookup ``table``, broadcasting the table if it is small.

    The table is materialized and its size estimated as JSON. Up to ``MAX_BROADCAST_BYTES`` it is
    broadcast to avoid shuffling the texts. Otherwise both sides are shuffled, with hot keys salted.
    """
    table = materialize(table, "lookup")
    (size_bytes,) = table.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(table), list(join_keys), how)
    return salted_join(df, table, join_keys, how)
