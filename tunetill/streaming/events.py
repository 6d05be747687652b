"""Late data detection, watermarking and deduplication for the log stream.

Deliveries must arrive in ``file_date`` order. Lateness is measured against the delivery date rather
than the watermark, so results do not depend on micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetill.functions.times import utc_date

MAX_DELAY_DAYS = 3


def is_on_time() -> Column:
    """Check whether a row was delivered 0 to 3 days after its UTC event date. Never null."""
    delay_days = F.datediff("file_date", utc_date(F.col("ts")))
    return F.coalesce(delay_days.between(0, MAX_DELAY_DAYS), F.lit(False))


def with_event_time_watermark(
    events: DataFrame, event_time: Column, extra_days: int = 0
) -> DataFrame:
    """Add a watermarked ``event_time`` column to a stream of on-time events.

    On-time events range from three days before the start of the delivery date to the end of that
    date, so a four-day watermark delay bounds state without dropping rows. The initial watermark is
    the epoch, so earlier timestamps are clamped to just after it. Compute results from ``ts``
    rather than ``event_time``.
    """
    df = events.withColumn(
        "event_time", F.greatest(event_time, F.timestamp_millis(F.lit(1)))
    )
    return df.withWatermark("event_time", f"{MAX_DELAY_DAYS + 1 + extra_days} days")


def deduplicate_within_arrow_batches(events: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Stateful deduplication and joins have no map-side combine, so without this step a burst of
    duplicates would all be shuffled to one task.
    """

    def deduplicate_batches(batches):
        import pyarrow

        for batch in batches:
            table = pyarrow.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.cast(batch.schema).to_batches()

    return events.mapInArrow(deduplicate_batches, events.schema)


def deduplicate_stream(events: DataFrame) -> DataFrame:
    """Deduplicate a stream of on-time events within and across micro-batches."""
    return with_event_time_watermark(
        deduplicate_within_arrow_batches(events), F.timestamp_millis("ts")
    ).dropDuplicates()
