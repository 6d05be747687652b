"""Read the archive, a folder with one Parquet table, ``<name>.parquet``, per delivered feed."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.times import EPOCH
from tunetill.schemas import ARCHIVE_TABLES


@dataclass(frozen=True)
class Period:
    """An inclusive range of delivery dates loaded as one batch."""

    first: date
    last: date

    def covers(self, column: str = "file_date") -> Column:
        """Return a predicate that checks whether the date in ``column`` is within the period."""
        return F.col(column).between(self.first, self.last)


def read_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return spark.read.schema(ARCHIVE_TABLES[name]).parquet(f"{archive}/{name}.parquet")


def get_delivery_days(*tables: DataFrame) -> list[date]:
    """Return the sorted, distinct delivery dates across all tables."""
    dates_df = reduce(DataFrame.union, [table.select("file_date") for table in tables])
    return sorted(row.file_date for row in dates_df.distinct().collect())


def split_delivery_periods(*tables: DataFrame, count: int = 3) -> list[Period]:
    """Split the tables' delivery days into ``count`` consecutive periods.

    If there are fewer days than periods, pad the end with days that have no delivery.
    """
    days = get_delivery_days(*tables) or [EPOCH]
    while len(days) < count:
        days.append(days[-1] + timedelta(days=1))
    boundaries = [len(days) * i // count for i in range(count + 1)]
    return [
        Period(days[start], days[end - 1])
        for start, end in zip(boundaries, boundaries[1:])
    ]
