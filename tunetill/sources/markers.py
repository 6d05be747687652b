"""Delivery dates and the empty marker files that signal a complete delivery.

The upstream system writes a day's files under ``source/<day>/``, then ``source/dummy_<day>.csv``.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.text import strict_cast
from tunetill.schemas import ARCHIVE_TABLES, DATE
from tunetill.sources import filesystem
from tunetill.sources.lines import SOURCE_FOLDER

log = logging.getLogger(__name__)

MARKER_PREFIX = "dummy_"


class DeliveryNotAnnounced(RuntimeError):
    """The marker file for the run date is missing, so the delivery may be incomplete."""


def write_marker(
    spark: SparkSession, landing: str, day: date, extension: str = "csv"
) -> None:
    """Write the marker file for ``day``."""
    filesystem.write_text_file(
        spark, f"{landing}/{SOURCE_FOLDER}/{_marker_name(day, extension)}"
    )


def require_marker(
    spark: SparkSession, landing: str, day: date, extension: str = "csv"
) -> None:
    """Raise :class:`DeliveryNotAnnounced` if the marker file for ``day`` does not exist."""
    path = f"{landing}/{SOURCE_FOLDER}/{_marker_name(day, extension)}"
    if not filesystem.exists(spark, path):
        raise DeliveryNotAnnounced(f"No marker for {day}: {path} is missing")


def list_ready_and_pending_days(
    spark: SparkSession, landing: str
) -> tuple[list[date], list[date]]:
    """Return the landing folder dates, split into ready (has a marker) and pending (no marker)."""
    names = set(filesystem.list_names(spark, f"{landing}/{SOURCE_FOLDER}"))
    days = sorted(day for day in map(_parse_iso_date, names) if day)
    pending_days = [day for day in days if _marker_name(day) not in names]
    if pending_days:
        log.warning(
            "Held back for lack of a marker: %s", ", ".join(map(str, pending_days))
        )
    return [day for day in days if day not in pending_days], pending_days


def read_markers(spark: SparkSession, landing: str) -> DataFrame:
    """Return (path, arrived_at) for each marker file.

    Spark file sources skip empty files, so the markers (a few per day) are listed on the driver.
    """
    names = filesystem.list_names(
        spark, f"{landing}/{SOURCE_FOLDER}", f"{MARKER_PREFIX}*"
    )
    paths = [f"{SOURCE_FOLDER}/{name}" for name in names]
    rows = [
        (path, filesystem.get_modification_time(spark, f"{landing}/{path}"))
        for path in paths
    ]
    return spark.createDataFrame(rows, ARCHIVE_TABLES["arrival_markers"])


def extract_marker_date(path: Column) -> Column:
    """Extract the date from a marker path, or null if the path is not an exact match."""
    day = F.regexp_extract(path, rf"\A{SOURCE_FOLDER}/{MARKER_PREFIX}(.*)\.csv\z", 1)
    return strict_cast(day, DATE)


def extract_folder_date(path: Column) -> Column:
    """Extract the date from a path under ``source/<day>/``, or null if there is none."""
    return strict_cast(F.regexp_extract(path, rf"\A{SOURCE_FOLDER}/([^/]*)/", 1), DATE)


def _marker_name(day: date, extension: str = "csv") -> str:
    return f"{MARKER_PREFIX}{day.isoformat()}.{extension}"


def _parse_iso_date(name: str) -> date | None:
    try:
        day = date.fromisoformat(name)
    except ValueError:
        return None
    return day if day.isoformat() == name else None
