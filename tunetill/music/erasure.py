"""Erase listeners from a stored star schema, keeping their plays as anonymized fact rows.

The cleaned rows are read from the files they replace, so they are staged first. A state file then
marks staging as complete, and a run that finds this marker publishes them before it starts.
Staged rows never identify an erased listener and are cleared after publishing.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.text import is_non_empty
from tunetill.functions.times import midnight_ms
from tunetill.music import star
from tunetill.music.events import read_log, read_songs
from tunetill.operators.skew import salted_join
from tunetill.session import create_empty_df, run_concurrently
from tunetill.sources import filesystem
from tunetill.sources.datasets import get_partition_values, write_dataset
from tunetill.sources.scratch import new_folder

PERSONAL_COLUMNS = ("user_id", "session_id", "user_agent")
# Nested under the fact table so that rebuilding the star schema discards an unfinished erasure.
_STAGING_DIR = "songplays_table/_erasure"


def erase_listeners(user_ids: DataFrame, output: str) -> DataFrame:
    """Erase the given ``user_id`` values from the star schema at ``output``; return the fact table.

    Their user dimension rows are deleted and ``PERSONAL_COLUMNS`` are nulled in their fact rows.
    Only months with their plays are rewritten. Null, empty, duplicate and unknown ids are ignored.
    """
    spark = user_ids.sparkSession
    staging_path = f"{output}/{_STAGING_DIR}"
    _publish(spark, output)
    ids_to_erase = (
        user_ids.select("user_id").filter(is_non_empty(F.col("user_id"))).distinct()
    )
    users = star.read_star_table(spark, output, "users_table")
    remaining_users = salted_join(users, ids_to_erase, ["user_id"], "left_anti")
    anonymized_plays = _anonymize_affected_months(
        star.read_star_table(spark, output, "songplays_table"), ids_to_erase
    )
    run_concurrently(
        spark,
        partial(
            write_dataset,
            anonymized_plays,
            f"{staging_path}/songplays_table",
            star.MONTH_PARTITION_COLUMNS,
        ),
        partial(write_dataset, remaining_users, f"{staging_path}/users_table"),
    )
    filesystem.write_text_file(spark, f"{staging_path}/state", "staged")
    _publish(spark, output)
    return star.read_star_table(spark, output, "songplays_table")


def find_dormant_listeners(log: DataFrame, since: date) -> DataFrame:
    """Return the ``user_id`` of each listener with no events on or after ``since`` (UTC)."""
    last_activity = (
        log.filter(is_non_empty(F.col("userid")))
        .groupBy("userid")
        .agg(F.max("ts").alias("ts"))
    )
    is_active = (F.col("ts") >= midnight_ms(since)).eqNullSafe(True)
    return last_activity.filter(~is_active).select(F.col("userid").alias("user_id"))


def listener_erasure_job(
    spark: SparkSession, archive: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Write the users and songplays tables from the archive, then erase dormant listeners."""
    log = read_log(spark, archive)
    songs = read_songs(spark, archive)
    output = new_folder(spark, "star")
    run_concurrently(
        spark,
        partial(star.store_users, log, output),
        partial(star.store_songplays, log, songs, output, like_time_table=True),
    )
    return erase_listeners(find_dormant_listeners(log, since), output)


def _anonymize_affected_months(fact: DataFrame, ids_to_erase: DataFrame) -> DataFrame:
    """Return all rows of the months with plays by the given users, with those plays anonymized."""
    month_key = F.concat_ws("/", *star.MONTH_PARTITION_COLUMNS)
    user_months = fact.select("user_id", *star.MONTH_PARTITION_COLUMNS).distinct()
    affected_months = get_partition_values(
        user_months.join(ids_to_erase, "user_id", "left_semi"), month_key
    )
    flagged_ids = ids_to_erase.withColumn("mark", F.lit(True))
    plays = salted_join(
        fact.filter(month_key.isin(affected_months)), flagged_ids, ["user_id"], "left"
    )
    masked_columns = {
        name: F.when(F.col("mark").isNull(), F.col(name)) for name in PERSONAL_COLUMNS
    }
    return plays.withColumns(masked_columns).select(*fact.columns)


def _publish(spark: SparkSession, output: str) -> None:
    """If staging is complete, overwrite the output folders with their staged versions."""
    staging_path = f"{output}/{_STAGING_DIR}"
    if filesystem.read_text_file(spark, f"{staging_path}/state") != "staged":
        return

    def list_partitions(folder: str) -> list[str]:
        names = filesystem.list_names(spark, f"{staging_path}/{folder}", "*=*")
        return [f"{folder}/{name}" for name in names]

    def copy_to_output(folder: str) -> None:
        write_dataset(
            spark.read.parquet(f"{staging_path}/{folder}"), f"{output}/{folder}"
        )

    month_partitions = [
        month
        for year in list_partitions("songplays_table")
        for month in list_partitions(year)
    ]
    run_concurrently(
        spark,
        *[
            partial(copy_to_output, folder)
            for folder in ("users_table", *month_partitions)
        ],
    )
    filesystem.write_text_file(spark, f"{staging_path}/state", "published")
    write_dataset(create_empty_df(spark, star.SONGPLAY_SCHEMA), staging_path)
