"""Audience reports: activity, retention, subscriptions and service load."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetill.functions.text import is_non_empty
from tunetill.functions.times import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_div,
    utc_date,
    week_start,
)
from tunetill.music.events import (
    deduplicate_events,
    is_play,
    filter_logged_in_plays,
    filter_plays,
    read_log,
)
from tunetill.operators.ranking import running_count, with_running_aggregates
from tunetill.operators.sequences import with_neighbours
from tunetill.operators.skew import salted_join
from tunetill.sources.scratch import checkpoint

ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def build_level_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level.

    The current period has a null ``valid_to``. If a user has several levels at the same timestamp,
    the maximum is used.
    """
    user_key = ["user_id"]
    events = log.filter(is_non_empty(F.col("userid"))).dropna(subset=["ts", "level"])
    events = events.withColumnRenamed("userid", "user_id")
    levels = events.groupBy("user_id", "ts").agg(F.max("level").alias("level"))
    changes = (
        with_neighbours(
            levels, user_key, ["ts", "level"], {"before": -1}, source=events
        )
        .filter(~F.col("level").eqNullSafe(F.col("before.level")))
        .drop("before")
    )
    periods = checkpoint(
        with_running_aggregates(changes, user_key, ["ts"], period_no=running_count())
    )
    return with_neighbours(periods, user_key, ["ts"], {"after": 1}).select(
        "user_id",
        F.col("period_no").cast("int"),
        "level",
        F.col("ts").alias("valid_from"),
        F.col("after.ts").alias("valid_to"),
    )


def count_active_listeners(log: DataFrame) -> DataFrame:
    """Count exact 1-, 7- and 28-day active listeners, and new listeners, for each day with plays.

    On any date, each listener is counted once, through their most recent active day. Active days
    are therefore aggregated by how long they remain the most recent, and only those counts are
    exploded across dates.
    """
    max_window = max(ACTIVITY_WINDOW_DAYS)
    user_days = filter_logged_in_plays(log, "ts").select(
        "userid", utc_date(F.col("ts")).alias("day")
    )
    # One row per listener and day, so the number of days bounds every window partition.
    user_window = Window.partitionBy("userid").orderBy("day")
    days_as_latest = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window)
    )
    is_first = F.row_number().over(user_window) == 1
    age = F.col("age")

    def count_listeners(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        user_days.distinct()
        .select("day", days_as_latest.alias("stays"), is_first.alias("is_first"))
        .groupBy("day", "stays", "is_first")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stays") - 1)))
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            *[
                count_listeners(age < days).alias(f"listeners_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ],
            count_listeners((age == 0) & F.col("is_first")).alias("new_listeners"),
        )
        .filter(F.col("listeners_1d") > 0)
    )


def compute_cohort_retention(log: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of new listeners that played in each later week."""
    week = week_start(utc_date(F.col("ts"))).alias("week")
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    # In both windows, a partition holds at most one row per week.
    return (
        filter_logged_in_plays(log, "ts")
        .select("userid", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def compute_conversion_funnel(log: DataFrame) -> DataFrame:
    """Count the users at each funnel step: free play, plans page view, subscription, paid play.

    Users are grouped by the week of their first free play. Each step must occur strictly after the
    previous one.
    """
    ts, level = F.col("ts"), F.col("level")
    events = log.filter(ts.isNotNull() & is_non_empty(F.col("userid")))
    free_users = checkpoint(
        events.filter(is_play())
        .groupBy("userid")
        .agg(
            F.min(F.when(level == "free", ts)).alias("reached"),
            F.max(F.when(level == "paid", ts)).alias("last_paid_play"),
        )
        .filter(F.col("reached").isNotNull())
        .withColumn("cohort_week", week_start(utc_date(F.col("reached"))))
    )

    def advance_funnel(previous_step: DataFrame, page: str) -> DataFrame:
        visits = events.filter(F.col("page") == page).select("userid", "ts")
        return (
            salted_join(visits, previous_step, ["userid"])
            .filter(ts > F.col("reached"))
            .groupBy("userid", "cohort_week", "last_paid_play")
            .agg(F.min(ts).alias("reached"))
        )

    saw_plans = advance_funnel(free_users, "Plans")
    subscribed = advance_funnel(saw_plans, "Subscribe")
    step = F.col("step")
    last_step = F.when(F.col("last_paid_play") > F.col("reached"), 4).otherwise(3)
    return (
        free_users.select("cohort_week", F.lit(1).alias("step"))
        .union(saw_plans.select("cohort_week", F.lit(2)))
        .union(subscribed.select("cohort_week", last_step))
        .groupBy("cohort_week")
        .agg(
            F.count_if(step == 1).alias("n_free"),
            F.count_if(step == 2).alias("n_saw_plans"),
            F.count_if(step >= 3).alias("n_subscribed"),
            F.count_if(step == 4).alias("n_played_paid"),
        )
    )


def compute_daily_peak_concurrency(log: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent plays per UTC day and when it was first reached.

    Play lengths are rounded up to whole seconds, and plays longer than a day are excluded. Starts
    and ends are processed with a sweep line bucketed by minute, so a window partition holds at most
    one row per millisecond of a minute or per minute of a day.
    """
    length = F.col("length")
    start = F.col("ts")
    end = start + F.ceil(length) * SECOND_MS
    midnight = (floor_div(start, DAY_MS) + 1) * DAY_MS
    # Days are processed independently, so a play that crosses midnight gets a new start there.
    deltas = F.array(
        F.struct(start.alias("instant"), F.lit(1).alias("change")),
        F.struct(
            F.when(end > midnight, midnight).alias("instant"), F.lit(1).alias("change")
        ),
        F.struct(
            F.when(end != midnight, end).alias("instant"), F.lit(-1).alias("change")
        ),
    )
    net_deltas = (
        deduplicate_events(
            filter_plays(log, "ts").filter(
                (length > 0) & (length <= DAY_MS / SECOND_MS)
            )
        )
        .select(F.inline(deltas))
        .filter(F.col("instant").isNotNull())
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", floor_div(F.col("instant"), MINUTE_MS))
    )
    running_delta = F.sum("change").over(
        Window.partitionBy("minute").orderBy("instant")
    )
    minute_peaks = (
        net_deltas.withColumn("rise", running_delta)
        .groupBy("minute")
        .agg(
            F.sum("change").alias("change"),
            _earliest_peak("rise", "instant").alias("top"),
        )
        .select("minute", "change", "top.rise", "top.instant")
        .withColumn("day", utc_date(F.col("instant")))
    )
    plays_at_minute_end = F.sum("change").over(
        Window.partitionBy("day").orderBy("minute")
    )
    return (
        minute_peaks.withColumn(
            "peak", plays_at_minute_end - F.col("change") + F.col("rise")
        )
        .groupBy("day")
        .agg(_earliest_peak("peak", "instant").alias("top"))
        .select("day", "top.peak", F.col("top.instant").alias("peak_ts"))
    )


def user_level_history(spark: SparkSession, archive: str) -> DataFrame:
    """Return the history of free and paid periods for each user in the archive."""
    return build_level_history(read_log(spark, archive))


def active_listeners_rolling(spark: SparkSession, archive: str) -> DataFrame:
    """Return rolling 1-, 7- and 28-day active listener counts for each day in the archive."""
    return count_active_listeners(read_log(spark, archive))


def listener_cohort_retention(spark: SparkSession, archive: str) -> DataFrame:
    """Return weekly retention for each listener cohort in the archive."""
    return compute_cohort_retention(read_log(spark, archive))


def subscription_funnel(spark: SparkSession, archive: str) -> DataFrame:
    """Return the free-to-paid conversion funnel for listeners in the archive."""
    return compute_conversion_funnel(read_log(spark, archive))


def peak_concurrent_plays(spark: SparkSession, archive: str) -> DataFrame:
    """Return peak concurrent plays for each day in the archive, for capacity planning."""
    return compute_daily_peak_concurrency(read_log(spark, archive))


def _earliest_peak(value_col: str, ts_col: str) -> Column:
    return F.min(F.struct(-F.col(value_col), ts_col, value_col))
