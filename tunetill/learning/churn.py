"""Predict listener churn, defined as having no plays within the prediction horizon."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.times import DAY_MS, EPOCH, floor_div
from tunetill.music.events import filter_logged_in_plays, read_log
from tunetill.sources.scratch import checkpoint


def predict_churn(log: DataFrame, cutoff: date, horizon_days: int = 21) -> DataFrame:
    """Predict churn probability over ``horizon_days`` for each listener active before ``cutoff``.

    A logistic regression is trained on a snapshot from ``horizon_days`` earlier, so both its
    features and its labels predate the cutoff. ``churned`` is the observed outcome.
    """
    day_offset = floor_div(F.col("ts"), DAY_MS) - (cutoff - EPOCH).days
    activity = (
        filter_logged_in_plays(log, "ts")
        .select("userid", day_offset.alias("day"))
        .distinct()
    )
    # Build two feature snapshots per listener: as of the cutoff and as of the training date.
    days_ago = F.col("as_of") - F.col("day")
    snapshots = checkpoint(
        activity.withColumn("as_of", F.explode(F.lit([0, -horizon_days])))
        .groupBy("userid", "as_of")
        .agg(
            F.bool_or(days_ago > 0).alias("was_listener"),
            (~F.bool_or(days_ago.between(1 - horizon_days, 0))).alias("churned"),
            _build_features(F.when(days_ago > 0, days_ago)).alias("features"),
        )
        .filter("was_listener")
    )
    probability = _fit_churn_model(snapshots.filter(F.col("as_of") < 0))
    return snapshots.filter(F.col("as_of") == 0).select(
        F.col("userid").alias("user_id"),
        "churned",
        probability.alias("churn_probability"),
    )


def listener_churn_model(
    spark: SparkSession, archive: str, cutoff: date = date(2025, 1, 11)
) -> DataFrame:
    """Return predicted and actual churn per archived listener for three weeks from ``cutoff``."""
    return predict_churn(read_log(spark, archive), cutoff)


def _build_features(days_ago: Column) -> Column:
    """Aggregate active days into recency, tenure, frequency and missed-visit features."""
    recency = F.min(days_ago)
    active_days = F.count(days_ago)
    # Estimate tenure from the median, which is robust to outliers such as a play dated 1970.
    tenure = 2 * F.median(days_ago) - recency
    missed_visits = recency * active_days / (tenure - recency + 7)
    recent = [F.count_if(days_ago <= lookback) for lookback in (7, 28)]
    return F.array(
        *[F.log1p(x) for x in (recency, tenure, active_days, missed_visits, *recent)]
    )


def _fit_churn_model(training: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over ``features``."""
    n_total, n_churned = training.agg(F.count("*"), F.count_if("churned")).first()
    if n_churned in (0, n_total):
        return F.lit((n_churned + 1) / (n_total + 2))
    label = F.col("churned").cast("double").alias("label")
    labelled = training.select(array_to_vector("features").alias("features"), label)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled)
    # Round to six decimals so the model is reproducible regardless of task summation order.
    terms = [
        F.col("features")[i] * round(float(w), 6)
        for i, w in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 6)))))
