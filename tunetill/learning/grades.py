"""Predict customer grades from orders to impute missing grades and audit recorded ones."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.retail.tables import RetailTables, read_retail
from tunetill.session import run_concurrently
from tunetill.sources.scratch import checkpoint

MIN_GRADED_CUSTOMERS = 20


def predict_grades(tables: RetailTables, n_folds: int = 3) -> DataFrame:
    """Return (customer_id, known_grade, predicted_grade) for each customer with an order amount.

    Customers are assigned to folds by a hash of their ID. Each fold is scored by a multinomial
    logistic regression trained on the other folds, which prevents target leakage. Each distinct
    grade is a class.
    """
    grades = tables.customers.groupBy("customer_id").agg(
        F.max("grade").alias("known_grade")
    )
    customers = checkpoint(
        tables.orders.filter(F.col("purch_amt").isNotNull())
        .groupBy("customer_id")
        .agg(_build_features(F.col("purch_amt")).alias("features"))
        .join(grades, "customer_id")
        .withColumn("fold", F.pmod(F.xxhash64("customer_id"), F.lit(n_folds)))
    ).withColumn("features", array_to_vector("features"))

    if customers.dropna(subset="known_grade").count() < MIN_GRADED_CUSTOMERS:
        predictions = customers.withColumn("predicted_grade", F.lit(None))
    else:
        jobs = [partial(_predict_fold, customers, fold) for fold in range(n_folds)]
        predictions = reduce(
            DataFrame.union, run_concurrently(customers.sparkSession, *jobs)
        )
    return predictions.select(
        "customer_id", "known_grade", F.col("predicted_grade").cast("long")
    )


def customer_grade_model(spark: SparkSession, archive: str) -> DataFrame:
    """Return the recorded and predicted grade for each archived customer with orders."""
    return predict_grades(read_retail(spark, archive))


def _build_features(amount: Column) -> Column:
    """Aggregate order amounts into log-scaled spend and frequency features."""
    valid_amount = F.when((amount > 0) & (amount < float("inf")), amount)
    avg_log_amount = F.avg(F.log1p(valid_amount))
    log_count = F.log1p(F.count(valid_amount))
    features = (
        avg_log_amount,
        log_count,
        avg_log_amount * log_count,
        F.log1p(F.avg(valid_amount)),
    )
    return F.array(*map(F.zeroifnull, features))


def _predict_fold(customers: DataFrame, fold: int) -> DataFrame:
    held_out = customers.filter(F.col("fold") == fold)
    training = customers.filter(F.col("fold") != fold).dropna(subset="known_grade")
    classes = sorted(
        grade for (grade,) in training.select("known_grade").distinct().collect()
    )
    grades = F.lit(classes).cast("array<long>")
    if len(classes) < 2:
        return held_out.withColumn("predicted_grade", F.get(grades, 0))
    labelled = training.withColumn(
        "label", F.array_position(grades, F.col("known_grade")) - 1
    )
    estimator = LogisticRegression(family="multinomial", regParam=0.001, tol=1e-3)
    scored = estimator.fit(labelled).transform(held_out)
    predicted_grade = F.get(grades, F.col("prediction").cast("int")).alias(
        "predicted_grade"
    )
    return scored.select(*held_out.columns, predicted_grade)
