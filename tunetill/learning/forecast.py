"""Daily sales forecasts for each city."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetill.retail.salesmen import compute_daily_city_sales, fill_missing_days
from tunetill.retail.tables import RetailTables, read_retail


def forecast_city_sales(tables: RetailTables, start: date, days: int = 28) -> DataFrame:
    """Return (city, day, actual, forecast) for ``days`` days, fitted on orders before ``start``.

    Day-of-week seasonality dominates sales, and a few large orders or a holiday peak skew the
    mean. The forecast is therefore the city's median for that weekday, which minimises absolute
    error. A city with no history for a weekday falls back to its overall mean. Each city has one
    row per day, so all cities are fitted in parallel with window functions.
    """
    day = F.col("day")
    end = start + timedelta(days=days - 1)
    series = fill_missing_days(
        compute_daily_city_sales(tables).filter(day <= end), through=end
    )
    training_amount = F.when(day < start, F.col("amount").cast("double"))
    forecast = F.coalesce(
        F.median(training_amount).over(Window.partitionBy("city", F.dayofweek(day))),
        F.avg(training_amount).over(Window.partitionBy("city")),
    )
    return series.select(
        "city", day, F.col("amount").alias("actual"), forecast.alias("forecast")
    ).filter((day >= start) & F.col("forecast").isNotNull())


def city_sales_forecast(
    spark: SparkSession, archive: str, start: date = date(2025, 1, 4)
) -> DataFrame:
    """Return four weeks of forecast and actual sales for each city in the archive."""
    return forecast_city_sales(read_retail(spark, archive), start)
