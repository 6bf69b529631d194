"""Forecast of the units sold per category and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_DAYS = 28
# Days of history that the forecast learns from, and the fewest that show a trend.
HISTORY_DAYS = 182
TREND_DAYS = 56
# Units by which a weekday's share is drawn towards that of an average day, so
# that a category that sells little gets no chance weekdays.
WEEKDAY_PRIOR_UNITS = 50


def forecast_category_demand(lines: DataFrame, first_day: date | str) -> DataFrame:
    """Units expected per category and day in the four weeks from ``first_day`` on.

    Each category's straight line through its daily units of the last half year is
    carried on, times how much the weekday usually sells.  Days without sales count
    as zero from the category's first sale on.  Only lines dated before
    ``first_day`` are used; a category whose last sale is older gets zeros, and a
    NULL category is one of its own.

    The lines are summed per category and day before anything else, so all later
    steps see a few hundred rows for each category.
    """
    start = F.to_date(F.lit(first_day))
    daily = (
        lines.where(F.col("order_date") < start)
        .groupBy("category", "order_date")
        .agg(F.sum(F.col("quantity").cast("double")).alias("units"))
    )
    begun = F.greatest(F.min("order_date"), F.date_sub(start, HISTORY_DAYS))
    empty_days = daily.groupBy("category").agg(F.sequence(begun, F.date_sub(start, 1)).alias("days")).select(
        "category", F.explode("days").alias("order_date"), F.lit(0.0).alias("units")
    )
    recent = daily.where(F.col("order_date") >= F.date_sub(start, HISTORY_DAYS)).unionByName(empty_days)
    by_day = recent.groupBy("category", "order_date").agg(F.sum("units").alias("units"))

    day = F.datediff("order_date", start)
    on_weekday = [F.weekday("order_date") == number for number in range(7)]
    learned = by_day.groupBy("category").agg(
        F.avg("units").alias("average"),
        F.when(F.count("*") >= TREND_DAYS, F.regr_slope("units", day)).alias("slope"),
        F.regr_intercept("units", day).alias("level"),
        F.array(*[F.coalesce(F.sum(F.when(same, F.col("units"))), F.lit(0.0)) for same in on_weekday]).alias("weekday_units"),
        F.array(*[F.count_if(same) for same in on_weekday]).alias("weekday_days"),
    )
    ahead = learned.withColumn("order_date", F.explode(F.sequence(start, F.date_add(start, FORECAST_DAYS - 1))))
    expected = F.coalesce(F.col("level") + F.col("slope") * F.datediff("order_date", start), "average")
    weekday = F.weekday("order_date")
    usual = F.get("weekday_days", weekday) * F.col("average")
    share = (F.get("weekday_units", weekday) + WEEKDAY_PRIOR_UNITS) / (usual + WEEKDAY_PRIOR_UNITS)
    return ahead.select("category", "order_date", (F.greatest(expected, F.lit(0.0)) * share).alias("units"))
