"""Weekly demand for every product, forecast by exponential smoothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMOOTHINGS = [k / 10 for k in range(1, 10)]


def _smoothed(weeks: Column, share: float) -> Column:
    """The level after all ``weeks``, and the mean squared error of forecasting each week by the
    level before it."""
    start = F.struct(F.element_at(weeks, 1).alias("level"), F.lit(0.0).alias("errors"))

    def week(past: Column, sold: Column) -> Column:
        level = share * sold + (1 - share) * past["level"]
        return F.struct(level.alias("level"), (past["errors"] + F.pow(sold - past["level"], 2)).alias("errors"))

    end = F.aggregate(F.slice(weeks, 2, F.size(weeks)), start, week)
    # An error of one week only does not exist; such products have no smoothing either.
    mean = F.when(F.size(weeks) > 1, end["errors"] / (F.size(weeks) - 1))
    return F.struct(F.round(mean, 6).alias("rounded"), F.lit(share).alias("share"), mean.alias("mean"), end["level"].alias("level"))


def demand_forecast(clean: DataFrame) -> DataFrame:
    """One row per product (a code that starts with a digit): weeks since its first sale, the
    smoothing that would have forecast them best, the demand expected in each coming week, the
    usual error, and the Monday from which the forecast holds.

    Weeks run Monday to Sunday; the last one counts only if the lines reach its Sunday. A
    product's weeks are as many as the calendar has, so they fit one row.
    """
    week = F.date_trunc("week", "InvoiceDate").cast("date").alias("week")
    sold = clean.groupBy("StockCode", week).agg(F.sum("Quantity").alias("units"), F.max("InvoiceDate").alias("latest"))
    # The Monday after the last Sunday that the lines reach.
    end = sold.agg(F.date_trunc("week", F.date_add(F.to_date(F.max("latest")), 1)).cast("date").alias("forecast_from"))
    sold = sold.where(F.col("StockCode").rlike("^[0-9]")).crossJoin(F.broadcast(end)).where(F.col("week") < F.col("forecast_from"))
    products = sold.groupBy("StockCode", "forecast_from").agg(
        F.min("week").alias("first"), F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("sold"))
    weeks = F.transform(F.sequence(F.col("first"), F.date_sub("forecast_from", 7), F.expr("INTERVAL 7 DAYS")),
                        lambda day: F.coalesce(F.col("sold")[day], F.lit(0.0)))
    best = F.array_min(F.array(*[_smoothed(F.col("weeks"), a) for a in SMOOTHINGS])).alias("best")
    chosen = products.withColumn("weeks", weeks).select("StockCode", F.size("weeks").alias("weeks"), best, "forecast_from")
    return chosen.select(
        "StockCode", "weeks", F.when(F.col("best.mean").isNotNull(), F.col("best.share")).alias("smoothing"),
        F.col("best.level").alias("weekly_forecast"), F.sqrt("best.mean").alias("typical_error"), "forecast_from")
