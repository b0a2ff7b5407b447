"""Distinct customers of any period, from stored daily sketches instead of the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start

# Sketches of 2 ** 14 registers: a standard error below 1 %.
PRECISION = 14


def daily_customers(clean: DataFrame) -> DataFrame:
    """One row per day and country with a sketch of the customers who bought. Sketches of the
    same customers merge to the same, so days and repeated lines add nothing twice."""
    return clean.groupBy(F.to_date("InvoiceDate").alias("day"), "Country").agg(
        F.hll_sketch_agg("CustomerID", F.lit(PRECISION)).alias("customers"))


def _merged(sketches: DataFrame, *keys) -> DataFrame:
    return sketches.groupBy(*keys).agg(F.hll_union_agg("customers").alias("customers"))


def customers_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct customers per country from day ``first`` to ``last``."""
    days = F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return _merged(daily.where(days), "Country").withColumn("customers", F.hll_sketch_estimate("customers").cast("double"))


def period_customers(daily: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct customers per country in the ``months`` calendar months that end with
    each month from the first to the last day stored. Days are merged into months first."""
    monthly = _merged(daily, month_start(F.col("day")).alias("month"), "Country")
    latest = monthly.agg(F.max("month").alias("latest"))
    ends = F.explode(F.sequence(F.col("month"), F.least(F.add_months("month", months - 1), F.col("latest")), F.expr("INTERVAL 1 MONTH")))
    periods = _merged(monthly.crossJoin(F.broadcast(latest)).withColumn("end", ends), "end", "Country")
    return periods.select(
        F.add_months("end", 1 - months).alias("period_start"), F.last_day("end").alias("period_end"), "Country",
        F.hll_sketch_estimate("customers").cast("double").alias("customers"))
