"""Revenue over time: hours, weekdays, months, and per-country breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import WEEKDAYS, day_number, month_start
from tillroll.operators.quantiles import quantile_position, values_at
from tillroll.session import stable


def _weekday_spine(spark) -> DataFrame:
    return spark.range(1, 8).select(
        F.col("id").cast("int").alias("day_number"),
        F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("id").cast("int")).alias("Weekday"),
    )


def sales_by_hour(clean: DataFrame) -> DataFrame:
    """Revenue per hour of day with sales (no zero filling), ranked by revenue."""
    agg = clean.groupBy("InvoiceHour").agg(F.sum("TotalPrice").alias("TotalPrice"))
    w = Window.orderBy(F.col("TotalPrice").desc(), F.col("InvoiceHour").asc())
    return agg.withColumn("rank", F.row_number().over(w))


def peak_hour(clean: DataFrame) -> DataFrame:
    """The hour with the highest revenue; a tie goes to the smaller hour."""
    return sales_by_hour(clean).where(F.col("rank") == 1).select("InvoiceHour", "TotalPrice")


def sales_by_weekday(clean: DataFrame) -> DataFrame:
    """Seven rows, Monday to Sunday, with revenue (0 where nothing sold)."""
    agg = clean.groupBy("InvoiceWeekday").agg(F.sum("TotalPrice").alias("TotalPrice"))
    spine = _weekday_spine(clean.sparkSession)
    return (spine.join(F.broadcast(agg), spine["Weekday"] == agg["InvoiceWeekday"], "left")
            .select("day_number", "Weekday", F.coalesce("TotalPrice", F.lit(0.0)).alias("TotalPrice")))


def peak_weekday(clean: DataFrame) -> DataFrame:
    """The weekday with the highest revenue; a tie goes to the earlier day."""
    return (sales_by_weekday(clean).orderBy(F.col("TotalPrice").desc(), "day_number")
            .limit(1).select("Weekday", "TotalPrice"))


def _months(first: str, last: str) -> Column:
    return F.explode(F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 1 MONTH"))).alias("month_start")


def _by_month() -> list[Column]:
    """Aggregates of monthly rows: their first and last month, and a map from month to revenue,
    whose size the calendar bounds."""
    revenues = F.map_from_entries(F.collect_list(F.struct("month_start", "Revenue")))
    return [F.min("month_start").alias("first"), F.max("month_start").alias("last"), revenues.alias("revenues")]


def _filled(rows: DataFrame, *keys: str) -> DataFrame:
    rows = rows.select(*keys, _months("first", "last"), "revenues")
    return rows.select(*keys, F.last_day("month_start").alias("Month"),
                       F.coalesce(F.col("revenues")[F.col("month_start")], F.lit(0.0)).alias("Revenue"))


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per calendar month labelled by month end, empty months inside the range 0."""
    months = clean.groupBy(month_start(F.col("InvoiceDate")).alias("month_start")).agg(F.sum("TotalPrice").alias("Revenue"))
    return _filled(months.agg(*_by_month()).where(F.col("first").isNotNull()))


def revenue_window(clean: DataFrame) -> DataFrame:
    """First and last month of the revenue series as yyyy-MM."""
    return clean.agg(
        F.date_format(F.min("InvoiceDate"), "yyyy-MM").alias("monthly_revenue_start"),
        F.date_format(F.max("InvoiceDate"), "yyyy-MM").alias("monthly_revenue_end"),
    )


def hour_weekday_revenue(clean: DataFrame) -> DataFrame:
    """Weekday-by-hour revenue grid, all 168 cells, zero where nothing sold."""
    agg = clean.groupBy(day_number(F.col("InvoiceWeekday")).alias("day_number"), "InvoiceHour").agg(
        F.sum("TotalPrice").alias("TotalPrice"), F.count(F.lit(1)).alias("lines"))
    spine = _weekday_spine(clean.sparkSession).select(
        "day_number", "Weekday", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("InvoiceHour"))
    return spine.join(F.broadcast(agg), ["day_number", "InvoiceHour"], "left").select(
        "day_number", "Weekday", "InvoiceHour",
        F.coalesce("TotalPrice", F.lit(0.0)).alias("TotalPrice"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def country_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Monthly revenue per country over the common month range, zero-filled."""
    months = clean.groupBy("Country", month_start(F.col("InvoiceDate")).alias("month_start")).agg(
        F.sum("TotalPrice").alias("Revenue"))
    everywhere = Window.partitionBy()  # over one row per country
    countries = months.groupBy("Country").agg(*_by_month())
    return _filled(countries.withColumns({"first": F.min("first").over(everywhere), "last": F.max("last").over(everywhere)}), "Country")


def country_top_products(clean: DataFrame, n: int = 5) -> DataFrame:
    """Per country, the n descriptions with the highest revenue (ties by Description,
    null last), with units sold."""
    agg = clean.groupBy("Country", "Description").agg(
        F.sum("TotalPrice").alias("revenue"), F.sum("Quantity").alias("units"))
    w = Window.partitionBy("Country").orderBy(F.col("revenue").desc(), F.col("Description").asc_nulls_last())
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("Country", "rank", "Description", "revenue", "units"))


def approx_country_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact revenue and a HyperLogLog++ estimate of distinct customers per country."""
    return clean.groupBy("Country").agg(
        F.sum("TotalPrice").alias("revenue"),
        F.approx_count_distinct("CustomerID", rsd).cast("double").alias("customers"),
    )


def revenue_restatements(accepted: DataFrame) -> DataFrame:
    """What each month's revenue was known to be at later month ends: one row per sale month and
    month in which lines of it were loaded, with what they added and the sum so far. ``accepted``
    are the lines that the stream accepted, with loaded_at."""
    months = accepted.groupBy(
        month_start(F.col("InvoiceDate")).alias("sale_month"), month_start(F.col("loaded_at")).alias("load_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("LineTotal").alias("revenue_added"))
    so_far = Window.partitionBy("sale_month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("revenue_known", F.sum("revenue_added").over(so_far))


INVOICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def invoice_size_distribution(clean: DataFrame) -> DataFrame:
    """How many lines and how much value invoices have: one row per measure with the number
    of invoices, mean, extremes and exact quantiles."""
    invoices = stable(clean.where(F.col("InvoiceNo").isNotNull()).groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).cast("double").alias("lines"), F.sum("TotalPrice").alias("value")))
    measures = ["lines", "value"]
    quantiles = values_at(invoices, {
        f"{m}_{name}": (m, quantile_position(q)) for m in measures for name, q in INVOICE_QUANTILES.items()})
    totals = invoices.agg(F.count(F.lit(1)).alias("invoices"), *[
        f(m).alias(f"{m}_{name}") for m in measures
        for name, f in (("mean", F.avg), ("minimum", F.min), ("maximum", F.max))])
    fields = ["mean", "minimum", *INVOICE_QUANTILES, "maximum"]
    return totals.crossJoin(F.broadcast(quantiles)).select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), "invoices", *[F.col(f"{m}_{f}").alias(f) for f in fields])
        for m in measures])))
