"""Product-level reports: the catalogue of product codes, and what customers sent back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import DEDUP_KEYS, dated_lines


def product_catalog(clean: DataFrame) -> DataFrame:
    """One row per product code: its most frequent description (ties: the smallest), how many
    descriptions it goes by, its price range, units, revenue, and first and last sale.

    Lines are first collapsed to (code, description), so a code on a large share of all
    lines leaves each task as one row per spelling.
    """
    spellings = clean.where(F.col("StockCode").isNotNull()).groupBy("StockCode", "Description").agg(
        F.count(F.lit(1)).alias("n"), F.min("UnitPrice").alias("low"), F.max("UnitPrice").alias("high"),
        F.sum("Quantity").alias("units"), F.sum("TotalPrice").alias("revenue"),
        F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last"))
    usual = F.when(F.col("Description").isNotNull(), F.struct(-F.col("n"), "Description"))
    return spellings.groupBy("StockCode").agg(
        F.min_by("Description", usual).alias("Description"), F.count("Description").alias("descriptions"),
        F.min("low").alias("lowest_price"), F.max("high").alias("highest_price"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        F.min("first").alias("first_sale"), F.max("last").alias("last_sale"))


def cancellation_report(raw: DataFrame, cancelled_prefix: str = "C") -> DataFrame:
    """Per customer and product with a negative quantity: units and value sold, cancelled
    (on invoices whose number starts with ``cancelled_prefix``), returned otherwise, and net.

    It reads the raw lines, as cleaning drops negative quantities. Repeated lines count
    once, and nothing is capped.
    """
    q, value = F.col("Quantity"), F.col("Quantity") * F.col("UnitPrice")
    lines = dated_lines(raw).where(
        (q != 0) & ~F.isnan(q) & (F.col("UnitPrice") > 0) & ~F.isnan("UnitPrice")
    ).select(*DEDUP_KEYS).distinct()
    cancelled = F.coalesce(F.col("InvoiceNo").startswith(cancelled_prefix), F.lit(False))

    def total(condition, amount):
        return F.sum(F.when(condition, amount).otherwise(0.0))

    sums = lines.groupBy(F.col("CustomerID").cast("bigint").alias("CustomerID"), "StockCode").agg(
        total(q > 0, q).alias("sold_units"), total((q < 0) & cancelled, -q).alias("cancelled_units"),
        total((q < 0) & ~cancelled, -q).alias("returned_units"),
        total(q > 0, value).alias("sold"), total(q < 0, -value).alias("reversed"),
        F.min("Quantity").alias("least"))
    return sums.where(F.col("least") < 0).select(
        "CustomerID", "StockCode", "sold_units", "cancelled_units", "returned_units",
        (F.col("sold_units") - F.col("cancelled_units") - F.col("returned_units")).alias("net_units"),
        F.round("sold", 2).alias("sold_value"), F.round("reversed", 2).alias("reversed_value"),
        F.round(F.col("sold") - F.col("reversed"), 2).alias("net_value"))
