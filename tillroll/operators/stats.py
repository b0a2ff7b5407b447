"""Market comparison: order values per country and Welch t-tests between countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.stats import welch_statistics


def order_totals(clean: DataFrame) -> DataFrame:
    """Order value per (Country, InvoiceNo); null invoices are left out."""
    return (clean.where(F.col("InvoiceNo").isNotNull())
            .groupBy("Country", "InvoiceNo").agg(F.sum("TotalPrice").alias("TotalPrice")))


def welch_ttest(totals: DataFrame, country_a: str = "United Kingdom",
                country_b: str = "Germany") -> DataFrame:
    """Two-sided unequal-variance t-test of order values between two countries.

    One conditional aggregation gives count, mean and sample variance of both samples;
    t, degrees of freedom and the p-value are column arithmetic on that one row.
    """
    a = F.col("Country") == F.lit(country_a)
    b = F.col("Country") == F.lit(country_b)
    x = F.col("TotalPrice")
    s = totals.where(a | b).agg(
        F.count(F.when(a, x)).alias("n_a"), F.avg(F.when(a, x)).alias("mean_a"),
        F.var_samp(F.when(a, x)).alias("var_a"),
        F.count(F.when(b, x)).alias("n_b"), F.avg(F.when(b, x)).alias("mean_b"),
        F.var_samp(F.when(b, x)).alias("var_b"),
    )
    t, p = welch_statistics(F.col("n_a"), F.col("mean_a"), F.col("var_a"),
                            F.col("n_b"), F.col("mean_b"), F.col("var_b"))
    return s.select(
        F.lit(country_a).alias("country_a"), F.lit(country_b).alias("country_b"),
        "mean_a", "mean_b", t.alias("t_stat"), p.alias("p_value"),
    )


def welch_ttest_country_pairs(totals: DataFrame, m: int = 10) -> DataFrame:
    """Welch tests between every pair of the m countries with the most orders.

    Per-country moments are aggregated once; the m busiest countries (a bounded list of
    m rows) are paired by position inside one array, never by joining order rows.
    """
    moments = totals.groupBy("Country").agg(
        F.count(F.lit(1)).alias("n"), F.avg("TotalPrice").alias("mean"),
        F.var_samp("TotalPrice").alias("var"))
    top = moments.orderBy(F.col("n").desc(), F.col("Country").asc()).limit(m)
    arr = top.agg(F.array_sort(F.collect_list(F.struct("Country", "n", "mean", "var"))).alias("c"))
    firsts = arr.select("c", F.posexplode("c").alias("i", "a"))
    pairs = firsts.select("a", F.explode(F.slice("c", F.col("i") + 2, m)).alias("b"))
    t, p = welch_statistics(F.col("a.n"), F.col("a.mean"), F.col("a.var"),
                            F.col("b.n"), F.col("b.mean"), F.col("b.var"))
    return pairs.select(
        F.col("a.Country").alias("country_a"), F.col("b.Country").alias("country_b"),
        F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"),
        F.col("a.mean").alias("mean_a"), F.col("b.mean").alias("mean_b"),
        t.alias("t_stat"), p.alias("p_value"),
    )
