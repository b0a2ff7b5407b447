"""The named SQL reports, run by Spark SQL over the clean lines registered as ``retail``."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIEW = "retail"
REPORTS = ["monthly_revenue", "top_products", "country_revenue"]


def report_sql(name: str) -> str:
    return (Path(__file__).with_name(f"{name}.sql")).read_text()


def register_retail(clean: DataFrame, view: str = VIEW) -> None:
    clean.createOrReplaceTempView(view)


def run_report(clean: DataFrame, name: str) -> DataFrame:
    """Register the clean lines as ``retail`` and run one named report."""
    register_retail(clean)
    return clean.sparkSession.sql(report_sql(name))


def sql_monthly_revenue(clean: DataFrame) -> DataFrame:
    return run_report(clean, "monthly_revenue")


def sql_top_products(clean: DataFrame) -> DataFrame:
    return run_report(clean, "top_products")


def sql_country_revenue(clean: DataFrame) -> DataFrame:
    return run_report(clean, "country_revenue")


def named_sql_long(results: dict[str, DataFrame]) -> DataFrame:
    """The three reports in one long table: query, position, label, revenue, customers."""
    m = results["monthly_revenue"].select(
        F.lit("monthly_revenue").alias("query"), "position",
        F.date_format("month_start", "yyyy-MM-dd").alias("label"), "revenue",
        F.lit(None).cast("bigint").alias("customers"))
    p = results["top_products"].select(
        F.lit("top_products").alias("query"), F.col("rank").alias("position"),
        F.col("Description").alias("label"), "revenue", F.lit(None).cast("bigint").alias("customers"))
    c = results["country_revenue"].select(
        F.lit("country_revenue").alias("query"), F.col("rank").alias("position"),
        F.col("Country").alias("label"), "revenue", F.col("customers").cast("bigint"))
    return m.unionByName(p).unionByName(c)


def run_named_sql(clean: DataFrame) -> dict[str, DataFrame]:
    """All three named reports over one registration of ``retail``."""
    register_retail(clean)
    spark = clean.sparkSession
    return {name: spark.sql(report_sql(name)) for name in REPORTS}


def result_counts(results: dict[str, DataFrame], cohorts: DataFrame) -> DataFrame:
    """Row counts of the SQL reports and the number of cohort months."""
    parts = [df.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in results.items()]
    parts.append(cohorts.agg(F.lit("cohort_months").alias("name"),
                             F.count_distinct("CohortMonth").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
