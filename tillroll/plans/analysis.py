"""The whole analysis run: every result table written, then one summary record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import baskets, customers, model, sales, stats
from tillroll.plans import sql_reports
from tillroll.session import stable
from tillroll.sources import sinks


def save_named_sql(clean: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Run the three named SQL reports over ``retail`` and store each as sql_<name>,
    replacing the previous one; returns the stored tables read back."""
    spark = clean.sparkSession
    out = out_dir.rstrip("/")
    stored = {}
    for name, df in sql_reports.run_named_sql(clean).items():
        path = f"{out}/sql_{name}"
        sinks.write_table(df, path)
        stored[name] = spark.read.parquet(path)
    return stored


def _records(df: DataFrame, order_col: str, fields: list[str]) -> DataFrame:
    """A small ranked table as one row holding its records in rank order."""
    rows = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"), *[F.col(f) for f in fields])))
    return df.agg(F.transform(rows, lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias("v"))


def chart_series(monthly: DataFrame, by_hour: DataFrame, by_weekday: DataFrame,
                 top_products: DataFrame, cohorts: DataFrame, top_n_products: int = 10) -> DataFrame:
    """The data behind the five report charts as (chart, position, series, label, value):
    monthly trend, revenue by hour (ascending hour), by weekday (Monday first), the top
    products re-sorted by ascending revenue, and cohort cells."""
    m = monthly.select(
        F.lit("monthly_revenue").alias("chart"),
        F.row_number().over(_order("Month")).cast("int").alias("position"),
        F.lit("Revenue").alias("series"), F.date_format("Month", "yyyy-MM").alias("label"),
        F.col("Revenue").alias("value"))
    h = by_hour.select(
        F.lit("sales_by_hour").alias("chart"),
        F.row_number().over(_order("InvoiceHour")).cast("int").alias("position"),
        F.lit("TotalPrice").alias("series"), F.col("InvoiceHour").cast("string").alias("label"),
        F.col("TotalPrice").alias("value"))
    w = by_weekday.select(
        F.lit("sales_by_weekday").alias("chart"), F.col("day_number").alias("position"),
        F.lit("TotalPrice").alias("series"), F.col("Weekday").alias("label"),
        F.col("TotalPrice").alias("value"))
    top = top_products.where(F.col("rank") <= top_n_products)
    p = top.select(
        F.lit("top_products").alias("chart"),
        F.row_number().over(_order("revenue", "rank")).cast("int").alias("position"),
        F.lit("revenue").alias("series"), F.col("Description").alias("label"),
        F.col("revenue").alias("value"))
    c = cohorts.select(
        F.lit("cohort_cells").alias("chart"),
        F.row_number().over(_order("CohortMonth", "CohortIndex")).cast("int").alias("position"),
        F.date_format("CohortMonth", "yyyy-MM").alias("series"),
        F.col("CohortIndex").cast("string").alias("label"),
        F.col("customers").cast("double").alias("value"))
    return m.unionByName(h).unionByName(w).unionByName(p).unionByName(c)


def _order(*cols):
    """A window over the whole table. Only used on chart inputs whose size is fixed by
    the calendar (months, hours, weekdays, cohort cells) or by the top-n cut."""
    return Window.orderBy(*cols)


def run_analysis(spark: SparkSession, clean: DataFrame, out_dir: str,
                 country_a: str = "United Kingdom", country_b: str = "Germany") -> DataFrame:
    """Write every result table under ``out_dir`` and return the one-row summary.

    The clean lines are made stable once, so the fan-out of about a dozen results reads
    them instead of re-running the cleaning plan for each.
    """
    out = out_dir.rstrip("/")
    clean = stable(clean)
    kpis = stable(customers.customer_kpis(clean))
    results = {
        "customer_kpis": kpis,
        "sales_by_hour": sales.sales_by_hour(clean),
        "sales_by_weekday": sales.sales_by_weekday(clean),
        "monthly_revenue": sales.monthly_revenue(clean),
        "cohort_counts": customers.cohort_counts(clean),
    }
    counts = baskets.frequent_pair_counts(baskets.invoice_baskets(clean))
    results["product_bundles"] = baskets.product_bundles(counts)
    for name, df in results.items():
        sinks.write_table(df, f"{out}/{name}")
    stored = {name: spark.read.parquet(f"{out}/{name}") for name in results}
    sinks.write_table(customers.cohort_table(stored["cohort_counts"]), f"{out}/cohort_table")
    sql = save_named_sql(clean, out)

    run = model.repeat_purchase_model(stored["customer_kpis"])
    sinks.write_json_report(model.model_report(run.report, run.auc), f"{out}/repeat_purchase_report")

    test = stats.welch_ttest(stats.order_totals(clean), country_a, country_b)
    top = _records(customers.top_customers(stored["customer_kpis"]), "rank",
                   customers.KPI_COLUMNS).select(F.col("v").alias("top_customers"))
    peak_h = stored["sales_by_hour"].agg(F.min_by("InvoiceHour", "rank").alias("peak_hour"))
    peak_w = sales.peak_weekday(clean).select(F.col("Weekday").alias("peak_weekday"))
    window = stored["monthly_revenue"].agg(
        F.date_format(F.min("Month"), "yyyy-MM").alias("monthly_revenue_start"),
        F.date_format(F.max("Month"), "yyyy-MM").alias("monthly_revenue_end"))
    bundles = _records(stored["product_bundles"].where(F.col("rank") <= 5), "rank",
                       ["ProductPair", "Count"]).select(F.col("v").alias("top_bundles"))
    counts_row = sql_reports.result_counts(sql, stored["cohort_counts"])
    sql_tables = counts_row.where(F.col("name") != "cohort_months").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "row_count"))).alias("sql_tables"))
    cohort_months = counts_row.where(F.col("name") == "cohort_months").select(
        F.col("row_count").alias("cohort_months"))
    summary = (top.crossJoin(peak_h).crossJoin(peak_w).crossJoin(window).crossJoin(bundles)
               .crossJoin(test.select(F.struct(*test.columns).alias("hypothesis_test")))
               .crossJoin(run.auc.select(F.col("auc").alias("model_roc_auc")))
               .crossJoin(sql_tables).crossJoin(cohort_months))
    sinks.write_json_report(summary, f"{out}/analysis_summary")
    return spark.read.json(f"{out}/analysis_summary", schema=summary.schema)
