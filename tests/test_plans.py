"""Physical-plan properties the jobs rely on to scale: pushed-down filters, pruned
columns, partial aggregation before shuffles, no Python in the SQL plans, no
cartesian products."""

import re

import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets, cleaning, customers, products, sales, stats
from tillroll.plans import jobs, sql_reports
from tillroll.sources.tables import read_invoice_lines, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
# Operators over the clean lines; jobs that store their result would only show a file scan.
OPERATORS = {
    "clean_transactions": lambda clean: clean,
    "customer_kpis": customers.customer_kpis,
    "top_customers_by_country": customers.top_customers_by_country,
    "attach_cohort": customers.attach_cohort,
    "cohort_counts": customers.cohort_counts,
    "monthly_active_customers": customers.monthly_active_customers,
    "sales_by_hour": sales.sales_by_hour,
    "sales_by_weekday": sales.sales_by_weekday,
    "monthly_revenue": sales.monthly_revenue,
    "hour_weekday_revenue": sales.hour_weekday_revenue,
    "country_monthly_revenue": sales.country_monthly_revenue,
    "country_top_products": sales.country_top_products,
    "product_catalog": products.product_catalog,
    "product_bundles": lambda clean: baskets.product_bundles(
        baskets.pair_counts(baskets.basket_pairs(baskets.invoice_baskets(clean)))),
    "country_bundles": baskets.country_bundles,
    "welch_ttest": lambda clean: stats.welch_ttest(stats.order_totals(clean)),
    "welch_ttest_country_pairs": lambda clean: stats.welch_ttest_country_pairs(stats.order_totals(clean)),
    "sql_top_products": sql_reports.sql_top_products,
    "sql_country_revenue": sql_reports.sql_country_revenue,
}
RAW_OPERATORS = {
    "rejected_lines": cleaning.rejected_lines,
    "duplicate_lines": cleaning.duplicate_lines,
    "cleaning_report": cleaning.cleaning_report,
    "cancellation_report": products.cancellation_report,
}
MODEL_JOBS = ["standard_scale", "stratified_split", "logistic_score", "roc_auc"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_native(plan: str) -> None:
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("name", OPERATORS)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = _plan(OPERATORS[name](_clean(spark, data_root)))
    assert "invoice_lines" in plan
    _assert_native(plan)


@pytest.mark.parametrize("name", RAW_OPERATORS)
def test_raw_line_reports_are_native(spark, data_root, name):
    plan = _plan(RAW_OPERATORS[name](read_invoice_lines(spark, f"{data_root}/sf0.001")))
    assert "invoice_lines" in plan
    _assert_native(plan)


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_model_jobs_read_stored_customers(spark, data_root, name):
    """However often the plan reads the customers, it never scans the raw lines again."""
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "ExistingRDD" in plan and "FileScan" not in plan
    _assert_native(plan)


def test_dominant_customer_is_split_over_tasks(spark):
    """Made-up lines, 70% of them of one customer."""
    clean = spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("row_id"), F.when(F.col("id") % 10 < 7, 1).otherwise(F.col("id") % 500).alias("CustomerID"),
        F.timestamp_add("DAY", (F.col("id") % 300).cast("int"), F.lit("2022-01-05").cast("timestamp_ntz")).alias("InvoiceDate"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tagged = customers.attach_cohort(clean)
        rows = tagged.collect()
        assert "skew=true" in _plan(tagged)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 60_000
    assert {r["CohortMonth"].isoformat() for r in rows if r["CustomerID"] == 1} == {"2022-01-01"}


def _clean(spark, data_root):
    return cleaning.clean_transactions(read_invoice_lines(spark, f"{data_root}/sf0.001"))


def test_clean_scan_is_pushed_down_and_pruned(spark, data_root):
    plan = _plan(customers.customer_kpis(_clean(spark, data_root)))
    assert "PushedFilters: [IsNotNull(Quantity), IsNotNull(UnitPrice), IsNotNull(CustomerID)" in plan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("Description" not in cols and "Country" not in cols for cols in scans)


def test_dedup_limits_each_key_before_the_shuffle(spark, data_root):
    plan = _plan(_clean(spark, data_root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_distinct_invoices_aggregate_map_side(spark, data_root):
    plan = _plan(customers.customer_kpis(_clean(spark, data_root)))
    assert "partial_sum" in plan and "partial_count(distinct" in plan


def test_country_pairs_are_counted_where_they_are_made(spark, data_root):
    """Invoices are shuffled, not the pairs, of which a large table makes thousands of times as many."""
    plan = _plan(baskets.country_bundles(_clean(spark, data_root)))
    assert re.search(r"Exchange hashpartitioning\(Country#\d+, _shelf#\d+L", plan)
    assert not re.search(r"Exchange hashpartitioning\(Country#\d+, item_a", plan)


def test_variables_are_counted_column_by_column(spark, data_root):
    """No task holds the distinct values of several columns, nor reads columns it doesn't count."""
    raw = read_table(spark, f"{data_root}/sf0.001", "invoice_lines")
    plan = _plan(cleaning.describe_variables(raw))
    assert "Expand" not in plan
    assert sorted(re.findall(r"FileScan parquet \[(\w+)#\d+L?\]", plan)) == sorted(raw.columns)
