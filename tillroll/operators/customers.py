"""Customer-level reports: KPIs, top customers and purchase cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import format_dates, month_ordinal, month_start, whole_days_between
from tillroll.operators.quantiles import values_at
from tillroll.session import stable

KPI_COLUMNS = [
    "CustomerID", "revenue", "invoices", "items", "first_purchase", "last_purchase",
    "avg_order_value", "days_between_first_last", "repeat_customer",
]


def customer_kpis(clean: DataFrame) -> DataFrame:
    """Per customer: revenue, distinct invoices, units, first/last purchase, average order
    value (null without invoices), whole days between first and last purchase, and
    whether the customer bought more than once.

    The distinct invoice count is planned as a two-level aggregation (customer, invoice)
    then customer, so a customer holding a large share of lines is collapsed map-side.
    """
    agg = clean.groupBy("CustomerID").agg(
        F.sum("TotalPrice").alias("revenue"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.sum("Quantity").alias("items"),
        F.min("InvoiceDate").alias("first_purchase"),
        F.max("InvoiceDate").alias("last_purchase"),
    )
    return agg.select(
        "CustomerID", "revenue", "invoices", "items", "first_purchase", "last_purchase",
        F.try_divide(F.col("revenue"), F.when(F.col("invoices") > 0, F.col("invoices"))).alias("avg_order_value"),
        whole_days_between(F.col("first_purchase"), F.col("last_purchase")).alias("days_between_first_last"),
        (F.col("invoices") > 1).alias("repeat_customer"),
    )


def top_customers(kpis: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue (ties: more invoices, then smaller id),
    ranked 1..n, with purchase dates as yyyy-MM-dd text."""
    order = [F.col("revenue").desc(), F.col("invoices").desc(), F.col("CustomerID").asc()]
    top = kpis.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return format_dates(ranked.select("rank", *KPI_COLUMNS), ["first_purchase", "last_purchase"])


def top_customers_by_country(clean: DataFrame, n: int = 10) -> DataFrame:
    """Per country, the n customers with the highest revenue on that country's lines."""
    agg = clean.groupBy("Country", "CustomerID").agg(
        F.sum("TotalPrice").alias("revenue"),
        F.count_distinct("InvoiceNo").alias("invoices"),
    )
    w = Window.partitionBy("Country").orderBy(
        F.col("revenue").desc(), F.col("invoices").desc(), F.col("CustomerID").asc())
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("Country", "rank", "CustomerID", "revenue", "invoices"))


def customer_months(clean: DataFrame) -> DataFrame:
    """One row per (CustomerID, OrderMonth) with a clean line, tagged with the customer's
    cohort month; the month revenue and line count ride along.

    Lines are first collapsed to customer-months, so the per-customer window that finds
    the cohort month sees at most one row per calendar month, however many lines a
    customer has.
    """
    cm = clean.groupBy("CustomerID", month_start(F.col("InvoiceDate")).alias("OrderMonth")).agg(
        F.sum("TotalPrice").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    cohort = F.min("OrderMonth").over(Window.partitionBy("CustomerID"))
    return cm.withColumn("CohortMonth", cohort).withColumn(
        "CohortIndex",
        (month_ordinal(F.col("OrderMonth")) - month_ordinal(F.col("CohortMonth")) + 1).cast("int"),
    )


def attach_cohort(clean: DataFrame) -> DataFrame:
    """Every clean line with its OrderMonth, its customer's first month (CohortMonth) and
    the 1-based month index since then.

    First months come from a per-customer aggregate joined back to the lines. They are
    stored before the join, so that adaptive execution can split the partition of a
    customer holding many lines.
    """
    lines = clean.select("row_id", "CustomerID", month_start(F.col("InvoiceDate")).alias("OrderMonth"))
    firsts = stable(lines.groupBy("CustomerID").agg(F.min("OrderMonth").alias("CohortMonth")))
    return lines.join(firsts, "CustomerID", "left").select(
        "row_id", "CustomerID", "OrderMonth", "CohortMonth",
        (month_ordinal(F.col("OrderMonth")) - month_ordinal(F.col("CohortMonth")) + 1)
        .cast("int").alias("CohortIndex"),
    )


def cohort_counts(clean: DataFrame) -> DataFrame:
    """Distinct active customers per (CohortMonth, CohortIndex)."""
    return customer_months(clean).groupBy("CohortMonth", "CohortIndex").agg(
        F.count(F.lit(1)).alias("customers"))


def cohort_table(counts: DataFrame) -> DataFrame:
    """Cohort matrix: one row per CohortMonth, one column per observed CohortIndex
    (named by the index), cells are customer counts, null where a cohort was inactive."""
    indices = [r[0] for r in counts.select("CohortIndex").distinct().orderBy("CohortIndex").collect()]
    return (counts.groupBy("CohortMonth").pivot("CohortIndex", indices)
            .agg(F.first("customers")).orderBy("CohortMonth"))


def monthly_active_customers(clean: DataFrame) -> DataFrame:
    """Per OrderMonth: active, first-time and returning customers, and revenue."""
    cm = customer_months(clean)
    return cm.groupBy("OrderMonth").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("CohortMonth") == F.col("OrderMonth")).alias("new_customers"),
        F.sum("revenue").alias("revenue"),
    ).select(
        "OrderMonth", "active_customers", "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
        "revenue",
    )


def country_repeat_rates(clean: DataFrame) -> DataFrame:
    """Per country: customers, customers with more than one invoice on that country's
    lines, their share, and revenue. Compares how well markets retain buyers."""
    per_customer = clean.groupBy("Country", "CustomerID").agg(
        F.count_distinct("InvoiceNo").alias("invoices"), F.sum("TotalPrice").alias("revenue"))
    return per_customer.groupBy("Country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("invoices") > 1).alias("repeat_customers"),
        F.sum("revenue").alias("revenue"),
    ).select("Country", "customers", "repeat_customers",
             (F.col("repeat_customers") / F.col("customers")).alias("repeat_rate"), "revenue")


def customer_rfm(kpis: DataFrame, groups: int = 5) -> DataFrame:
    """Recency, frequency and money spent of every customer, each scored 1 to ``groups``.

    A score is 1 + floor(groups * w / n), where w of the n customers are strictly worse, so
    equal customers score alike. Its steps lie at fixed ranks: a customer reaches score s + 1
    by beating the customer at rank ceil(s * n / groups). Those few values are looked up
    exactly and compared with, which needs no ranking of all customers in one task.
    """
    latest = kpis.agg(F.max("last_purchase").alias("_latest"))
    table = stable(kpis.crossJoin(F.broadcast(latest)).select(
        "CustomerID", whole_days_between(F.col("last_purchase"), F.col("_latest")).alias("recency_days"),
        F.col("invoices").alias("frequency"), F.round("revenue", 2).alias("monetary")))
    better = {"recency": -F.col("recency_days"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    measures = table.select(*[c.cast("double").alias(m) for m, c in better.items()])

    def rank(s: int):
        return lambda n: F.floor((n * s + groups - 1) / groups) - 1

    steps = values_at(measures, {f"_{m}{s}": (m, rank(s)) for m in better for s in range(1, groups)})
    scores = [
        sum((F.when(c > F.col(f"_{m}{s}"), 1).otherwise(0) for s in range(1, groups)), F.lit(1)).alias(f"{m}_score")
        for m, c in better.items()]
    return table.crossJoin(F.broadcast(steps)).select(
        "CustomerID", "recency_days", "frequency", "monetary", *scores)
