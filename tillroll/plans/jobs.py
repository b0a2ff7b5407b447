"""Runnable jobs: each takes a SparkSession and the folder holding the stored tables
(``invoice_lines.parquet``, ``workbook_files.parquet``, ``run_reports.parquet``) and
returns the result as a DataFrame. Most results are lazy; jobs whose result is a stored
table (the clean lines, the audit report, the quarantine, the customer and time reports,
the bundles, the decoded workbooks) write it under the session's output folder, replacing
the previous copy, and return it read back."""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    baskets, bridge, cleaning, customers, demand, model, products, reach, recommendations, sales, stats,
)
from tillroll.plans import analysis, pipeline, sql_reports, viewer
from tillroll.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from tillroll.session import output_dir, stable
from tillroll.sources import reports, sinks
from tillroll.sources.tables import read_invoice_lines, read_table, table_path
from tillroll.streaming import lines


def _source_key(data_dir: str) -> str:
    """A short stable name for a source folder, so stored results of different sources
    never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(_raw(spark, data_dir))


# Cleaning and audit

def result_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job over the tables in ``data_dir`` stores its result table ``name``."""
    return output_dir(spark, f"results/{_source_key(data_dir)}/{name}")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines, storing the clean table (replacing the previous one), its
    audit report and the quarantined lines; returns the stored clean table."""
    run = pipeline.run_cleaning(_raw(spark, data_dir), result_path(spark, data_dir, "cleaning"))
    return spark.read.schema(CLEAN_SCHEMA).parquet(run.clean_path).select(*CLEAN_COLUMNS)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of a cleaning run, stored as one JSON document and read back."""
    return pipeline.save_report(spark, cleaning.cleaning_report(_raw(spark, data_dir)),
                                result_path(spark, data_dir, "cleaning_report"))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped lines with the first failed check; the quarantine table (all raw columns
    and the reason) is stored, and row_id and reason are returned from it."""
    stored = pipeline.save_result(spark, cleaning.rejected_lines(_raw(spark, data_dir), with_raw_columns=True),
                                  result_path(spark, data_dir, "quarantine"))
    return stored.select("row_id", "reason")


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_lines(_raw(spark, data_dir))


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standardize_country(_raw(spark, data_dir))


def describe_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.describe_variables(read_table(spark, data_dir, "invoice_lines"))


def approx_quantile_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.approx_quantile_caps(_raw(spark, data_dir))


# Customers and cohorts

def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.save_result(spark, customers.customer_kpis(_clean(spark, data_dir)),
                                result_path(spark, data_dir, "customer_kpis"))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers(customers.customer_kpis(_clean(spark, data_dir)))


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_by_country(_clean(spark, data_dir))


def attach_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.attach_cohort(_clean(spark, data_dir))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_counts(_clean(spark, data_dir))


def cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_table(customers.cohort_counts(_clean(spark, data_dir)))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.monthly_active_customers(_clean(spark, data_dir))


def country_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.country_repeat_rates(_clean(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm(_kpis(spark, data_dir))


# Products and invoices

def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_catalog(_clean(spark, data_dir))


def cancellation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.cancellation_report(_raw(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_forecast(_clean(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.product_recommendations(stable(_clean(spark, data_dir)))


def invoice_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_size_distribution(_clean(spark, data_dir))


# Time patterns

def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.save_result(spark, sales.sales_by_hour(_clean(spark, data_dir)),
                                result_path(spark, data_dir, "sales_by_hour"))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.peak_hour(_clean(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.save_result(spark, sales.sales_by_weekday(_clean(spark, data_dir)),
                                result_path(spark, data_dir, "sales_by_weekday"))


def peak_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.peak_weekday(_clean(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.save_result(spark, sales.monthly_revenue(_clean(spark, data_dir)),
                                result_path(spark, data_dir, "monthly_revenue"))


def revenue_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_window(_clean(spark, data_dir))


def hour_weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.hour_weekday_revenue(_clean(spark, data_dir))


def country_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_monthly_revenue(_clean(spark, data_dir))


def country_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_top_products(_clean(spark, data_dir))


def approx_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_country_customers(_clean(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return bridge.revenue_bridge(_raw(spark, data_dir))


def period_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per country in each twelve months, from daily summaries that are stored first,
    replacing earlier ones."""
    daily = pipeline.save_result(spark, reach.daily_customers(_clean(spark, data_dir)),
                                 result_path(spark, data_dir, "daily_customers"))
    return reach.period_customers(daily)


# SQL reports

def sql_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_monthly_revenue(_clean(spark, data_dir))


def sql_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_top_products(_clean(spark, data_dir))


def sql_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_country_revenue(_clean(spark, data_dir))


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = stable(_clean(spark, data_dir))
    return sql_reports.result_counts(sql_reports.run_named_sql(clean), customers.cohort_counts(clean))


# Baskets

def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.invoice_baskets(_clean(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_pairs(baskets.invoice_baskets(_clean(spark, data_dir)))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.invoice_pair_counts(_clean(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = baskets.frequent_pair_counts(baskets.invoice_baskets(_clean(spark, data_dir)))
    return pipeline.save_result(spark, baskets.product_bundles(counts), result_path(spark, data_dir, "product_bundles"))


def country_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.country_bundles(_clean(spark, data_dir))


# Market comparison

def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.order_totals(_clean(spark, data_dir))


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.welch_ttest(stats.order_totals(_clean(spark, data_dir)))


def welch_ttest_country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.welch_ttest_country_pairs(stats.order_totals(_clean(spark, data_dir)))


# Repeat-purchase model

def _kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer KPIs, stored: the model jobs read them many times, the raw lines once."""
    return stable(customers.customer_kpis(_clean(spark, data_dir)))


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.standard_scale(model.feature_label_table(_kpis(spark, data_dir)))


def feature_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.feature_label_table(customers.customer_kpis(_clean(spark, data_dir)))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.stratified_split(_scaled(spark, data_dir))


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.coefficients_frame(spark, model.logistic_fit(_scaled(spark, data_dir)))


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.logistic_score(_scaled(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.classification_report(model.logistic_score(_scaled(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.roc_auc(model.logistic_score(_scaled(spark, data_dir)))


def _model_dir(spark: SparkSession, data_dir: str) -> str:
    return output_dir(spark, f"model/{_source_key(data_dir)}")


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate the model; the report and coefficients are stored for scoring."""
    run = model.repeat_purchase_model(_kpis(spark, data_dir))
    pipeline.save_model(spark, run, _model_dir(spark, data_dir))
    return run.metrics


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the stored coefficients, fitting them first if none
    are stored for this source."""
    coefs = pipeline.stored_coefficients(spark, _model_dir(spark, data_dir))
    if coefs is None:
        run = model.repeat_purchase_model(_kpis(spark, data_dir))
        pipeline.save_model(spark, run, _model_dir(spark, data_dir))
        return model.score_customers(run)
    return model.score_with(_scaled(spark, data_dir), coefs)


def purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.purchase_forecast(_clean(spark, data_dir), result_path(spark, data_dir, "purchase_forecast"))


# Stored run reports

def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_reports")


def parse_cleaning_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the readable cleaning reports; the unreadable ones are stored with
    their report_id and reason in a rejected table, replacing the previous one."""
    stored = _reports(spark, data_dir)
    sinks.write_table(reports.invalid_reports(stored, "cleaning_report"),
                      result_path(spark, data_dir, "rejected_cleaning_reports"))
    return reports.parse_cleaning_reports(stored)


def parse_summary_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_summary_reports(_reports(spark, data_dir))


def summary_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_top_customers(_reports(spark, data_dir))


def summary_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_sql_tables(_reports(spark, data_dir))


def parse_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_model_reports(_reports(spark, data_dir))


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_reports(_reports(spark, data_dir))


# Stored tables, exports and loads

def _workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the uploaded workbooks, storing the raw lines and the unreadable files;
    returns the stored raw lines."""
    raw_path, _ = pipeline.ingest_workbooks_to(spark, _workbook_files(spark, data_dir),
                                               result_path(spark, data_dir, "workbooks"))
    return pipeline.read_ingested_lines(spark, raw_path)


def workbooks_to_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    run = pipeline.workbooks_to_clean(spark, _workbook_files(spark, data_dir),
                                      result_path(spark, data_dir, "workbooks_to_clean"))
    return spark.read.schema(CLEAN_SCHEMA).parquet(run.clean_path).select(*CLEAN_COLUMNS)


def materialize_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean table of this source folder (one stored copy per source)."""
    return pipeline.materialize_clean(spark, _raw(spark, data_dir),
                                      output_dir(spark, f"clean/{_source_key(data_dir)}"))


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.export_clean_csv(spark, _clean(spark, data_dir), result_path(spark, data_dir, "clean_csv"))


def load_clean_to_database(spark: SparkSession, data_dir: str, url: str | None = None,
                           properties: dict[str, str] | None = None) -> DataFrame:
    """Loads into the database at ``url``, or else the one named by
    ``spark.tillroll.jdbc.url``; without either, an in-process Derby database private to this
    application. ``properties`` are the connection's, such as user and password."""
    url = url or spark.conf.get("spark.tillroll.jdbc.url", None) or "jdbc:derby:memory:tillroll;create=true"
    return pipeline.load_clean_to_database(spark, _clean(spark, data_dir), url, properties=properties)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.preview_rows(_clean(spark, data_dir))


def viewer_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a viewer finds in a new results folder after cleaning, and again after the SQL
    reports were exported there."""
    out = f"{result_path(spark, data_dir, 'viewer')}/{uuid4().hex}"
    run = pipeline.run_cleaning(_raw(spark, data_dir), out)
    cleaned = viewer.found_artifacts(spark, out, "cleaned")
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(run.clean_path)
    for name, report in sql_reports.run_named_sql(clean).items():
        sinks.write_csv(report, f"{out}/sql_{name}")
    return cleaned.unionByName(viewer.found_artifacts(spark, out, "reported"))


# Streaming

def _stream_out(spark: SparkSession, data_dir: str) -> str:
    source = table_path(data_dir, "invoice_lines")
    out = lines.stream_dir(output_dir(spark, "line_stream"), source)
    lines.run_available(spark, source, out)
    return out


def stream_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.accepted_lines(spark, _stream_out(spark, data_dir))


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.monthly_revenue(spark, _stream_out(spark, data_dir))


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.customer_totals(spark, _stream_out(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_restatements(lines.accepted_lines(spark, _stream_out(spark, data_dir), with_load_time=True))


# Whole runs and their pieces

def run_named_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = analysis.save_named_sql(stable(_clean(spark, data_dir)), result_path(spark, data_dir, "named_sql"))
    return sql_reports.named_sql_long(stored)


def analysis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.run_analysis(spark, _clean(spark, data_dir), result_path(spark, data_dir, "analysis"))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = stable(_clean(spark, data_dir))
    return analysis.chart_series(
        sales.monthly_revenue(clean), sales.sales_by_hour(clean), sales.sales_by_weekday(clean),
        sql_reports.sql_top_products(clean), customers.cohort_counts(clean))
