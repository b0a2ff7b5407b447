"""Jobs whose result is a stored table write it, replace it on the next run, and return
what they stored."""

import pytest

from helpers import rows
from tillroll.plans import jobs
from tillroll.sources.tables import read_table

STORED_REPORTS = ["customer_kpis", "sales_by_hour", "sales_by_weekday", "monthly_revenue", "product_bundles"]


@pytest.mark.parametrize("name", STORED_REPORTS)
def test_report_is_stored_and_replaced(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    first = rows(getattr(jobs, name)(spark, data_dir).collect())
    again = rows(getattr(jobs, name)(spark, data_dir).collect())
    stored = rows(spark.read.parquet(jobs.result_path(spark, data_dir, name)).collect())
    assert first == again == stored and first


def test_clean_run_stores_table_report_and_quarantine(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    clean = jobs.clean_transactions(spark, data_dir)
    out = jobs.result_path(spark, data_dir, "cleaning")
    report = spark.read.json(f"{out}/cleaning_report").collect()
    assert len(report) == 1 and report[0]["rows_clean"] == clean.count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    raw = read_table(spark, data_dir, "invoice_lines")
    assert set(raw.columns) | {"reason"} <= set(quarantine.columns)
    assert quarantine.count() == raw.count() - clean.count()


def test_rejected_lines_quarantine_keeps_raw_columns(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = jobs.rejected_lines(spark, data_dir)
    stored = spark.read.parquet(jobs.result_path(spark, data_dir, "quarantine"))
    raw = read_table(spark, data_dir, "invoice_lines")
    assert set(raw.columns) <= set(stored.columns)
    assert rows(got.collect()) == rows(stored.select("row_id", "reason").collect())


def test_unreadable_cleaning_reports_are_listed(spark, data_root):
    data_dir = f"{data_root}/odd"
    parsed = {r.report_id for r in jobs.parse_cleaning_reports(spark, data_dir).collect()}
    rejected = spark.read.parquet(jobs.result_path(spark, data_dir, "rejected_cleaning_reports"))
    bad = {r.report_id for r in rejected.collect()}
    reports = read_table(spark, data_dir, "run_reports").where("kind = 'cleaning_report'")
    assert parsed.isdisjoint(bad) and parsed | bad == {r.report_id for r in reports.collect()}
    assert all(r.reason for r in rejected.collect())
