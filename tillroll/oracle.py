"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``*.sql`` file beside an operator module holds one query over the raw tables. They
may read four shared common tables: ``valid_lines`` (raw lines with their first failed
check), ``country_names`` (spelling to standardized country), ``clean_lines`` (the clean
table) and ``stream_lines`` (lines accepted by the streaming validation). The tests run
them in DuckDB and compare with the Spark jobs over the same tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

HELPERS = [
    ("valid_lines", "operators/valid_lines.sql"),
    ("country_names", "operators/standardize_country.sql"),
    ("stream_lines", "streaming/stream_valid_lines.sql"),
]

# Query name -> SQL file, relative to the package.
ORACLE_FILES: dict[str, str] = {
    "rejected_lines": "operators/rejected_lines.sql",
    "duplicate_lines": "operators/duplicate_lines.sql",
    "standardize_country": "operators/standardize_country.sql",
    "customer_kpis": "operators/customer_kpis.sql",
    "top_customers": "operators/top_customers.sql",
    "top_customers_by_country": "operators/top_customers_by_country.sql",
    "attach_cohort": "operators/attach_cohort.sql",
    "cohort_counts": "operators/cohort_counts.sql",
    "monthly_active_customers": "operators/monthly_active_customers.sql",
    "country_repeat_rates": "operators/country_repeat_rates.sql",
    "customer_rfm": "operators/customer_rfm.sql",
    "product_catalog": "operators/product_catalog.sql",
    "product_recommendations": "operators/product_recommendations.sql",
    "cancellation_report": "operators/cancellation_report.sql",
    "invoice_size_distribution": "operators/invoice_size_distribution.sql",
    "order_totals": "operators/order_totals.sql",
    "sales_by_hour": "operators/sales_by_hour.sql",
    "peak_hour": "operators/peak_hour.sql",
    "peak_weekday": "operators/peak_weekday.sql",
    "monthly_revenue": "operators/monthly_revenue.sql",
    "revenue_window": "operators/revenue_window.sql",
    "hour_weekday_revenue": "operators/hour_weekday_revenue.sql",
    "country_monthly_revenue": "operators/country_monthly_revenue.sql",
    "country_top_products": "operators/country_top_products.sql",
    "invoice_baskets": "operators/invoice_baskets.sql",
    "basket_pairs": "operators/basket_pairs.sql",
    "pair_counts": "operators/pair_counts.sql",
    "product_bundles": "operators/product_bundles.sql",
    "country_bundles": "operators/country_bundles.sql",
    "feature_label_table": "operators/feature_label_table.sql",
    "logistic_score": "operators/logistic_score.sql",
    "classification_report": "operators/classification_report.sql",
    "sql_monthly_revenue": "plans/sql_monthly_revenue.sql",
    "sql_top_products": "plans/sql_top_products.sql",
    "sql_country_revenue": "plans/sql_country_revenue.sql",
    "result_counts": "plans/result_counts.sql",
    "run_named_sql": "plans/run_named_sql.sql",
    "preview_rows": "plans/preview_rows.sql",
    "stream_valid_lines": "streaming/stream_valid_lines.sql",
    "stream_monthly_revenue": "streaming/stream_monthly_revenue.sql",
    "revenue_bridge": "operators/revenue_bridge.sql",
    "revenue_restatements": "operators/revenue_restatements.sql",
    "stream_customer_totals": "streaming/stream_customer_totals.sql",
}

# Jobs whose result is the clean table itself, stored or exported and read back.
CLEAN_COPIES = ["clean_transactions", "materialize_clean", "export_clean_csv", "load_clean_to_database"]


def _read(rel: str) -> str:
    text = (_HERE / rel).read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def with_helpers(body: str) -> str:
    """Prefix a query with the shared common tables."""
    ctes = ",\n".join(f"{name} AS (\n{_read(rel)}\n)" for name, rel in HELPERS)
    body = body.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    out = {name: with_helpers("SELECT * FROM clean_lines") for name in CLEAN_COPIES}
    for name, rel in ORACLE_FILES.items():
        out[name] = with_helpers(_read(rel))
    return out
