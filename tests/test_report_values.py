"""Values of the reports that reference SQL does not cover, recomputed with pandas and json."""

import json
import math

import pytest

from helpers import rows
from tillroll.operators import cleaning
from tillroll.operators.model import FEATURES
from tillroll.plans import jobs, pipeline
from tillroll.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def clean(spark, folder):
    return jobs.clean_transactions(spark, folder).toPandas()


def test_cohort_table_holds_active_customers(spark, folder, clean):
    month = clean["InvoiceDate"].dt.to_period("M")
    first = month.groupby(clean["CustomerID"]).transform("min")
    index = (month.dt.year - first.dt.year) * 12 + month.dt.month - first.dt.month + 1
    want = clean["CustomerID"].groupby([first, index]).nunique()
    table = jobs.cohort_table(spark, folder).collect()
    got = {(str(r["CohortMonth"])[:7], int(name)): n for r in table for name, n in r.asDict().items()
           if name != "CohortMonth" and n is not None}
    assert got == {(str(m), i): n for (m, i), n in want.items()}


def test_chart_series_match_the_clean_lines(spark, folder, clean):
    charts = {}
    for r in sorted(jobs.chart_series(spark, folder).collect(), key=lambda r: r["position"]):
        charts.setdefault(r["chart"], []).append((r["label"], r["value"]))
    assert set(charts) == {"monthly_revenue", "sales_by_hour", "sales_by_weekday", "top_products", "cohort_cells"}

    value = clean["TotalPrice"]
    months = value.groupby(clean["InvoiceDate"].dt.strftime("%Y-%m")).sum()
    assert {m: v for m, v in charts["monthly_revenue"] if v} == pytest.approx(months.to_dict())
    hours = value.groupby(clean["InvoiceHour"]).sum()
    assert [h for h, _ in charts["sales_by_hour"]] == [str(h) for h in hours.index]
    assert [v for _, v in charts["sales_by_hour"]] == pytest.approx(hours.tolist())
    days = value.groupby(clean["InvoiceWeekday"]).sum()
    assert charts["sales_by_weekday"][0][0] == "Monday" and len(charts["sales_by_weekday"]) == 7
    assert {d: v for d, v in charts["sales_by_weekday"] if v} == pytest.approx(days.to_dict())
    best = value.groupby(clean["Description"]).sum().nlargest(10).sort_values()
    assert [v for _, v in charts["top_products"]] == pytest.approx(best.tolist())
    assert sum(v for label, v in charts["cohort_cells"] if label == "1") == clean["CustomerID"].nunique()


def test_approximate_country_customers_are_close(spark, folder, clean):
    exact = clean.groupby("Country").agg(revenue=("TotalPrice", "sum"), customers=("CustomerID", "nunique"))
    got = jobs.approx_country_customers(spark, folder).toPandas().set_index("Country")
    assert set(got.index) == set(exact.index)
    for country, r in exact.iterrows():
        assert got.loc[country].iloc[0] == pytest.approx(r["revenue"])
        assert got.loc[country].iloc[1] == pytest.approx(r["customers"], rel=0.05)


def test_customers_are_scored_with_the_stored_coefficients(spark, folder):
    jobs.repeat_purchase_model(spark, folder)
    coefs = pipeline.stored_coefficients(spark, jobs._model_dir(spark, folder))
    scaled = {r["CustomerID"]: r for r in jobs.standard_scale(spark, folder).collect()}
    scores = jobs.score_customers(spark, folder).collect()
    assert len(scores) == len(scaled)
    for r in scores:
        margin = coefs["intercept"] + sum(coefs[f] * scaled[r["CustomerID"]][f"z_{f}"] for f in FEATURES)
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-margin)))
        assert r["prediction"] == (r["probability"] > 0.5)


def test_workbook_lines_are_cleaned_like_stored_lines(spark, folder):
    want = cleaning.clean_transactions(jobs.ingest_workbooks(spark, folder))
    got = jobs.workbooks_to_clean(spark, folder)
    assert rows(got.collect()) == rows(want.collect()) != []


def test_top_customers_of_summaries_match_their_json(spark, folder):
    want = []
    for r in read_table(spark, folder, "run_reports").where("kind = 'analysis_summary'").collect():
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        top = body.get("top_customers") if isinstance(body, dict) else None
        want += [(r["report_id"], i, c["CustomerID"], c["revenue"], c["first_purchase"]) for i, c in enumerate(top or [], 1)]
    got = jobs.summary_top_customers(spark, folder).select("report_id", "position", "CustomerID", "revenue", "first_purchase")
    assert rows(got.collect()) == rows(want) != []
