"""Laws that tie the reports together, checked on the smallest scale tables."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets, cleaning, customers, model, sales
from tillroll.plans import sql_reports
from tillroll.sources.tables import read_invoice_lines


@pytest.fixture(scope="module")
def clean(spark, data_root):
    df = cleaning.clean_transactions(read_invoice_lines(spark, f"{data_root}/sf0.001")).cache()
    yield df
    # Later tests inspect plans; a cached copy would stand in for their scans.
    df.unpersist(blocking=True)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_totals_agree(clean):
    total = _total(clean, "TotalPrice")
    for df, col in [(customers.customer_kpis(clean), "revenue"), (sales.sales_by_hour(clean), "TotalPrice"),
                    (sales.sales_by_weekday(clean), "TotalPrice"), (sales.monthly_revenue(clean), "Revenue"),
                    (sql_reports.sql_monthly_revenue(clean), "revenue"),
                    (sales.country_monthly_revenue(clean), "Revenue"),
                    (sales.hour_weekday_revenue(clean), "TotalPrice")]:
        assert _total(df, col) == pytest.approx(total, rel=1e-9)


def test_cohort_laws(clean):
    counts = customers.cohort_counts(clean)
    n_customers = clean.select("CustomerID").distinct().count()
    assert _total(counts.where("CohortIndex = 1"), "customers") == n_customers
    mac = customers.monthly_active_customers(clean)
    assert _total(mac, "new_customers") == n_customers
    tagged = customers.attach_cohort(clean)
    assert tagged.groupBy("CustomerID").agg(F.count_distinct("CohortMonth").alias("n")).where("n > 1").count() == 0


def test_pair_count_law(clean):
    b = baskets.invoice_baskets(clean)
    expected = b.select(F.sum(F.size("items") * (F.size("items") - 1) / 2)).first()[0]
    assert _total(baskets.pair_counts(baskets.basket_pairs(b)), "Count") == expected


def test_scaled_features_are_standard(clean):
    scaled = model.standard_scale(model.feature_label_table(customers.customer_kpis(clean)))
    for z in model.Z_FEATURES:
        mean, sd = scaled.agg(F.avg(z), F.stddev_pop(z)).first()
        assert mean == pytest.approx(0, abs=1e-9)
        assert sd == pytest.approx(1, abs=1e-9) or sd == 0


def test_split_is_complete_and_disjoint(clean):
    scaled = model.standard_scale(model.feature_label_table(customers.customer_kpis(clean)))
    split = model.stratified_split(scaled)
    assert split.count() == scaled.count() == split.select("CustomerID").distinct().count()


def test_scores_agree_with_predictions(clean):
    scored = model.logistic_score(model.standard_scale(model.feature_label_table(customers.customer_kpis(clean))))
    bad = scored.where(((F.col("probability") > 0.5) & (F.col("prediction") != 1))
                       | ((F.col("probability") <= 0.5) & (F.col("prediction") != 0))
                       | (F.col("probability") <= 0) | (F.col("probability") >= 1))
    assert bad.count() == 0
