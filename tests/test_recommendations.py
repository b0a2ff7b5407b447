"""Recommendations on built purchases, and cut into many blocks and buckets."""

import re
from math import sqrt

import pytest

from tillroll.operators.recommendations import product_recommendations, product_similarities
from tillroll.plans import jobs
from tillroll.session import stable


def clean_lines(spark, purchases):
    """Clean lines that matter here, one for each (customer, code)."""
    lines = [(c, code, f"Item {code}") for c, code in purchases]
    some = spark.createDataFrame(lines, "CustomerID long, StockCode string, Description string")
    return some.selectExpr("*", "2.0D UnitPrice", "1.0D Quantity", "2.0D TotalPrice", "timestamp_ntz'2022-01-01 10:00:00' InvoiceDate")


def test_scores_add_up_over_all_purchases(spark):
    """Repeats don't count, services are no products, and a customer who bought all gets nothing."""
    bought = [(1, "10"), (1, "10"), (1, "11"), (2, "10"), (2, "11"), (2, "12"), (2, "12a"), (2, "POST"), (3, "POST"), (3, "11"), (4, "99"), (1, None)]
    found = [tuple(r) for r in product_recommendations(clean_lines(spark, bought)).collect()]
    both = round(1 / sqrt(2 * 1) + 1 / sqrt(3 * 1), 6)
    assert sorted(found) == [
        (1, 1, "12", "Item 12", both), (1, 2, "12a", "Item 12a", both),
        (3, 1, "10", "Item 10", round(2 / sqrt(2 * 3), 6)), (3, 2, "12", "Item 12", round(1 / sqrt(3), 6)), (3, 3, "12a", "Item 12a", round(1 / sqrt(3), 6)),
    ]


def test_no_purchases(spark):
    assert product_recommendations(clean_lines(spark, [(1, "1")]).where("false")).collect() == []
    assert product_recommendations(clean_lines(spark, [(1, "POST")])).collect() == []


def test_pairs_of_products_are_not_shuffled(spark):
    """Pairs are counted where they are made; what is shuffled are the customers' baskets."""
    made = spark.createDataFrame([(1, [0, 1, 70]), (2, [0, 70])], "CustomerID long, items array<long>")
    products = spark.createDataFrame([("10", 2, 0), ("11", 1, 1), ("12", 2, 70)], "StockCode string, buyers long, item long")
    similar = product_similarities(made, products)
    assert {(r.item, r.other): r.similarity for r in similar.collect()} == pytest.approx(
        {(0, 70): 1.0, (70, 0): 1.0, (0, 1): sqrt(0.5), (1, 0): sqrt(0.5), (1, 70): sqrt(0.5), (70, 1): sqrt(0.5)})
    plan = similar._jdf.queryExecution().executedPlan().toString()
    assert "_shelf" in plan and not re.search(r"hashpartitioning\(item_a#\d+L, item_b#", plan)


@pytest.mark.parametrize("n", [1, 10])
def test_blocks_and_buckets_change_nothing(spark, data_root, n):
    clean = stable(jobs.clean_transactions(spark, f"{data_root}/sf0.001"))
    whole = sorted(map(tuple, product_recommendations(clean, n).collect()))
    cut = sorted(map(tuple, product_recommendations(clean, n, block_similarities=200_000, bucket_purchases=300).collect()))
    assert len(whole) > 30 * n
    assert [r[:3] for r in cut] == [r[:3] for r in whole]
    assert [r[4] for r in cut] == pytest.approx([r[4] for r in whole], abs=2e-6)
