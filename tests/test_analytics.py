"""Baskets, statistics and the model against brute-force Python versions."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets, model, stats


def test_pairs_of_large_baskets_are_sliced_exactly(spark):
    rng = random.Random(7)
    # Invented baskets: one far larger than the slice size, some tiny, one single item.
    data = [(f"I{i}", [f"p{rng.randrange(60):02d}" for _ in range(k)])
            for i, k in enumerate([45, 3, 1, 2, 17, 0])]
    df = spark.createDataFrame(data, "InvoiceNo string, items array<string>").select(
        "InvoiceNo", F.array_sort(F.array_distinct("items")).alias("items"))
    got = sorted(tuple(r) for r in baskets.basket_pairs(df, slice_size=4).collect())
    want = sorted((inv, a, b) for inv, items in data
                  for a, b in itertools.combinations(sorted(set(items)), 2))
    assert got == want


def test_numbered_pairs_are_counted_like_any(spark):
    """Made-up baskets of 0 to 40 numbers that lie on many shelves, some of them next to each other."""
    pick = random.Random(5)
    numbers = [*range(60, 70), *range(126, 130), *range(2**33, 2**33 + 130, 13)]
    made = [(pick.choice(["France", "Spain", None]), str(i), sorted(pick.sample(numbers, pick.randrange(len(numbers))))) for i in range(60)]
    df = spark.createDataFrame(made, "Country string, InvoiceNo string, items array<long>")
    for by in ([], ["Country"]):
        wanted = baskets.pair_counts(baskets.basket_pairs(df, by), by)
        got = baskets.numbered_pair_counts(df, by)
        assert got.columns == wanted.columns and got.count() > 200 and got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty()


def test_country_bundles_settle_ties_by_description(spark):
    """Made-up invoices; one is under two countries, and capitals sort before small letters."""
    lines = [("France", "1", d) for d in ("b", "a", "Z", "a", None)] + [("Spain", "1", d) for d in ("b", "a")] + [("Spain", None, "c"), ("Italy", "2", "a")]
    got = baskets.country_bundles(spark.createDataFrame(lines, "Country string, InvoiceNo string, Description string"), 2)
    assert sorted(map(tuple, got.collect())) == [("France", 1, "Z + a", 1), ("France", 2, "Z + b", 1), ("Spain", 1, "a + b", 1)]


def test_pair_counts_law(spark):
    data = [("I1", "a"), ("I1", "b"), ("I1", "c"), ("I2", "a"), ("I2", "b"), ("I2", "b"), ("I3", "c"),
            ("I3", None), (None, "a")]
    clean = spark.createDataFrame(data, "InvoiceNo string, Description string")
    counts = {(r.item_a, r.item_b): r.Count for r in
              baskets.pair_counts(baskets.basket_pairs(baskets.invoice_baskets(clean))).collect()}
    assert counts == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}
    assert {(r.item_a, r.item_b): r.Count for r in baskets.invoice_pair_counts(clean).collect()} == counts


def test_welch_matches_formula(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(10, 2, 30), rng.normal(11, 5, 12)
    rows = [("X", f"x{i}", float(v)) for i, v in enumerate(a)] + [("Y", f"y{i}", float(v)) for i, v in enumerate(b)]
    totals = spark.createDataFrame(rows, "Country string, InvoiceNo string, TotalPrice double")
    r = stats.welch_ttest(totals, "X", "Y").first()
    u, v = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(u + v)
    assert r.t_stat == pytest.approx(t, rel=1e-9)
    assert r.mean_a == pytest.approx(a.mean()) and 0 < r.p_value < 1


def test_welch_null_for_tiny_samples(spark):
    totals = spark.createDataFrame([("X", "1", 1.0), ("X", "2", 2.0), ("Y", "3", 5.0)],
                                   "Country string, InvoiceNo string, TotalPrice double")
    r = stats.welch_ttest(totals, "X", "Y").first()
    assert r.t_stat is None and r.p_value is None and r.mean_b == 5.0
    r = stats.welch_ttest(totals, "X", "Nowhere").first()
    assert r.mean_b is None and r.t_stat is None


def test_country_pairs_count(spark):
    rows = [(c, f"{c}{i}", float(i * (k + 1))) for k, c in enumerate("ABCD") for i in range(5 + k)]
    totals = spark.createDataFrame(rows, "Country string, InvoiceNo string, TotalPrice double")
    out = stats.welch_ttest_country_pairs(totals, m=3).collect()
    assert sorted((r.country_a, r.country_b) for r in out) == [("B", "C"), ("B", "D"), ("C", "D")]


def test_classification_report_example(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "label int, prediction int")
    r = {x.label: x for x in model.classification_report(df).collect()}
    assert (r["0"].precision, r["0"].recall) == (1.0, 0.5)
    assert r["0"].f1_score == pytest.approx(2 / 3) and r["1"].precision == pytest.approx(2 / 3)
    assert r["1"].f1_score == pytest.approx(0.8) and r["accuracy"].f1_score == 0.75
    assert r["accuracy"].precision is None and r["weighted avg"].support == 4.0


def test_roc_auc_example_and_brute_force(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, probability double")
    assert model.roc_auc(df).first().auc == pytest.approx(0.875)
    rng = random.Random(1)
    rows = [(rng.randrange(2), round(rng.random(), 2)) for _ in range(400)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = model.roc_auc(spark.createDataFrame(rows, "label int, probability double"), buckets=8).first().auc
    assert got == pytest.approx(brute, abs=1e-12)
    one = spark.createDataFrame([(1, 0.3)], "label int, probability double")
    assert model.roc_auc(one).first().auc is None


def test_stratified_split_quotas(spark):
    rows = [(i, 1 if i % 10 < 3 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "CustomerID bigint, label int")
    split = model.stratified_split(df, bucket_bits=3)
    counts = {r.label: r.n for r in split.where("is_test").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert counts == {0: 175, 1: 75}
    assert split.count() == 1000 and split.select("CustomerID").distinct().count() == 1000
    again = model.stratified_split(df, bucket_bits=5)
    assert sorted(split.collect()) == sorted(again.collect())
    small = spark.createDataFrame([(i, 1 if i < 3 else 0) for i in range(10)], "CustomerID bigint, label int")
    c = {r.label: r.n for r in model.stratified_split(small).where("is_test").groupBy("label")
         .agg(F.count("*").alias("n")).collect()}
    assert c == {0: 2, 1: 1}


def test_logistic_fit_matches_newton(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 5))
    y = (x @ np.array([1.0, -2.0, 0.5, 0.0, 0.3]) + rng.normal(size=300) > 0).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), *map(float, x[i])) for i in range(300)],
                               "CustomerID bigint, label int, " + ", ".join(f"{z} double" for z in model.Z_FEATURES))
    coefs = model.logistic_fit(df)
    xa = np.hstack([np.ones((300, 1)), x])
    w = np.zeros(6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (p - y) + np.r_[0, w[1:]]
        h = xa.T @ (xa * (p * (1 - p))[:, None]) + np.diag([0, 1, 1, 1, 1, 1.0])
        w -= np.linalg.solve(h, g)
    got = np.array([coefs["intercept"], *[coefs[f] for f in model.FEATURES]])
    assert np.allclose(got, w, atol=1e-5)


def test_repeat_purchase_model_on_sample(spark, data_root):
    from tillroll.plans import jobs
    r = jobs.repeat_purchase_model(spark, f"{data_root}/sf0.001").first()
    assert r.test_rows == math.ceil(0.25 * (r.train_rows + r.test_rows))
    for v in (r.roc_auc, r.accuracy, r.precision_1, r.recall_1, r.f1_1):
        assert 0.0 <= v <= 1.0
