"""Forecast of repeat purchases, checked against a plain numpy fit on made-up customers."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tillroll.operators import forecast
from tillroll.operators.model import FEATURES

CLEAN = "CustomerID bigint, InvoiceNo string, InvoiceDate timestamp_ntz, Quantity double, TotalPrice double"


def newton_fit(x, y, c=1.0):
    """Minimises sum(log-loss) + |w|^2 / (2c) with a free intercept."""
    x = np.hstack([np.ones((len(x), 1)), x])
    ridge = np.diag([0.0] + [1.0 / c] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def test_scores_come_from_models_fitted_on_other_customers(spark):
    rng = random.Random(3)
    end = datetime(2022, 12, 31, 15)
    rows = [(c, f"I{rng.randrange(400)}", end - timedelta(days=rng.randrange(1 + 4 * c % 37, 400)),
             float(rng.randrange(1, 9)), rng.random() * 50) for c in range(60) for _ in range(1 + c % 6)]
    rows += [(1000, "X", end, 1.0, 1.0), (1001, None, datetime(2022, 1, 1), 1.0, 1.0)]
    table = forecast.forecast_table(spark.createDataFrame(rows, CLEAN))
    got = {r["CustomerID"]: r for r in forecast.cross_validated_scores(table).collect()}

    cutoff = datetime(2022, 10, 2)
    early = {r[0] for r in rows if r[2] < cutoff and r[1]}
    assert set(got) == early and 1000 not in got and 1001 not in got
    assert {c for c, r in got.items() if r["label"]} == early & {r[0] for r in rows if r[2] >= cutoff}

    data = {r["CustomerID"]: r for r in table.collect()}
    for fold in range(5):
        train = [r for c, r in data.items() if c % 5 != fold]
        x = np.array([[r[f] for f in FEATURES] for r in train])
        mean, sd = x.mean(axis=0), x.std(axis=0)
        w = newton_fit((x - mean) / sd, np.array([r["label"] for r in train]))
        for c in (c for c in data if c % 5 == fold):
            z = (np.array([data[c][f] for f in FEATURES]) - mean) / sd
            assert got[c]["fold"] == fold
            assert got[c]["probability"] == pytest.approx(1 / (1 + math.exp(-(w[0] + z @ w[1:]))), abs=1e-4)


def test_one_label_gives_no_probability(spark):
    rows = [(c, "I", datetime(2022, 1, 1), 1.0, 1.0) for c in range(7)] + [(99, "J", datetime(2022, 12, 1), 1.0, 1.0)]
    scores = forecast.cross_validated_scores(forecast.forecast_table(spark.createDataFrame(rows, CLEAN))).collect()
    assert len(scores) == 7 and all(r["probability"] is None and r["label"] == 0 for r in scores)
