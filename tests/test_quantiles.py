"""Exact quantiles by value range give what Spark's percentile aggregate gives."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators.quantiles import exact_quantiles


def _cases():
    rnd = random.Random(11)
    return {
        "many ties": [(float(rnd.randint(1, 40)), rnd.random() * 100) for _ in range(1500)],
        "one row": [(1.0, 2.0)],
        "nulls": [(None, 3.0), (5.0, None), (5.0, 3.0), (None, None)],
        "one hot value": [(float(rnd.choice([1, 1, 1, 2, 1000])), float(rnd.randint(1, 3))) for _ in range(700)],
        "continuous": [(rnd.gauss(0, 1), rnd.expovariate(1)) for _ in range(3000)],
    }


@pytest.mark.parametrize("case", sorted(_cases()))
@pytest.mark.parametrize("buckets", [3, 128])
def test_matches_spark_percentile(spark, case, buckets):
    df = spark.createDataFrame(_cases()[case], "a double, b double")
    for q in (0.0, 0.37, 0.5, 0.99, 1.0):
        want = df.agg(F.percentile("a", q), F.percentile("b", q)).first()
        got = exact_quantiles(df, {"a": "x", "b": "y"}, q, buckets=buckets).first()
        assert list(got) == pytest.approx(list(want), rel=1e-12, abs=0, nan_ok=False) or list(got) == list(want)


def test_empty_input_gives_nulls(spark):
    df = spark.createDataFrame([], "a double, b double")
    assert exact_quantiles(df, {"a": "x", "b": "y"}, 0.99).collect() == [(None, None)]


def test_no_task_merges_every_distinct_value(spark):
    df = spark.range(1000).select((F.col("id") * 1.5).alias("a"))
    plan = exact_quantiles(df, {"a": "x"}, 0.99)._jdf.queryExecution().executedPlan().toString()
    assert "percentile(" not in plan.replace("percentile_approx(", "")
