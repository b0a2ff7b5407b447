"""Column functions against plain-Python definitions."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.calendar import parse_invoice_time, whole_days_between
from tillroll.functions.stats import student_t_two_sided_p
from tillroll.functions.text import standardize_country

LATIN = st.text(alphabet=st.sampled_from(list("abcXYZ éÉôÖ-'.,3\t\x1c ")), max_size=20)


@settings(max_examples=30, deadline=None)
@given(st.lists(LATIN, min_size=1, max_size=20))
def test_country_matches_python_strip_title(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(standardize_country(F.col("c"))).collect()]
    assert got == [v.strip().title() for v in values]


def test_country_examples_and_null(spark):
    values = [" united KINGDOM ", "EIRE", "côte d'ivoire", "guinea-bissau", None, "\tfrance\n"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(standardize_country(F.col("c"))).collect()]
    assert got == ["United Kingdom", "Eire", "Côte D'Ivoire", "Guinea-Bissau", "Nan", "France"]


def test_country_standardization_is_idempotent(spark):
    values = [" united KINGDOM ", "guinea-bissau", "o'NEIL  isles", "ÅLAND"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    once = df.select(standardize_country(F.col("c")).alias("c"))
    twice = once.select(standardize_country(F.col("c")).alias("c"))
    assert once.collect() == twice.collect()


def test_invoice_time_parsing_is_strict(spark):
    values = ["2022-01-05 23:59:59", "2022-02-30 10:15:00", "2023-13-01 09:00:00", "2022-1-05 10:00:00",
              "", None, "TBC", "2022-01-05T10:00:00", "2022-01-05 24:00:00", " 2022-01-05 10:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(parse_invoice_time(F.col("d"))).collect()]
    assert got[0] is not None and str(got[0]) == "2022-01-05 23:59:59"
    assert all(v is None for v in got[1:])


def test_whole_days_are_elapsed_24_hour_periods(spark):
    df = spark.createDataFrame(
        [("2022-01-01 23:00:00", "2022-01-02 01:00:00"), ("2022-01-01 01:00:00", "2022-01-03 00:59:59"),
         ("2022-01-01 00:00:00", "2022-01-01 00:00:00")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    got = [r[0] for r in df.select(whole_days_between(F.col("a"), F.col("b"))).collect()]
    assert got == [0, 1, 0]


def _t_tail(t: float, dof: float, steps: int = 20000) -> float:
    # Two-sided tail of Student's t by midpoint integration of the density over [0, |t|].
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    h = abs(t) / steps
    inner = sum(c * (1 + ((i + 0.5) * h) ** 2 / dof) ** (-(dof + 1) / 2) for i in range(steps)) * h
    return 1 - 2 * inner


@pytest.mark.parametrize("t,dof", [(2.0, 10.0), (-1.3, 3.7), (0.2, 150.0), (5.0, 2.5)])
def test_student_t_tail(spark, t, dof):
    got = spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(dof))).first()[0]
    assert got == pytest.approx(_t_tail(t, dof), abs=1e-8)
