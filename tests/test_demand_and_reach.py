"""Demand forecasts against a plain loop, and customer sketches against exact counts."""

from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tillroll.operators import demand, reach
from tillroll.plans import jobs


def plain_forecast(lines):
    """StockCode -> weeks, smoothing, forecast, error, start, from (code, day, units) of all lines."""
    latest = max(day for _, day, _ in lines)
    start = latest + timedelta(1) - timedelta((latest + timedelta(1)).weekday())
    sold = defaultdict(lambda: defaultdict(float))
    for code, day, units in lines:
        monday = day - timedelta(day.weekday())
        if code and "0" <= code[0] <= "9" and monday < start:
            sold[code][monday] += units
    out = {}
    for code, weeks in sold.items():
        x = [weeks.get(min(weeks) + timedelta(7 * k), 0.0) for k in range((start - min(weeks)).days // 7)]
        tries = []
        for a in demand.SMOOTHINGS:
            level, errors = x[0], 0.0
            for units in x[1:]:
                errors += (units - level) ** 2
                level = a * units + (1 - a) * level
            mean = errors / (len(x) - 1) if len(x) > 1 else None
            tries.append((round(mean or 0, 6), a, mean, level))
        _, a, mean, level = min(tries)
        out[code] = (len(x), None if mean is None else a, pytest.approx(level), None if mean is None else pytest.approx(mean**0.5), start)
    return out


def forecast_of(clean):
    return {r["StockCode"]: tuple(r)[1:] for r in demand.demand_forecast(clean).collect()}


def test_forecast_equals_a_plain_loop(spark, data_root):
    clean = jobs.clean_transactions(spark, f"{data_root}/sf0.001")
    lines = [(r[0], r[1], r[2]) for r in clean.select("StockCode", F.to_date("InvoiceDate"), "Quantity").collect()]
    assert forecast_of(clean) == plain_forecast(lines)


@pytest.mark.parametrize("last", [date(2022, 3, 6), date(2022, 3, 5), date(2022, 3, 7)])  # a Sunday and its neighbours
def test_only_whole_weeks_count(spark, last):
    lines = [("1a", date(2022, 2, 1), 3.0), ("1a", date(2022, 2, 15), 5.0), ("2", date(2022, 3, 1), 7.0), ("POST", last, 1.0), (None, date(2022, 2, 2), 1.0)]
    clean = spark.createDataFrame(lines, "StockCode string, day date, Quantity double").withColumn("InvoiceDate", F.col("day").cast("timestamp_ntz"))
    assert forecast_of(clean) == plain_forecast(lines)
    assert forecast_of(clean.where("false")) == {}


def test_customers_of_twelve_months(spark, data_root):
    """Every estimate is within 5 % of the exact number, and all periods and countries are there."""
    folder = f"{data_root}/sf0.01"
    rows = jobs.clean_transactions(spark, folder).select(F.to_date("InvoiceDate"), "Country", "CustomerID").distinct().collect()
    found = {(r["period_start"], r["period_end"], r["Country"]): r["customers"] for r in jobs.period_customers(spark, folder).collect()}
    months = sorted({d.year * 12 + d.month - 1 for d, _, _ in rows})
    exact = defaultdict(set)
    for end in range(months[0], months[-1] + 1):
        period = date((end - 11) // 12, (end - 11) % 12 + 1, 1), date((end + 1) // 12, (end + 1) % 12 + 1, 1) - timedelta(1)
        for day, country, customer in rows:
            if period[0] <= day <= period[1]:
                exact[(*period, country)].add(customer)
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(c)) <= 0.05 * len(c) for k, c in exact.items())


def test_customers_of_any_days(spark):
    lines = [("2022-01-01", "France", k) for k in range(100)] + [("2022-01-02", "France", k) for k in range(50, 120)] + [("2022-01-03", "Spain", 1)]
    clean = spark.createDataFrame(lines, "day string, Country string, CustomerID long").withColumn("InvoiceDate", F.col("day").cast("timestamp_ntz"))
    daily = reach.daily_customers(clean)
    assert [tuple(r) for r in reach.customers_between(daily, "2022-01-01", "2022-01-02").collect()] == [("France", pytest.approx(120, rel=0.02))]
