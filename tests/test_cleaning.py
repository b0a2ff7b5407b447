"""Cleaning rules on small hand-built lines with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import RAW_DDL
from tillroll.operators import cleaning
from tillroll.plans import pipeline
from tillroll.sources.tables import read_invoice_lines

# Invented invoice lines covering each check, duplicates and caps.
LINES = [
    (1, "A1", "S1", "mug", 2.0, "2022-01-03 10:00:00", 1.5, 100.0, " united kingdom "),
    (2, "A1", "S1", "MUG ", 2.0, "2022-01-03 10:00:00", 1.5, 100.0, "France"),      # duplicate of 1
    (3, "A1", "S2", "plate", 1.0, "2022-01-03 10:00:00", 4.0, 100.0, "guinea-bissau"),
    (4, "A2", "S1", "mug", 3.0, "2022-01-04 11:30:00", 1.5, None, "France"),         # no customer
    (5, "A3", "S1", "mug", 3.0, None, 1.5, 101.0, "France"),                         # no date
    (6, "A3", "S1", "mug", 3.0, "2022-02-30 10:00:00", 1.5, 101.0, "France"),       # impossible date
    (7, "A3", "S1", "mug", float("nan"), "2022-01-05 10:00:00", 1.5, 101.0, "France"),
    (8, "A3", "S1", "mug", -1.0, "2022-01-05 10:00:00", 1.5, 101.0, "France"),
    (9, "A3", "S1", "mug", 1.0, "2022-01-05 10:00:00", None, 101.0, "France"),
    (10, "A3", "S1", "mug", 1.0, "2022-01-05 10:00:00", 0.0, 101.0, "France"),
    (11, None, "S3", None, 1000.0, "2022-01-06 12:00:00", 99.0, 101.9, None),
    (12, None, "S3", None, 1000.0, "2022-01-06 12:00:00", 99.0, 101.9, "EIRE"),    # duplicate, null keys equal
]


def _raw(spark):
    return spark.createDataFrame(LINES, RAW_DDL)


def test_clean_lines(spark):
    clean = {r.row_id: r for r in cleaning.clean_transactions(_raw(spark)).collect()}
    assert sorted(clean) == [1, 3, 11]
    assert clean[1].Country == "United Kingdom" and clean[3].Country == "Guinea-Bissau"
    assert clean[11].Country == "Nan" and clean[11].CustomerID == 101
    assert clean[1].InvoiceDate == dt.datetime(2022, 1, 3, 10, 0)
    assert clean[1].InvoiceWeekday == "Monday" and clean[1].InvoiceHour == 10
    # Exact interpolated 0.99 quantiles over [2, 1, 1000] and [1.5, 4, 99].
    qcap = 2.0 + 0.98 * (1000.0 - 2.0)
    pcap = 4.0 + 0.98 * (99.0 - 4.0)
    assert clean[11].Quantity == qcap and clean[11].UnitPrice == pcap
    assert clean[11].TotalPrice == qcap * pcap
    assert clean[1].TotalPrice == 3.0


def test_cleaning_report_funnel(spark):
    r = cleaning.cleaning_report(_raw(spark)).first().asDict()
    assert r == {
        "rows_raw": 12, "missing_customer_id": 1, "missing_invoice_date": 1,
        "negative_or_zero_quantity": 1, "negative_or_zero_price": 1, "duplicate_rows_removed": 2,
        "country_standardized": 3, "quantity_cap_threshold": 2.0 + 0.98 * 998.0,
        "unitprice_cap_threshold": 4.0 + 0.98 * 95.0, "quantity_values_capped": 1,
        "unitprice_values_capped": 1, "rows_clean": 3,
    }


def test_rejected_and_duplicates_partition_the_raw_lines(spark):
    raw = _raw(spark)
    rejected = dict(cleaning.rejected_lines(raw).collect())
    assert rejected == {
        2: "duplicate", 4: "missing_customer_id", 5: "missing_invoice_date", 6: "bad_invoice_date",
        7: "missing_quantity", 8: "negative_or_zero_quantity", 9: "missing_price",
        10: "negative_or_zero_price", 12: "duplicate",
    }
    kept = {r.row_id for r in cleaning.clean_transactions(raw).collect()}
    assert kept.isdisjoint(rejected) and kept | set(rejected) == set(range(1, 13))
    assert sorted(cleaning.duplicate_lines(raw).collect()) == [(2, 1), (12, 11)]


def test_missing_column_fails_clearly(spark):
    import pytest

    from tillroll.schema import MissingColumnsError
    with pytest.raises(MissingColumnsError, match="UnitPrice"):
        cleaning.clean_transactions(_raw(spark).drop("UnitPrice"))


def test_result_survives_repartitioning(spark):
    raw = _raw(spark)
    a = sorted(cleaning.clean_transactions(raw).collect())
    b = sorted(cleaning.clean_transactions(raw.repartition(5, F.col("row_id"))).collect())
    assert a == b


def test_describe_variables(spark):
    d = {r.column_name: r for r in cleaning.describe_variables(_raw(spark)).collect()}
    assert d["CustomerID"].missing == 1 and d["CustomerID"].data_type == "double"
    assert d["Quantity"].missing == 0  # NaN is a value, not missing
    assert d["row_id"].distinct_values == 12 and d["row_id"].position == 1


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stored_report_equals_a_count_of_the_raw_lines(spark, data_root, out_dir, size):
    raw = read_invoice_lines(spark, f"{data_root}/{size}")
    run = pipeline.run_cleaning(raw, out_dir)
    wanted = cleaning.cleaning_report(raw)
    assert spark.read.schema(wanted.schema).json(run.report_path).collect() == wanted.collect()
