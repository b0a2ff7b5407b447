"""Damaged and unusual input, all of it made up here."""

import io
import json
import zipfile

import pytest
from helpers import RAW_DDL
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.sources import tables
from tillroll.streaming import lines

SHEET = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{}</sheetData></worksheet>'


RAW = [
    (1, "A", "S", "x", 1.0, "2022-01-03 10:00:00\n", 1.0, 5.0, "France"),
    (2, "A", "S", "x", 1.0, "2022-01-03 10:00:00", 1.0, float("nan"), "France"),
    (3, "A", "S", "x", 1.0, "2022-01-03 10:00:00", 1.0, 5.0, "France"),
]


def test_trailing_line_break_and_nan_customer_are_rejected(spark):
    raw = spark.createDataFrame(RAW, RAW_DDL)
    assert [r["row_id"] for r in cleaning.clean_transactions(raw).collect()] == [3]
    assert {r["row_id"]: r["reason"] for r in cleaning.rejected_lines(raw).collect()} == {1: "bad_invoice_date", 2: "missing_customer_id"}


def test_stream_begins_with_a_batch_of_rejected_lines(spark, out_dir):
    raw = spark.createDataFrame(RAW, RAW_DDL).withColumn("loaded_at", F.lit("2022-01-04 00:00:00").cast("timestamp_ntz"))
    raw.where("row_id < 3").write.parquet(f"{out_dir}/in")
    lines.run_available(spark, f"{out_dir}/in", f"{out_dir}/out")
    assert lines.accepted_lines(spark, f"{out_dir}/out").count() == 0
    raw.where("row_id = 3").write.mode("append").parquet(f"{out_dir}/in")
    lines.run_available(spark, f"{out_dir}/in", f"{out_dir}/out")
    assert [r["row_id"] for r in lines.accepted_lines(spark, f"{out_dir}/out").collect()] == [3]


BODIES = ['{"a": 5}', '{"a": 5}\n', ' \n{"a": {"b": [1]}} ', '{"a": NaN}', "{}", '{"a": 5}{"b": 6}', '{"a": 5},{"b": 6}', "{'a': 5}", '{"a": 5} junk}',
          '{"a": 5}]x}', '{"a": 5}}x]', "", "[]", "5", "null", '{"a": 5', '[{"a": 5}]']


@pytest.mark.parametrize("indent", [None, 2])
def test_json_report_with_a_schema(spark, tmp_path, indent):
    (tmp_path / "report.json").write_text(json.dumps({"rows": 5, "name": "x"}, indent=indent))
    assert [tuple(r) for r in tables.read_json_report(spark, str(tmp_path / "report.json"), "rows long").collect()] == [(5,)]
    assert tables.read_csv(spark, str(tmp_path / "none.csv")) is None


def test_approximate_caps_are_present_values_near_the_rank(spark):
    raw = spark.range(1, 2001).selectExpr(
        "id row_id", "'A' InvoiceNo", "string(id) StockCode", "'x' Description", "double(id) Quantity", "'2022-01-03 10:00:00' InvoiceDate",
        "id / 4D UnitPrice", "5D CustomerID", "'France' Country")
    caps = cleaning.approx_quantile_caps(raw).first()
    assert caps["qcap"] == int(caps["qcap"]) and abs(caps["qcap"] - 1980) <= 2
    assert abs(caps["pcap"] - 495) <= 0.5
