"""A results folder as the viewer sees it, and the import of a workbook folder."""

import pytest

from tillroll.plans import jobs, pipeline, viewer
from tillroll.sources import sinks


def test_artifacts_appear_as_they_are_saved(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {(r["stage"], r["artifact"]): r["rows"] if r["found"] else None
           for r in jobs.viewer_artifacts(spark, data_dir).collect()}
    preview = min(1000, jobs.clean_transactions(spark, data_dir).count())
    assert got == {
        ("cleaned", "clean_preview"): preview, ("cleaned", "cleaning_report"): 1, ("cleaned", "analysis_summary"): None,
        ("cleaned", "sql_top_products"): None, ("cleaned", "sql_country_revenue"): None,
        ("reported", "clean_preview"): preview, ("reported", "cleaning_report"): 1, ("reported", "analysis_summary"): None,
        ("reported", "sql_top_products"): jobs.sql_top_products(spark, data_dir).count(),
        ("reported", "sql_country_revenue"): jobs.sql_country_revenue(spark, data_dir).count(),
    }


def test_empty_tables_are_found_and_line_breaks_start_no_row(spark, out_dir):
    rows = spark.createDataFrame([(1, "two\nlines", 2.0), (2, None, 1.0)], "rank int, Description string, revenue double")
    sinks.write_csv(rows, f"{out_dir}/sql_top_products")
    sinks.write_csv(rows.where("rank > 5"), f"{out_dir}/sql_country_revenue")
    found = {r["artifact"]: (r["found"], r["rows"]) for r in viewer.found_artifacts(spark, out_dir, "now").collect()}
    assert found["sql_top_products"] == (True, 2) and found["sql_country_revenue"] == (True, 0)
    assert found["clean_preview"] == (False, None)


def test_missing_and_misnamed_workbooks_are_named(spark, out_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        pipeline.import_workbook_folder(spark, f"{out_dir}/nowhere", f"{out_dir}/result")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "march.xlsx").write_bytes(b"made up")
    with pytest.raises(ValueError, match="march.xlsx"):
        pipeline.import_workbook_folder(spark, f"{out_dir}/in", f"{out_dir}/result")
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "7.xlsx").write_bytes(b"made up")
    (row,) = pipeline.import_workbook_folder(spark, f"{out_dir}/one", f"{out_dir}/result").collect()
    assert row.asDict() == {"file_id": 7, "readable": False, "lines": 0, "clean_lines": 0}
