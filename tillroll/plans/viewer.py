"""Saved results as a viewer shows them; one not saved yet is missing, not an error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import CLEAN_SCHEMA
from tillroll.sources.sinks import is_complete
from tillroll.sources.tables import read_csv, read_json_report

PREVIEW_ROWS = 1000


def read_artifacts(spark: SparkSession, folder: str) -> dict[str, DataFrame | None]:
    """The results saved in ``folder`` by name: a preview of the clean lines, the two JSON
    reports and the two exported SQL reports. None stands for one not (completely) saved."""
    def saved(name, read):
        path = f"{folder.rstrip('/')}/{name}"
        return read(spark, path) if is_complete(spark, path) else None

    def preview(session, path):
        return session.read.schema(CLEAN_SCHEMA).parquet(path).orderBy("row_id").limit(PREVIEW_ROWS)

    return {
        "clean_preview": saved("clean", preview),
        "cleaning_report": saved("cleaning_report", read_json_report),
        "analysis_summary": saved("analysis_summary", read_json_report),
        "sql_top_products": saved("sql_top_products", read_csv),
        "sql_country_revenue": saved("sql_country_revenue", read_csv),
    }


def found_artifacts(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    """Which results ``folder`` holds at this ``stage`` of a run, and how many rows each has."""
    rows = [(stage, name, df is not None, None if df is None else df.count())
            for name, df in read_artifacts(spark, folder).items()]
    return spark.createDataFrame(rows, "stage string, artifact string, found boolean, rows bigint")
