"""Reading the stored tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import conform_raw


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines, checked for the required columns and cast to the declared types."""
    return conform_raw(read_table(spark, data_dir, "invoice_lines"))


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A CSV folder or file with a header row, in the dialect the exports are written in,
    or None when it does not exist.

    With no ``schema`` the column types are inferred (one extra pass over the data).
    """
    from tillroll.sources.sinks import CSV_OPTIONS, path_exists

    if not path_exists(spark, path):
        return None
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json_report(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A stored JSON report (one document per line, or one indented document), or None
    when it does not exist, as a viewer treats a report that was never written."""
    from tillroll.sources.sinks import path_exists

    if not path_exists(spark, path):
        return None
    reader = spark.read.option("allowNonNumericNumbers", "true")
    found = reader.json(path)
    if "_corrupt_record" in found.columns:
        reader = reader.option("multiLine", "true")
    elif schema is None:
        return found
    return (reader if schema is None else reader.schema(schema)).json(path)
