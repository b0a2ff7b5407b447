"""Batch jobs that store their results: the clean table, its audit, exports and loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import cleaning, forecast, model
from tillroll.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from tillroll.session import stable
from tillroll.sources import sinks, workbooks

CLEAN_TABLE = "retail_cleaned"


def materialize_clean(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """The clean table stored at ``path``, built only when no complete copy exists.

    The table is written partitioned by InvoiceYear. Spark's commit protocol writes task
    output to a staging area and the _SUCCESS marker last, so a run stopped part-way
    leaves no marker, and the next run overwrites the partial copy. A complete copy is
    returned as stored, without checking whether the raw lines changed.
    """
    if not sinks.is_complete(spark, path):
        stages = cleaning.cleaning_stages(raw, stable_dedup=True)
        sinks.write_table(cleaning.clean_from_stages(stages), path, ["InvoiceYear"])
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    return stored.select(*CLEAN_COLUMNS)


def export_clean_csv(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Replace the CSV export at ``path`` with the clean lines and read it back."""
    sinks.write_csv(clean.select(*CLEAN_COLUMNS), path)
    return sinks.read_clean_csv(spark, path)


def load_clean_to_database(spark: SparkSession, clean: DataFrame, url: str,
                           table: str = CLEAN_TABLE, properties: dict | None = None) -> DataFrame:
    """Drop and recreate ``table`` with the clean lines (no index column) and read it back."""
    clean = stable(clean.select(*CLEAN_COLUMNS))
    sinks.write_jdbc_replace(clean, url, table, properties)
    low, high = clean.agg(F.min("row_id"), F.max("row_id")).first()
    back = sinks.read_jdbc(spark, url, table, properties, None if low is None else (low, high))
    return sinks.conform_to(back, CLEAN_SCHEMA)


def preview_rows(clean: DataFrame, n: int = 25) -> DataFrame:
    """The first n clean lines in stored (row_id) order, numbered from 1."""
    first = clean.orderBy("row_id").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("row_id")).cast("int").alias("position"), *CLEAN_COLUMNS)


@dataclass
class CleaningRun:
    clean_path: str
    report_path: str
    quarantine_path: str


def run_cleaning(raw: DataFrame, out_dir: str) -> CleaningRun:
    """Clean the raw lines and store the clean table, the audit report (one JSON
    document) and the quarantined lines with the reason each was dropped, each
    replacing the previous one."""
    out = out_dir.rstrip("/")
    run = CleaningRun(f"{out}/clean", f"{out}/cleaning_report", f"{out}/quarantine")
    stages = cleaning.cleaning_stages(raw, stable_dedup=True)
    sinks.write_table(cleaning.clean_from_stages(stages), run.clean_path, ["InvoiceYear"])
    rejected = save_result(raw.sparkSession, cleaning.rejected_lines(raw, with_raw_columns=True), run.quarantine_path)
    sinks.write_json_report(cleaning.report_from_rejected(stages, rejected), run.report_path)
    return run


@dataclass
class WorkbookRun(CleaningRun):
    raw_lines_path: str
    rejected_files_path: str


def ingest_workbooks_to(spark: SparkSession, files: DataFrame, out_dir: str) -> tuple[str, str]:
    """Decode uploaded workbooks once and store the raw lines and the unreadable files as
    two partitions of one folder (``kind=lines``, ``kind=rejected``), replacing earlier
    ones; returns the two paths."""
    decoded_path = f"{out_dir.rstrip('/')}/decoded"
    decoded = workbooks.decode_workbooks(files).withColumn(
        "kind", F.when(F.col("reject_reason").isNull(), F.lit("lines")).otherwise(F.lit("rejected")))
    sinks.write_table(decoded, decoded_path, ["kind"])
    return f"{decoded_path}/kind=lines", f"{decoded_path}/kind=rejected"


def read_ingested_lines(spark: SparkSession, raw_path: str) -> DataFrame:
    if not sinks.path_exists(spark, raw_path):
        return spark.createDataFrame([], workbooks.DECODED_SCHEMA).transform(workbooks.decoded_lines)
    return workbooks.decoded_lines(spark.read.schema(workbooks.DECODED_SCHEMA).parquet(raw_path))


def workbooks_to_clean(spark: SparkSession, files: DataFrame, out_dir: str) -> WorkbookRun:
    """Decode uploaded workbooks, store the raw lines and the list of unreadable files,
    then clean the decoded lines exactly as stored invoice lines are cleaned.

    Files are decoded once (see :func:`ingest_workbooks_to`).
    """
    out = out_dir.rstrip("/")
    raw_path, rejected_path = ingest_workbooks_to(spark, files, out)
    base = run_cleaning(read_ingested_lines(spark, raw_path), out)
    return WorkbookRun(base.clean_path, base.report_path, base.quarantine_path, raw_path, rejected_path)


def rejected_workbooks(spark: SparkSession, run: WorkbookRun) -> DataFrame:
    """The unreadable files of a workbook run: file_id and reason."""
    if not sinks.path_exists(spark, run.rejected_files_path):
        return spark.createDataFrame([], "file_id bigint, reason string")
    return workbooks.rejected_files(spark.read.schema(workbooks.DECODED_SCHEMA).parquet(run.rejected_files_path))


def import_workbook_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Import a folder of uploaded workbooks: store what :func:`workbooks_to_clean` stores, and
    return per file whether it was readable, its lines, and those that survived cleaning.

    A line repeated in two files survives in the file with the smaller file_id.
    """
    files = workbooks.read_workbook_folder(spark, folder)
    run = workbooks_to_clean(spark, files, out_dir)

    def per_file(lines: DataFrame, name: str) -> DataFrame:
        file_id = F.expr(f"row_id div {workbooks.ROW_ID_FILE_STRIDE}").alias("file_id")
        return lines.groupBy(file_id).agg(F.count(F.lit(1)).alias(name))

    unreadable = rejected_workbooks(spark, run).select("file_id", F.lit(False).alias("readable"))
    return (files.select("file_id").join(unreadable, "file_id", "left")
            .join(per_file(read_ingested_lines(spark, run.raw_lines_path), "lines"), "file_id", "left")
            .join(per_file(spark.read.schema(CLEAN_SCHEMA).parquet(run.clean_path), "clean_lines"), "file_id", "left")
            .fillna({"readable": True, "lines": 0, "clean_lines": 0}))


def purchase_forecast(clean: DataFrame, out_dir: str, horizon_days: int = 90) -> DataFrame:
    """Cross-validated chance of every customer to buy within the horizon. The scores and a
    report on them (classification report and ROC AUC, one JSON document) are stored,
    replacing earlier ones."""
    spark, out = clean.sparkSession, out_dir.rstrip("/")
    table = forecast.forecast_table(clean, horizon_days)
    scores = save_result(spark, forecast.cross_validated_scores(table), f"{out}/scores")
    scored = scores.where(F.col("probability").isNotNull()).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))
    report = model.model_report(model.classification_report(scored), model.roc_auc(scored))
    sinks.write_json_report(report, f"{out}/report")
    return scores


def save_model(spark: SparkSession, run: model.RepeatPurchaseRun, out_dir: str) -> str:
    """Store the model report (one JSON document) and the fitted coefficients, each
    replacing the previous one; returns the coefficients path."""
    out = out_dir.rstrip("/")
    sinks.write_json_report(model.model_report(run.report, run.auc), f"{out}/repeat_purchase_report")
    coef_path = f"{out}/coefficients"
    sinks.write_table(model.coefficients_frame(spark, run.coefficients).coalesce(1), coef_path)
    return coef_path


def stored_coefficients(spark: SparkSession, out_dir: str) -> dict[str, float] | None:
    """The coefficients saved by :func:`save_model`, or None when none are stored."""
    path = f"{out_dir.rstrip('/')}/coefficients"
    if not sinks.is_complete(spark, path):
        return None
    return {r.term: r.coefficient for r in spark.read.parquet(path).collect()}


def save_result(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the result table at ``path`` with ``df`` and return it read back."""
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def save_report(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the JSON report at ``path`` with ``df`` (one document per row) and return it
    read back with the same schema."""
    sinks.write_json_report(df, path)
    return spark.read.schema(df.schema).option("allowNonNumericNumbers", "true").json(path)
