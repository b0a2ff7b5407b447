"""Stored tables, CSV export, database load and the streaming validation."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import RAW_DDL
from tillroll.operators import cleaning
from tillroll.plans import pipeline
from tillroll.sources import sinks
from tillroll.streaming import lines as stream

# Invented lines whose text stresses the CSV dialect.
ODD_TEXT = [
    (1, "A1", "S1", ' lead and trail ', 2.0, "2022-01-03 10:00:00", 1.1, 100.0, "France"),
    (2, "A1", "S2", 'quote " and, comma', 1.0, "2022-01-03 10:00:00", 0.1, 100.0, "France"),
    (3, "A2", "S3", "line\nbreak", 3.0, "2022-03-03 11:00:00", 1e-7, 101.0, "Côte d'ivoire"),
    (4, "A2", "S4", None, 1.0, "2022-03-03 11:00:00", 123456.789, 101.0, "France"),
    (5, "A2", "S5", "", 1.0, "2022-03-03 11:00:00", 2.5, 101.0, "France"),
]


def test_csv_round_trip_is_exact(spark, out_dir):
    clean = cleaning.clean_transactions(spark.createDataFrame(ODD_TEXT, RAW_DDL))
    back = pipeline.export_clean_csv(spark, clean, f"{out_dir}/csv")
    assert sorted(back.collect()) == sorted(clean.collect())
    # Exporting again replaces the previous export instead of adding to it.
    again = pipeline.export_clean_csv(spark, clean, f"{out_dir}/csv")
    assert again.count() == clean.count()


def test_materialize_builds_once_and_rebuilds_partial(spark, out_dir):
    raw = spark.createDataFrame(ODD_TEXT, RAW_DDL)
    path = f"{out_dir}/clean"
    first = pipeline.materialize_clean(spark, raw, path)
    assert first.count() == 5
    # A complete copy is reused even though the input changed.
    again = pipeline.materialize_clean(spark, raw.limit(2), path)
    assert sorted(again.collect()) == sorted(first.collect())
    # A copy without its completion marker is rebuilt.
    os.remove(f"{path}/_SUCCESS")
    rebuilt = pipeline.materialize_clean(spark, raw.where("row_id <= 2"), path)
    assert rebuilt.count() == 2 and sinks.is_complete(spark, path)


def test_database_load_replaces_table(spark):
    raw = spark.createDataFrame(ODD_TEXT, RAW_DDL)
    clean = cleaning.clean_transactions(raw)
    url = "jdbc:derby:memory:tillroll_test;create=true"
    pipeline.load_clean_to_database(spark, clean, url)
    back = pipeline.load_clean_to_database(spark, clean, url)
    assert sorted(back.collect()) == sorted(clean.collect())


def test_database_load_that_stops_leaves_the_old_table(spark):
    url = "jdbc:derby:memory:tillroll_stop;create=true"
    sinks.write_jdbc_replace(spark.range(5), url, "numbers")
    fails = spark.range(0, 1000, 1, 4).withColumn("id", F.when(F.col("id") == 900, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        sinks.write_jdbc_replace(fails, url, "numbers")
    assert sorted(r[0] for r in sinks.read_jdbc(spark, url, "numbers").collect()) == [0, 1, 2, 3, 4]
    sinks.write_jdbc_replace(spark.range(7), url, "numbers")
    assert sinks.read_jdbc(spark, url, "numbers").count() == 7


def test_database_load_uses_credentials_and_reads_in_ranges(spark, data_root):
    from tillroll.plans import jobs
    url = "jdbc:derby:memory:tillroll_login;create=true"
    login = {"user": "sales", "password": "made-up"}
    back = jobs.load_clean_to_database(spark, f"{data_root}/odd", url, login)
    assert back.rdd.getNumPartitions() > 1
    # Derby keeps a user's tables in a schema of the user's name.
    assert sinks.read_jdbc(spark, url, "SALES.retail_cleaned").count() == back.count() > 0


def test_preview_positions(spark):
    clean = cleaning.clean_transactions(spark.createDataFrame(ODD_TEXT, RAW_DDL))
    got = pipeline.preview_rows(clean, 2).collect()
    assert [(r.position, r.row_id) for r in got] == [(1, 1), (2, 2)]


# Invented arrivals: batch 2 holds a late duplicate of a batch-1 line and a late new line.
BATCH_1 = [
    (1, "A1", "S1", "mug", 2.0, "2022-01-03 10:00:00", 1.5, 100.0, "france", "2022-01-03 11:00:00"),
    (2, "A1", "S2", "cup", 1.0, "2022-01-03 10:00:00", 2.0, 100.0, "France", "2022-01-03 11:00:00"),
    (3, "A1", "S2", "cup", 1.0, "2022-01-03 10:00:00", 2.0, 100.0, "France", "2022-01-03 10:30:00"),
    (4, "A2", "S1", "mug", -1.0, "2022-02-03 10:00:00", 1.5, 101.0, "France", "2022-02-03 11:00:00"),
]
BATCH_2 = [
    (5, "A1", "S1", "mug", 2.0, "2022-01-03 10:00:00", 1.5, 100.0, "France", "2022-03-01 09:00:00"),
    (6, "A3", "S9", "bowl", 4.0, "2022-01-20 09:00:00", 3.0, 102.0, "Spain", "2022-03-01 09:00:00"),
]


def _write_batch(spark, rows, path):
    df = spark.createDataFrame(rows, stream.STREAM_SCHEMA.replace("loaded_at timestamp_ntz", "loaded_at string"))
    df.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")).coalesce(1).write.parquet(path)


def test_stream_accepts_first_arrival_and_late_lines(spark, out_dir):
    src, out = f"{out_dir}/in", f"{out_dir}/stream"
    _write_batch(spark, BATCH_1, f"{src}/b1")
    q = stream.start_line_stream(spark, f"{src}/*", out)
    q.awaitTermination()
    _write_batch(spark, BATCH_2, f"{src}/b2")
    stream.run_available(spark, f"{src}/*", out)
    stream.run_available(spark, f"{src}/*", out)  # restart with nothing new changes nothing
    accepted = {r.row_id: r for r in stream.accepted_lines(spark, out).collect()}
    assert sorted(accepted) == [1, 3, 6]
    assert accepted[1].Country == "France" and accepted[6].LineTotal == 12.0
    rejected = dict(stream.quarantined_lines(spark, out).select("row_id", "reason").collect())
    assert rejected == {2: "duplicate", 4: "negative_or_zero_quantity", 5: "duplicate"}
    months = {r.month_start.isoformat(): (r.revenue, r.lines) for r in stream.monthly_revenue(spark, out).collect()}
    assert months == {"2022-01-01": (3.0 + 2.0 + 12.0, 3)}
    totals = {r.CustomerID: r for r in stream.customer_totals(spark, out).collect()}
    assert totals[100].invoices == 1 and totals[100].lines == 2 and totals[100].revenue == pytest.approx(5.0)


def test_stream_looks_up_seen_keys_in_one_pass(spark, out_dir, monkeypatch):
    """Everything after the look-up reads the stored batch, which is gone when the batch is done."""
    plans, write = [], stream.LineBatchWriter._write_batch

    def watched(self, batch, batch_id):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        write(self, batch, batch_id)

    monkeypatch.setattr(stream.LineBatchWriter, "_write_batch", watched)
    _write_batch(spark, BATCH_1, f"{out_dir}/in/b1")
    stream.run_available(spark, f"{out_dir}/in/*", f"{out_dir}/stream")
    assert plans and all("FileScan parquet" in p and "ExistingRDD" not in p for p in plans)
    assert stream.accepted_lines(spark, f"{out_dir}/stream").count() == 2
    assert not any(files for _, _, files in os.walk(f"{out_dir}/stream/incoming"))


def test_json_report_round_trip(spark, out_dir):
    from tillroll.sources.tables import read_json_report
    assert read_json_report(spark, f"{out_dir}/missing") is None
    report = cleaning.cleaning_report(spark.createDataFrame(ODD_TEXT, RAW_DDL))
    sinks.write_json_report(report, f"{out_dir}/report")
    back = read_json_report(spark, f"{out_dir}/report", report.schema)
    assert back.collect() == report.collect()


def test_csv_reader_infers_types(spark, out_dir):
    from tillroll.sources.tables import read_csv
    clean = cleaning.clean_transactions(spark.createDataFrame(ODD_TEXT, RAW_DDL))
    sinks.write_csv(clean, f"{out_dir}/csv")
    back = read_csv(spark, f"{out_dir}/csv")
    assert back.count() == clean.count() and dict(back.dtypes)["row_id"] == "int"


def _as_stored(df, kind):
    return df.select(F.lit(1).cast("bigint").alias("report_id"), F.lit(None).cast("timestamp_ntz").alias("run_at"),
                     F.lit(kind).alias("kind"), F.lit("p").alias("path"), F.to_json(F.struct("*")).alias("body"))
