"""Running totals of the stream over many batches, and over a batch that stops half-way."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.streaming import lines

FIELDS = ("row_id bigint, InvoiceNo string, StockCode string, Description string, Quantity double, "
          "InvoiceDate string, UnitPrice double, CustomerID double, Country string")


def made_up_lines(batch):
    return [(10 * batch + i, f"I{batch // 2}", f"S{batch}-{i}", "mug", float(i + 1), f"2022-0{1 + (batch + i) % 3}-05 10:00:00",
             2.0, float(i % 2), "France") for i in range(4)]


def totals(rows):
    months, customers = defaultdict(float), defaultdict(lambda: [0.0, set(), 0])
    for _, invoice, _, _, quantity, day, price, customer, _ in rows:
        months[day[:7]] += quantity * price
        of = customers[int(customer)]
        of[0] += quantity * price
        of[1].add(invoice)
        of[2] += 1
    return dict(months), {c: (v, len(i), n) for c, (v, i, n) in customers.items()}


def stored(spark, out):
    months = {r["month_start"].isoformat()[:7]: r["revenue"] for r in lines.monthly_revenue(spark, out).collect()}
    customers = {r["CustomerID"]: (r["revenue"], r["invoices"], r["lines"]) for r in lines.customer_totals(spark, out).collect()}
    return months, customers


def test_totals_after_every_batch_and_after_a_stop(spark, out_dir, monkeypatch):
    source, out, rows = f"{out_dir}/in", f"{out_dir}/out", []
    assert stored(spark, out) == ({}, {})
    for batch in range(7):
        new = made_up_lines(batch)
        (spark.createDataFrame(new, FIELDS).withColumn("loaded_at", F.lit("2022-06-01").cast("timestamp_ntz"))
         .coalesce(1).write.mode("append").parquet(source))
        if batch in (3, 4):
            # The batch stops after the months were updated, before customers and invoices.
            with monkeypatch.context() as patch:
                patch.setattr(lines, "CUSTOMERS", None)
                with pytest.raises(Exception, match="NoneType"):
                    lines.run_available(spark, source, out)
            assert stored(spark, out) == totals(rows)
        lines.run_available(spark, source, out)
        rows += new
        assert stored(spark, out) == totals(rows)


def test_lines_seen_months_ago_are_caught(spark, out_dir):
    """Invented lines: the second file repeats the first and brings another copy of its own."""
    source, out = f"{out_dir}/in", f"{out_dir}/out"
    for batch, rows in enumerate([made_up_lines(0), made_up_lines(0) + made_up_lines(9), made_up_lines(9)[:1]]):
        rows = [(100 * batch + k, *r[1:]) for k, r in enumerate(rows)]
        (spark.createDataFrame(rows, FIELDS).withColumn("loaded_at", F.expr(f"timestamp_ntz'2022-0{1 + 4 * batch}-01 00:00:00'"))
         .coalesce(1).write.mode("append").parquet(source))
        lines.run_available(spark, source, out)
    assert sorted(r["row_id"] for r in lines.accepted_lines(spark, out).collect()) == [0, 1, 2, 3, 104, 105, 106, 107]
    assert sorted(r["row_id"] for r in lines.quarantined_lines(spark, out).collect()) == [100, 101, 102, 103, 200]


def test_totals_keep_few_versions(spark, out_dir):
    source, out = f"{out_dir}/in", f"{out_dir}/out"
    for batch in range(5):
        spark.createDataFrame(made_up_lines(batch), FIELDS).withColumn("loaded_at", F.lit("2022-06-01").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(source)
    lines.start_line_stream(spark, source, out, max_files_per_trigger=1).awaitTermination()
    assert lines.latest_version(spark, out) == 4 and len(list(Path(out, "months").iterdir())) == 2
    assert stored(spark, out) == totals([r for batch in range(5) for r in made_up_lines(batch)])
