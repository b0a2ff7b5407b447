"""From invoiced value to reported revenue: what every cleaning step takes away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, parse_invoice_time
from tillroll.operators.cleaning import DEDUP_KEYS, cleaning_stages, rejection_reason


def revenue_bridge(raw: DataFrame) -> DataFrame:
    """Lines and value per month and step: a rejected line counts under the check that it failed,
    with its invoiced value; a clean one under ``clean`` with its reported value, and, if its
    quantity or price was capped, under ``capping`` with the rest. Lines without a valid date have
    no month. The values of a month add up to all that was invoiced in it.

    Lines that are equal in the dedup key also have equal value and month. So they are counted,
    not joined: one of them is clean, the others are duplicates.
    """
    stages = cleaning_stages(raw)
    time = parse_invoice_time(F.col("InvoiceDate"), stages.raw.schema["InvoiceDate"].dataType)
    invoiced = F.nanvl(F.coalesce(F.col("Quantity") * F.col("UnitPrice"), F.lit(0.0)), F.lit(0.0))
    one = F.lit(1).cast("bigint")
    failed = stages.raw.withColumn("step", rejection_reason(stages.raw)).where(F.col("step").isNotNull()).select(
        month_start(time).alias("month_start"), "step", one.alias("lines"), invoiced.alias("value"))

    groups = stages.valid.groupBy(*DEDUP_KEYS).agg(F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(stages.caps))
    reported = F.least("Quantity", "qcap") * F.least("UnitPrice", "pcap")
    capped = (F.col("Quantity") > F.col("qcap")) | (F.col("UnitPrice") > F.col("pcap"))

    def step(name: str, lines, value):
        return F.struct(F.lit(name).alias("step"), lines.alias("lines"), value.alias("value"))

    steps = F.array(
        step("clean", one, reported), step("duplicate", F.col("n") - 1, invoiced * (F.col("n") - 1)),
        step("capping", capped.cast("bigint"), F.when(capped, invoiced - reported).otherwise(0.0)))
    passed = groups.select(month_start(F.col("InvoiceDate")).alias("month_start"), F.inline(steps)).where(F.col("lines") > 0)
    return failed.unionByName(passed).groupBy("month_start", "step").agg(
        F.sum("lines").alias("lines"), F.round(F.sum("value"), 4).alias("value"))
