"""Cleaning of raw invoice lines: validation funnel, dedup, caps and enrichment.

The rules, in order: a line needs a customer, an invoice time in the layout
``yyyy-MM-dd HH:mm:ss``, a positive quantity and a positive unit price. Lines equal in
the dedup key keep only the smallest row_id. The customer number becomes an integer,
the country is standardized, quantity and price are capped at their exact 0.99 quantile,
and calendar columns and the line total are added.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillroll.functions.calendar import calendar_parts, parse_invoice_time
from tillroll.functions.text import country_changed, standardize_country as standardize_country_col
from tillroll.operators.quantiles import exact_quantiles
from tillroll.schema import CLEAN_COLUMNS, conform_raw
from tillroll.session import stable

DEDUP_KEYS = ["InvoiceNo", "StockCode", "InvoiceDate", "CustomerID", "Quantity", "UnitPrice"]
CAP_QUANTILE = 0.99

# Rejection reasons, in the order the checks run.
REASONS = [
    "missing_customer_id", "missing_invoice_date", "bad_invoice_date", "missing_quantity",
    "negative_or_zero_quantity", "missing_price", "negative_or_zero_price", "duplicate",
]


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def _parsed_time(raw: DataFrame) -> Column:
    return parse_invoice_time(F.col("InvoiceDate"), raw.schema["InvoiceDate"].dataType)


def rejection_reason(raw: DataFrame) -> Column:
    """The first check a raw line fails, or null when it passes all four line checks."""
    ts = _parsed_time(raw)
    q, p = F.col("Quantity"), F.col("UnitPrice")
    return (
        F.when(F.col("CustomerID").isNull() | F.isnan("CustomerID"), F.lit("missing_customer_id"))
        .when(F.col("InvoiceDate").isNull(), F.lit("missing_invoice_date"))
        .when(ts.isNull(), F.lit("bad_invoice_date"))
        .when(_missing(q), F.lit("missing_quantity"))
        .when(q <= 0, F.lit("negative_or_zero_quantity"))
        .when(_missing(p), F.lit("missing_price"))
        .when(p <= 0, F.lit("negative_or_zero_price"))
    )


def dated_lines(raw: DataFrame) -> DataFrame:
    """Lines passing the customer and date checks; InvoiceDate parsed."""
    raw = conform_raw(raw)
    ts = _parsed_time(raw)
    keep = F.col("CustomerID").isNotNull() & ~F.isnan("CustomerID") & ts.isNotNull()
    return raw.where(keep).withColumn("InvoiceDate", ts)


def valid_lines(raw: DataFrame) -> DataFrame:
    """Lines passing the customer, date, quantity and price checks; InvoiceDate parsed."""
    q, p = F.col("Quantity"), F.col("UnitPrice")
    return dated_lines(raw).where((q > 0) & ~F.isnan(q) & (p > 0) & ~F.isnan(p))


def dedup_keep_first(df: DataFrame, keys: list[str] = DEDUP_KEYS, order_col: str = "row_id") -> DataFrame:
    """Keep the row with the smallest ``order_col`` among rows equal in ``keys`` (nulls equal).

    Written as ``row_number() == 1`` so Spark plans a partial per-group limit before the
    shuffle: a hot key is cut to one row per map task before it reaches a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _typed(deduped: DataFrame) -> DataFrame:
    return deduped.withColumns({
        "CustomerID": F.col("CustomerID").cast("bigint"),
        "Country": standardize_country_col(F.col("Country")),
    })


@dataclass
class CleaningStages:
    """The intermediate plans of one cleaning run, shared by the table and its audit."""

    raw: DataFrame
    valid: DataFrame
    deduped: DataFrame  # deduplicated lines, raw customer and country, before capping
    caps: DataFrame     # one row: qcap, pcap


def cleaning_stages(raw: DataFrame, quantile: float = CAP_QUANTILE,
                    stable_dedup: bool = False) -> CleaningStages:
    """Plan the cleaning stages once.

    With ``stable_dedup`` the deduplicated lines are checkpointed, so the cap quantiles,
    the capped table and the audit all read them instead of each scanning and shuffling
    the raw lines again; batch pipelines that produce several outputs use it.
    """
    raw = conform_raw(raw)
    valid = valid_lines(raw)
    deduped = dedup_keep_first(valid)
    if stable_dedup:
        deduped = stable(deduped)
        capped_values = deduped
    else:
        # Each surviving line is one distinct key tuple, and the key holds Quantity and
        # UnitPrice; a hash distinct over the key columns gives the same values without
        # sorting whole lines a second time.
        capped_values = valid.select(*DEDUP_KEYS).distinct()
    caps = exact_quantiles(capped_values, {"Quantity": "qcap", "UnitPrice": "pcap"}, quantile)
    # The caps are one row read by both the table and its audit: compute them once and
    # carry them as a one-row local table instead of re-running their shuffles per use.
    row = caps.first()
    caps = raw.sparkSession.createDataFrame([(row["qcap"], row["pcap"])], "qcap double, pcap double")
    return CleaningStages(raw, valid, deduped, caps)


def apply_caps(deduped: DataFrame, caps: DataFrame) -> DataFrame:
    """Replace Quantity and UnitPrice above their cap with the cap. ``caps`` is one row."""
    capped = deduped.crossJoin(F.broadcast(caps)).withColumns({
        "Quantity": F.when(F.col("Quantity") > F.col("qcap"), F.col("qcap")).otherwise(F.col("Quantity")),
        "UnitPrice": F.when(F.col("UnitPrice") > F.col("pcap"), F.col("pcap")).otherwise(F.col("UnitPrice")),
    }).drop("qcap", "pcap")
    return capped


def enrich(capped: DataFrame) -> DataFrame:
    """Calendar columns and TotalPrice; clean columns first, extra raw columns after."""
    out = calendar_parts(capped).withColumn("TotalPrice", F.col("Quantity") * F.col("UnitPrice"))
    extra = [c for c in out.columns if c not in CLEAN_COLUMNS]
    return out.select(*CLEAN_COLUMNS, *extra)


def clean_from_stages(st: CleaningStages, keep_extra: bool = False) -> DataFrame:
    out = enrich(apply_caps(_typed(st.deduped), st.caps))
    return out if keep_extra else out.select(*CLEAN_COLUMNS)


def clean_transactions(raw: DataFrame, quantile: float = CAP_QUANTILE,
                       keep_extra: bool = False) -> DataFrame:
    """The clean table every analysis reads: one row per surviving raw line.

    ``keep_extra`` keeps raw columns beyond the declared ones (such as loaded_at).
    """
    return clean_from_stages(cleaning_stages(raw, quantile), keep_extra)


REPORT_COLUMNS = [
    "rows_raw", "missing_customer_id", "missing_invoice_date", "negative_or_zero_quantity",
    "negative_or_zero_price", "duplicate_rows_removed", "country_standardized",
    "quantity_cap_threshold", "unitprice_cap_threshold", "quantity_values_capped",
    "unitprice_values_capped", "rows_clean",
]


def cleaning_report(raw: DataFrame, quantile: float = CAP_QUANTILE) -> DataFrame:
    """Twelve audit values of a cleaning run, as one row.

    The counts form a funnel: each check counts only lines that passed the earlier ones.
    Unparseable dates and null quantities or prices are dropped without being counted,
    so the counts need not add up to rows_raw - rows_clean.
    """
    return report_from_stages(cleaning_stages(raw, quantile))


def report_from_stages(st: CleaningStages) -> DataFrame:
    r = st.raw
    ts = _parsed_time(r)
    has_c = F.col("CustomerID").isNotNull() & ~F.isnan("CustomerID")
    q, p = F.col("Quantity"), F.col("UnitPrice")
    q_ok = (q > 0) & ~F.isnan(q)
    p_ok = (p > 0) & ~F.isnan(p)
    funnel = r.agg(
        F.count(F.lit(1)).alias("rows_raw"),
        F.count_if(~has_c).alias("missing_customer_id"),
        F.count_if(has_c & F.col("InvoiceDate").isNull()).alias("missing_invoice_date"),
        F.count_if(has_c & ts.isNotNull() & (q <= 0)).alias("negative_or_zero_quantity"),
        F.count_if(has_c & ts.isNotNull() & q_ok & (p <= 0)).alias("negative_or_zero_price"),
        F.count_if(has_c & ts.isNotNull() & q_ok & p_ok).alias("_valid"),
    )
    dedup_stats = _dedup_stats(st)
    out = funnel.crossJoin(dedup_stats).withColumn(
        "duplicate_rows_removed", F.col("_valid") - F.col("rows_clean")
    )
    return out.select(*REPORT_COLUMNS)


def report_from_rejected(st: CleaningStages, rejected: DataFrame) -> DataFrame:
    """The report of :func:`report_from_stages`, from the reasons of the rejected lines, where
    those are stored already; the raw lines are not read again. Counts taken from stored rows
    also stay right when a lost executor's tasks run twice, as accumulated ones would not."""
    counted = ["missing_customer_id", "missing_invoice_date", "negative_or_zero_quantity", "negative_or_zero_price"]
    reason = F.col("reason")
    funnel = rejected.agg(
        F.count(F.lit(1)).alias("_rejected"), *[F.count_if(reason == r).alias(r) for r in counted],
        F.count_if(reason == "duplicate").alias("duplicate_rows_removed"))
    out = funnel.crossJoin(_dedup_stats(st)).withColumn("rows_raw", F.col("_rejected") + F.col("rows_clean"))
    return out.select(*REPORT_COLUMNS)


def _dedup_stats(st: CleaningStages) -> DataFrame:
    deduped_raw_country = st.deduped.select(
        F.col("Quantity"), F.col("UnitPrice"),
        country_changed(F.col("Country"), standardize_country_col(F.col("Country"))).alias("_chg"),
    )
    return deduped_raw_country.crossJoin(F.broadcast(st.caps)).agg(
        F.count(F.lit(1)).alias("rows_clean"),
        F.count_if(F.col("_chg")).alias("country_standardized"),
        F.max("qcap").alias("quantity_cap_threshold"),
        F.max("pcap").alias("unitprice_cap_threshold"),
        F.count_if(F.col("Quantity") > F.col("qcap")).alias("quantity_values_capped"),
        F.count_if(F.col("UnitPrice") > F.col("pcap")).alias("unitprice_values_capped"),
    )


def _null_safe_join_cond(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Each line removed by dedup, with the row_id of the line kept in its place.

    Group minima are computed with a partial aggregation (hot keys collapse map-side) and
    only groups with more than one line are joined back; adaptive execution broadcasts
    that side when it is small and splits skewed partitions otherwise.
    """
    valid = valid_lines(raw).select("row_id", *DEDUP_KEYS)
    groups = (
        valid.groupBy(*DEDUP_KEYS)
        .agg(F.min("row_id").alias("kept_row_id"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    v, g = valid.alias("v"), groups.alias("g")
    joined = v.join(g, _null_safe_join_cond(v, g, DEDUP_KEYS), "inner")
    return joined.where(F.col("v.row_id") != F.col("g.kept_row_id")).select(
        F.col("v.row_id").alias("row_id"), F.col("g.kept_row_id").alias("kept_row_id")
    )


def rejected_lines(raw: DataFrame, with_raw_columns: bool = False) -> DataFrame:
    """Every raw line that cleaning drops, with the first check it failed.

    With ``with_raw_columns`` the raw columns are kept, for writing a quarantine table.
    """
    raw = conform_raw(raw)
    checked = raw.withColumn("reason", rejection_reason(raw))
    failed = checked.where(F.col("reason").isNotNull())
    dups = duplicate_lines(raw)
    if with_raw_columns:
        dup_rows = raw.join(dups.select("row_id"), "row_id", "left_semi").withColumn(
            "reason", F.lit("duplicate"))
        return failed.unionByName(dup_rows)
    return failed.select("row_id", "reason").unionByName(
        dups.select("row_id", F.lit("duplicate").alias("reason"))
    )


def standardize_country(raw: DataFrame) -> DataFrame:
    """One row per distinct raw Country value (null included) with its standardized name.

    The distinct values are found with a partial aggregation first, so the string work
    runs once per spelling rather than once per line.
    """
    spellings = raw.groupBy(F.col("Country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("lines"))
    std = standardize_country_col(F.col("raw_country"))
    return spellings.select(
        "raw_country",
        std.alias("country"),
        country_changed(F.col("raw_country"), std).alias("changed"),
        "lines",
    )


def describe_variables(raw: DataFrame) -> DataFrame:
    """Data dictionary: each stored column, its position, Spark SQL type, null count and
    exact distinct count (empty text and NaN are values, not missing).

    Every column is counted by itself: a task then holds the distinct values of one column
    instead of all, and of a stored table reads that column only.
    """
    return reduce(DataFrame.unionAll, [_described(raw, i, f) for i, f in enumerate(raw.schema.fields, 1)])


def _described(raw: DataFrame, position: int, field: StructField) -> DataFrame:
    values = raw.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("lines"))
    missing = F.sum(F.when(F.col("value").isNull(), F.col("lines")))
    return values.agg(
        F.coalesce(missing, F.lit(0)).alias("missing"), F.count("value").alias("distinct_values"),
    ).select(
        F.lit(field.name).alias("column_name"), F.lit(position).alias("position"),
        F.lit(field.dataType.simpleString()).alias("data_type"), "missing", "distinct_values")


def approx_quantile_caps(raw: DataFrame, quantile: float = CAP_QUANTILE,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate caps of Quantity and UnitPrice over the deduplicated lines.

    ``percentile_approx`` keeps a bounded sketch per task instead of a map of every
    distinct value, so it suits tables whose exact quantile would not fit one task.
    With ``accuracy`` a the rank error is at most n / a.
    """
    return valid_lines(raw).select(*DEDUP_KEYS).distinct().agg(
        F.percentile_approx("Quantity", quantile, accuracy).cast("double").alias("qcap"),
        F.percentile_approx("UnitPrice", quantile, accuracy).cast("double").alias("pcap"),
    )
