"""Which customers buy again soon, predicted from what they bought before a cut-off date.

Features come only from lines before the cut-off and the label only from later lines, so
unlike in :mod:`tillroll.operators.model` no feature reveals the label. Every customer is
scored by a model fitted on other customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.customers import customer_kpis
from tillroll.operators.model import FEATURES, feature_label_table, logistic_fit, logistic_score, standard_scale
from tillroll.session import stable

SCORE_SCHEMA = "CustomerID bigint, fold int, label int, probability double"


def forecast_table(clean: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Features of each customer with a line before the cut-off, and whether the customer
    buys at or after it. The cut-off is the start of the latest invoice's day less the horizon."""
    lines = stable(clean.select("CustomerID", "InvoiceNo", "InvoiceDate", "Quantity", "TotalPrice"))
    cutoff = F.date_sub(F.to_date(F.max("InvoiceDate")), horizon_days).cast("timestamp_ntz")
    dated = lines.crossJoin(F.broadcast(lines.agg(cutoff.alias("_cutoff"))))
    before = feature_label_table(customer_kpis(dated.where(F.col("InvoiceDate") < F.col("_cutoff")))).drop("label")
    later = dated.where(F.col("InvoiceDate") >= F.col("_cutoff")).select(
        "CustomerID", F.lit(1).alias("_later")).distinct()
    return before.join(later, "CustomerID", "left").select(
        "CustomerID", *FEATURES, F.coalesce("_later", F.lit(0)).alias("label"))


def cross_validated_scores(table: DataFrame, folds: int = 5) -> DataFrame:
    """Probability of label 1 for every customer, from a model fitted on the other folds.

    A customer's fold is CustomerID modulo ``folds``. Means and deviations for scaling come
    from the training folds too. Where those hold one label only, the probability is null.
    """
    table = stable(table.withColumn("fold", F.pmod("CustomerID", F.lit(folds)).cast("int")))
    labels = {(r["fold"], r["label"]) for r in table.select("fold", "label").distinct().collect()}
    scored = table.sparkSession.createDataFrame([], SCORE_SCHEMA)
    for fold in sorted({f for f, _ in labels}):
        train, held_out = table.where(F.col("fold") != fold), table.where(F.col("fold") == fold)
        if len({label for f, label in labels if f != fold}) == 2:
            coefs = logistic_fit(standard_scale(train), max_iter=1000, tol=1e-12)
            part = logistic_score(standard_scale(held_out, reference=train), coefs)
        else:
            part = held_out.withColumn("probability", F.lit(None).cast("double"))
        scored = scored.unionByName(part.select("CustomerID", F.lit(fold).alias("fold"), "label", "probability"))
    return scored
