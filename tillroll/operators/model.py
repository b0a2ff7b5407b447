"""Repeat-purchase classifier over customer KPIs.

Features are the five customer KPIs, standardized with the population deviation; the
label is ``repeat_customer``. The label is a function of ``invoices``, so the features
reveal it and the test AUC is expected near 1; the feature list is a parameter.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stable

FEATURES = ["revenue", "invoices", "items", "avg_order_value", "days_between_first_last"]
Z_FEATURES = [f"z_{f}" for f in FEATURES]


def feature_label_table(kpis: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Customer features as doubles and label 1 for repeat customers, incomplete rows dropped."""
    out = kpis.select(
        "CustomerID",
        *[F.col(f).cast("double").alias(f) for f in features],
        F.when(F.col("repeat_customer"), 1).otherwise(0).cast("int").alias("label"),
    )
    return out.dropna(subset=features)


def standard_scale(table: DataFrame, features: list[str] = FEATURES,
                   reference: DataFrame | None = None) -> DataFrame:
    """z = (x - mean) / population sd over all rows; a constant feature gives z = 0.

    Means and deviations are one aggregated row, broadcast to every task. They come from
    ``reference`` where given, such as the rows a model was fitted on.
    """
    moments = (table if reference is None else reference).agg(*[a for f in features for a in (
        F.avg(f).alias(f"_m_{f}"), F.stddev_pop(f).alias(f"_s_{f}"))])
    joined = table.crossJoin(F.broadcast(moments))
    zs = [
        F.when(F.col(f"_s_{f}") > 0, (F.col(f) - F.col(f"_m_{f}")) / F.col(f"_s_{f}"))
        .otherwise(F.lit(0.0)).alias(f"z_{f}")
        for f in features
    ]
    return joined.select("CustomerID", "label", *zs)


def class_quotas(counts: DataFrame, test_fraction: float) -> DataFrame:
    """Test rows per class, from the rows n_c of each label: floor(t * n_c / n), leftovers by
    largest remainder, ties to the smaller label, with t = ceil(test_fraction * n). Divides
    integers, as doubles would round for very many customers."""
    total = F.sum("n_c").over(Window.partitionBy())
    t = F.ceil(F.lit(test_fraction) * total).cast("bigint")
    with_t = counts.withColumn("_n", total).withColumn("_t", t)
    base = with_t.withColumns({
        "_base": F.expr("(_t * n_c) div _n"),
        "_rem": (F.col("_t") * F.col("n_c")) % F.col("_n"),
    })
    leftover = F.col("_t") - F.sum("_base").over(Window.partitionBy())
    order = F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col("label").asc()))
    return base.select(
        "label",
        (F.col("_base") + F.when(order <= leftover, 1).otherwise(0)).alias("quota"),
    )


def stratified_split(table: DataFrame, seed: int = 42, test_fraction: float = 0.25,
                     bucket_bits: int = 12) -> DataFrame:
    """Repeatable split keeping class shares: exact test quotas per class, and within a
    class the rows with the smallest seeded hash of CustomerID are the test rows.

    The k smallest hashes per class are found without sorting a class in one task: hashes
    are bucketed by their top bits, bucket counts (at most 2 * 2^bucket_bits rows) give
    each bucket's offset, and only the boundary bucket of each class is ranked row by row.
    """
    score = F.xxhash64(F.lit(seed), F.col("CustomerID"))
    rows = table.select("CustomerID", "label", score.alias("_h")).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    buckets = rows.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    wb = Window.partitionBy("label").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = table.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    offsets = (buckets.withColumn("_before", F.sum("_cnt").over(wb) - F.col("_cnt"))
               .join(F.broadcast(class_quotas(counts, test_fraction)), "label"))
    tagged = rows.join(F.broadcast(offsets), ["label", "_b"])
    full = F.col("_before") + F.col("_cnt") <= F.col("quota")
    none = F.col("_before") >= F.col("quota")
    settled = tagged.where(full | none).select("CustomerID", "label", full.alias("is_test"))
    boundary = tagged.where(~(full | none))
    rn = F.row_number().over(Window.partitionBy("label", "_b").orderBy("_h", "CustomerID"))
    ranked = boundary.select("CustomerID", "label", (F.col("_before") + rn <= F.col("quota")).alias("is_test"))
    return settled.unionByName(ranked)


def _assemble(table: DataFrame, cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol="features").transform(table)


def logistic_fit(scaled: DataFrame, features: list[str] = Z_FEATURES, c: float = 1.0,
                 max_iter: int = 200, tol: float = 1e-9) -> dict[str, float]:
    """L2-regularized logistic regression, objective sum(log-loss) + |w|^2 / (2C), with an
    unpenalized intercept. MLlib minimizes mean(log-loss) + regParam |w|^2 / 2 on the
    same unstandardized inputs, so regParam = 1 / (C n). Gradients are tree-aggregated
    over the partitions; only the coefficients come back. The training rows are made
    stable first so the iterations do not recompute the upstream plan.
    """
    scaled = stable(scaled)
    n = scaled.count()
    if n == 0:
        raise ValueError("no training rows")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / (c * n), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
    )
    model = lr.fit(_assemble(scaled.withColumn("label", F.col("label").cast("double")), features))
    coefs = {"intercept": float(model.intercept)}
    for name, w in zip(features, model.coefficients.toArray()):
        coefs[name.removeprefix("z_")] = float(w)
    return coefs


def coefficients_frame(spark, coefs: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(list(coefs.items()), "term string, coefficient double")


DEFAULT_SCORE_COEFFICIENTS = {"intercept": -0.5, "revenue": 1.0, "items": 0.5}


def logistic_score(scaled: DataFrame, coefs: dict[str, float] | None = None,
                   features: list[str] = FEATURES) -> DataFrame:
    """Probability of label 1 from fixed coefficients, and prediction = probability > 0.5."""
    coefs = DEFAULT_SCORE_COEFFICIENTS if coefs is None else coefs
    margin: Column = F.lit(float(coefs.get("intercept", 0.0)))
    for f in features:
        margin = margin + F.lit(float(coefs.get(f, 0.0))) * F.col(f"z_{f}")
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return scaled.select(
        "CustomerID", "label", prob.alias("probability"),
        F.when(prob > 0.5, 1).otherwise(0).alias("prediction"),
    )


def classification_report(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages.

    One aggregation gives the confusion counts; 0/0 is 0 as in the usual report.
    """
    y, p = F.col(label), F.col(prediction)
    cm = scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), F.when(b > 0, b.cast("double"))), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    s0, s1 = (tn + fp).cast("double"), (tp + fn).cast("double")
    total = s0 + s1
    stats = cm.select(
        p0.alias("p0"), r0.alias("r0"), ratio(2 * p0 * r0, p0 + r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), ratio(2 * p1 * r1, p1 + r1).alias("f1"), s1.alias("s1"),
        ratio(tn + tp, total).alias("acc"), total.alias("n"),
    )

    def row(name, prec, rec, f1, sup):
        return F.struct(F.lit(name).alias("label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1_score"),
                        sup.cast("double").alias("support"))

    c = F.col

    def weighted(a, b):
        return ratio(a * c("s0") + b * c("s1"), c("n"))

    return stats.select(F.inline(F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1"), c("s1")),
        row("accuracy", F.lit(None), F.lit(None), c("acc"), c("n")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, c("n")),
        row("weighted avg", weighted(c("p0"), c("p1")), weighted(c("r0"), c("r1")),
            weighted(c("f0"), c("f1")), c("n")),
    )))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "probability",
            buckets: int = 256) -> DataFrame:
    """Exact ROC AUC: the share of (positive, negative) pairs where the positive scores
    higher, ties counting one half. Null when a class is absent.

    Rows are first collapsed to (score, positives, negatives). Distinct scores are cut
    into about ``buckets`` ranges at approximate quantiles; each range's negative total
    gives its offset, and the running sum of negatives is taken inside each range, so no
    single task orders all scores.
    """
    per_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = per_score.agg(F.percentile_approx("s", probs, 10 * buckets).alias("q")).first()["q"]
    splits = sorted({float(x) for x in (cuts or []) if x is not None and not math.isnan(x)})
    splits = [-math.inf, *splits, math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="s", outputCol="_k",
                          handleInvalid="keep").transform(per_score)
    totals = bucketed.groupBy("_k").agg(F.sum("neg").alias("_kneg"))
    offsets = totals.withColumn(
        "_neg_before",
        F.coalesce(F.sum("_kneg").over(Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    with_off = bucketed.join(F.broadcast(offsets.select("_k", "_neg_before")), "_k")
    cum = F.sum("neg").over(Window.partitionBy("_k").orderBy("s").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    terms = with_off.select("pos", "neg", (F.col("_neg_before") + cum - F.col("neg") / 2.0).alias("_below"))
    agg = terms.agg(
        F.sum(F.col("pos") * F.col("_below")).alias("_num"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return agg.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_num") / (F.col("_p").cast("double") * F.col("_n").cast("double"))).alias("auc"))


@dataclass
class RepeatPurchaseRun:
    """Result of the whole model job: metrics, full report and fitted coefficients."""

    metrics: DataFrame
    report: DataFrame
    auc: DataFrame
    coefficients: dict[str, float]
    scaled: DataFrame


def repeat_purchase_model(kpis: DataFrame, seed: int = 42, test_fraction: float = 0.25,
                          c: float = 1.0) -> RepeatPurchaseRun:
    """Features, scaling on all rows, stratified split, fit on the training rows, and
    the classification report and AUC on the test rows."""
    table = feature_label_table(kpis)
    class_counts = {r["label"]: r["n"] for r in
                    table.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    small = [k for k in (0, 1) if class_counts.get(k, 0) < 2]
    if small:
        raise ValueError(f"class(es) {small} have fewer than two customers; cannot stratify")
    scaled = standard_scale(table)
    split = stratified_split(scaled, seed, test_fraction)
    tagged = stable(scaled.join(split.select("CustomerID", "is_test"), "CustomerID"))
    train = tagged.where(~F.col("is_test")).drop("is_test")
    test = tagged.where(F.col("is_test")).drop("is_test")
    coefs = logistic_fit(train, c=c)
    scored = logistic_score(test, coefs)
    report = classification_report(scored)
    auc = roc_auc(scored)
    counts = tagged.agg(F.count_if(~F.col("is_test")).alias("train_rows"),
                        F.count_if(F.col("is_test")).alias("test_rows"))
    r1 = report.where(F.col("label") == "1").select(
        F.col("precision").alias("precision_1"), F.col("recall").alias("recall_1"),
        F.col("f1_score").alias("f1_1"))
    acc = report.where(F.col("label") == "accuracy").select(F.col("f1_score").alias("accuracy"))
    metrics = counts.crossJoin(auc.select(F.col("auc").alias("roc_auc"))).crossJoin(acc).crossJoin(r1)
    metrics = metrics.select("train_rows", "test_rows", "roc_auc", "accuracy",
                             "precision_1", "recall_1", "f1_1")
    return RepeatPurchaseRun(metrics, report, auc, coefs, scaled)


def model_report(report: DataFrame, auc: DataFrame) -> DataFrame:
    """One row: ``classification_report`` (keys '0', '1', 'macro avg', 'weighted avg' ->
    precision, recall, f1-score, support, and 'accuracy' -> a number) and ``roc_auc``,
    in the layout of the stored model reports."""
    def entry(label):
        m = F.col("label") == label
        return F.first(F.when(m, F.struct("precision", "recall", F.col("f1_score").alias("f1-score"),
                                          "support")), ignorenulls=True).alias(label)

    parts = report.agg(
        entry("0"), entry("1"),
        F.first(F.when(F.col("label") == "accuracy", F.col("f1_score")), ignorenulls=True).alias("accuracy"),
        entry("macro avg"), entry("weighted avg"))
    return parts.crossJoin(auc.select(F.col("auc").alias("roc_auc"))).select(
        F.struct("0", "1", "accuracy", "macro avg", "weighted avg").alias("classification_report"), "roc_auc")


def score_customers(run: RepeatPurchaseRun) -> DataFrame:
    """Apply the fitted model to every customer."""
    return score_with(run.scaled, run.coefficients)


def score_with(scaled: DataFrame, coefs: dict[str, float]) -> DataFrame:
    return logistic_score(scaled, coefs).select("CustomerID", "probability", "prediction")
