"""Held-out accuracy of the learned operators, and their results on odd rows."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm import language_id, quality, toxicity
from tillroll.llm.tables import read

ODD = [(-1, None), (-2, ""), (-3, "12 34 !?"), (-4, "a"), (-4, "a"), (None, "word " * 50_000)]
DDL = "doc_id long, text string"


def recall_and_false_alarms(found, labels, label):
    rows = found.where("held_out").join(labels, "doc_id").select(label, "predicted").collect()
    good = [r["predicted"] for r in rows if r[label] == 1]
    bad = [r["predicted"] for r in rows if r[label] == 0]
    return sum(good) / len(good), sum(bad) / len(bad)


def test_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    recall, alarms = recall_and_false_alarms(toxicity.document_toxicity(spark, folder), read(spark, folder, "labels"), "toxic")
    assert recall > 0.85 and alarms < 0.03


def test_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    recall, alarms = recall_and_false_alarms(quality.document_quality(spark, folder), read(spark, folder, "labels"), "quality")
    assert recall > 0.9 and alarms < 0.3


def test_quality_cut_follows_the_share_of_poor_documents(spark):
    """Of 5000 documents 4 % are poor, far fewer than in a balanced sample."""
    scores = spark.range(5000).selectExpr("id doc_id", "double(id) score")
    labels = spark.range(5000).selectExpr("id doc_id", "int(id >= 200) quality")
    assert quality.score_cut(scores, labels) == pytest.approx(200, abs=5)
    few = labels.where("doc_id in (150, 180, 300, 420)")
    assert 180 < quality.score_cut(scores, few) < 300


def test_language(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = language_id.document_languages(spark, folder).where("held_out").join(read(spark, folder, "documents"), "doc_id")
    assert found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_spans_mark_the_toxic_words():
    clean = ["the river runs past the old mill today", "a quiet morning in the market square"] * 30
    toxic = [f"{c} you vile{k % 3} person" for k, c in enumerate(clean)]
    texts = [f"{t} number{k}words{k} longish{k}word" for k, t in enumerate(clean + toxic)]
    model = toxicity.fit(texts, toxicity.np.array([0.0] * 60 + [1.0] * 60))
    text = "Past the mill: VILE1, he said"
    (score,), (spans,) = model.score([text.encode()])
    assert score > 0.5 and "VILE1" in [text[s["start"] : s["end"]] for s in spans]


@pytest.mark.parametrize("operator", ["toxicity", "quality", "language"])
def test_odd_rows(spark, data_root, operator):
    docs, labels = (read(spark, f"{data_root}/sf0.01", t) for t in ("documents", "labels"))
    odd = spark.createDataFrame(ODD, DDL).withColumn("score", F.lit("x"))
    if operator == "toxicity":
        run = lambda rows, seen: toxicity.toxic_spans(rows, toxicity.learn(docs, seen))
    elif operator == "quality":
        run = lambda rows, seen: quality.score_quality(rows, quality.learn(docs, seen))
    else:
        run = lambda rows, seen: language_id.predict_languages(rows, language_id.learn_references(docs if seen is labels else docs.limit(0)))
    for seen in (labels, labels.limit(0)):
        rows = run(odd, seen).collect()
        assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
        if operator == "language":
            assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} >= {-1, -2, -3}
    assert run(odd.limit(0), labels).count() == 0
