"""Quality ranking from preference pairs (Bradley-Terry).

Every pair of a good and a bad labelled document is a preference. Logistic loss on the
difference of the two documents' features gives weights, and so a score for any text. The
weights are learned from a bounded sample. The cut between keeping and dropping is the quantile
of the scores of all labelled documents at their share of bad ones. Features describe how a whole text is written (letter cases, symbols, repeated
phrases and lines), not what it says, so they hold for any language.

Null and empty texts have the features of an empty text. Without labels of both classes
every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import fold, keep_rows, labelled_texts, read, texts_of

KEEP_AT = 0.3
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{}~"


def features(text: bytes | None) -> list[float]:
    """Shares of character kinds, words and repetitions of one text."""
    text = text or b""
    kinds = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    size, n = max(len(text), 1), max(len(words), 1)
    upper, lower = kinds[65:91].sum(), kinds[97:123].sum()
    phrases = len(set(zip(words, words[1:], words[2:], strict=False)))
    return [
        upper / max(upper + lower, 1),
        kinds[48:58].sum() / size,
        kinds[list(_SYMBOLS)].sum() / size,
        kinds[ord("!")] / n,
        kinds[ord("|")] / n,
        (kinds[ord(".")] + kinds[ord(",")]) / n,
        kinds[128:].sum() / size,
        kinds[10] / n,
        phrases / max(n - 2, 1),
        len(set(words)) / n**0.7,
        len(set(lines)) / len(lines),
        size / n / 10,
        np.log1p(len(words)) / 10,
        float(len(words) < 5),
    ]


class PairwiseRanking:
    """Weights over standardised features and the cut that scores ``KEEP_AT``."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, cut: float):
        self.mean, self.scale, self.weights, self.cut = mean, scale, weights, cut

    def strength(self, texts: list[bytes | None]) -> np.ndarray:
        table = np.array([features(t) for t in texts]).reshape(len(texts), len(self.mean))
        return _bounded((table - self.mean) / self.scale) @ self.weights

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        above = np.clip(self.strength(texts) - self.cut, -30, 30)
        return 1 / (1 + np.exp(-above) * (1 - KEEP_AT) / KEEP_AT)


def _bounded(x: np.ndarray) -> np.ndarray:
    """Standardised features and their sizes, so that a value can be bad on either side."""
    x = np.clip(x, -5, 5)
    return np.concatenate([x, np.abs(x)], axis=1)


def fit(texts: list[str], good: np.ndarray, rivals: int = 20, rounds: int = 15) -> PairwiseRanking:
    """Learn from each document of the rarer class against ``rivals`` of the other."""
    size = len(features(b""))
    silent = PairwiseRanking(np.zeros(size), np.ones(size), np.zeros(2 * size), np.log(KEEP_AT / (1 - KEEP_AT)))
    if not good.any() or good.all():
        return silent
    table = np.array([features(t.encode("utf-8")) for t in texts])
    mean, scale = table.mean(axis=0), table.std(axis=0) + 1e-6
    x = _bounded((table - mean) / scale)
    best, worst = np.flatnonzero(good > 0), np.flatnonzero(good == 0)
    n = rivals * min(len(best), len(worst))
    pick = np.random.default_rng(7)
    ahead = x[np.resize(pick.permutation(best), n)] - x[pick.permutation(np.resize(worst, n))]
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        wrong = 1 / (1 + np.exp(np.clip(ahead @ weights, -30, 30)))
        slope = ahead.T @ wrong / n - 0.003 * weights
        curve = (ahead.T * (wrong * (1 - wrong))) @ ahead / n + 0.003 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return PairwiseRanking(mean, scale, weights, float(np.quantile(x @ weights, len(worst) / len(x), method="midpoint")))


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 1500, max_chars: int = 50_000) -> PairwiseRanking:
    """Fit the weights on about ``per_class`` labelled documents of each class, of up to
    ``max_chars``, and take the cut over all labelled documents."""
    texts, good = labelled_texts(docs, labels, "quality", per_class, max_chars)
    model = fit(texts, good)
    if good.any() and not good.all():
        model.cut = score_cut(_scored(docs, model.strength), labels)
    return model


def score_cut(scores: DataFrame, labels: DataFrame, steps: int = 1000) -> float:
    """The value between labelled documents' scores that leaves their share of bad ones below
    it, exact to one in ``steps`` of them."""
    known = scores.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    grid = F.percentile_approx("score", [k / steps for k in range(steps + 1)], 20 * steps)
    values, bad = known.agg(grid, F.avg((F.col("quality") == 0).cast("int"))).first()
    at = min(int(bad * steps + 1e-9), steps - 1)
    return (values[at] + values[at + 1]) / 2


def score_quality(docs: DataFrame, model: PairwiseRanking, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row."""
    return _scored(docs, model.score, doc_id, text)


def _scored(docs: DataFrame, score: Callable[[list[bytes | None]], np.ndarray], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score(texts_of(batch, "text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    return source.mapInArrow(run, f"doc_id {kind}, score double")


def remove_poor(docs: DataFrame, model: PairwiseRanking) -> DataFrame:
    """The rows of ``docs`` at or above the cut, columns unchanged."""
    return keep_rows(docs, "text", lambda texts: model.score(texts) >= KEEP_AT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    found = score_quality(docs, learn(docs, labels))
    return found.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_AT).cast("int").alias("predicted"),
    )
