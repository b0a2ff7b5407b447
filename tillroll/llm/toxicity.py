"""Toxic spans by a linear-chain conditional random field.

Only documents are labelled, so training first finds the words and word beginnings that
tell toxic documents from clean ones and labels the tokens of toxic documents that carry
them. The field then learns from those labelled tokens: weights of each token's word and
beginnings, and of the transitions between clean and toxic tokens. At scoring, the
forward-backward marginals of a document's tokens combine into the chance that at least one
is toxic, and from it the document's score; tokens with a marginal of one half or more are its offending spans.

The chain restarts every ``_CHAIN`` tokens; the whole text is always read. Null and empty
texts, and every text when no toxic document is labelled, score near 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import fold, keep_rows, labelled_texts, read, slices_by_size, texts_of

_CHAIN = 64
_LEAST = -30.0  # token weight
_HEARD = 0.02  # smaller chances of a token are no evidence
_TO_WORDS = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
_REMEMBERED = 300_000


def _lower(text: str) -> str:
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _tokens(text: str) -> bytes:
    """The text in lower case with ASCII punctuation as blanks."""
    return _lower(text).encode("utf-8", "replace").translate(_TO_WORDS)


def features(word: bytes) -> list[str]:
    """The whole word, and the beginnings of 3 to 8 characters that more follow."""
    text = word.decode("utf-8", "replace")
    return ["=" + text, *(text[:n] for n in range(3, min(9, len(text))))]


def distinct_documents(words: list[set[bytes]]) -> np.ndarray:
    """False for documents that repeat an earlier one: of six minima over hashes of their
    long words, at least three have been seen."""
    seen: list[set[int]] = [set() for _ in range(6)]
    new = np.ones(len(words), dtype=bool)
    for k, found in enumerate(words):
        hashes = np.array([zlib.crc32(w) for w in found if len(w) > 7], dtype=np.uint32)
        if len(hashes):
            lows = [int((hashes * np.uint32(m)).min()) for m in (1, 40503, 2654435761, 2246822519, 3266489917, 668265263)]
            new[k] = sum(x in s for x, s in zip(lows, seen, strict=True)) < 3
            for x, s in zip(lows, seen, strict=True):
                s.add(x)
    return new


def marker_features(words: list[np.ndarray], of_type: list[list[str]], toxic: np.ndarray) -> np.ndarray:
    """Which word types mark toxic documents. ``words`` holds each document's distinct types.

    A feature counts when its share of toxic documents is beyond chance for the number of
    features tried. The strongest comes first (of equal ones the longest), and its words are
    then set aside, so that shorter beginnings have to stand on other words."""
    marked = np.zeros(len(of_type), dtype=bool)
    names: dict[str, int] = {}
    feature = np.array([names.setdefault(f, len(names)) for fs in of_type for f in fs], dtype=np.int64)
    sizes = np.array([len(f) for f in of_type])
    first = np.cumsum(sizes) - sizes
    types = np.concatenate(words)
    doc = np.repeat(np.arange(len(words)), [len(w) for w in words])
    at = np.repeat(first[types], sizes[types]) + np.arange(sizes[types].sum()) - np.repeat(np.cumsum(sizes[types]) - sizes[types], sizes[types])
    feature, holder = feature[at], np.repeat(np.arange(len(types)), sizes[types])
    share = toxic.mean()

    def strength(feature: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood gain of each feature's toxic share over the usual one, and the
        number of documents that have it."""
        held = np.unique(feature * len(words) + doc)
        which, bad = held // len(words), toxic[held % len(words)] > 0
        n, k = np.bincount(which, minlength=len(names)), np.bincount(which[bad], minlength=len(names))
        rate = np.clip(k / np.maximum(n, 1), 1e-9, 1 - 1e-9)
        gain = k * np.log(rate / share) + (n - k) * np.log((1 - rate) / (1 - share))
        return np.where(rate > (1 + share) / 2, gain, 0.0), n

    gain, n = strength(feature, doc[holder])
    least = np.log(max((n >= 4).sum(), 1)) + 2
    strong = (gain >= least)[feature]
    feature, doc, types = feature[strong], doc[holder[strong]], types[holder[strong]]
    length = np.array([len(f) for f in names])
    while len(feature):
        gain, _ = strength(feature, doc)
        best = int(np.argmax(gain + 1e-6 * length))
        if gain[best] < least:
            break
        chosen = np.unique(types[feature == best])
        marked[chosen] = True
        rest = ~np.isin(types, chosen)
        feature, doc, types = feature[rest], doc[rest], types[rest]
    return marked


def marginals(emission: np.ndarray, length: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the toxic label at each place of each chain, and the expected number of
    each of the four transitions. ``emission`` is (place, chain); ``length`` gives each
    chain's tokens; ``change`` holds the transitions' weights, clean first."""
    weight, go = np.exp(np.clip(emission, _LEAST, 30)), np.exp(change)
    places, chains = emission.shape
    forward, back = np.empty((places, 2, chains)), np.ones((places, 2, chains))
    state = np.stack([np.ones(chains), weight[0]])
    forward[0] = state / state.sum(axis=0)
    for t in range(1, places):
        a, b = forward[t - 1]
        state = np.stack([a * go[0, 0] + b * go[1, 0], (a * go[0, 1] + b * go[1, 1]) * weight[t]])
        forward[t] = state / state.sum(axis=0)
    for t in range(places - 2, -1, -1):
        a, b = back[t + 1, 0], back[t + 1, 1] * weight[t + 1]
        state = np.stack([a * go[0, 0] + b * go[0, 1], a * go[1, 0] + b * go[1, 1]])
        back[t] = np.where(t + 1 < length, state / state.sum(axis=0), 1.0)
    joint = forward * back
    chance = joint[:, 1] / joint.sum(axis=1)
    after = np.stack([back[1:, 0], back[1:, 1] * weight[1:]], axis=1)
    pair = forward[:-1, :, None] * go[None, :, :, None] * after[:, None]
    pair /= np.maximum(pair.sum(axis=(1, 2), keepdims=True), 1e-300)
    within = np.arange(1, places)[:, None] < length
    return chance, (pair * within[:, None, None]).sum(axis=(0, 3))


def _chains(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every chain of texts with ``sizes`` tokens, end to end."""
    parts = -(-sizes // _CHAIN)
    owner = np.repeat(np.arange(len(sizes)), parts)
    at = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * _CHAIN
    return (np.cumsum(sizes) - sizes)[owner] + at, np.minimum(sizes[owner] - at, _CHAIN)


class ToxicSpans:
    """Learned weights; remembers the score of frequent words."""

    def __init__(self, weights: dict[str, float], bias: float, change: np.ndarray):
        self.weights, self.bias, self.change = weights, bias, change
        self.level, self.slope = -4.0, 2.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_words"}

    def _emissions(self, words: list[bytes]) -> np.ndarray:
        known = self.__dict__.setdefault("_words", _Known(self))
        if len(known) > _REMEMBERED:
            known.clear()
        return np.fromiter(map(known.__getitem__, words), dtype=np.float64, count=len(words))

    @staticmethod
    def evidence(chance: np.ndarray) -> float:
        """Minus the log of the chance that no token is toxic, up to 8."""
        return min(8.0, -np.log1p(-np.minimum(chance[chance > _HEARD], 1 - 1e-9)).sum())

    def weigh_documents(self, evidence: list[float], toxic: np.ndarray, clean_weight: float = 3.0) -> None:
        """Fit how evidence becomes a document's score, by logistic regression in which a
        clean document weighs ``clean_weight`` toxic ones."""
        x = np.stack([np.ones(len(toxic)), np.array(evidence)])
        theta, weight = np.array([self.level, self.slope]), np.where(toxic > 0, 1.0, clean_weight)
        for _ in range(25):
            chance = 1 / (1 + np.exp(np.clip(-theta @ x, -500, 500)))
            slope = x @ (weight * (toxic - chance)) - 0.1 * (theta - [-4.0, 2.0])
            theta += np.linalg.solve((x * weight * chance * (1 - chance)) @ x.T + 0.1 * np.eye(2), slope)
        if theta[1] > 0:
            self.level, self.slope = theta.tolist()

    def quiet(self) -> float:
        """The token weight up to which no token's chance exceeds ``_HEARD``, whatever the labels
        beside it: at most, both transitions speak for a toxic one as much as they can."""
        before, after = self.change[:, 1] - self.change[:, 0], self.change[1] - self.change[0]
        return float(np.log(_HEARD / (1 - _HEARD)) - max(before.max(), 0) - max(after.max(), 0))

    def token_chances(self, words: list[list[bytes]]) -> list[np.ndarray]:
        """The chance of every token of each text to be toxic; 0 throughout chains in which no
        token's exceeds ``_HEARD``, where these are known beforehand."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        emission = np.concatenate([np.zeros(0), *(self._emissions(w) for w in words)])
        chance = np.zeros(len(emission))
        start, length = _chains(sizes)
        place, quiet = np.arange(_CHAIN)[:, None], self.quiet()
        for a in range(0, len(start), 4096):
            s, n = start[a : a + 4096], length[a : a + 4096]
            at = np.minimum(s + place, len(emission) - 1)
            inside = place < n
            grid = np.where(inside, emission[at], 0.0)
            some = np.flatnonzero((inside & (np.maximum(grid, _LEAST) > quiet)).any(axis=0))
            if len(some):
                found, _ = marginals(grid[:, some], n[some], self.change)
                chance[at[:, some][inside[:, some]]] = found[inside[:, some]]
        return np.split(chance, np.cumsum(sizes)[:-1])

    def score(self, texts: list[bytes | None]) -> tuple[np.ndarray, list[list[dict]]]:
        """Score and offending spans (characters ``start`` to ``end``) of each text."""
        clean = [_tokens((t or b"").decode("utf-8", "replace")) for t in texts]
        chances = self.token_chances([c.split() for c in clean]) if texts else []
        scores, spans = np.zeros(len(texts)), []
        for k, (chance, low) in enumerate(zip(chances, clean, strict=True)):
            scores[k] = 1 / (1 + np.exp(-self.level - self.slope * self.evidence(chance)))
            wanted, found = set(np.flatnonzero(chance >= 0.5).tolist()), []
            if wanted:
                at = done = 0
                for n, word in enumerate(_WORD.finditer(low)):
                    if n in wanted:
                        at += len(low[done : word.start()].decode("utf-8", "replace"))
                        end = at + len(word.group().decode("utf-8", "replace"))
                        found.append({"start": at, "end": end})
                        at, done = end, word.end()
            spans.append(found)
        return scores, spans


class _Known(dict):
    def __init__(self, model: ToxicSpans):
        self.model = model

    def __missing__(self, word: bytes) -> float:
        get = self.model.weights.get
        self[word] = value = self.model.bias + sum(get(f, 0.0) for f in features(word))
        return value


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 80) -> ToxicSpans:
    """Learn the field from labelled texts by gradient steps on its likelihood."""
    silent = ToxicSpans({}, -30.0, np.zeros((2, 2)))
    docs = [_tokens(t).split() for t in texts]
    types: dict[bytes, int] = {}
    codes = [np.array([types.setdefault(w, len(types)) for w in d], dtype=np.int64) for d in docs]
    if not types or not toxic.any():
        return silent
    of_type = [features(w) for w in types]
    distinct = [np.unique(c) for c in codes]
    new = distinct_documents([set(d) for d in docs])
    if not (toxic[new] > 0).any() or (toxic[new] > 0).all():
        return silent
    marked = marker_features([d for d, ok in zip(distinct, new, strict=True) if ok], of_type, toxic[new])
    if not marked.any():
        return silent
    names: dict[str, int] = {}
    feature = np.array([names.setdefault(f, len(names)) for fs in of_type for f in fs])
    holder = np.repeat(np.arange(len(of_type)), [len(f) for f in of_type])

    start, length = _chains(np.array([len(c) for c in codes], dtype=np.int64))
    place = np.arange(_CHAIN)[:, None]
    flat = np.concatenate(codes)
    truth = marked[flat] & np.repeat(toxic > 0, [len(c) for c in codes])
    # Learn from the chains that hold a toxic word or one that begins like it, and from a
    # spread of the others.
    close = np.zeros(len(names), dtype=bool)
    close[feature[marked[holder]]] = True
    like = np.bincount(holder, weights=close[feature], minlength=len(of_type)) > 0
    sums = np.concatenate([[0], np.cumsum(like[flat])])
    has = sums[start + length] > sums[start]
    step = max(1, int((~has).sum() // 3000))
    pick = np.concatenate([np.flatnonzero(has), np.flatnonzero(~has)[::step]])
    start, length = start[pick], length[pick]
    inside = place < length
    at = np.minimum(start + place, len(flat) - 1)
    word, label = flat[at], truth[at] & inside
    seen = np.zeros((2, 2))
    both = inside[1:]
    for a in (0, 1):
        for b in (0, 1):
            seen[a, b] = ((label[:-1] == a) & (label[1:] == b) & both).sum()

    size = len(names)
    theta = np.zeros(size + 5)
    theta[size] = -4.0
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        change = theta[size + 1 :].reshape(2, 2)
        by_type = theta[size] + np.bincount(holder, weights=theta[feature], minlength=len(of_type))
        chance, pairs = marginals(np.where(inside, by_type[word], 0.0), length, change)
        miss = np.where(inside, label - chance, 0.0)
        of_word = np.bincount(word.ravel(), weights=miss.ravel(), minlength=len(of_type))
        slope = np.concatenate([np.bincount(feature, weights=of_word[holder], minlength=size), [miss.sum()], (seen - pairs).ravel()])
        slope -= 0.05 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.3 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    weights = {f: w for f, w in zip(names, theta.tolist(), strict=False) if abs(w) > 0.05}
    model = ToxicSpans(weights, float(theta[size]), theta[size + 1 :].reshape(2, 2))
    model.weigh_documents([model.evidence(c) for c in model.token_chances(docs)], toxic)
    return model


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 1000, max_chars: int = 10_000) -> ToxicSpans:
    """Fit on about ``per_class`` labelled documents of each class, of up to ``max_chars``."""
    return fit(*labelled_texts(docs, labels, "toxic", per_class, max_chars))


def toxic_spans(docs: DataFrame, model: ToxicSpans, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, score (0 to 1) and offending spans of every row."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch):
                scores, spans = model.score(texts_of(part, "text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array(spans, span)], names=["doc_id", "score", "spans"]
                )

    return source.mapInArrow(run, f"doc_id {kind}, score double, spans array<struct<start:int,end:int>>")


def remove_toxic(docs: DataFrame, model: ToxicSpans, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, columns unchanged."""
    return keep_rows(docs, "text", lambda texts: model.score(texts)[0] < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    found = toxic_spans(docs, learn(docs, labels))
    return found.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )
