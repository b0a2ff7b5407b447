"""Importance resampling against a plain computation of every step."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import importance_sampling as sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FIELDS = "doc_id long, text string, weight string"


def ngrams(text, longest):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return [[" ".join(words[k : k + n]).encode() for k in range(len(words) - n + 1)] for n in range(1, longest + 1)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aB1é .\n", max_size=40), max_size=6))
def test_crc_of_every_ngram_comes_from_prefixes(texts):
    found = list(sampling.ngram_crcs([None if t is None else t.encode() for t in texts], 3))
    for n, (crcs, sizes) in enumerate(found):
        wanted = [ngrams(t, 3)[n] for t in texts]
        assert sizes.tolist() == [len(w) for w in wanted]
        assert crcs.tolist() == [zlib.crc32(g) for w in wanted for g in w]


def test_crc_after_long_texts():
    sizes = np.array([0, 1, 5, 70_000, 2**20 + 3])
    found = sampling.shifted(np.full(5, zlib.crc32(b"head"), dtype=np.uint32), sizes)
    assert found.tolist() == [zlib.crc32(b"head" + b"x" * n) ^ zlib.crc32(b"x" * n) for n in sizes]


def drawn(docs, target, percent, longest, buckets):
    hashed = [[zlib.crc32(g) % buckets for part in ngrams(t, longest) for g in part] for _, t, _ in docs]
    s, t = Counter(b for h in hashed for b in h), Counter(zlib.crc32(g) % buckets for x in target for part in ngrams(x, longest) for g in part)
    S, T = sum(s.values()), sum(t.values())
    out = []
    for (doc, text, _), h in zip(docs, hashed, strict=True):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in h)
        uniform = (int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = None if doc is None else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        out.append([doc, len(ngrams(text, 1)[0]), len(h), weight, score, None])
    able = sorted((r for r in out if r[0] is not None and r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for place, r in enumerate(able[: len(able) * percent // 100]):
        r[5] = place + 1
    return sorted(map(tuple, out), key=str)


def test_ranks_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{k}" for k in range(40)] + ["Ärger", "X9"]
    docs = [(k, " ".join(rng.choice(vocabulary, rng.integers(1, 60))), None) for k in range(120)]
    docs += [(200, None, "clashing"), (201, "", None), (None, docs[0][1] * 3, None), (3, docs[3][1], None), (202, "long " * 30_000, None)]
    target = ["w1 w2 w3 w1 w2", None, "", "Ärger, X9! w7"]
    target_rows = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent in ((1, 10), (2, 50)):
        found = sampling.importance_ranks(spark.createDataFrame(docs, FIELDS), target_rows, percent, longest, buckets=97)
        assert sorted(map(tuple, found.collect()), key=str) == drawn(docs, target, percent, longest, 97)


def test_draws_documents_like_the_target(spark):
    docs = [(k, ("alpha beta gamma " if k % 4 == 0 else "delta epsilon zeta ") * 10, "kept") for k in range(80)]
    target = spark.createDataFrame([("alpha beta gamma " * 50,)], "text string")
    chosen = sampling.resample(spark.createDataFrame(docs, FIELDS), target, percent=20).collect()
    assert len(chosen) == 16 and all(r["doc_id"] % 4 == 0 and r["weight"] == "kept" for r in chosen)


def test_no_rows(spark):
    none = spark.createDataFrame([], FIELDS)
    assert sampling.importance_ranks(none, none).count() == 0
