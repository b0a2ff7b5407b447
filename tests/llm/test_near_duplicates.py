import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import near_duplicates as nd
from tillroll.llm.tables import likely_among, read


def brute_force(rows, shingle, percent):
    """doc_id -> (set size, smallest linked id) by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        n = min(shingle, len(words))
        sets[doc_id] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    group = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(s), group[d]) for d, s in sets.items()}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize(("shingle", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, data_root, shingle, percent):
    docs = read(spark, f"{data_root}/sf0.001", "documents")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert found(nd.near_duplicates(docs, shingle, percent)) == brute_force(rows, shingle, percent)


def test_family_larger_than_a_block(spark, monkeypatch):
    """Copies drift apart word by word, so that groups form through chains of links."""
    monkeypatch.setattr(nd, "_BLOCK", 20)
    monkeypatch.setattr(nd, "_FAMILY_BLOCK", 15)
    pick = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for k in range(150):
        own = list(words)
        for _ in range(pick.randrange(14)):
            own[pick.randrange(300)] = f"x{pick.randrange(10**6)}"
        rows.append((k * 7 % 150, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force(rows, 3, 85)
    assert len({c for _, c in expected.values()}) > 5
    assert found(nd.near_duplicates(docs, 3, 85)) == expected


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n", "b"), (4, "One two", "b"), (5, "one  TWO ", None), (6, "ONE TWO three", "c"), (None, "one two", "c"),
            (7, "é É", "d"), (8, "É é", "d"), (5, "one  TWO ", None), (9, "word " * 50_000, "e"), (10, "word " * 60_000, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in nd.near_duplicates(docs, 3, 85).collect()}
    assert got == {(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (6, 1, 6, True), (None, 1, None, True),
                   (7, 1, 7, True), (8, 1, 8, True), (9, 1, 9, True), (10, 1, 9, False)}
    kept = nd.remove_near_duplicates(docs, 3, 85)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7, 8, 9]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_estimates_are_corrected_for_chance():
    pick = np.random.default_rng(5)
    for similarity in (0.0, 0.5, 0.85):
        common = int(2000 * 2 * similarity / (1 + similarity))
        errors = []
        for _ in range(20):
            pool = pick.integers(0, 2**64, 4000, dtype=np.uint64)
            one, other = np.unique(pool[:2000]), np.unique(np.concatenate([pool[:common], pool[2000 : 4000 - common]]))
            low = nd.packed(nd.minima([one, other])).view(np.uint64)
            errors.append(nd.estimated(low[:1], low[1:])[0] - similarity)
        assert abs(np.mean(errors)) < 0.03
        assert np.abs(errors).max() < 0.16


@pytest.mark.parametrize(("shingle", "similarity"), [(3, 0.85), (5, 0.8)])
def test_signatures_keep_short_texts_near_the_threshold(shingle, similarity):
    """Texts of eight words and the same with a ninth, as alike as the threshold asks."""
    shingles, pick = nd.Shingles(shingle), np.random.default_rng(2)
    words = pick.integers(0, 10**9, (20_000, 9)).astype(str).tolist()
    one = nd.minima(list(shingles.sets([" ".join(w[:8]).encode() for w in words])))
    other = nd.minima(list(shingles.sets([" ".join(w).encode() for w in words])))
    estimates = nd.estimated(nd.packed(one).view(np.uint64), nd.packed(other).view(np.uint64))
    assert (estimates < nd.possible(similarity)).mean() < 3e-4


def test_crowds_of_copies_take_little_memory():
    """Three buckets of 2000 equal signatures each, as one task may get them."""
    signature = np.random.default_rng(1).bytes(nd.HASHES // 4)
    table = pa.table({"part": np.repeat([1, 2, 3], 2000), "signature": [signature] * 6000})
    tracemalloc.start()
    labels = nd._alike_by_signature(table, 0.7)
    assert tracemalloc.get_traced_memory()[1] < 50_000_000
    tracemalloc.stop()
    assert labels.tolist() == np.repeat([0, 2000, 4000], 2000).tolist()


def test_links_through_others_are_merged():
    """A chain, of which only neighbours are linked, in any order."""
    order = np.random.default_rng(2).permutation(999)
    assert set(nd._merged(np.arange(1000), order + 1, order).tolist()) == {0}


def test_only_candidates_are_shuffled(spark):
    rows = spark.range(20_000).selectExpr("id", "uuid() AS text").union(spark.sql("SELECT null, 'none'"))
    wanted = spark.range(0, 20_000, 100)
    found = {r["id"] for r in likely_among(rows, wanted, "id").collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 400
