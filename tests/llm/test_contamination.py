import hashlib
import pickle
import re

from tillroll.llm import contamination
from tillroll.llm.tables import read

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=13):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[k : k + window]), set()).add(None if item_id is None else str(item_id))
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= ids
        out.append((doc_id, len(w), len(hit), tuple(sorted(found - {None}))))
    return sorted(out, key=str)


def matches(docs, items, **options):
    found = contamination.benchmark_matches(docs, items, **options)
    return sorted(((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in found.collect()), key=str)


def test_equals_brute_force(spark, data_root):
    docs, items = (read(spark, f"{data_root}/sf0.01", t) for t in ("documents", "benchmark"))
    rows = [[tuple(r) for r in t.collect()] for t in (docs.select("doc_id", "text"), items.select("item_id", "text"))]
    expected = brute_force(*rows)
    assert sum(r[2] > 0 for r in expected) > 3
    assert matches(docs, items) == expected
    assert matches(docs, items, block_chars=2000) == expected


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "x One, TWO y one two"), (4, "é" * 3), (5, "one " * 40_000), (6, "a b c d e f g h i j k l m n o")]
    items = [("i", "one two"), ("i", "one two"), (None, "ééé"), ("e", ""), ("n", None), ("long", "b c d e f g h i j k l m n o p q")]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    assert matches(*tables) == brute_force(docs, items)
    assert matches(tables[0], tables[1].limit(0)) == brute_force(docs, [])
    kept = contamination.remove_contaminated(*tables)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 5]


def test_rows_are_judged_one_by_one_at_any_block_size(spark):
    """Ids that repeat or are missing don't mix rows, however many blocks the benchmark has."""
    bad, clean = "so one two three end", " ".join(f"w{k}" for k in range(30))
    docs = [(1, clean, 0), (1, bad, 1), (None, bad, 2), (None, clean, 3), (2, f"four five {clean} {clean}", 4), (3, f"{clean} one two three", 5), (4, None, 6)]
    items = [("a", "one two three"), ("b", "four five"), ("c", "three end"), ("d", "not there")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string, _place int"), spark.createDataFrame(items, "item_id string, text string")
    expected = brute_force(docs.select("doc_id", "text").collect(), items.collect())
    for block_chars in (1_000_000, 12, 3):
        kept = contamination.remove_contaminated(docs, items, block_chars=block_chars)
        assert sorted(r["_place"] for r in kept.collect()) == [0, 3, 4, 6]
        assert matches(docs, items, block_chars=block_chars) == expected


def test_largest_block_is_small():
    words = [f"word{k % 70_000}" for k in range(400_000)]
    index = contamination.BenchmarkSuffixes([(str(k), " ".join(words[k : k + 100]).encode()) for k in range(0, len(words), 100)], 13)
    assert len(pickle.dumps(index)) < 30_000_000


def test_report_names_the_items_of_every_document(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, items = (read(spark, folder, t) for t in ("documents", "benchmark"))
    rows = brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    expected = {d: (n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0 and 20 * hit >= n) for d, n, hit, ids in rows}
    found = contamination.contaminated_documents(spark, folder).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in found} == expected
    assert any(r["contaminated"] for r in found)
