import random
from collections import Counter
from hashlib import sha256

from tillroll.llm import fingerprints as fp
from tillroll.llm.tables import read


def test_edited_copies_equal_brute_force(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.01", "documents")
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), reverse=True)
    found = {r["doc_id"]: r for r in fp.edit_likeness(docs).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), (_, after) in zip(rows, [*rows[1:], rows[0]], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        r = found[doc_id]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        assert (r["fingerprint"], r["edited_fingerprint"]) == (fp.fingerprint(text), fp.fingerprint(edited))
        assert (r["near_next"] == 1) == (text == after)


def changes(old, new):
    return [(e["change"], e["section"], e["paragraph"]) for e in fp.edits(fp.fingerprint(old), fp.fingerprint(new))]


def test_branches_locate_edits():
    old = "one two\nthree four\n\nfive six\nseven"
    assert changes(old, old) == []
    assert changes(old, old.replace("five", "5")) == [("removed", 1, 0), ("added", 1, 0)]
    assert changes(old, old.replace("\nthree four", "")) == [("removed", 0, 1)]
    assert changes(old, old + "\nseven") == [("added", 1, 2)]
    assert changes("a\nb\nc\nd", "b\nc\nd\na") == [("moved", 0, 3)]
    assert changes(old, old.replace("\n\n", "\n")) == [("joined", 0, 2)]
    assert changes("a\nb", "a\n\nb") == [("split", 1, 0)]
    assert changes("", "a") == [("removed", 0, 0), ("added", 0, 0)]


def test_any_edit_is_explained():
    """Random texts of few words: the listed changes account for every paragraph."""
    pick = random.Random(3)
    for _ in range(500):
        old, new = ("".join(pick.choice("abcd") + pick.choice(["\n", "\n\n"]) for _ in range(pick.randrange(9))) + "e" for _ in range(2))
        found = changes(old, new)
        assert bool(found) == (old != new)
        lines = lambda text: [[p for p in s.split("\n")] for s in text.split("\n\n")]
        was, now = Counter(sum(lines(old), [])), Counter(sum(lines(new), []))
        assert Counter(lines(old)[s][p] for c, s, p in found if c == "removed") == was - now
        assert Counter(lines(new)[s][p] for c, s, p in found if c == "added") == now - was


def test_likeness_is_the_share_of_common_leaves():
    # Leaves of 20 words: 0-1, 2-3, 4-7, 8-15 and 16-19. The last one differs.
    words = [f"w{k}" for k in range(20)]
    one, other = (fp.fingerprint(" ".join([*words[:19], last])) for last in ("x", "y"))
    assert fp.likeness(one, other) == 0.8 and fp.likeness(one, one) == 1
    assert fp.likeness(fp.fingerprint("a\nb"), fp.fingerprint("b\na")) == 0.999


def test_odd_rows(spark):
    for rows in ([], [(1, None)], [(1, None), (2, ""), (3, "a"), (4, "a"), (5, "x y " * 40_000)]):
        docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' bucket")
        assert sorted(r["doc_id"] for r in fp.edit_likeness(docs).collect()) == [r[0] for r in rows]


def test_ids_of_any_kind(spark):
    rows = [("b", "one"), ("a", "two"), ("a", "two"), ("c", "three"), (None, "four"), (None, None)]
    found = fp.edit_likeness(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    assert {(r["doc_id"], r["fingerprint"]) for r in found} == {(i, fp.fingerprint(t or "")) for i, t in rows}
