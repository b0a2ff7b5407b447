"""Quality rules against reference SQL, a plain count, and hosts that share lines."""

import re
from collections import Counter
from pathlib import Path

import pytest

from helpers import duck, rows
from tillroll.llm import quality_rules as rules

FIELDS = "doc_id long, text string, source string, words string"
WORD = r"[^\x20\x09-\x0D]+"


def counted(text):
    words, seen = re.findall(WORD, text or ""), Counter()
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    seen.update(windows)
    inside = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_equals_reference_sql(spark, data_root, size):
    found = rules.document_quality_rules(spark, f"{data_root}/{size}")
    sql = Path(rules.__file__).with_suffix(".sql").read_text()
    wanted = duck(f"{data_root}/{size}", ["documents"]).sql(sql)
    assert found.columns == wanted.columns
    assert rows(found.collect()) == rows(wanted.fetchall())


def test_figures_of_odd_texts(spark):
    texts = [None, "", " \n\t ", "a", "a b", "a b a b a b a", "x x x x x x", "ä ö ü ä ö ü\x0b|#é<", "one\n\none \none\n\n", "same line\nsame line\r\nsame line",
             "a b c d a b c e a b c", "    x", "w " * 70_000 + "end"]
    docs = spark.createDataFrame([(k, t, None, "clashing") for k, t in enumerate(texts)], FIELDS)
    found = {r["doc_id"]: r for r in rules.text_rules(docs).collect()}
    for k, text in enumerate(texts):
        r = found[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counted(text), text
        assert r["base_failed"] == (r["n_words"] < 50 or r["n_repeat_words"] * 2 > r["n_words"])


def test_lines_common_to_a_host(spark):
    own = [" ".join("abcdefgh"[k] * (j + 1) for j in range(60)) for k in range(8)]
    menu = "Home  page {}\nAbout us"
    docs = [(k, f"{menu.format(k)}\n{text}", "a", None) for k, text in enumerate(own[:4])]  # digits don't count
    docs += [(4, f"{menu.format(4)}\n{own[4]}", "b", None), (5, own[5], None, None), (None, own[6], "a", None)]
    template = "\n".join(" ".join("wxyz"[j] * (i + 1) for i in range(20)) for j in range(4))
    docs += [(k, template, "a", None) for k in (10, 11, 12, 12)] + [(13, template, "b", None)]
    docs = spark.createDataFrame(docs, FIELDS)
    verdicts = rows((r["doc_id"], r["kept"]) for r in rules.quality_verdicts(docs, most_documents=2).collect())
    assert verdicts == rows([(k, True) for k in (0, 1, 2, 3, 4, 5, 13, None)] + [(k, False) for k in (10, 11, 12, 12)])
    left = {r["doc_id"]: r["text"] for r in rules.without_common_lines(docs, most_documents=2).collect()}
    assert [left[k] for k in range(4)] == own[:4] and left[4].startswith("Home  page 4") and left[10] == "" and left[13] == template
    assert all(r["kept"] for r in rules.quality_verdicts(docs.where("doc_id < 10"), most_documents=4).collect())


def test_no_rows(spark):
    assert rules.quality_verdicts(spark.createDataFrame([], FIELDS)).count() == 0


def test_runs_without_python(spark, data_root):
    plan = rules.document_quality_rules(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
