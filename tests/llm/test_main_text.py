import re
from html import unescape

import numpy as np
import pytest

from tillroll.llm import main_text
from tillroll.llm.tables import read


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return read(spark, f"{data_root}/sf0.1", "pages")


@pytest.fixture(scope="module")
def model(pages):
    return main_text.learn(pages)


def test_articles_are_found_whole(pages, model):
    for row in main_text.extract(pages, model).join(pages.select("page_id", "html"), "page_id").collect():
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert row["text"] == "\n".join(b for b in blocks if b)
        assert row["n_chars"] == len(row["text"])


def test_layouts_not_seen_before(pages, model):
    cutter, pick = main_text.PageBlocks(), np.random.default_rng(77)
    texts = [b[0] for r in pages.limit(50).collect() for b in cutter.cut(r["html"])]
    made = [main_text._laid_out(cutter, texts, pick) for _ in range(300)]
    right = [(model.chances(cutter.describe(b), np.array([len(b)])) >= 0.5) == labels for b, labels in made]
    assert np.concatenate(right).mean() > 0.96


def test_odd_rows(spark, model):
    html = [None, "", "<article><p>a &lt; b&nbsp; &#233;<br>c</p>\n<script>x = '</p>'</script><!-- <p>no</p> --><p title='>'>d <b>e</b>f", "<p>" * 5000, "<article><p>" + "word " * 100_000, "<" * 1000 + "\"'"]
    rows = spark.createDataFrame([(k, None, h, "x") for k, h in enumerate(html)], "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in main_text.extract(rows, model).collect()}
    assert found[0] == found[1] == found[3] == "" and found[2] == "a < b é c\nd ef"
    assert len(found[4]) == 499_999
    assert main_text.extract(rows.limit(0), main_text.learn(rows.limit(0))).count() == 0


@pytest.mark.parametrize(("markup", "inside"), [
    ('<svg class="icon"/>', ""), ("<svg><path d='M0 0'/><svg><g/></svg><text>Up</text><text>down</text></svg>", "Up down"), ("<svg><path>", ""),
    ("<math/>", ""), ("<math><mi>x</mi><mo>=</mo><mn>1</mn></math>", "x = 1"), ("<object data='a.pdf'/>", ""), ("<noscript/>", ""),
    ('<script src="a.js"/>', ""), ("<script/>", ""), ("<style />", ""), ("<iframe src='a'/>", ""), ("<template/>", ""), ("<textarea/>", ""),
    ("<script src=/a/>no()</script>", ""), ("<iframe srcdoc='<br />'>no</iframe>", ""), ("<textarea>no</textarea>", ""), ("<template><p>no</p></template>", ""),
])
def test_text_around_other_elements_stays(model, markup, inside):
    first, last = "The river rose again in the night.", "By noon the old bridge was closed."
    line, apart = f"<article><p>{first} {markup} {last}</p></article>", f"<article><p>{first}</p>{markup}<p>{last}</p></article>"
    found = main_text.main_texts(main_text.PageBlocks(), model, [line, apart])
    assert found[0].split() == found[1].split() == f"{first} {inside} {last}".split()
    assert "\n" not in found[0]


@pytest.mark.parametrize("tag", ["object", "noscript"])
def test_text_in_place_of_media_is_a_block(model, tag):
    page = f"<article><p>The river rose again in the night.</p><{tag}><p>A map shows the flooded streets of the town.</p></{tag}><p>By noon the bridge was closed.</p></article>"
    found = main_text.main_texts(main_text.PageBlocks(), model, [page])[0]
    assert found == "The river rose again in the night.\nA map shows the flooded streets of the town.\nBy noon the bridge was closed."


def test_slopes_equal_differences():
    model, pick = main_text.BlockLabeller(), np.random.default_rng(0)
    model.weights = [w.astype(np.float64) for w in model.weights]
    features, labels, lengths = pick.random((9, main_text._SIZE)), pick.integers(0, 2, 9).astype(float), np.array([4, 2, 3])

    def loss():
        chance = model.chances(features.copy(), lengths)
        return -np.mean(np.log(np.where(labels > 0, chance, 1 - chance)))

    for k, slope in enumerate(model._slopes(features, labels, lengths)):
        place = tuple(pick.integers(0, n) for n in slope.shape)
        step = np.zeros_like(model.weights[k])
        step[place] = 0.05
        model.weights[k] += step
        up = loss()
        model.weights[k] -= 2 * step
        down = loss()
        model.weights[k] += step
        assert slope[place] == pytest.approx((up - down) / 0.1, abs=2e-4)
