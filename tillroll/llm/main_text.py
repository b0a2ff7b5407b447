"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its blocks: runs of text between block-level tags. Each block
is described by vectors of its tag path (elements with their class, id and role names)
and of its hashed words, and by its length and share of linked text. A bidirectional LSTM reads the
whole sequence and labels every block as main text or page furniture, so that the decision
about a block rests on the document around it.

No page comes with labels. The labeller learns from a bounded sample of pages: those that use
``article`` or ``main`` teach as they stand, and the texts of all are laid out anew under
names that pages usually give to their parts, so that other layouts are known too.

Character references are decoded, white space within a block becomes one space, and the main
blocks are joined in page order by line breaks. Null and empty pages have an empty text.
Only comments and what scripts, styles, templates, inline frames and input fields hold are no
text of the page. Drawings and formulas belong to the line they stand in, their parts set off
by spaces. An element that closes itself is empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read, texts_of

# Elements that belong to the line they stand in; all others part blocks.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark noscript object q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_DRAWN = frozenset(["svg", "math"])  # what they hold stays in the line, up to one of these:
_NOT_DRAWN = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol p pre section table tbody td th tr ul".split()
)
_VOID = frozenset("area base col embed hr input link meta param source track".split())
_ENDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}, "option": {"select"}}

# Names that pages give to the element around their main text, and to the parts beside it.
_MAIN = "article main content post entry story text blog news copy body".split()
_APART = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs pagination tabs toc links".split(),
    "header": "header masthead top banner logo brand".split(),
    "footer": "footer bottom copyright legal imprint colophon contentinfo".split(),
    "aside": "aside sidebar rail widget related recommended popular trending more complementary".split(),
    "div": "cookie cookies consent notice gdpr alert modal popup overlay message privacy".split(),
    "ins": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion".split(),
    "form": "form search login signup subscribe newsletter contact".split(),
    "section": "comments comment replies reply discussion responses reader feedback share social".split(),
}
_FURNITURE = frozenset(n for names in _APART.values() for n in names) - {"top", "more", "text", "message", "reader", "links", "brand", "legal", "bottom"}
_JOINED = tuple(n for names in (_MAIN, *_APART.values()) for n in names if len(n) > 3 or n == "nav")

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|iframe|textarea)(?:/>|(?=[\s/>])" + _ATTRIBUTES + r""">(?:(?<=[\s"']/>)|.*?(?:</\1\s*>|\Z)))"""
    r"|<(/?)([a-z][^\s/>]*)(" + _ATTRIBUTES + ")>"
    r"|<[!?/][^>]*>|<[a-z/!?][^>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
_EMPTY = re.compile(r"""(?:^|[\s"'])/\Z""")  # else the slash ends a value, as in href=/news/
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_PATH, _WORDS, _HIDDEN = 256, 64, 12
_SIZE = _PATH + _WORDS + 4
# Telling names and frequent elements have a column of their own; all others share the rest.
_COLUMNS = {n: k for k, n in enumerate(sorted(
    {*_MAIN, *(n for names in _APART.values() for n in names)}
    | {f"<{tag}" for tag in "html head title body div section article main p h1 h2 h3 ul ol li table tr td blockquote nav header footer aside form".split()}
))}
_REMEMBERED = 200_000
_CELLS = 40_000


def _names(attributes: str) -> list[str]:
    """The words in an element's names. Those that pages run together, as in ``commentlist``,
    count as the telling words at their beginning and end."""
    out: list[str] = []
    for word in (p.lower() for p in _PART.findall(attributes)):
        told = [] if word in _JOINED else [n for n in _JOINED if word.startswith(n) or word.endswith(n)]
        out += told or [word]
    return out


class _Paths:
    """Tag paths as numbers; each remembers its names and its hashed vector."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.known: dict[tuple[int, str, str], int] = {}
        self.names: list[tuple[str, ...]] = [()]
        self.vectors = np.zeros((1024, _PATH), dtype=np.float32)

    def below(self, parent: int, tag: str, attributes: str) -> int:
        named = " ".join(_NAMED.findall(attributes)) if "=" in attributes else ""
        key = (parent, tag, named)
        if key not in self.known:
            self.known[key] = number = len(self.names)
            own = ("<" + tag, tag, *_names(named))
            self.names.append(self.names[parent] + own)
            if number == len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)])
            self.vectors[number] = self.vectors[parent]
            for name in own:
                shared = len(_COLUMNS) + crc32(name.encode()) % (_PATH - len(_COLUMNS))
                self.vectors[number, _COLUMNS.get(name, shared)] = 1
        return self.known[key]


class _WordBins(dict):
    def __missing__(self, word: str) -> int:
        self[word] = value = crc32(word.lower().encode("utf-8", "replace")) % _WORDS
        return value


class PageBlocks:
    """Cuts pages into blocks and describes them."""

    def __init__(self):
        self.paths, self.bins = _Paths(), _WordBins()

    def __reduce__(self):
        return PageBlocks, ()

    def cut(self, html: str) -> list[tuple[str, int, float]]:
        """Text, path and share of linked text of every block with text, in page order."""
        out: list[tuple[str, int, float]] = []
        pieces: list[str] = []
        stack: list[tuple[str, int]] = [("", 0)]
        at = linked = 0
        link = apart = False
        drawn = 0

        def flush() -> None:
            nonlocal linked
            if pieces:
                whole = "".join(pieces)
                if text := " ".join((unescape(whole) if "&" in whole else whole).split()):
                    out.append((text, stack[-1][1], min(linked / len(whole), 1.0)))
                pieces.clear()
            linked = 0

        for found in _MARKUP.finditer(html):
            start = found.start()
            if start > at:
                if drawn:
                    pieces.append(" " * apart)
                    apart = True
                pieces.append(html[at:start])
                linked += link * (start - at)
            at = found.end()
            if not found[3]:
                continue
            tag, closes, empty = found[3].lower(), bool(found[2]), _EMPTY.search(found[4]) is not None
            if tag in _DRAWN:
                apart = apart and drawn > closes
                drawn = max(0, drawn - 1) if closes else drawn + (not empty)
                continue
            if tag in _NOT_DRAWN:
                drawn = 0
            if tag in _INLINE or drawn:
                if tag == "a":
                    link = not closes and not empty
                elif tag == "br":
                    pieces.append(" ")
                continue
            flush()
            if closes:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
                continue
            if stack[-1][0] == "p":
                stack.pop()
            if within := _ENDS.get(tag):
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] in within:
                        break
                    if stack[k][0] == tag or tag in ("dt", "dd", "td", "th") and stack[k][0] in ("dt", "dd", "td", "th"):
                        del stack[k:]
                        break
            if tag not in _VOID and not empty:
                stack.append((tag, self.paths.below(stack[-1][1], tag, found[4])))
        pieces.append(html[at:])
        flush()
        return out

    def describe(self, blocks: list[tuple[str, int, float]]) -> np.ndarray:
        """A row of features for each block."""
        out = np.zeros((len(blocks), _SIZE), dtype=np.float32)
        if blocks:
            words = [b[0].split() for b in blocks]
            sizes = np.array([len(w) for w in words])
            owner = np.repeat(np.arange(len(blocks)), sizes)
            bins = np.fromiter((self.bins[x] for w in words for x in w), dtype=np.int64, count=int(sizes.sum()))
            counts = np.bincount(owner * _WORDS + bins, minlength=len(blocks) * _WORDS).reshape(-1, _WORDS)
            out[:, :_PATH] = self.paths.vectors[[b[1] for b in blocks]]
            out[:, _PATH : _PATH + _WORDS] = counts / np.sqrt(sizes)[:, None] / 4
            out[:, -4] = np.log1p(sizes) / 4
            out[:, -3] = [b[2] for b in blocks]
            out[:, -2] = [b[0][-1] in ".!?…:\"'”’" for b in blocks]
            out[:, -1] = 1
        return out

    def trim(self) -> None:
        """Forget what was remembered, once it is much; numbers of paths then start anew."""
        if len(self.paths.names) > _REMEMBERED // 10:
            self.paths.clear()
        if len(self.bins) > _REMEMBERED:
            self.bins.clear()


def _places(starts: np.ndarray, lengths: np.ndarray, back: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each sequence by step, forwards or backwards, and which steps it has."""
    step = np.arange(lengths.max())[:, None]
    inside = step < lengths
    return np.where(inside, starts + (lengths - 1 - step if back else step), 0), inside


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden states, cells and gates of every step of sequences (step, sequence, gate)."""
    steps, n, _ = inputs.shape
    hidden, cell = np.zeros((steps + 1, n, _HIDDEN), dtype=np.float32), np.zeros((steps + 1, n, _HIDDEN), dtype=np.float32)
    gates = np.empty_like(inputs)
    for t in range(steps):
        z = inputs[t] + hidden[t] @ recurrent
        gates[t, :, : 3 * _HIDDEN] = _sigmoid(z[:, : 3 * _HIDDEN])
        gates[t, :, 3 * _HIDDEN :] = np.tanh(z[:, 3 * _HIDDEN :])
        take, keep, show, new = np.split(gates[t], 4, axis=1)
        cell[t + 1] = keep * cell[t] + take * new
        hidden[t + 1] = show * np.tanh(cell[t + 1])
    return hidden, cell, gates


def _lstm_slopes(upper: np.ndarray, recurrent: np.ndarray, hidden: np.ndarray, cell: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the loss by the inputs and by the recurrent weights."""
    slopes, by_recurrent = np.empty_like(gates), np.zeros_like(recurrent)
    to_hidden = to_cell = np.zeros_like(hidden[0])
    for t in range(len(gates) - 1, -1, -1):
        take, keep, show, new = np.split(gates[t], 4, axis=1)
        out, shown = upper[t] + to_hidden, np.tanh(cell[t + 1])
        inner = to_cell + out * show * (1 - shown**2)
        parts = (inner * new * take * (1 - take), inner * cell[t] * keep * (1 - keep), out * shown * show * (1 - show), inner * take * (1 - new**2))
        slopes[t] = np.concatenate(parts, axis=1)
        by_recurrent += hidden[t].T @ slopes[t]
        to_hidden, to_cell = slopes[t] @ recurrent.T, inner * keep
    return slopes, by_recurrent


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 11):
        pick = np.random.default_rng(seed)
        draw = lambda *shape: (pick.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = [draw(_SIZE, 4 * _HIDDEN), draw(_HIDDEN, 4 * _HIDDEN), draw(_SIZE, 4 * _HIDDEN), draw(_HIDDEN, 4 * _HIDDEN), draw(2 * _HIDDEN + _SIZE)]

    def chances(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Chance that each block is main text. ``lengths`` gives the blocks of each page."""
        out = features @ self.weights[4][2 * _HIDDEN :]
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        inputs = features @ self.weights[0], features @ self.weights[2]
        at = 0
        while at < len(order):  # pages of like length side by side
            end = at + 1
            while end < len(order) and lengths[order[end]] * (end + 1 - at) <= _CELLS:
                end += 1
            own = order[at:end]
            for k in (0, 1):
                rows, inside = _places(starts[own], lengths[own], bool(k))
                hidden, _, _ = _lstm(inputs[k][rows], self.weights[2 * k + 1])
                out[rows[inside]] += (hidden[1:] @ self.weights[4][k * _HIDDEN : (k + 1) * _HIDDEN])[inside]
            at = end
        return _sigmoid(out)

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 12, batch: int = 48) -> None:
        """Learn from pages, each the features and the labels of its blocks (Adam)."""
        pick = np.random.default_rng(5)
        mean = [np.zeros_like(w) for w in self.weights]
        spread = [np.zeros_like(w) for w in self.weights]
        count = 0
        for _ in range(rounds):
            order = pick.permutation(len(pages))
            for at in range(0, len(order), batch):
                own = [pages[k] for k in order[at : at + batch]]
                features, labels = np.concatenate([p[0] for p in own]), np.concatenate([p[1] for p in own])
                count += 1
                for k, slope in enumerate(self._slopes(features, labels, np.array([len(p[1]) for p in own]))):
                    slope = slope + 1e-4 * self.weights[k]
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    spread[k] = 0.99 * spread[k] + 0.01 * slope**2
                    self.weights[k] -= 0.01 * (mean[k] / (1 - 0.9**count)) / (np.sqrt(spread[k] / (1 - 0.99**count)) + 1e-7)

    def _slopes(self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        starts = np.cumsum(lengths) - lengths
        out = features @ self.weights[4][2 * _HIDDEN :]
        runs = []
        for k in (0, 1):
            rows, inside = _places(starts, lengths, bool(k))
            found = _lstm((features @ self.weights[2 * k])[rows], self.weights[2 * k + 1])
            out[rows[inside]] += (found[0][1:] @ self.weights[4][k * _HIDDEN : (k + 1) * _HIDDEN])[inside]
            runs.append((rows, inside, found))
        miss = ((_sigmoid(out) - labels) / len(labels)).astype(np.float32)
        slopes: list[np.ndarray] = []
        last = [np.zeros(0)] * 2
        for k, (rows, inside, found) in enumerate(runs):
            by_step = np.where(inside, miss[rows], 0).astype(np.float32)
            last[k] = np.tensordot(by_step, found[0][1:], axes=([0, 1], [0, 1]))
            by_input, by_recurrent = _lstm_slopes(by_step[:, :, None] * self.weights[4][k * _HIDDEN : (k + 1) * _HIDDEN], self.weights[2 * k + 1], *found)
            slopes += [features[rows[inside]].T @ by_input[inside], by_recurrent]
        return [*slopes, np.concatenate([*last, features.T @ miss]).astype(np.float32)]


def _as_marked(cutter: PageBlocks, html: str) -> tuple[list[tuple[str, int, float]], np.ndarray] | None:
    """Blocks and labels of a page that marks its main text by ``article`` or ``main``."""
    blocks = cutter.cut(html)
    names = [set(cutter.paths.names[b[1]]) for b in blocks]
    main = np.array([bool({"<article", "<main"} & n) and not _FURNITURE & n for n in names], dtype=np.float32)
    return (blocks, main) if main.any() else None


def _laid_out(cutter: PageBlocks, texts: list[str], pick: np.random.Generator) -> tuple[list[tuple[str, int, float]], np.ndarray]:
    """A made page: texts in a random layout, with their labels."""
    some = lambda values: values[pick.integers(len(values))]
    below = cutter.paths.below
    blocks: list[tuple[str, int, float]] = []
    labels: list[float] = []

    def add(text: str, path: int, link: float, main: bool) -> None:
        if text := text.strip():
            blocks.append((text, path, link))
            labels.append(main)

    def words(least: int, most: int) -> str:
        text = some(texts).split(" ")
        at, n = pick.integers(len(text)), pick.integers(least, most + 1)
        return " ".join(text[at : at + n])

    def element(parent: int, tag: str, name: str) -> int:
        if pick.random() < 0.3 and tag == name:
            return below(parent, tag, "")
        other = some(["", "-wrapper", "-box", "-inner", " block", "-1", "-area", "-section", " site", "list", "right"])
        return below(parent, some(["div", "section", tag]), f'{some(["class", "id"])}="{name}{other}"')

    def menu(parent: int) -> None:
        """Links that only show by being links, under any element."""
        if pick.random() < 0.4:
            add(words(3, 12), below(parent, some(["p", "div", "center"]), "") if pick.random() < 0.6 else parent, pick.uniform(0.6, 1), False)
            return
        outer, inner = some([("ul", "li"), ("table", "td"), ("div", "div"), ("div", "p")])
        for _ in range(pick.integers(2, 9)):
            row = below(parent, outer, "")
            add(words(1, 4), below(below(row, "tr", "") if inner == "td" else row, inner, ""), 1.0, False)

    def apart(parent: int) -> None:
        if in_table or pick.random() < 0.25:
            menu(parent)
            return
        tag = some(list(_APART))
        path = element(parent, tag, some(_APART[tag]))
        kind = pick.random()
        if pick.random() < 0.3:
            add(words(1, 5), below(path, some(["h2", "h3", "h4"]), ""), 0.0, False)
        if tag == "section" and kind < 0.4:
            path = below(below(path, some(["ol", "ul"]), ""), "li", "")
        for _ in range(pick.integers(1, 7)):
            if kind < {"nav": 0.7, "aside": 0.35}.get(tag, 0) or kind > 0.9:
                add(words(1, 4), below(below(path, "ul", ""), "li", ""), 1.0, False)
            elif tag == "form":
                add(words(1, 4), below(path, some(["label", "button", "p"]), ""), 0.0, False)
            else:
                add(words(3, 60), below(path, "p", "") if kind < 0.6 else path, float(pick.random() < 0.2), False)
                if pick.random() < 0.5:
                    break

    in_table = pick.random() < 0.12  # parts are cells side by side
    root = below(0, "html", "")
    add(words(3, 12), below(below(root, "head", ""), "title", ""), 0.0, False)
    body = below(root, "body", "")
    if pick.random() < 0.4:
        body = below(body, "div", some(['id="page"', 'class="wrapper"', 'class="container"', ""]))
    if in_table:
        body = below(below(below(body, "table", ""), "tr", ""), "td", "")
    for _ in range(pick.integers(0, 5)):
        apart(body)
    path = body if in_table or pick.random() < 0.06 else element(body, some(["article", "main"]), some(_MAIN)) if pick.random() < 0.93 else below(body, "div", "")
    if pick.random() < 0.8:
        add(words(3, 14), below(path, some(["h1", "h2"]), ""), 0.0, True)
    for _ in range(pick.integers(1, 25)):
        kind = pick.random()
        if kind < 0.1:
            apart(path)
        elif kind < 0.15:
            add(words(2, 9), below(path, some(["h2", "h3"]), ""), 0.0, True)
        elif kind < 0.22:
            add(words(2, 30), below(below(path, some(["ul", "ol", "blockquote", "table"]), ""), some(["li", "p", "td"]), ""), float(pick.random() < 0.1), True)
        else:
            add(words(1, 12) if kind < 0.35 else some(texts), below(path, "p", "") if kind < 0.95 else path, pick.uniform(0, 0.3) * (pick.random() < 0.2), True)
    for _ in range(pick.integers(0, 5)):
        apart(path if pick.random() < 0.2 else body)
    return blocks, np.array(labels, dtype=np.float32)


def fit(pages: list[str], layouts: int = 3000) -> BlockLabeller:
    """Learn from the given pages and from ``layouts`` made ones that hold their texts."""
    cutter, pick, model = PageBlocks(), np.random.default_rng(3), BlockLabeller()
    texts = [b[0] for page in pages for b in cutter.cut(page)] or ["one two three four five six seven eight nine ten."]
    marked = [found for page in pages if (found := _as_marked(cutter, page))]
    made = [_laid_out(cutter, texts, pick) for _ in range(layouts)]
    model.fit([(cutter.describe(blocks), labels) for blocks, labels in [*marked, *made] if blocks])
    return model


def learn(pages: DataFrame, sample: int = 400, max_chars: int = 50_000) -> BlockLabeller:
    """Fit on about ``sample`` pages of up to ``max_chars`` characters, picked by a hash."""
    share = min(1.0, sample / max(pages.count(), 1))
    spread = F.pmod(F.xxhash64("page_id", "html"), F.lit(1_000_003)) / 1_000_003
    rows = pages.where((spread < share) & F.length("html").between(1, max_chars)).select("html").collect()
    return fit(sorted(r["html"] for r in rows))


def main_texts(cutter: PageBlocks, model: BlockLabeller, pages: list[str]) -> list[str]:
    cutter.trim()
    blocks = [cutter.cut(page) for page in pages]
    lengths = np.array([len(b) for b in blocks], dtype=np.int64)
    chances = model.chances(cutter.describe([b for page in blocks for b in page]), lengths)
    ends = np.cumsum(lengths)
    return [
        "\n".join([b[0] for b, chance in zip(page, chances[end - len(page) : end].tolist(), strict=True) if chance >= 0.5])
        for page, end in zip(blocks, ends.tolist(), strict=True)
    ]


def extract(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``, which has the
    columns page_id, url and html."""
    source = pages.select("page_id", "url", "html")
    kinds = {f.name: f.dataType.simpleString() for f in source.schema}
    cutter = PageBlocks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = main_texts(cutter, model, [(h or b"").decode("utf-8", "replace") for h in texts_of(batch, "html")])
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"]
                )

    return source.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read(spark, folder, "pages")
    return extract(pages, learn(pages))
