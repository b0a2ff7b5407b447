"""Benchmark decontamination: suffix arrays of the training text, searched for every
benchmark suffix.

Each task holds a shard of documents as word numbers, sorts the shard's suffixes and
binary-searches the benchmark's suffixes in that order. The matching ranges are the places
where a benchmark window of ``window`` words occurs verbatim; neighbouring windows of one
item join into the longest match. Words outside the benchmark's vocabulary cannot match, so
only stretches of known words enter the suffix array. Nothing is shuffled.

Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters. An item
shorter than the window is one window; an item without words matches nothing. Null and
empty texts have no words. Items are told apart by id; repeated items count once, and an
item without an id marks words but is not listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import keep_rows, read, texts_of
from tillroll.session import stable

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_SHARD_BYTES = 8_000_000
_BLOCK_CHARS = 4_000_000


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_TO_WORDS).split() if text else []


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start+1, ... for each start, ``counts`` numbers each, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class BenchmarkSuffixes:
    """The benchmark's distinct windows, each the head of a suffix, and their places."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.window = window
        ids: dict[bytes, set[str]] = {}
        for item_id, text in items:
            if words := words_of(text):
                ids.setdefault(b" ".join(words), set()).update([] if item_id is None else [item_id])
        self.ids = [sorted(x) for x in ids.values()]
        texts = [text.split() for text in ids]
        self.vocabulary = {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(texts)), 1)}
        # The items' words end to end, each item followed by as many zeros as a window has words.
        sizes = np.array([len(words) for words in texts], dtype=np.int64)
        begins = np.cumsum(sizes + window) - sizes - window
        self.text = np.zeros(int((sizes + window).sum()) + window, dtype=np.int32)
        codes = map(self.vocabulary.__getitem__, chain.from_iterable(texts))
        self.text[_ranges(begins, sizes)] = np.fromiter(codes, dtype=np.int32, count=int(sizes.sum()))
        # Equal windows are one; its places stand side by side.
        n = np.maximum(sizes - window + 1, 1)
        starts = _ranges(begins, n)
        rank = _ranks(self.text, window)[starts]
        order = np.argsort(rank, kind="stable")
        self.first_place = np.flatnonzero(np.diff(rank[order], prepend=-1))
        self.n_places = np.diff(self.first_place, append=len(order))
        self.place_item = np.repeat(np.arange(len(texts)), n)[order].astype(np.int32)
        self.place_at = (starts - np.repeat(begins, n))[order].astype(np.int32)
        self.starts = starts[order][self.first_place]
        self.lengths = np.minimum(sizes, window)[self.place_item[self.first_place]]

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window number and position of every occurrence in ``codes``, where 0 is a word
        outside the vocabulary or a document's end; the last code is 0."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.lengths):
            return none, none
        gaps = np.flatnonzero(codes == 0)
        starts = np.concatenate([[0], gaps[:-1] + 1])
        known = gaps - starts >= self.lengths.min()
        if not known.any():
            return none, none
        at = _ranges(starts[known], gaps[known] - starts[known] + 1)  # each stretch with its 0
        text = np.concatenate([codes[at], np.zeros(self.window, dtype=np.int64)])
        order = _suffix_array(text, self.window)
        low = np.zeros(len(self.lengths), dtype=np.int64)
        high = np.full(len(self.lengths), len(order))
        for depth in range(self.window):
            alive = np.flatnonzero((depth < self.lengths) & (low < high))
            if not len(alive):
                break
            word, lo, hi = self.text[self.starts[alive] + depth], low[alive], high[alive]
            low[alive] = _bisect(text, order, depth, word, lo, hi)
            high[alive] = _bisect(text, order, depth, word + 1, lo, hi)
        counts = np.maximum(high - low, 0)
        found = order[_ranges(low, counts)]
        return np.repeat(np.arange(len(counts)), counts), at[found]


def _ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Numbers that order the positions of ``text`` by their next ``depth`` codes (prefix
    doubling); positions with the same codes have the same number."""
    rank, known = text.astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        ahead = np.concatenate([rank[step:], np.zeros(step, dtype=np.int64)])
        rank = np.unique(rank * (ahead.max() + 1) + ahead, return_inverse=True)[1]
        known += step
    return rank


def _suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    return np.argsort(_ranks(text, depth), kind="stable")


def _bisect(
    text: np.ndarray, order: np.ndarray, depth: int, word: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """For each search, the first place in order[low:high] whose code at ``depth`` is at
    least ``word``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        less = text[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(text) - 1)] < word
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


_RESULT = (
    "n_words long, spans array<struct<first:long,last:long>>, item_ids array<string>, "
    "longest_words long, longest_at long, longest_item string"
)


def _search(index: BenchmarkSuffixes, texts: list[bytes | None]) -> list[dict]:
    """Matches of each text of one shard."""
    words = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    stream = chain.from_iterable(chain(w, (b"",)) for w in words)
    codes = np.fromiter(map(index.vocabulary.get, stream, repeat(0)), dtype=np.int64, count=int(sizes.sum()) + len(sizes))
    out = [
        {"n_words": int(n), "spans": [], "item_ids": [], "longest_words": 0, "longest_at": None, "longest_item": None}
        for n in sizes
    ]
    window, at = index.occurrences(codes)
    if not len(at):
        return out
    first, last = at, at + index.lengths[window] - 1
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.concatenate([[True], first[1:] > last[:-1]])
    ends = last[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(last) - 1]])]
    for a, b in zip(first[new].tolist(), ends.tolist(), strict=True):
        doc = int(np.searchsorted(starts, a, side="right")) - 1
        out[doc]["spans"].append({"first": a - int(starts[doc]), "last": b - int(starts[doc])})

    # Windows of one item on one diagonal, side by side, make one verbatim match.
    n = index.n_places[window]
    place = _ranges(index.first_place[window], n)
    item, offset = index.place_item[place], index.place_at[place]
    at, length = np.repeat(at, n), np.repeat(index.lengths[window], n)
    order = np.lexsort((at, at - offset, item))
    item, at, length, diagonal = item[order], at[order], length[order], (at - offset)[order]
    new = np.concatenate([[True], (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(at) != 1)])
    heads = np.flatnonzero(new)
    tails = np.concatenate([heads[1:] - 1, [len(at) - 1]])
    docs = np.searchsorted(starts, at[heads], side="right") - 1
    found: dict[int, set[int]] = {}
    for doc, k, a, size in zip(docs.tolist(), item[heads].tolist(), at[heads].tolist(), (at[tails] - at[heads] + length[tails]).tolist(), strict=True):
        found.setdefault(doc, set()).add(k)
        if size > out[doc]["longest_words"]:
            names = index.ids[k]
            out[doc] |= {"longest_words": size, "longest_at": a - int(starts[doc]), "longest_item": names[0] if names else None}
    for doc, items in found.items():
        out[doc]["item_ids"] = sorted({x for k in items for x in index.ids[k]})
    return out


def _shards(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    shard: list[bytes | None] = []
    size = 0
    for text in texts:
        shard.append(text)
        size += len(text or b"")
        if size >= _SHARD_BYTES:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def benchmark_blocks(items: DataFrame, item_id: str, text: str, window: int, block_chars: int) -> Iterator[BenchmarkSuffixes]:
    """The benchmark in blocks of about ``block_chars`` characters, one after another, so that
    what the driver and a task hold of it is bounded; a usual benchmark is one block."""
    rows = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    for k in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        yield BenchmarkSuffixes([tuple(r) for r in block.collect()], window)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, which tells rows apart whatever their ids."""
    return stable(docs.withColumn("_row", F.monotonically_increasing_id()))


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    block_chars: int = _BLOCK_CHARS,
) -> DataFrame:
    """One row per document: its id, n_words, the word spans inside any benchmark window
    (``spans``, merged, from word ``first`` to ``last``), n_hit (words in them), the sorted
    ``item_ids`` with an occurring window, and the longest verbatim match (words, position
    and item)."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = benchmark_blocks(items, item_id, item_text, window, block_chars)
    return _matches(source, next(blocks), blocks, "doc_id").withColumn("n_hit", _covered("spans"))


def _covered(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def _joined(spans: Column) -> Column:
    """Spans in order, those that overlap as one."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], s["last"]).alias("last"))
        apart = (F.size(done) == 0) | (F.get(done, F.size(done) - 1)["last"] < s["first"])
        return F.when(apart, F.concat(done, F.array(s))).otherwise(F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<first:long,last:long>>"), add)


def _matches(source: DataFrame, first: BenchmarkSuffixes, others: Iterator[BenchmarkSuffixes], key: str) -> DataFrame:
    """What :func:`_search` finds in each row. What several blocks find is put together by row."""
    second = next(others, None)
    if second is None:
        return _scan(source, first, key)
    rows = source if key == "_row" else _numbered(source)
    found = [stable(_scan(rows, index, "_row")) for index in chain([first, second], others)]
    longest = F.max_by(F.struct("longest_words", "longest_at", "longest_item"), "longest_words").alias("longest")
    result = reduce(DataFrame.unionByName, found).groupBy("_row").agg(
        F.max("n_words").alias("n_words"),
        _joined(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        longest,
    ).select("_row", "n_words", "spans", "item_ids", "longest.*")
    return result if key == "_row" else rows.select("_row", key).join(result, "_row").drop("_row")


def _scan(source: DataFrame, index: BenchmarkSuffixes, key: str) -> DataFrame:
    kind = source.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for shard in _shards(texts_of(batch, "text")):
                rows = _search(index, shard)
                ids = batch.column(key).slice(done, len(rows))
                done += len(rows)
                columns = [pa.array([r[c] for r in rows], type=t) for c, t in _TYPES.items()]
                yield pa.RecordBatch.from_arrays([ids, *columns], names=[key, *_TYPES])

    return source.select(key, "text").mapInArrow(run, f"{key} {kind}, {_RESULT}")


_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])
_TYPES = {
    "n_words": pa.int64(), "spans": pa.list_(_SPAN), "item_ids": pa.list_(pa.string()),
    "longest_words": pa.int64(), "longest_at": pa.int64(), "longest_item": pa.string(),
}


def contaminated(n_hit, n_words):
    """Whether at least one word in twenty is benchmark text; for numbers and columns."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, block_chars: int = _BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` (column text) that are not contaminated, columns unchanged. Every
    row is judged by itself. With a benchmark of one block the rows are filtered where they
    are; hits of several blocks must first meet by row."""
    blocks = benchmark_blocks(items, "item_id", "text", window, block_chars)
    index = next(blocks)
    second = next(blocks, None)
    if second is not None:
        rows = _numbered(docs)
        found = _matches(rows, index, chain([second], blocks), "_row")
        bad = found.where(contaminated(_covered("spans"), F.col("n_words"))).select("_row")
        return rows.join(bad, "_row", "left_anti").select(docs.columns)

    def clean(texts: list[bytes | None]) -> list[bool]:
        rows = [row for shard in _shards(texts) for row in _search(index, shard)]
        hits = [sum(s["last"] - s["first"] + 1 for s in r["spans"]) for r in rows]
        return [not contaminated(h, r["n_words"]) for h, r in zip(hits, rows, strict=True)]

    return keep_rows(docs, "text", clean)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and whether that is too much."""
    found = benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "longest_words",
        "longest_at",
        "longest_item",
    )
