"""Resampling documents towards a target distribution.

Documents are drawn so that their word n-grams come to resemble those of a target corpus. Every
n-gram falls into one of ``buckets`` buckets by its CRC-32. A bucket's gain is the logarithm of
how much more frequent it is in the target than in the documents; a document's weight is the sum
of its n-grams' gains. Weights plus Gumbel noise, fixed by seed and doc_id, give scores whose
highest share is a sample without replacement in proportion to the weights.

A text is scanned once: its words, parted by one space, run through one CRC that is noted after
every word. The CRC of any n-gram follows from those before and after it, since appending n
bytes is a linear map over GF(2) of the CRC before them, which one exclusive-or cancels.

Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters. Null texts have
none. Documents with fewer than ``least_words`` words, and rows without an id, are never drawn;
rows that repeat an id are scored one by one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.contamination import words_of
from tillroll.llm.tables import read, slices_by_size, texts_of
from tillroll.session import stable


def _appended(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit numbers, given by its values for each of their four bytes."""
    return tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]


def _zero_bytes() -> np.ndarray:
    """What 1, 2, 4, ... appended zero bytes do to a CRC."""
    numbers = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    one = np.array([[zlib.crc32(b"\0", int(x)) ^ zlib.crc32(b"\0") for x in row] for row in numbers], dtype=np.uint32)
    return np.stack(list(accumulate(range(31), lambda tables, _: _appended(tables, tables), initial=one)))


_ZERO_BYTES = _zero_bytes()
_SPACE = np.uint32(zlib.crc32(b" "))


def shifted(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRCs' share in those of texts that go on for ``sizes`` more bytes."""
    for power in range(int(sizes.max(initial=0)).bit_length()):
        crcs = np.where(sizes >> power & 1, _appended(_ZERO_BYTES[power], crcs), crcs)
    return crcs


def ngram_crcs(texts: list[bytes | None], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1 to ``longest``: the CRC-32 of every n-gram of the texts, and how many each text has."""
    words = [words_of(t) for t in texts]
    flat = [w for text in words for w in text]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    after = np.fromiter(
        accumulate(flat, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0), dtype=np.uint32, count=len(flat) + 1
    )
    before = _appended(_ZERO_BYTES[0], after[:-1]) ^ _SPACE  # with the space that follows
    ends = np.cumsum(np.fromiter(map(len, flat), dtype=np.int64, count=len(flat)) + 1)
    starts = np.concatenate([[0], ends[:-1]]) + 1 if len(flat) else ends
    last = np.repeat(np.cumsum(sizes), sizes)
    for n in range(1, longest + 1):
        at = np.flatnonzero(np.arange(len(flat)) + n <= last)
        end = at + n - 1
        yield after[end + 1] ^ shifted(before[at], ends[end] - starts[at]), np.maximum(sizes - n + 1, 0)


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices_by_size(batch):
                for crcs, _ in ngram_crcs(texts_of(part, "text"), longest):
                    counts += np.bincount(crcs % buckets, minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's frequency in the target over that in the
    documents, each count raised by one, rounded down."""
    size, docs_size, target_size = len(docs), float(docs.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (docs_size + size) / ((s + 1) * (target_size + size))))
        for s, t in zip(docs.tolist(), target.tolist(), strict=True)
    ], dtype=np.int64)


def weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features (its n-grams) and weight of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch):
                n_words = None
                features = weight = np.zeros(part.num_rows, dtype=np.int64)
                for crcs, sizes in ngram_crcs(texts_of(part, "text"), longest):
                    n_words = sizes if n_words is None else n_words
                    total = np.concatenate([[0], np.cumsum(gains[crcs % len(gains)])])
                    ends = np.cumsum(sizes)
                    features, weight = features + sizes, weight + total[ends] - total[ends - sizes]
                columns = [pa.array(c) for c in (n_words, features, weight)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def _ranked(rows: DataFrame) -> DataFrame:
    """``rank`` 1, 2, 3, ... by descending score and then doc_id. Rows are sorted in ranges; the
    ranges' sizes, one row each, say where every range begins."""
    place = F.monotonically_increasing_id()  # the range in the upper bits, the row in the lower 33
    rows = stable(rows.orderBy(F.desc("score"), "doc_id").withColumn("place", place))
    rows = rows.withColumn("range", F.shiftright("place", 33))
    sizes = rows.groupBy("range").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begins"))
    rank = F.col("begins") + F.col("place") - F.shiftleft("range", 33) + 1
    return rows.join(F.broadcast(begins), "range").withColumn("rank", rank).drop("range", "begins", "place")


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id and text): doc_id, n_words, n_features,
    weight, score, and the rank among those drawn, ``percent`` in a hundred of the documents
    that are long enough; null if it is not drawn. ``target`` has a column text."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stable(weights(docs, gains, longest).withColumn("score", F.col("weight") + noise))
    able = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    drawn = scored.where(able).count() * percent // 100
    ranked = _ranked(scored.where(able)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns."""
    drawn = importance_ranks(docs, target, percent, longest).where(F.col("rank").isNotNull()).select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return importance_ranks(read(spark, folder, "documents"), read(spark, folder, "benchmark"), longest=1)
