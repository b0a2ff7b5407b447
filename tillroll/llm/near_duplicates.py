"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct shingles (runs of ``shingle`` words; a shorter text is
one shingle). Documents with equal sets are one *text*; what follows looks at texts only, so
thousands of exact copies cost as much as one.

1. Of ``HASHES`` minima over a text's shingles, only two mixed bits are kept and packed
   into a signature. Full minima, several at a time, name the buckets of the candidate bands.
2. Texts that share a bucket are compared by counting equal bits of their signatures. The
   count is corrected for the chance that bits of unequal minima agree. Texts that may be
   alike, even if only through others, form a family.
3. Within each family, links are confirmed on the full sets.

A bucket or family of any size is dealt out as blocks of a bounded number of members, every
pair of blocks to a task of its own, and a task returns one row per member, not per pair.
So no pair is left out and none is written. The bands and the signatures each miss a pair
that is exactly at the threshold about once in ten thousand times, and more similar pairs far
more rarely.

Words are what ASCII white space parts, with A-Z in lower case. Texts that are null or have
no words, and rows without an id, are linked with nothing. Rows that repeat an id count as
copies of one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.tables import likely_among, read, texts_of
from tillroll.session import stable

HASHES = 256
_MISSED = 1e-4  # share of pairs at the threshold that no band may catch
_MOST_BANDS = 24
_BLOCK = 1000  # signatures compared with as many others in one go
_FAMILY_BLOCK, _FAMILY_SHINGLES = 400, 400_000  # whole texts, and their shingles, likewise
_PAIRS = 50_000
_KNOWN_WORDS = 300_000
_random = np.random.default_rng(20_240)
_MASKS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_FACTORS = _random.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_MIX = np.uint32(0x9E3779B1)
_STEPS = _random.integers(0, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def band_shape(similarity: float) -> tuple[int, int]:
    """Bands and minima per band: the most selective ones that still catch all but
    ``_MISSED`` of the pairs at ``similarity``."""
    shape = (_MOST_BANDS, 1)
    for rows in range(1, 17):
        bands = math.ceil(math.log(_MISSED) / math.log(1 - min(similarity, 0.999) ** rows))
        if bands <= _MOST_BANDS and bands * rows <= HASHES:
            shape = (bands, rows)
    return shape


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Shingles:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self, words: int):
        self.words, self._known = words, _WordHashes()

    def sets(self, texts: list[bytes | None]) -> Iterator[np.ndarray]:
        if len(self._known) > _KNOWN_WORDS:
            self._known.clear()
        for text in texts:
            words = (text or b"").lower().split()
            codes = np.fromiter(map(self._known.__getitem__, words), dtype=np.uint64, count=len(words))
            size = min(self.words, len(codes))
            if not size:
                yield codes
                continue
            sums = np.full(len(codes) - size + 1, size, dtype=np.uint64)
            for k in range(size):
                sums += _mixed(codes[k : len(codes) - size + 1 + k] * _STEPS[k])
            yield np.unique(_mixed(sums))


def set_key(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The ``HASHES`` minima of each non-empty set, a row each."""
    out = np.empty((len(sets), HASHES), dtype=np.uint32)
    at = 0
    while at < len(sets):  # runs of sets that fit the processor's cache
        end, size = at + 1, len(sets[at])
        while end < len(sets) and size + len(sets[end]) <= 50_000:
            size += len(sets[end])
            end += 1
        flat = (np.concatenate(sets[at:end]) >> np.uint64(32)).astype(np.uint32)
        sizes = np.array([len(s) for s in sets[at:end]])
        starts = np.cumsum(sizes) - sizes
        for k in range(HASHES):
            out[at:end, k] = np.minimum.reduceat((flat ^ _MASKS[k]) * _FACTORS[k], starts)
        at = end
    return out


def packed(minima: np.ndarray) -> np.ndarray:
    """Two bits of every minimum, four to a byte. They depend on the whole minimum: its own
    low bits agree for two shingles under all hashes or under none."""
    two = (minima * _MIX >> np.uint32(30)).astype(np.uint8).reshape(len(minima), HASHES // 4, 4)
    return two[:, :, 0] | two[:, :, 1] << 2 | two[:, :, 2] << 4 | two[:, :, 3] << 6


def buckets(minima: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """The bucket of each band: a hash of its number and its minima."""
    out = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(minima), 1))
    for k in range(rows):
        out = _mixed(out * _STEPS[k] + minima[:, k * bands : (k + 1) * bands])
    return out.view(np.int64)


def estimated(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity of signatures (rows of 64-bit words), corrected for chance: two bits of
    unequal minima agree once in four times."""
    apart = one ^ other
    apart = (apart | apart >> np.uint64(1)) & np.uint64(0x5555555555555555)
    equal = 1 - np.bitwise_count(apart).sum(axis=1, dtype=np.int64) / HASHES
    return (equal - 0.25) / 0.75


def possible(similarity: float) -> float:
    """The estimate that pairs of ``similarity`` reach but for four standard deviations."""
    equal = similarity + (1 - similarity) / 4
    return similarity - 4 * math.sqrt(equal * (1 - equal) / HASHES) / 0.75


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted batches cut anew, so that no group of equal keys is parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _merged(label: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The labels of all rows once ``one`` and ``other`` are linked pairwise: every row has the
    first row that it is linked with, directly or through others."""
    while (apart := label[one] != label[other]).any():
        one, other = one[apart], other[apart]
        np.minimum.at(label, np.maximum(label[one], label[other]), np.minimum(label[one], label[other]))
        while ((ahead := label[label]) != label).any():
            label = ahead
    return label


def _alike_by_signature(table: pa.Table, least: float) -> np.ndarray:
    """Labels of the rows, where rows of equal ``part`` are linked if their estimate is at
    least ``least``. Links are merged as they are found, so only ``_PAIRS`` pairs are held."""
    part = table["part"].to_numpy()
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint64).reshape(len(part), -1)
    first = np.searchsorted(part, part)
    label = np.arange(len(part))

    def compared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        apart = label[one] != label[other]
        one, other = one[apart], other[apart]
        alike = estimated(signature[one], signature[other]) >= least
        return _merged(label, one[alike], other[alike])

    # A crowd of copies is joined through its first row, which leaves few pairs to compare.
    for at in range(0, len(part), _PAIRS):
        rows = np.arange(at, min(at + _PAIRS, len(part)))
        label = compared(rows, first[rows])
    before = np.arange(len(part)) - first  # partners of each row: those before it in its part
    ends = np.cumsum(before)
    at = 0
    while at < len(part):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] - before[at] + _PAIRS, side="right")))
        n = before[at:end]
        one = np.repeat(np.arange(at, end), n)
        label = compared(one, np.arange(len(one)) - np.repeat(np.cumsum(n) - n, n) + first[one])
        at = end
    return label


def _alike_by_set(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Labels of sets, linked where their common shingles are ``percent`` of all theirs or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[shingle] > 1
    _, shingle = np.unique(shingle[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
        a, b = np.searchsorted(shingle, [low, low + 4096])
        grid = np.zeros((len(sets), int(shingle[b - 1]) - low + 1), dtype=np.float32)
        grid[owner[a:b], shingle[a:b] - low] = 1
        common += grid @ grid.T
    either = sizes[:, None] + sizes - common
    return _merged(np.arange(len(sets)), *np.nonzero(np.triu(100 * common >= percent * either, 1)))


def _links(table: pa.Table, rows: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """A link from each of ``rows`` to the first row of its group, where that is another."""
    other = rows != first
    ids = table["text_id"].combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows[other])), ids.take(pa.array(first[other]))], names=["one", "other"])


def profiles(docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """doc_id, n_shingles, set_key (null for none), signature and buckets of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = band_shape(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(shingle)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = list(shingles.sets(texts_of(batch, "text")))
                some = [s for s in sets if len(s)]
                low = minima(some)
                own, bands = iter(packed(low)), iter(buckets(low, *shape))
                rows = [(set_key(s), next(own).tobytes(), next(bands)) if len(s) else (None, None, None) for s in sets]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), pa.binary(), pa.list_(pa.int64())), strict=True)]
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), sizes, *columns], names=["doc_id", "n_shingles", "set_key", "signature", "buckets"]
                )

    schema = f"doc_id {kind}, n_shingles long, set_key binary, signature binary, buckets array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _in_blocks(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Each group cut into ``blocks`` blocks, every pair of blocks (and so every pair of
    members) meeting in one ``part``; rows of a part stand together in one partition."""
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    rows = rows.withColumn("blocks", blocks.cast("long")).withColumn("own", own)
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    part = F.xxhash64(group, F.least("own", "with"), F.greatest("own", "with"))
    return rows.withColumn("part", part).drop("blocks", "own", "with", group)


def families(texts: DataFrame, similarity: float) -> DataFrame:
    """node (a text_id) and component of texts that may be alike by their signatures."""
    kind = texts.schema["text_id"].dataType.simpleString()
    least = possible(similarity)
    bucketed = texts.select("text_id", F.explode("buckets").alias("bucket"))
    crowded = bucketed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = _in_blocks(bucketed.join(crowded, "bucket"), "bucket", F.ceil(F.col("n") / _BLOCK)).drop("n")
    members = members.join(texts.select("text_id", "signature"), "text_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "part"):
            yield _links(table, np.arange(len(table)), _alike_by_signature(table, least))

    grouped = members.repartition("part").sortWithinPartitions("part", "text_id")
    return components(grouped.mapInArrow(run, f"one {kind}, other {kind}"))


def confirmed(docs: DataFrame, texts: DataFrame, family: DataFrame, shingle: int, percent: int) -> DataFrame:
    """node and component of texts linked by their full sets."""
    kind = texts.schema["text_id"].dataType.simpleString()
    members = family.withColumnRenamed("node", "text_id").join(texts.select("text_id", "set_key", "n_shingles"), "text_id")
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("n") / _FAMILY_BLOCK, F.col("shingles") / _FAMILY_SHINGLES))
    members = members.drop("n_shingles").join(sizes, "component")
    rows = docs.select(F.col("doc_id").alias("text_id"), "text")
    whole = members.join(likely_among(rows, members, "text_id"), "text_id")  # few texts are shuffled
    whole = _in_blocks(whole, "component", blocks).drop("n", "shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(shingle)
        for table in _whole_groups(batches, "part"):
            part = table["part"].to_numpy()
            keys = table["set_key"].to_pylist()
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            rows, first = [], []
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(part)], strict=True):
                texts = table["text"].slice(a, b - a).cast(pa.binary()).to_pylist()
                sets = {}
                for k, found in enumerate(shingles.sets(texts), a):
                    if set_key(found) == keys[k]:  # else another row that has the same id
                        sets[k] = found
                if len(sets) > 1:
                    own = np.array(list(sets))
                    rows.append(own)
                    first.append(own[_alike_by_set(list(sets.values()), percent)])
            if rows:
                yield _links(table, np.concatenate(rows), np.concatenate(first))

    grouped = whole.repartition("part").sortWithinPartitions("part", "text_id")
    return components(grouped.mapInArrow(run, f"one {kind}, other {kind}"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id and text): doc_id, n_shingles,
    component_id (the smallest doc_id that it is linked with, directly or through others)
    and kept (whether that is its own). Documents are linked when at least ``percent`` in a
    hundred of their distinct shingles are common to both."""
    profile = stable(profiles(docs, shingle, percent / 100))
    texts = (
        profile.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("text_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("buckets").alias("buckets"))
    )
    texts = stable(texts)
    linked = confirmed(docs, texts, families(texts, percent / 100), shingle, percent)
    groups = texts.select("set_key", F.col("text_id").alias("node")).join(linked, "node", "left")
    groups = groups.select("set_key", F.coalesce("component", "node").alias("component"))
    named = profile.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def remove_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that have a near copy of smaller doc_id in their
    group, columns unchanged. Of rows with equal id and text, one stays."""
    gone = near_duplicates(docs, shingle, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to: three-word shingles, of
    which 85 in a hundred are common."""
    return near_duplicates(read(spark, folder, "documents"), shingle=3, percent=85)
