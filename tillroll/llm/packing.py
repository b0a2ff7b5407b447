"""Packing tokenised documents into training sequences of a fixed window.

Each document is cut at every full window; what is left of it is a shorter piece. Only the
histogram of piece lengths, at most one row per length, reaches the driver. There, shallow
combinations of lengths that fill a window are enumerated, non-negative least squares
solves how often to repeat each against the histogram, the counts are rounded down to what
is there, and the residual is packed greedily, the longest piece first and always with the
longest that still fits. Pieces then find their places by their rank among equal lengths,
so the plan stays small at any corpus size.

Every document ends with ``end_id``; a null or empty text is that id alone. Pieces of one
sequence stand without gaps from offset 0.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import byte_pairs
from tillroll.llm.tables import read, texts_of, written

_PIECE = "start long, length long, ids_crc32 long, doc_tokens long"
_BUCKET_ROWS, _BUCKET_TOKENS = 100_000, 4_000_000  # pieces ranked by one task, which hold their ids


def token_pieces(
    docs: DataFrame, vocabulary: str, window: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text", ids: bool = False
) -> DataFrame:
    """The pieces of every document: start, length, the crc32 of their ids as little-endian
    32-bit numbers, the document's tokens, and with ``ids`` those bytes themselves."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs.load(vocabulary)

        def pieces(rows: list[int], tokens: bytes, row: int, out: dict[str, list]) -> None:
            for at in range(0, len(tokens), 4 * window):
                part = tokens[at : at + 4 * window]
                rows.append(row)
                for name, value in (("start", at // 4), ("length", len(part) // 4), ("ids_crc32", zlib.crc32(part)), ("doc_tokens", len(tokens) // 4)):
                    out[name].append(value)
                if ids:
                    out["ids"].append(part)

        for batch in batches:
            rows: list[int] = []
            out: dict[str, list] = {n: [] for n in ("start", "length", "ids_crc32", "doc_tokens")} | ({"ids": []} if ids else {})
            row, tokens = 0, []
            for owners, group in byte_pairs.in_groups(texts_of(batch, "text")):
                for k, encoded in zip(owners, pairs.encode(group), strict=True):
                    if k != row:
                        pieces(rows, b"".join(tokens) + end, row, out)
                        row, tokens = k, []
                    tokens.append(encoded)
            if batch.num_rows:
                pieces(rows, b"".join(tokens) + end, row, out)
                columns = [pa.array(v, pa.binary() if n == "ids" else pa.int64()) for n, v in out.items()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *columns], names=["doc_id", *out])

    return source.mapInArrow(run, f"doc_id {kind}, {_PIECE}" + ", ids binary" * ids)


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Up to four of the given lengths that fill a window exactly, longest first and zeros
    for none: every pair, and for each first length the splits of the rest at fixed shares."""
    there = np.zeros(window + 1, dtype=bool)
    there[lengths] = True
    there[0] = True
    found = []
    rest = window - lengths
    found.append(np.stack([lengths, rest, 0 * rest, 0 * rest], axis=1))
    for share in np.arange(1, 16) / 32:
        second = (rest * share).astype(np.int64)
        found.append(np.stack([lengths, rest - second, second, 0 * rest], axis=1))
        third = second // 2
        found.append(np.stack([lengths, rest - second, second - third, third], axis=1))
    table = -np.sort(-np.concatenate(found), axis=1)
    return np.unique(table[there[table].all(axis=1) & (table.sum(axis=1) == window)], axis=0)


def repeat_counts(table: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: how often each combination repeats so that the lengths
    used come closest to the histogram (accelerated projected gradient)."""
    rows, columns = table.ravel(), np.repeat(np.arange(len(table)), table.shape[1])
    rows, columns = rows[rows > 0], columns[rows > 0]
    uses = np.bincount(rows, minlength=len(histogram))
    step = 1 / max((np.bincount(columns, weights=uses[rows].astype(float))).max(), 1)
    x = ahead = np.zeros(len(table))
    pace = 1.0
    for _ in range(rounds):
        miss = histogram - np.bincount(rows, weights=ahead[columns], minlength=len(histogram))
        new = np.maximum(ahead + step * np.bincount(columns, weights=miss[rows], minlength=len(table)), 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = new + (pace - 1) / faster * (new - x)
        x, pace = new, faster
    return x


def plan(histogram: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, as rows (length, first rank, pieces, first sequence, offset):
    the pieces of that length from that rank on go to one sequence each."""
    left = histogram.copy()
    taken = np.zeros_like(left)
    rows: list[tuple[int, int, int, int, int]] = []
    sequence = 0

    def repeat(lengths: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for n in lengths:
            rows.append((n, int(taken[n]), times, sequence, offset))
            taken[n] += times
            left[n] -= times
            offset += n
        sequence += times

    if left[window]:
        repeat([window], int(left[window]))
    lengths = np.flatnonzero(left)
    table = combinations(lengths, window) if len(lengths) else np.zeros((0, 4), dtype=np.int64)
    if len(table):
        counts = np.floor(repeat_counts(table, left.astype(float)) + 0.01).astype(np.int64)
        for k in np.argsort(-counts, kind="stable"):
            if not counts[k]:
                break
            combination = [int(n) for n in table[k] if n]
            times = min(counts[k], *(left[n] // combination.count(n) for n in combination))
            if times:
                repeat(combination, int(times))
    while left.any():
        sequence_, gap, there = [], window, left.copy()
        while gap and len(fits := np.flatnonzero(there[: gap + 1])):
            sequence_.append(int(fits[-1]))
            there[fits[-1]] -= 1
            gap -= int(fits[-1])
        repeat(sequence_, int(min(left[n] // sequence_.count(n) for n in sequence_)))
    return rows


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """The pieces with the sequence and offset that each goes to. ``pieces`` is read several
    times, so it should be stored."""
    spark = pieces.sparkSession
    histogram = np.zeros(window + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    places = spark.createDataFrame(
        plan(histogram, window), "length long, first_rank long, pieces long, first_sequence long, offset long"
    )
    # A frequent length is ranked in several buckets, whose sizes then give their offsets.
    rows = np.minimum(_BUCKET_ROWS, _BUCKET_TOKENS // np.maximum(np.arange(window + 1), 1) + 1)
    buckets = F.lit([int(n) for n in histogram // rows + 1])
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.get(buckets, F.col("length").cast("int"))))
    sizes = dealt.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start")) - 1)
    ranked = ranked.join(sizes, ["length", "bucket"]).withColumn("rank", F.col("rank") + F.col("before"))
    here = (F.col("p.length") == F.col("r.length")) & F.col("rank").between(F.col("first_rank"), F.col("first_rank") + F.col("pieces") - 1)
    return ranked.alias("r").join(F.broadcast(places.alias("p")), here).select(
        *(F.col(f"r.{c}") for c in pieces.columns),
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 2048, ids: bool = True) -> DataFrame:
    """Cut, tokenise and pack the texts of ``docs``. The column ``ids`` holds each piece's
    tokens as little-endian 32-bit numbers, so that a sequence is the ids of its pieces in
    order of offset; without ``ids`` only the places are returned."""
    return pack(written(token_pieces(docs, vocabulary, window, ids=ids)), window)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens, and the crc32
    of the ids that stand there. ``tokenizers`` is the folder of vocabulary files, by default
    ``$TOKENIZER_DIR``."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    packed = pack_documents(read(spark, folder, "documents"), path)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
