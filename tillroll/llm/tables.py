"""Reading the corpus tables, bounded labelled samples, and row filters by text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import output_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(rows: DataFrame) -> DataFrame:
    """The rows stored as Parquet in the session's output folder and read back. Unlike a
    checkpoint, that lets each reader load only the columns that it needs."""
    spark = rows.sparkSession
    path = output_dir(spark, f"corpus/{spark.sparkContext.applicationId}-{uuid4().hex}")
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def fold(key: str, folds: int) -> Column:
    """Stable fold number of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The UTF-8 bytes of a text column."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def spread_sample(rows: DataFrame, stratum: str, key: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each stratum (all of a smaller one), picked by a hash
    of ``key``: the same rows on every run, without sorting any stratum. Rows without a
    stratum are left out."""
    rows = rows.where(F.col(stratum).isNotNull())
    counts = rows.groupBy(stratum).count().collect()
    if not counts:
        return rows
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(stratum) == row[stratum], per_stratum / row["count"]).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_003)) / 1_000_003 < share)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int
) -> tuple[list[str], np.ndarray]:
    """A bounded training sample: about ``per_class`` labelled rows of each class whose
    text has 1 to ``max_chars`` characters, in order of doc_id. Only the sampled labels are
    broadcast, so the texts are not shuffled."""
    chosen = spread_sample(labels.select("doc_id", label), label, "doc_id", per_class)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where(F.length("text").between(1, max_chars))
        .collect()
    )
    rows.sort(key=lambda r: r["doc_id"])
    return [r["text"] for r in rows], np.array([r[label] for r in rows], dtype=np.float64)


def likely_among(rows: DataFrame, wanted: DataFrame, key: str, bits: int = 26) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and a few others whose hash is. The hashes are
    a bitmap of at most ``2 ** bits`` bits (8 MB), which is broadcast; so a join that follows
    need not shuffle the other rows."""
    place = F.pmod(F.xxhash64(key), F.lit(1 << bits)) + 1
    bitmap = wanted.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("_bucket"))
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)


def slices_by_size(batch: pa.RecordBatch, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``limit`` bytes in all, at least one row each."""
    rows = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def keep_rows(docs: DataFrame, text: str, keep: Callable[[list[bytes | None]], np.ndarray]) -> DataFrame:
    """The rows whose text ``keep`` approves, with all their columns and without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch):
                yield part.filter(pa.array(np.asarray(keep(texts_of(part, text)), dtype=bool)))

    return docs.mapInArrow(run, docs.schema)
