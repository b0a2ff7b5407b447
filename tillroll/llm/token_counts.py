"""Token counts of whole texts under a public byte-level BPE vocabulary.

A null text counts as empty; an empty text has no tokens. No begin, end or padding tokens
are added and nothing is truncated.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_pairs
from tillroll.llm.tables import read, texts_of


def count_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row. ``vocabulary`` is the path of a
    tokenizers JSON file that every executor can read."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs.load(vocabulary)
        for batch in batches:
            texts = texts_of(batch, "text")
            counts = np.zeros(len(texts), dtype=np.int64)
            for owners, group in byte_pairs.in_groups(texts):
                for k, ids in zip(owners, pairs.encode(group), strict=True):
                    counts[k] += len(ids) // 4
            sizes = pa.array([len(t or b"") for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"])

    return source.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.
    ``tokenizers`` is the folder of vocabulary files, by default ``$TOKENIZER_DIR``."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    counts = count_tokens(read(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
