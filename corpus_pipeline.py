"""From raw documents to packed training sequences.

Toxic documents go first, then poorly written ones, then all but one of each group of near
copies, then those that hold benchmark passages. What is left is packed into windows of 2048
tokens. Every stage takes the session, the documents that the stage before kept and the
folder of stored tables; all but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import contamination, near_duplicates, packing, quality, toxicity
from tillroll.llm.tables import fold, read
from tillroll.session import output_dir


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels to learn from; a fifth is left out, so that accuracy can be measured."""
    return read(spark, folder, "labels").where(fold("doc_id", 5) != 0)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.remove_toxic(docs, toxicity.learn(read(spark, folder, "documents"), _labels(spark, folder)))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.remove_poor(docs, quality.learn(read(spark, folder, "documents"), _labels(spark, folder)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return contamination.remove_contaminated(docs, read(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents, each to what the one before has written."""
    docs = read(spark, folder, "documents")
    path = output_dir(spark, f"corpus/{spark.sparkContext.applicationId}-{os.urandom(6).hex()}")
    for name, stage in STAGES:
        written = f"{path}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
