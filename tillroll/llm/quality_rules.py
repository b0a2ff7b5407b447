"""Quality rules for texts, in Spark expressions alone.

Two kinds of rules decide whether a document stays:

* Its own text: too few words, or too many of them in three-word windows that the text repeats.
* The other documents of its host: menus, notices and templates are lines that many documents
  of one host share. Lines are normalised (lower case, digits as 0, white space as one space)
  and hashed; a line in more than ``most_documents`` distinct documents of a host is common
  there. A document that common lines make up by more than half is depleted and goes.

Words are what ASCII white space parts. Null texts are empty; rows without a host form one
host. Rows that repeat an id count as one document; rows without an id count for no line and
are judged by their own text alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
_WINDOW = 3


def _lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def text_rules(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words inside a three-word window that the text holds twice or more) and
    base_failed: fewer than ``least_words`` words, or more than ``most_repeated`` in a hundred
    of them repeated."""
    text = F.coalesce("text", F.lit(""))
    own = docs.select(
        "doc_id",
        F.array_remove(F.split(text, _SPACE), "").alias("words"),
        F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        _lines(text).alias("lines"),
    )
    # Equal windows become neighbours once sorted; their places, sorted again, tell what they cover.
    starts = F.slice("words", 1, F.greatest(F.size("words") - _WINDOW + 1, F.lit(0)))
    window = F.transform(starts, lambda word, at: F.struct(
        F.xxhash64(word, *(F.get("words", at + k) for k in range(1, _WINDOW))).alias("hash"), at.alias("at")))
    own = own.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(window).alias("windows"),
    )

    def beside(at: Column) -> Column:
        return F.get("windows", at)["hash"]

    repeated = F.filter("windows", lambda w, at: w["hash"].eqNullSafe(beside(at - 1)) | w["hash"].eqNullSafe(beside(at + 1)))
    own = own.withColumn("windows", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    covered = F.transform("windows", lambda start, at: F.least(F.coalesce(F.get("windows", at + 1) - start, F.lit(_WINDOW)), F.lit(_WINDOW)))
    own = own.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda n, more: n + more)).drop("windows")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return own.withColumn("base_failed", failed)


def _line_key(host: Column, line: Column) -> Column:
    return F.xxhash64(host, F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]", "0"), _SPACE, " ")))


def document_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document and distinct line: doc_id, line (a hash of host and line) and the
    characters that the line takes there."""
    named = docs.where(F.col("doc_id").isNotNull())
    lines = named.select("doc_id", F.col(host).alias("host"), F.explode(_lines(F.col("text"))).alias("line"))
    lines = lines.select("doc_id", _line_key(F.col("host"), F.col("line")).alias("line"), F.length("line").alias("chars"))
    return lines.groupBy("doc_id", "line").agg(F.sum("chars").alias("chars"))


def common_lines(lines: DataFrame, most_documents: int) -> DataFrame:
    """The lines that more than ``most_documents`` documents of their host hold."""
    return lines.groupBy("line").agg(F.count("*").alias("documents")).where(F.col("documents") > most_documents)


def line_shares(docs: DataFrame, host: str = "source", most_documents: int = 50) -> DataFrame:
    """doc_id, its characters in lines (``line_chars``) and those in common lines
    (``common_chars``), for every document that holds a common line."""
    lines = document_lines(docs, host)
    found = lines.join(common_lines(lines, most_documents), "line", "left")
    shares = found.groupBy("doc_id").agg(
        F.sum("chars").alias("line_chars"), F.sum(F.when(F.col("documents").isNotNull(), F.col("chars"))).alias("common_chars"))
    return shares.where(F.col("common_chars").isNotNull())


def without_common_lines(docs: DataFrame, host: str = "source", most_documents: int = 50) -> DataFrame:
    """``docs`` with common lines taken out of their texts, all columns kept. Texts without a
    common line stay as they are."""
    lines = document_lines(docs, host)
    common = lines.join(common_lines(lines, most_documents), "line").groupBy("doc_id").agg(F.collect_set("line").alias("_common"))
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_common", _line_key(F.col(host), line)))
    text = F.when(F.col("_common").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(common, "doc_id", "left").withColumn("text", text).select(docs.columns)


def quality_verdicts(docs: DataFrame, host: str = "source", most_documents: int = 50) -> DataFrame:
    """``text_rules`` of every row, common_chars, and kept: whether the text passes its own
    rules and at most half of it is common lines."""
    shares = line_shares(docs, host, most_documents)
    judged = text_rules(docs).join(shares, "doc_id", "left").withColumn("common_chars", F.coalesce("common_chars", F.lit(0)))
    depleted = F.coalesce(2 * F.col("common_chars") > F.col("line_chars"), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~depleted).drop("line_chars")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every document's text, and whether the rules keep it."""
    return quality_verdicts(read(spark, folder, "documents"))
