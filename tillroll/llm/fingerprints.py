"""Document fingerprints: Merkle trees over sections and paragraphs.

A text is cut, without losing a character, into sections at blank lines, paragraphs at line
ends, and runs of words as leaves, short ones first so that short texts have several. Every
node's digest covers its children's digests, so equal roots mean equal texts, and where roots
differ the differing branches show which paragraphs were added, removed or moved. The fingerprint writes the root and each leaf's short digest:
``root:leaves,leaves|leaves`` with ``,`` between paragraphs and ``|`` between sections. The
likeness of two fingerprints is the share of leaves they have in common. A null text counts
as empty; two empty texts are alike. Document ids can be of any type with an order; rows that
repeat an id, or have none, each have a result of their own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read, texts_of

_FIRST_LEAVES = (0, 2, 4, 8)  # where a paragraph's first leaves begin, in words
_LEAF_WORDS = 12
_SHORT = 8  # hexadecimal digits of a leaf


def fingerprint(text: str) -> str:
    """Root digest and leaves of a text's tree."""
    sections, nodes = [], []
    for section in text.encode("utf-8", "surrogatepass").split(b"\n\n"):
        paragraphs, below = [], []
        for paragraph in section.split(b"\n"):
            words = paragraph.split(b" ")
            starts = [*(n for n in _FIRST_LEAVES if n < len(words)), *range(16, len(words), _LEAF_WORDS)]
            leaves = [xxhash.xxh3_64_digest(b" ".join(words[a:b])) for a, b in pairwise([*starts, len(words)])]
            paragraphs.append("".join([leaf[: _SHORT // 2].hex() for leaf in leaves]))
            below.append(blake2b(b"".join(leaves), digest_size=16).digest())
        sections.append(",".join(paragraphs))
        nodes.append(blake2b(b"".join(below), digest_size=16).digest())
    return blake2b(b"".join(nodes), digest_size=16).hexdigest() + ":" + "|".join(sections)


def _leaves(print_: str) -> set[str]:
    flat = print_.partition(":")[2].replace("|", "").replace(",", "")
    return {flat[at : at + _SHORT] for at in range(0, len(flat), _SHORT)}


def likeness(one: str, other: str) -> float:
    """Share of common leaves, 1 for equal roots."""
    if one.partition(":")[0] == other.partition(":")[0]:
        return 1.0
    a, b = _leaves(one), _leaves(other)
    # Different texts with the same leaves, in another order or number, are not quite equal.
    return min(2 * len(a & b) / (len(a) + len(b)), 0.999)


def _paragraphs(print_: str) -> list[tuple[int, int, str]]:
    """Section, place in it and leaves of every paragraph."""
    sections = print_.partition(":")[2].split("|")
    return [(s, p, leaves) for s, section in enumerate(sections) for p, leaves in enumerate(section.split(","))]


def _in_order(places: list[int]) -> set[int]:
    """Positions of a longest increasing run of ``places``."""
    tails, ends, before = [], [], []
    for at, place in enumerate(places):
        k = bisect_left(tails, place)
        before.append(ends[k - 1] if k else None)
        tails[k : k + 1], ends[k : k + 1] = [place], [at]
    kept, at = set(), ends[-1] if ends else None
    while at is not None:
        kept.add(at)
        at = before[at]
    return kept


def edits(old: str, new: str) -> list[dict]:
    """Where two texts differ, by their fingerprints: ``removed`` paragraphs, with their section
    and place in the old text, then those ``added`` or ``moved``, and those where a section was
    ``split`` from the one before or ``joined`` to it, with their place in the new text. A changed
    paragraph is removed and added. The fewest paragraphs that explain a new order are moved."""
    if old.partition(":")[0] == new.partition(":")[0]:
        return []
    was, now = _paragraphs(old), _paragraphs(new)
    same = 0  # branches alike at the beginning need no comparison
    while same < min(len(was), len(now)) and was[same] == now[same]:
        same += 1
    waiting = defaultdict(deque)
    for at, (_, _, leaves) in enumerate(was[same:], same):
        waiting[leaves].append(at)
    origins = [waiting[leaves].popleft() if waiting[leaves] else None for _, _, leaves in now[same:]]
    matched = [o for o in origins if o is not None]
    kept = {matched[k] for k in _in_order(matched)}
    found = [("removed", *was[at][:2]) for at in sorted(at for left in waiting.values() for at in left)]
    for at, (origin, (section, place, _)) in enumerate(zip(origins, now[same:], strict=True), same):
        if origin is None:
            found.append(("added", section, place))
        elif origin not in kept:
            found.append(("moved", section, place))
        elif at and origin and (place == 0) != (was[origin][1] == 0):
            found.append(("joined" if place else "split", section, place))
    return [{"change": c, "section": s, "paragraph": p} for c, s, p in found]


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and fingerprint of every row."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint((t or b"").decode("utf-8", "replace")) for t in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.string())], names=["doc_id", "fingerprint"])

    return source.mapInArrow(run, f"doc_id {kind}, fingerprint string")


def beside_next(docs: DataFrame) -> DataFrame:
    """Rows (bucket, extra, doc_id, text) sorted by descending doc_id within buckets, each
    partition holding whole buckets. The row after a bucket's last one is added to it with
    ``extra`` set, so that every document stands before its successor; the first document
    of all follows the last. Rows without an id come last."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Some ids, picked by their hash, set the bounds of about equal buckets.
    share = 100 * parts / max(docs.count(), 1)
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) / 1_000_000_007 < share
    some = docs.select("doc_id").where(F.col("doc_id").isNotNull() & picked).distinct().collect()
    ids = sorted(r["doc_id"] for r in some)
    cuts = sorted({ids[k * len(ids) // (2 * parts)] for k in range(1, 2 * parts)} if ids else set(), reverse=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    bounds = F.array(*map(F.lit, cuts)).cast(f"array<{kind}>")
    bucket = F.size(F.filter(bounds, lambda b: b > F.col("doc_id")))
    rows = rows.withColumn("bucket", F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(bucket))
    heads = sorted(rows.groupBy("bucket").agg(F.max("doc_id").alias("head")).collect())
    before = {row["bucket"]: heads[k - 1]["bucket"] for k, row in enumerate(heads)}
    if not heads:
        return rows.select("bucket", F.lit(False).alias("extra"), "doc_id", "text")
    places = max(before) + 1
    by_bucket = {row["bucket"]: row["head"] for row in heads}
    head = F.get(F.array(*[F.lit(by_bucket.get(k)) for k in range(places)]), F.col("bucket"))
    previous = F.get(F.array(*[F.lit(before.get(k, 0)) for k in range(places)]), F.col("bucket"))
    here = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("extra"))
    there = F.struct(previous.alias("bucket"), F.lit(True).alias("extra"))
    copies = F.when(F.col("doc_id").eqNullSafe(head), F.array(here, there)).otherwise(F.array(here))
    return (
        rows.select(F.explode(copies).alias("at"), "doc_id", "text")
        .select("at.bucket", "at.extra", "doc_id", "text")
        .repartition(parts, "bucket")
        .sortWithinPartitions("bucket", "extra", F.col("doc_id").desc_nulls_last(), "text")
    )


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy, whose second half is
    replaced by the beginning of the next document, how alike the fingerprint is to the
    copy's and to the next document's, and the edited places (see :func:`edits`)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "edits"]
    places = pa.list_(pa.struct([("change", pa.string()), ("section", pa.int32()), ("paragraph", pa.int32())]))
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), places]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row that still waits for its successor
        for batch in batches:
            ids, out = [], []
            buckets, extras = batch.column("bucket").to_pylist(), batch.column("extra").to_pylist()
            for bucket, extra, doc, text in zip(buckets, extras, batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if last and last[0] == bucket and last[1]:
                    continue  # further rows with the successor's id
                print_ = fingerprint(text)
                if last and last[0] == bucket:
                    _, _, old_id, old, old_print = last
                    half = len(old) // 2
                    edited = old[: len(old) - half] + text[:half]
                    edited_print = fingerprint(edited)
                    ids.append(old_id)
                    out.append((
                        len(old), sha256(edited.encode("utf-8")).hexdigest(), old_print, edited_print,
                        likeness(old_print, edited_print), likeness(old_print, print_), edits(old_print, edited_print),
                    ))
                last = (bucket, extra, doc, text, print_)
            if ids:
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("doc_id").type), *columns], names=names)

    schema = (
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, edits array<struct<change: string, section: int, paragraph: int>>"
    )
    return beside_next(docs).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, with their likeness."""
    return edit_likeness(read(spark, folder, "documents"))
