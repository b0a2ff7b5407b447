import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import packing
from tillroll.llm.tables import read

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def check(docs, packed, window=2048):
    """Every token lies in one piece, and pieces fill their sequences without gaps."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces = {}
    sequences = {}
    for r in packed.collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for p in sorted(pieces.pop(row["doc_id"]), key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    assert not pieces
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= window
    return sum(n for places in sequences.values() for _, n in places) / (window * max(len(sequences), 1))


def test_documents_are_packed_whole(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.01", "documents")
    assert check(docs, packing.pack_documents(docs, VOCABULARY)) > 0.98


def test_sequences_hold_their_tokens(spark, data_root):
    """The packed rows alone give back every sequence and every document's text."""
    docs = read(spark, f"{data_root}/sf0.001", "documents").where("text is not null")
    rows = corpus_pipeline.pack(spark, docs, f"{data_root}/sf0.001").collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        assert len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        texts[r["doc_id"]] = texts.get(r["doc_id"], b"") + r["ids"]
    for row in docs.collect():
        ids = np.frombuffer(texts.pop(row["doc_id"]), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
    assert not texts


def test_odd_rows(spark):
    texts = [None, "", "a", "a", "word " * 30_000, "<|endoftext|> in text", "é\x00 \n\n  x"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, length string")
    check(docs, packing.pack_documents(docs, VOCABULARY))
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_counts_come_closest_to_the_histogram():
    histogram = np.zeros(101)
    histogram[[60, 40, 30, 70, 50]] = [10, 10, 5, 5, 8]
    table = packing.combinations(np.flatnonzero(histogram), 100)
    counts = packing.repeat_counts(table, histogram, rounds=2000)
    used = np.zeros(101)
    for row, n in zip(table, counts, strict=True):
        for length in row[row > 0]:
            used[length] += n
    assert np.abs(used - histogram).max() < 0.05


@pytest.mark.parametrize("window", [16, 100])
def test_plan_places_every_piece(window):
    histogram = np.random.default_rng(1).integers(0, 9, window + 1)
    histogram[0] = 0
    placed = np.zeros_like(histogram)
    filled = {}
    for length, first, pieces, sequence, offset in packing.plan(histogram, window):
        assert first == placed[length]
        placed[length] += pieces
        for k in range(pieces):
            filled.setdefault(sequence + k, []).append((offset, length))
    assert (placed == histogram).all()
    assert all(sum(n for _, n in places) <= window for places in filled.values())
