import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm import byte_pairs, token_counts
from tillroll.llm.tables import read

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
LIBRARY = Tokenizer.from_file(VOCABULARY)


def ids(text):
    encoded = byte_pairs.load(VOCABULARY).encode([text])[0]
    return [int.from_bytes(encoded[k : k + 4], "little") for k in range(0, len(encoded), 4)]


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("ab 's\n\t1²½é_'…  \x1c\x85́日٣"))
def test_ids_equal_the_library(text):
    assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_every_plain_character_between_letters():
    text = "".join(f"a{chr(c)}{chr(c)} {chr(c)}1" for c in [*range(0x300), *range(0x2000, 0x2100)])
    assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_a_long_text_is_cut_without_a_trace():
    pick = random.Random(1)
    text = "".join(pick.choice(["word", " ", "  ", "\n", "it's", "12", "é", "!"]) for _ in range(20_000))
    parts = list(byte_pairs.slices(text, 100))
    assert len(parts) > 100 and "".join(parts) == text
    assert [i for p in parts for i in ids(p)] == ids(text)


def test_counts_of_documents(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.001", "documents")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "a <|endoftext|> b"), (-3, "x" * 100_000)], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(odd)
    found = sorted(tuple(r) for r in token_counts.count_tokens(docs, VOCABULARY).collect())
    assert found == sorted(
        (r["doc_id"], len((r["text"] or "").encode()), len(LIBRARY.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect()
    )
