"""Language identification by cross-parsing entropy.

For every language, a suffix automaton accepts each substring of a bounded reference text.
A document is cut into the longest phrases that occur in that reference: the fewer phrases
it takes, the closer the language. The language with the fewest phrases per character wins.

Texts are compared in lower case, every run of non-letters as one blank. Phrases end at
every ``_SEGMENT`` characters, so that long texts are parsed side by side; the whole text is
always read. A text that is null or has no letter gets ``und`` and score 0. Ties go to the
language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import fold, read, spread_sample, texts_of

UNKNOWN = "und"
_SEGMENT = 1000
_BATCH_CHARS = 8_000_000


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@lru_cache(4)
def _alphabet(references: tuple[str, ...]) -> np.ndarray:
    """Symbol of every code point: 0 for non-letters, then the references' letters, and one
    last symbol for all other letters."""
    known = sorted({c for text in references for c in text if c.isalpha()})
    table = np.where(_letters(), len(known) + 1, 0).astype(np.uint8 if len(known) < 254 else np.int32)
    for k, c in enumerate(known):
        table[ord(c)] = k + 1
    return table


def _symbols(text: str, table: np.ndarray) -> np.ndarray:
    codes = table[np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
    blank = codes == 0
    blank[1:] &= blank[:-1].copy()
    blank[:1] = codes[:1] == 0
    return codes[~blank]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring, from state 0."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new, p = len(step), last
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step


@lru_cache(64)
def _parser(reference: str, references: tuple[str, ...]) -> tuple[np.ndarray, int]:
    """Dense transitions: from offset ``state + symbol`` to the next state's offset. Where a
    phrase ends, the entry is the complement of the state that its next phrase starts in."""
    table = _alphabet(references)
    step = suffix_automaton(_symbols(reference, table).tolist())
    width = int(table.max()) + 1
    restart = np.zeros(width, dtype=np.int32)
    for c, state in step[0].items():
        restart[c] = state * width
    dense = np.tile(~restart, (len(step), 1))
    rows = np.repeat(np.arange(len(step)), [len(s) for s in step])
    dense[rows, [c for s in step for c in s]] = [x * width for s in step for x in s.values()]
    return dense.ravel(), width


def phrase_counts(codes: np.ndarray, sizes: np.ndarray, reference: str, references: tuple[str, ...]) -> np.ndarray:
    """Phrases of each text (``sizes`` symbols each, end to end in ``codes``)."""
    dense, _ = _parser(reference, references)
    parts = -(-sizes // _SEGMENT)
    owner = np.repeat(np.arange(len(sizes)), parts)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = (np.cumsum(sizes) - sizes)[owner] + part * _SEGMENT
    length = np.minimum(sizes[owner] - part * _SEGMENT, _SEGMENT)
    order = np.argsort(-length, kind="stable")
    start, active = start[order], len(order) - np.searchsorted(np.sort(length), np.arange(_SEGMENT), side="right")
    state, phrases = np.zeros(len(order), dtype=np.int32), np.ones(len(order), dtype=np.int32)
    for at in range(_SEGMENT):
        n = active[at]
        if not n:
            break
        move = dense[state[:n] + codes[start[:n] + at]]
        phrases[:n] += move < 0
        np.maximum(move, ~move, out=state[:n])
    return np.bincount(owner[order], weights=phrases, minlength=len(sizes))


def classify(texts: list[bytes | None], references: dict[str, str]) -> tuple[list[str], np.ndarray]:
    """Language and confidence of each text."""
    names, samples = list(references), tuple(references.values())
    table = _alphabet(samples)
    codes = [_symbols((t or b"").decode("utf-8", "replace"), table) for t in texts]
    sizes = np.array([len(c) for c in codes], dtype=np.int64)
    lettered = np.array([bool(c.any()) for c in codes], dtype=bool)
    if not names or not lettered.any():
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    flat = np.concatenate(codes)
    phrases = np.stack([phrase_counts(flat, sizes, s, samples) for s in samples])
    best = phrases.argmin(axis=0)
    # Each phrase more makes a language about e times less likely.
    score = 1 / np.exp(-np.minimum(phrases - phrases.min(axis=0), 50)).sum(axis=0)
    return [names[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)], np.where(lettered, score, 0.0)


def learn_references(
    docs: DataFrame, language: str = "lang", text: str = "text", chars: int = 40_000, docs_per_language: int = 80
) -> dict[str, str]:
    """Reference text of each language: up to ``chars`` characters, in equal shares from
    about ``docs_per_language`` labelled documents picked by hash. Rows without a language or
    text teach nothing."""
    rows = docs.where(F.col(text).isNotNull() & (F.length(text) > 0)).select("doc_id", language, text)
    chosen = (
        spread_sample(rows, language, "doc_id", docs_per_language)
        .select("doc_id", F.col(language).alias("language"), F.substring(text, 1, 4 * chars // docs_per_language).alias("text"))
        .collect()
    )
    references: dict[str, str] = {}
    by_language: dict[str, list] = {}
    for row in sorted(chosen, key=lambda r: (r["language"], r["doc_id"])):
        by_language.setdefault(row["language"], []).append(row["text"])
    for name, texts in by_language.items():
        share = max(chars // len(texts), 1)
        references[name] = " ".join(t[:share] for t in texts)[:chars].lower()
    return references


def predict_languages(docs: DataFrame, references: dict[str, str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names, scores, group, size = texts_of(batch, "text"), [], [], [], 0
            for k, t in enumerate(texts):
                group.append(t)
                size += len(t or b"")
                if size >= _BATCH_CHARS or k == len(texts) - 1:
                    found = classify(group, references)
                    names += found[0]
                    scores.append(found[1])
                    group, size = [], 0
            if texts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                    names=["doc_id", "lang_pred", "score"],
                )

    return source.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    references = learn_references(docs.where(fold("doc_id", 4) != 2))
    found = predict_languages(docs, references)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
