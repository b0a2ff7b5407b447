"""Byte-pair encoding of many pre-tokens at once, with ragged numpy arrays.

All sequences advance together: in every round each one merges all occurrences of its
lowest-ranked pair, and sequences without a pair left are done. Encodings of frequent
pre-tokens are remembered, so a word is merged once per task rather than once per use.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import regex

_NONE = np.iinfo(np.int32).max
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same for texts without digits other than 0-9 (fractions, powers, other scripts), and faster.
_PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_NOT_PLAIN = re.compile("[^\t-\r -\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027\u20ac]")
_GAP = regex.compile(r"(?<=\S)\s")
_REMEMBERED = 400_000


def _split(text: str) -> list[str]:
    return (_SPLIT if _NOT_PLAIN.search(text) else _PLAIN_SPLIT).findall(text)


def _byte_names() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable bytes stand for
    themselves, the others take the characters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class BytePairs:
    """A byte-level BPE vocabulary read from a tokenizers JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = np.array([vocabulary[c] for c in _byte_names()], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self._known: dict[str, bytes] = {}
        self._specials = regex.compile("|".join(regex.escape(s) for s in self.special)) if self.special else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NONE)

    def merge(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of each non-empty token: their number, and all of them end to end."""
        size = np.array([len(t) for t in tokens], dtype=np.int64)
        symbol = self.byte_ids[np.frombuffer(b"".join(tokens), dtype=np.uint8)]
        counts, done = np.zeros(len(tokens), dtype=np.int64), [None] * len(tokens)
        which = np.arange(len(tokens))
        rank = np.full(len(symbol), _NONE, dtype=np.int32)
        rank[:-1] = self._rank(symbol[:-1], symbol[1:])
        rank[np.cumsum(size) - 1] = _NONE
        while len(which):
            start = np.cumsum(size) - size
            lowest = np.minimum.reduceat(rank, start)
            ended = lowest == _NONE
            if ended.any():
                for k, a, n in zip(which[ended].tolist(), start[ended].tolist(), size[ended].tolist(), strict=True):
                    done[k] = symbol[a : a + n]
                counts[which[ended]] = size[ended]
                going = np.repeat(~ended, size)
                symbol, rank = symbol[going], rank[going]
                which, size, lowest = which[~ended], size[~ended], lowest[~ended]
                if not len(which):
                    break
            owner = np.repeat(np.arange(len(which)), size)
            at = np.flatnonzero(rank == lowest[owner])
            # Neighbouring hits are one symbol repeated: every second pair of the run merges.
            first = np.concatenate([[True], np.diff(at) != 1])
            run = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbol[at] = self._merged[rank[at]]
            last = np.cumsum(size) - 1
            gone = np.zeros(len(symbol), dtype=bool)
            gone[at + 1] = True
            closes = np.zeros(len(symbol), dtype=bool)
            closes[last] = True
            closes[at] |= closes[at + 1]
            size = size - np.bincount(owner[at], minlength=len(which))
            place = at - np.arange(len(at))  # where the merged symbols stand afterwards
            symbol, rank, closes = symbol[~gone], rank[~gone], closes[~gone]
            touched = np.concatenate([place, place[place > 0] - 1])
            touched = touched[~closes[touched]]
            rank[place] = _NONE
            rank[touched] = self._rank(symbol[touched], symbol[touched + 1])
        return counts, np.concatenate(done) if done else symbol

    def _learn(self, tokens: set[str]) -> None:
        if new := list(tokens - self._known.keys()):
            counts, symbols = self.merge([t.encode("utf-8") for t in new])
            data, ends = symbols.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
            self._known.update(zip(new, map(data.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit numbers end to end. A special token's
        string in a text is that token."""
        if len(self._known) > _REMEMBERED:  # those learned first are the frequent ones
            self._known = dict(islice(self._known.items(), _REMEMBERED // 2))
        split = [self._parts(text) for text in texts]
        self._learn(set(chain.from_iterable(tokens for parts in split for _, tokens in parts)))
        known = self._known.__getitem__
        return [b"".join([mark + b"".join(map(known, tokens)) for mark, tokens in parts]) for parts in split]

    def _parts(self, text: str) -> list[tuple[bytes, list[str]]]:
        """Pre-tokens between special tokens, each list with the id that stands before it."""
        parts, mark, at = [], b"", 0
        for found in self._specials.finditer(text) if self._specials else ():
            parts.append((mark, _split(text[at : found.start()])))
            mark, at = self.special[found.group()].to_bytes(4, "little"), found.end()
        return [*parts, (mark, _split(text[at:] if at else text))]


def slices(text: str, chars: int) -> Iterator[str]:
    """A long text in slices that encode as the whole would: they end before white space
    that follows other text, where no pre-token continues."""
    at = 0
    while len(text) - at > chars and (gap := _GAP.search(text, at + chars)):
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:]


@lru_cache(4)
def load(path: str) -> BytePairs:
    return BytePairs(path)


def in_groups(texts: list[bytes | None], chars: int = 1_000_000) -> Iterator[tuple[list[int], list[str]]]:
    """Slices of texts with the numbers of their texts, about ``chars`` at a time."""
    owners, group, size = [], [], 0
    for k, text in enumerate(texts):
        for piece in slices((text or b"").decode("utf-8", "replace"), chars):
            owners.append(k)
            group.append(piece)
            size += len(piece)
            if size >= chars:
                yield owners, group
                owners, group, size = [], [], 0
    if group:
        yield owners, group
