"""Repair of the role structure of conversations at least cost.

A conversation is in order when its roles are an optional system turn and then pairs of user and
assistant, or when it is empty. Each turn can be kept (K, free), given the role user or assistant
(R, 2) or deleted (D, 3); an empty turn of user or assistant can be inserted anywhere (I, 2).
Blank turns and turns equal to an earlier one must be deleted. A turn that breaks off without
``.``, ``!`` or ``?`` costs 1 more if it stays. The *audit* names the edits in order; of equally
cheap ones, the audit that sorts first by ASCII is taken.

Only the first letter of a role and the fault of a turn decide what an edit costs, so a
conversation is a sequence over a small alphabet. For each symbol a matrix says what it costs to
come from one place in the role pattern to another, and with which audit. Re-Pair replaces the
most frequent pair of neighbours by a new symbol, whose matrix is the min-plus product of theirs,
again and again; so what conversations have in common is worked out once. Audits are ropes (pairs
of parts), which costs no copying. Products can be grouped at will, so a conversation of any
length is cut wherever tasks happen to end, and its parts' matrices are multiplied last.

Turns stand in order of ``turn``, nulls first; equal ones in order of role and then of the text's
MD5. Null roles and texts are empty. Rows without a conv_id belong to no conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stable

# Places in the role pattern: at the start, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}  # by a turn that may take any role
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_LETTERS = {"s": 0, "u": 1, "a": 2}  # others: 3
_LEGAL = ((0, 1), (1, 2), (2, 1))
_TRUNCATED, _BLANK, _DUPLICATE = 4, 8, 12  # added to the letter's number
_DELETED = 8  # the symbol of every turn that must go
_SYMBOLS = 50_000  # compressed in one go
_LEAST_PAIRS = 8  # rarer pairs are multiplied where they stand
_MOST_RULES = 20_000

Rope = str | tuple
Matrix = list[tuple[int, Rope] | None]  # 4 x 4 entries of cost and audit, None where there is no way


def text_of(rope: Rope) -> str:
    parts, open_ = [], [rope]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            open_ += [part[1], part[0]]
    return "".join(parts)


def _sorts_before(one: Rope, other: Rope) -> bool:
    """Whether one rope's text sorts before the other's. Parts that both share at the same
    place are skipped unread."""
    left, right, a, b = [one], [other], "", ""
    while True:
        while not a and not b and left and right and left[-1] is right[-1]:
            left.pop()
            right.pop()
        if not a and left:
            a = left.pop()
            if isinstance(a, tuple):
                left += [a[1], a[0]]
                a = ""
            continue
        if not b and right:
            b = right.pop()
            if isinstance(b, tuple):
                right += [b[1], b[0]]
                b = ""
            continue
        size = min(len(a), len(b))
        if not size or a[:size] != b[:size]:
            return a < b
        a, b = a[size:], b[size:]


def _cheaper(one: tuple[int, Rope] | None, cost: int, audit: Rope) -> tuple[int, Rope]:
    if one is None or cost < one[0] or cost == one[0] and _sorts_before(audit, one[1]):
        return cost, audit
    return one


def product(one: Matrix, other: Matrix) -> Matrix:
    """The cheapest ways through one part of a conversation and then the other."""
    out: Matrix = [None] * 16
    for at, entry in enumerate(one):
        if entry:
            begin, middle = divmod(at, 4)
            for end, more in enumerate(other[4 * middle : 4 * middle + 4], 4 * begin):
                if more:
                    out[end] = _cheaper(out[end], entry[0] + more[0], (entry[1], more[1]))
    return out


def _turn_matrix(symbol: int) -> Matrix:
    """One turn, with the insertions before it."""
    out: Matrix = [None] * 16
    for begin in range(4):
        place, cost, audit = begin, 0, ""
        for _ in range(3):  # up to two insertions lead to every place that they can reach
            ways = [(place, 3, "D")]
            if symbol != _DELETED:
                letter, more = symbol % 4, symbol // 4
                ways = [(place, 3, "D"), (_AFTER[place], 2 + more, "R")]
                if letter == 0 and place == _START:
                    ways.append((_SYSTEM, more, "K"))
                elif letter in (1, 2) and _AFTER[place] == letter + 1:
                    ways.append((_AFTER[place], more, "K"))
            for end, price, edit in ways:
                out[4 * begin + end] = _cheaper(out[4 * begin + end], cost + price, audit + edit)
            place, cost, audit = _AFTER[place], cost + 2, audit + "I"
    return out


def finished(matrix: Matrix) -> tuple[int, str]:
    """Cost and audit of a whole conversation, with the insertions after its last turn."""
    best = None
    for entry, more in zip(matrix[:4], ("", "II", "I", ""), strict=True):
        if entry:
            best = _cheaper(best, entry[0] + 2 * len(more), (entry[1], more))
    return best[0], text_of(best[1])


class Grammar:
    """Re-Pair rules with their matrices. Rules stay from one batch to the next."""

    def __init__(self):
        self._first = [_turn_matrix(s) for s in range(_DELETED + 1)]
        self._forget()

    def _forget(self) -> None:
        self.matrices = list(self._first)
        self._rules: dict[tuple[int, int], int] = {}
        self._written: dict[int, tuple[list, list]] = {}

    def rule(self, left: int, right: int) -> int:
        """The symbol that stands for two neighbours."""
        symbol = self._rules.get((left, right))
        if symbol is None:
            symbol = self._rules[left, right] = len(self.matrices)
            self.matrices.append(product(self.matrices[left], self.matrices[right]))
        return symbol

    def symbols_of(self, symbols: np.ndarray, owner: np.ndarray) -> list[int]:
        """One symbol for each run of equal ``owner``."""
        if len(self.matrices) > _MOST_RULES:
            self._forget()
        symbols = symbols.astype(np.int64)
        while True:
            inside = owner[1:] == owner[:-1]
            left, right = symbols[:-1], symbols[1:]
            pairs, counts = np.unique((left << 32 | right)[inside], return_counts=True)
            if not len(pairs) or counts.max() < _LEAST_PAIRS:
                break
            a, b = divmod(int(pairs[counts.argmax()]), 1 << 32)
            at = np.flatnonzero(inside & (left == a) & (right == b))
            if a == b:  # in a run of one symbol, every other place
                new = np.diff(at, prepend=-2) != 1
                at = at[(at - at[new][np.cumsum(new) - 1]) % 2 == 0]
            symbols[at] = self.rule(a, b)
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        ends = np.flatnonzero(np.diff(owner, append=-1))
        return [reduce(self.rule, part.tolist()) for part in np.split(symbols, ends[:-1] + 1)]

    def written(self, symbol: int) -> tuple[list[int | None], list[str | None]]:
        """Costs and audits of a symbol's matrix."""
        if symbol not in self._written:
            entries = [(None, None) if e is None else (e[0], text_of(e[1])) for e in self.matrices[symbol]]
            self._written[symbol] = tuple(map(list, zip(*entries, strict=True)))
        return self._written[symbol]


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))


_ORDER = ["conv_id", "turn", "role", "digest"]


def turn_faults(turns: DataFrame) -> DataFrame:
    """Equal rows of one turn as one row: conv_id, turn, role, the text's digest, how many
    ``copies`` there are, and whether it is ``blank``, ``later`` (equal to an earlier turn) or
    ``truncated``. Of several copies, all but the first are equal to an earlier one."""
    end = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    rows = _turns(turns).select(*_ORDER, (end == "").alias("blank"), (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("truncated"))
    rows = rows.groupBy(*_ORDER, "blank", "truncated").agg(F.count("*").alias("copies"))
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    same = ["conv_id", "role", "digest"]
    first = rows.groupBy(*same).agg(F.min(place).alias("first"), F.count("*").alias("turns")).where("turns > 1").drop("turns")
    return rows.join(first, same, "left").withColumn("later", F.coalesce(place != F.col("first"), F.lit(False))).drop("first")


def fault_counts(faults: DataFrame) -> DataFrame:
    """Per conversation: gaps (numbers missing between its first and last turn) and the turns
    that are blank, duplicate or truncated, each counted once by its first fault."""
    copies = F.col("copies")
    own = faults.groupBy("conv_id", "turn").agg(
        F.sum(F.when(F.col("blank"), copies).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), copies - 1 + F.col("later").cast("long")).otherwise(0)).alias("duplicate"),
        F.count_if(~F.col("blank") & ~F.col("later") & F.col("truncated")).alias("truncated"),
    )
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    return own.groupBy("conv_id").agg(gaps.alias("gaps"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))


def audits(faults: DataFrame) -> DataFrame:
    """Per conversation: illegal (neighbours whose roles don't follow each other), cost and audit."""
    kind = faults.schema["conv_id"].dataType.simpleString()
    letter = F.substring("role", 1, 1)
    number = reduce(lambda other, x: F.when(letter == x[0], x[1]).otherwise(other), _LETTERS.items(), F.lit(3))
    fault = F.when(F.col("blank"), _BLANK).when(F.col("later"), _DUPLICATE).when(F.col("truncated"), _TRUNCATED).otherwise(0)
    rest = F.when(F.col("blank"), _BLANK).otherwise(_DUPLICATE)
    rows = faults.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).select(
        "conv_id", (number + fault).cast("long").alias("code"), (number + rest).cast("long").alias("rest"), "copies", F.monotonically_increasing_id().alias("place"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, done = Grammar(), 0
        for batch in batches:
            code, rest, copies, place = (batch.column(c).to_numpy() for c in ("code", "rest", "copies", "place"))
            ends, ids = np.cumsum(copies), batch.column("conv_id").to_numpy(zero_copy_only=False)
            conversation = np.append(0, np.cumsum(ids[1:] != ids[:-1]))
            for low in range(0, int(copies.sum()), _SYMBOLS):
                at = np.arange(low, min(low + _SYMBOLS, int(ends[-1])))
                row = np.searchsorted(ends, at, side="right")
                codes = np.where(at == ends[row] - copies[row], code[row], rest[row])
                owner = conversation[row]
                heads = np.flatnonzero(np.diff(owner, prepend=-1))
                letters = codes % 4
                illegal = np.ones(len(at), dtype=np.int64)
                for one, other in _LEGAL:
                    illegal[1:][(letters[:-1] == one) & (letters[1:] == other)] = 0
                illegal[heads] = 0
                written = [grammar.written(s) for s in grammar.symbols_of(np.minimum(codes, _DELETED), owner)]
                columns = [
                    batch.column("conv_id").take(pa.array(row[heads])), pa.array(place[row[heads]]), pa.array(np.arange(len(heads)) + done),
                    pa.array(letters[heads]), pa.array(letters[np.append(heads[1:], len(at)) - 1]), pa.array(np.add.reduceat(illegal, heads)),
                    pa.array([w[0] for w in written], pa.list_(pa.int64())), pa.array([w[1] for w in written], pa.list_(pa.string())),
                ]
                done += len(heads)
                yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "part", "first", "last", "illegal", "costs", "audits"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "illegal", "cost", "audit"]
        now = last = matrix = None
        illegal = 0

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((now, illegal, *finished(matrix)), types, strict=True)], names=names)

        for batch in batches:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.int64(), pa.string()]
            found = []
            for part in batch.to_pylist():
                here = [None if c is None else (c, a) for c, a in zip(part["costs"], part["audits"], strict=True)]
                if matrix and part["conv_id"] == now:
                    illegal += part["illegal"] + ((last, part["first"]) not in _LEGAL)
                    matrix = product(matrix, here)
                else:
                    if matrix:
                        found.append(result())
                    now, illegal, matrix = part["conv_id"], part["illegal"], here
                last = part["last"]
            if found:
                yield pa.Table.from_batches(found).combine_chunks().to_batches()[0]
        if matrix:
            yield result()

    entries = "costs array<long>, audits array<string>"
    found = rows.mapInArrow(parts, f"conv_id {kind}, place long, part long, first long, last long, illegal long, {entries}")
    found = found.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return found.mapInArrow(whole, f"conv_id {kind}, illegal long, cost long, audit string")


def repaired(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns of every conversation after its edits: conv_id, place (from 0), edit (K, R or I),
    role and text. A conversation's rows stand together, in order, in one partition."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    empty = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "digest", "text")]
    rows = rows.union(audited.select("conv_id", *empty, "audit"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, number = "", 0, _START, 0
        names = ["conv_id", "place", "edit", "role", "text"]
        for batch in batches:
            out: list[tuple] = []

            def insert(conv_id) -> None:
                nonlocal at, place, number
                while audit[at : at + 1] == "I":
                    place = _AFTER[place]
                    out.append((conv_id, number, "I", _ROLES[place], ""))
                    at, number = at + 1, number + 1

            for conv_id, role, text, new in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit")), strict=True):
                if new is not None:
                    audit, at, place, number = new, 0, _START, 0
                    insert(conv_id)
                    continue
                edit = audit[at]
                at += 1
                if edit != "D":
                    place = _SYSTEM if edit == "K" and role.startswith("s") else _AFTER[place]
                    out.append((conv_id, number, edit, _ROLES[place] if edit == "R" else role, text))
                    number += 1
                insert(conv_id)
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)

    return rows.select("conv_id", "role", "text", "audit").mapInArrow(run, f"conv_id {kind}, place long, edit string, role string, text string")


def digests(repaired_turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its lines ``role:text``. The rows come as ``repaired`` leaves
    them, so a conversation is read once and never held."""
    kind = repaired_turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        names = ["conv_id", "repaired_sha256"]
        for batch in batches:
            type_, done = batch.schema.field("conv_id").type, []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if digest is None or conv_id != now:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], type_), pa.array([d[1] for d in done])], names=names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now], type_), pa.array([digest.hexdigest()])], names=names)

    return repaired_turns.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (columns conv_id, turn, role and text): its gaps,
    blank, duplicate and truncated turns, illegal neighbours, the cost and audit of its repair,
    and the SHA-256 of the repaired lines ``role:text`` (of no text where none is left)."""
    faults = stable(turn_faults(turns))
    audited = stable(audits(faults))
    hashed = digests(repaired(turns, audited))
    return fault_counts(faults).join(audited, "conv_id").join(hashed, "conv_id", "left").fillna({"repaired_sha256": hashlib.sha256().hexdigest()})
