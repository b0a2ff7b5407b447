"""Conversation repair against a search over all edits, and conversations cut into parts."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from tillroll.llm import conversation_repair as repair

FIELDS = "conv_id long, turn long, role string, text string, cost string"
ORDERED = re.compile(r"(s?(ua)+)?")


def plain(rows):
    """Report of one conversation, from a search that tries edits in order of cost and audit."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    counts, seen, turns = [0, 0, 0], set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        turns.append((role, text, fault))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    numbers = {r[0] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    open_, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, out = heapq.heappop(open_)
        letters = "".join(role[0] for role, _ in out)
        if at == len(turns) and ORDERED.fullmatch(letters):
            return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        if (at, letters[-1:]) in done or not ORDERED.fullmatch(letters) and not ORDERED.fullmatch(letters + "a") and not ORDERED.fullmatch(letters + "ua"):
            continue
        done.add((at, letters[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(open_, (cost + 2, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(open_, (cost + 3, audit + "D", at + 1, out))
            if fault not in (0, 1):
                more = int(fault == 2)
                if role:
                    heapq.heappush(open_, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(open_, (cost + 2 + more, audit + "R", at + 1, (*out, (new, text))))


def made_up_conversations():
    """Turns invented for the test, many of them at fault."""
    rng = random.Random(3)
    rows = []
    for conversation in range(250):
        for _ in range(rng.randint(1, 9)):
            rows.append((conversation, rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "assistant", "system", "tool", None]),
                         rng.choice(["Hi.", "Why?", "and", "", None, " \n", "So it is! ", "é", "Yes."]), "clashing"))
    return rows


def test_equals_a_search_over_all_edits(spark, monkeypatch):
    rows = made_up_conversations()
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", None)], FIELDS)
    of = {}
    for conversation, turn, role, text, _ in rows:
        of.setdefault(conversation, []).append((turn, role or "", text or ""))
    wanted = {c: plain(r) for c, r in of.items()}
    fields = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {r["conv_id"]: tuple(r[f] for f in fields) for r in repair.repair_report(turns).collect()} == wanted


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_parts_of_any_size_give_the_same_repair(size):
    rng = np.random.default_rng(size)
    codes = rng.choice([0, 1, 1, 2, 2, 3, 5, 6, 8], 3000)
    whole = repair.Grammar()
    wanted = repair.finished(whole.matrices[whole.symbols_of(codes, np.zeros(3000, dtype=int))[0]])
    parts = repair.Grammar()
    matrix = None
    for symbol in parts.symbols_of(codes, np.arange(3000) // size):
        matrix = parts.matrices[symbol] if matrix is None else repair.product(matrix, parts.matrices[symbol])
    assert repair.finished(matrix) == wanted


def test_one_conversation_over_many_partitions(spark):
    """Invented turns: one conversation holds most rows, and most of them are copies."""
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.", None) for k in range(2000)]
    rows += [(1, 5, "user", "Again.", None)] * 3000 + [(2, 0, "user", "Hello.", None)]
    report = {r["conv_id"]: r for r in repair.repair_report(spark.createDataFrame(rows, FIELDS).repartition(16)).collect()}
    one = report[1]
    assert (one["gaps"], one["duplicate"], one["illegal"], one["cost"]) == (0, 2999, 3000, 2999 * 3 + 2)
    assert len(one["audit"]) == 5000 + one["audit"].count("I") and report[2]["audit"] == "KI"


def test_no_rows(spark):
    assert repair.repair_report(spark.createDataFrame([], FIELDS)).count() == 0
