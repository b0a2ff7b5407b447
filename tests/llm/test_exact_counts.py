"""Marginals and phrase counts against the plain definitions, on short random sequences."""

from itertools import pairwise, product

import numpy as np
import pytest

from tillroll.llm import language_id, toxicity


def test_marginals_sum_over_all_labellings():
    pick = np.random.default_rng(4)
    lengths = np.array([1, 2, 5, 7, 3])
    emission, change = pick.normal(0, 2, (7, 5)), pick.normal(0, 1.5, (2, 2))
    emission[np.arange(7)[:, None] >= lengths] = 0
    chance, transitions = toxicity.marginals(emission, lengths, change)
    expected = np.zeros((2, 2))
    for chain, n in enumerate(lengths):
        total, toxic, steps = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(n)):
            weight = np.exp(emission[:n, chain] @ labels + sum(change[p] for p in pairwise(labels)))
            total += weight
            toxic += weight * np.array(labels)
            for p in pairwise(labels):
                steps[p] += weight
        assert chance[:n, chain] == pytest.approx(toxic / total)
        expected += steps / total
    assert transitions == pytest.approx(expected)


@pytest.mark.parametrize("strength", [0.5, 2, 5])
def test_chains_left_out_hold_no_evidence(strength):
    pick = np.random.default_rng(8)
    skipped = 0
    for _ in range(50):
        names = [f"w{k}" for k in range(30)]
        weights = dict(zip(("=" + n for n in names), pick.normal(0, 2, 30).tolist(), strict=True))
        model = toxicity.ToxicSpans(weights, -8.0, pick.normal(0, strength, (2, 2)))
        texts = [pick.choice(names, n).tolist() for n in pick.integers(1, 60, 20)]
        for words, found in zip(texts, model.token_chances([[w.encode() for w in t] for t in texts]), strict=True):
            emission = np.array([[model.bias + weights["=" + w]] for w in words])
            chance = toxicity.marginals(emission, np.array([len(words)]), model.change)[0][:, 0]
            skipped += not found.any()
            assert found == pytest.approx(chance) if found.any() else chance.max() <= 0.02
    assert skipped


def test_phrases_are_longest_matches():
    pick = np.random.default_rng(6)
    draw = lambda n: "".join(pick.choice(list("aabbcd "), n))
    references = (draw(60), draw(60).replace("d", "a"))
    table = language_id._alphabet(references)
    codes = [language_id._symbols(draw(n), table) for n in pick.integers(1, 50, 80)]
    sizes = np.array([len(c) for c in codes])
    for reference in references:
        known = bytes(language_id._symbols(reference, table).tolist())
        expected = []
        for text in map(bytes, (c.tolist() for c in codes)):
            phrases, start = 1, 0
            for at in range(len(text)):
                if text[start : at + 1] not in known:
                    phrases += 1
                    start = at if text[at : at + 1] in known else at + 1
            expected.append(phrases if text else 0)
        assert language_id.phrase_counts(np.concatenate(codes), sizes, reference, references).tolist() == expected
