"""Test rows per class against Python's integers, also for more customers than doubles divide exactly."""

import random

import pytest

from tillroll.operators.model import class_quotas


@pytest.mark.parametrize("most", [50, 2_000_000_000])
def test_quotas_are_exact(spark, most):
    pick = random.Random(most)
    cases = [(pick.randrange(1, most), pick.randrange(1, most)) for _ in range(8)]
    if most > 50:
        cases.append((1_910_055_164, 1_151_877_532))  # a share that doubles round up to a whole number
    for counts in cases:
        n = sum(counts)
        t = -(-n // 4)
        expected = [t * c // n for c in counts]
        first = max((0, 1), key=lambda k: (t * counts[k] % n, -k))
        expected[first] += t - sum(expected)
        found = class_quotas(spark.createDataFrame(list(enumerate(counts)), "label int, n_c long"), 0.25)
        assert [r["quota"] for r in found.orderBy("label").collect()] == expected
