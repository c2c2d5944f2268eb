"""Hard negatives against brute force over all rows, with ties, copies, zero vectors and rows that take no part."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docshift.llm.negatives import angle_range, angles, hard_negatives, integer_scores

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def brute_force(rows, is_anchor, k=5):
    kept = {}
    for i, vector, label, _ in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            found = label, [math.floor(256 * x) for x in vector]
            kept[i] = min(kept.get(i, found), found)
    out = set()
    for a, (label, anchor) in kept.items():
        if is_anchor(a):
            ranked = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other == label) for i, (other, v) in kept.items() if i != a)
            for p, positive, _ in [r for r in ranked if r[2]][:k]:
                fits = [r for r in ranked if not r[2] and 80 * -p <= 100 * -r[0] <= 100 * -p][:k]
                out |= {(a, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in groups, some of them copies, with every odd kind of row."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 8))
    found = [(i, (centres[i % 6] + random.normal(size=8) * 0.3 * (i % 5)).astype(np.float32).tolist(), int(random.integers(3)), "x") for i in range(600)]
    found += [(1000 + i, found[7][1], i % 3, "x") for i in range(60)]
    found += [(2000 + i, [0.001] * 8, i % 2, "x") for i in range(12)] + [(2100, [-0.5] * 8, 1, "x"), (2110, [0.5] * 7 + [-0.5], 9, None)]
    found += [(3000, None, 1, "x"), (3010, [], 1, "x"), (3020, [1.0] * 7 + [None], 1, "x"), (3030, [float("nan")] * 8, 1, "x"),
              (3040, [float("inf")] * 8, 1, "x"), (3050, [1.0] * 8, None, "x"), (None, [1.0] * 8, 1, "x"), found[10], found[10], (20, [0.1] * 8, 2, "x")]
    return found


@pytest.mark.parametrize("block", [16_384, 40])
def test_hard_negatives_equal_brute_force(spark, rows, block):
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, directions=4, block=block).collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 500 and set(map(tuple, got)) == want


def test_no_rows_and_no_rivals(spark):
    def none(rows):
        return hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1).collect()

    assert none([]) == none([(1, [1.0], 1, "")]) == none([(1, [1.0], 1, ""), (2, [1.0], 1, "")]) == none([(1, [0.0], 1, "")]) == []
    assert len(none([(1, [0.0], 1, ""), (2, [1.0], 1, ""), (3, [-1.0], 2, "")])) == 1


def test_no_pair_scores_outside_its_bounds():
    random = np.random.default_rng(1)
    a, b = np.floor(random.normal(size=(2, 2000, 5)) * 40)
    norms = [np.linalg.norm(x, axis=1) for x in (a, b)]
    direction = np.eye(5)[:1]
    p, q = angles(a, norms[0], direction)[:, 0], angles(b, norms[1], direction)[:, 0]
    for x, y, n, m, i, j in zip(a, b, *norms, p, q):
        closest, widest = angle_range(x @ y, x @ y, n, m, m)
        assert abs(i - j) <= widest + 1e-6 and i + j >= closest - 1e-6


def test_scores_stay_exact():
    rows, anchor = np.array([[2.0**40, 3.0], [2.0**31, 1.0]]), np.array([2.0**31, 1.0])
    assert integer_scores(rows, anchor, 2.0**72).tolist() == [2**63 - 1, 2**62 + 1]
    assert integer_scores(rows[1:], anchor, 2.0**62.5).tolist() == [2**62 + 1]
