import math
import random

import pytest

from joinery.llm import hard_negatives
from joinery.llm.hard_negatives import mine


def by_hand(rows, anchors, positives=5, negatives=5):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in filter(anchors, rows):
        scored = sorted((-sum(x * y for x, y in zip(rows[a][1], v)), i, label) for i, (label, v) in rows.items() if i != a)
        for score, p, _ in [x for x in scored if x[2] == rows[a][0]][:positives]:
            close = [(s, i) for s, i, label in scored if label != rows[a][0] and 80 * -score <= 100 * -s <= 100 * -score]
            out += [(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(close[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells, scale", [((50_000, 50_000), 1), ((7, 90), 1), ((50_000, 50_000), 300_000)])
def test_negatives_match_a_full_comparison(spark, monkeypatch, cells, scale):
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", cells[0])
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cells[1])
    monkeypatch.setattr(hard_negatives, "STEP", 64)
    rng, rows = random.Random(5), []
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    for i in range(500):
        v = [scale * (c + rng.gauss(0, .3)) for c in rng.choice(centres)]
        rows.append((i, rng.randrange(4), v if i % 50 else [float(round(x)) for x in v]))
    rows[20:40] = [(i, i % 3, rows[3][2]) for i in range(20, 40)]      # ties
    rows += [(600, None, rows[0][2]), (601, 1, None), (602, 1, [1.0, None]), (603, 1, [float("nan")] * 6), (604, 1, [float("inf")] * 6),
             (610, 1, [0.0] * 6), (620, 2, []), (630, 9, rows[0][2])]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<double>, score string").repartition(3)
    got = sorted(map(tuple, mine(vectors, "vec_id % 10 = 0").collect()))
    assert got == by_hand(rows, lambda i: i % 10 == 0) and len(got) > 100


def test_repeated_rows_count_once_and_empty_tables_give_nothing(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.9, 0.0]), (2, 3, [0.9, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    assert list(map(tuple, mine(vectors, "vec_id = 0").collect())) == [(0, 1, 1, 2, 65536, 256 * 230)]
    assert mine(vectors.limit(0), "vec_id = 0").count() == 0
