import math
import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from strata.llm.hard_negatives import choose_references, mine_hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<double>, label int, tile long, score double, cell string"


def _plain(rows, every, positives=5, negatives=5):
    """Every pair scored; full repeats of a row count once."""
    usable = {
        (i, tuple(math.floor(256 * x) for x in v), n)
        for i, v, n in rows
        if i is not None and n is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = set()
    for own, vector, label in usable:
        if own % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, w)), i, n) for i, w, n in usable if i != own)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and Fraction(80 * -score, 100) <= -s[0] <= -score]
            found |= {(own, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fit[:negatives])}
    return found


def _rows(count, seed=2, width=6):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(count):
        centre = rng.choice(centres)
        length = rng.choice([0.01, 1, 1, 1, 30])
        rows.append((i, [length * (c + rng.gauss(0, 0.4)) for c in centre], rng.randrange(3)))
    # Ties, a full repeat, a vector of zeros, shorter vectors and rows that take no part.
    rows += [(count + j, rows[10][1], j % 3) for j in range(30)] + [rows[20], (count + 40, [0.0] * width, 1), (count + 41, [0.5, 0.25], 1)]
    rows += [(None, rows[1][1], 1), (count + 42, None, 1), (count + 43, rows[1][1], None), (count + 44, [1.0, None], 0)]
    return rows + [(count + 45, [float("nan")] * width, 2), (count + 46, [float("inf")] * width, 2), (count + 47, [], 0)]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 0.5, "own") for r in rows], SCHEMA).repartition(3)


def test_mined_rows_equal_scoring_every_pair(spark):
    rows = _rows(400)
    got = mine_hard_negatives(_frame(spark, rows), F.col("vec_id") % 10 == 0, tile_rows=60, tile_anchors=15)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == _plain(rows, 10)


def test_tables_without_anchors_or_partners(spark):
    none = F.col("vec_id") % 10 == 0
    assert mine_hard_negatives(_frame(spark, []), none).count() == 0
    assert mine_hard_negatives(_frame(spark, [(1, [1.0], 0)]), none).count() == 0
    assert mine_hard_negatives(_frame(spark, [(10, [1.0], 0), (11, [1.0], 1)]), none).count() == 0


def test_bounds_hold_every_score():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-300, 300, (200, 8)) * rng.choice([1, 1000], (200, 1))
    vectors[0], vectors[1] = 0, vectors[2]
    references = choose_references(vectors[:50].astype(float), 12)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    angles = np.arccos(np.clip((vectors / np.maximum(lengths, 1e-300)[:, None]) @ references.T, -1, 1))
    below = 0
    for i in range(200):
        least, most = score_bounds(angles[i], lengths[i], angles, angles, lengths, lengths)
        scores = vectors @ vectors[i]
        assert (least <= scores).all() and (scores <= most).all()
        below += (most < 0.9 * lengths[i] * lengths).sum()
    # Most pairs can be left out where a score near the greatest possible is looked for.
    assert below > 20_000
