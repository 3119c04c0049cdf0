"""Hard negatives against scoring every pair in plain Python."""

import math

import numpy as np
from pyspark.sql import functions as F

from ordersmith.llm.negatives import bit_planes, mine_negatives, score, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, score long, key string"


def expected(rows, positives=5, negatives=5):
    usable = {
        (i, lab, tuple(v))
        for i, v, lab in rows
        if i is not None and lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    whole = [(i, lab, [math.floor(256 * x) for x in v]) for i, lab, v in usable]
    out = set()
    for anchor in whole:
        if anchor[0] % 10:
            continue
        scored = [(-sum(a * b for a, b in zip(anchor[2], r[2])), r[0], r[1]) for r in whole if r is not anchor]
        scored.sort()
        for top, positive, _ in [s for s in scored if s[2] == anchor[1]][:positives]:
            fits = [s for s in scored if s[2] != anchor[1] and 80 * -top <= 100 * -s[0] <= 100 * -top]
            out |= {(anchor[0], positive, k, s[1], -top, -s[0]) for k, s in enumerate(fits[:negatives], 1)}
    return out


def vectors(n, dims, seed):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(4, dims))
    labels = random.integers(0, 4, n)
    found = (centres[labels] + 0.4 * random.normal(size=(n, dims))).astype(np.float32)
    wrong = random.random(n) < 0.2
    return [(i, [float(x) for x in v], int(lab + w) % 4) for i, (v, lab, w) in enumerate(zip(found, labels, wrong))]


def test_looked_up_sums_give_exact_inner_products():
    random = np.random.default_rng(1)
    for top in (1, 200, 1 << 26):
        rows, anchors = random.integers(-top, top + 1, (2, 50, 24))
        assert (score(bit_planes(rows), subset_sums(anchors)) == rows @ anchors.T).all()


def test_negatives_match_every_pair_scored(spark):
    rows = vectors(400, 12, 7)
    # Ties: one vector many times, under all labels.
    rows += [(1000 + i, rows[3][1], i % 4) for i in range(60)]
    odd = [
        (2000, None, 1), (2010, [1.0] * 12, None), (2020, [1.0] * 11 + [None], 1), (2030, [math.nan] * 12, 1),
        (2040, [math.inf] * 12, 1), (2050, [], 2), (2060, [0.5, 1.0], 2), (None, rows[0][1], 1), rows[10], rows[10],
        (2070, [-0.001] * 12, 77),
    ]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], SCHEMA).repartition(5)
    got = [tuple(r) for r in mine_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    want = expected(rows + odd)
    assert len(got) == len(want) > 100 and set(got) == want


def test_tables_without_anchors_or_rows(spark):
    df = spark.createDataFrame([(*r, 1, "x") for r in vectors(20, 8, 2)], SCHEMA)
    assert mine_negatives(df, F.lit(False)).isEmpty()
    assert mine_negatives(df.limit(0), F.lit(True)).isEmpty()
