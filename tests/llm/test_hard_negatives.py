"""Hard negatives against brute force, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from feedline.llm import hard_negatives as mining

SCHEMA = "id bigint, label int, vector array<double>"


def brute_force(rows, anchors):
    expected = set()
    whole = {i: (label, np.floor(256 * np.array(v)).astype(np.int64)) for i, label, v in rows}
    for anchor in anchors:
        label, point = whole[anchor]
        ranked = sorted((-int(v @ point), i, other) for i, (other, v) in whole.items())
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            fit = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            expected |= {(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fit[:3], 1)}
    return expected


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_ROWS", 300)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 10)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(4, 20))
    rows = [(i, int(pick.integers(4)), (centres[i % 4] + pick.normal(size=20)).round(1).tolist()) for i in range(1000)]
    rows[100:300] = [(i, i % 3, rows[100][2]) for i in range(100, 300)]  # a crowd of equal vectors
    rows[400] = (400, 3, [0.0] * 20)
    odd = [(2000, None, [1.0] * 20), (2001, 1, None), (2050, 1, [float("nan")] * 20), (2100, 1, [None] * 20), (2150, 1, [1.0]), (None, 1, [1.0] * 20)]
    table = spark.createDataFrame(rows + odd + rows[:60], SCHEMA).selectExpr("*", "1 as rank", "2 as shard")
    found = mining.hard_negatives(table, F.col("id") % 50 == 0).collect()
    expected = brute_force(rows, range(0, 1000, 50))
    assert len(expected) > 100 and len(found) == len(expected) and set(map(tuple, found)) == expected


def test_few_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.75]), (3, 2, [-1.0])], SCHEMA)
    assert [tuple(r) for r in mining.hard_negatives(table, F.col("id") == 0).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert mining.hard_negatives(table.where("id != 1"), F.col("id") == 0).count() == 0
    assert mining.hard_negatives(table.limit(0), F.col("id") == 0).count() == 0
