"""Hard negatives against a plain search over all pairs. All vectors are made up."""

import random

import pytest
from pyspark.sql import functions as F

from cobalt.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, `odd.name` string"
NAN, INF = float("nan"), float("inf")


def plain(rows, is_anchor):
    usable = [(i, y, [int(256 * x // 1) for x in v]) for i, y, v in rows
              if None not in (i, y, v) and all(x is not None and abs(x) < INF for x in v)]
    found = []
    for anchor, label, a in usable:
        if not is_anchor(anchor):
            continue
        score = lambda v: sum(x * y for x, y in zip(a, v))
        near = sorted((-score(v), i) for i, y, v in usable if y == label and i != anchor)[:5]
        others = sorted((-score(v), i) for i, y, v in usable if y != label)
        for p, positive in near:
            fitting = [(s, i) for s, i in others if -80 * p <= -100 * s <= -100 * p][:5]
            found += [(anchor, positive, k, i, -p, -s) for k, (s, i) in enumerate(fitting, 1)]
    return sorted(found)


@pytest.mark.parametrize("dims, block", [(64, 50_000), (7, 3), (1, 50_000)])
def test_equals_search_over_all_pairs(spark, dims, block):
    draw = random.Random(dims)
    # Coarse components, so that many scores are equal; a group of equal vectors; odd rows.
    vector = lambda: [draw.randrange(-2, 4) / 8 for _ in range(dims)]
    rows = [(i, draw.randrange(3), vector()) for i in range(400)]
    rows += [(i, i % 2, [0.25] * dims) for i in range(400, 700)]
    rows += [(None, 1, vector()), (701, None, vector()), (702, 1, None), (703, 1, [NAN] * dims), (704, 2, [-INF] * dims), (705, 0, [None] * dims),
             (706, 0, []), (707, 0, vector()[:dims // 2]), (720, 1, [-0.001] * dims), (740, 9, vector())]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    got = hard_negatives.mine(df, F.col("id") % 20 == 0, block=block)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 20 == 0)


def test_repeated_rows_count_each_time(spark):
    rows = [(20, 0, [1.0]), (1, 0, [1.0]), (2, 1, [0.9]), (2, 1, [0.9])]
    got = hard_negatives.mine(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA), F.col("id") == 20)
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in got.collect()) == [(1, 1, 2), (1, 2, 2)]


def test_without_rows_or_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.col("id") % 20 == 0).count() == 0
    one = spark.createDataFrame([(1, 1, [0.5], 1, "x")], SCHEMA)
    assert hard_negatives.mine(one, F.col("id") % 20 == 0).count() == 0
