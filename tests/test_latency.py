"""End-to-end latency and exact percentiles, on small made-up rows and in small blocks."""

import random

import pytest

from tests.oracle import assert_same_rows
from tidemark.operators import ranks
from tidemark.plans import latency


@pytest.mark.parametrize("bin_size", [1, 7, 1 << 16])
def test_percentiles_are_the_values_at_their_ranks(spark, monkeypatch, bin_size):
    monkeypatch.setattr(ranks, "BIN", bin_size)
    draw = random.Random(1)
    groups = {key: [draw.randrange(-50, 50) for _ in range(n)] for key, n in (("a", 1), ("b", 2), ("c", 100), ("d", 101))}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v long")
    found = ranks.exact_percentiles(rows, ["k"], "v", {"half": 50, "most": 99, "all": 100}, "n").collect()
    expected = {(k, len(v), *[sorted(v)[-(-p * len(v) // 100) - 1] for p in (50, 99, 100)]) for k, v in groups.items()}
    assert {(r.k, r.n, r.half, r.most, r.all) for r in found} == expected


def test_ranges_that_overlap_or_touch_become_one(spark):
    reads = spark.createDataFrame([("g", "t", 0, lo, hi) for lo, hi in ((5, 9), (0, 3), (3, 4), (6, 7), (8, 12), (20, 21))],
                                  "group_id string, topic string, partition int, lo long, hi long")
    assert sorted((r.lo, r.hi) for r in latency.covered_ranges(reads).collect()) == [(0, 4), (5, 12), (20, 21)]


def test_latency_independent_of_block_size(spark, sf0001):
    assert_same_rows(latency.end_to_end_latency(spark, sf0001, block_size=64), sf0001, latency.END_TO_END_LATENCY_SQL)


def test_only_values_near_a_wanted_rank_are_shuffled(spark):
    rows = spark.range(1000).selectExpr("id % 2 AS k", "id * 1000 AS v")
    found = ranks.exact_percentiles(rows, ["k"], "v", {"p50": 50, "top": 100}, "n")
    assert sorted(map(tuple, found.select("k", "n", "p50", "top").collect())) == [(0, 500, 498_000, 998_000), (1, 500, 499_000, 999_000)]
    exchanges = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines()
                 if "Exchange hashpartitioning" in line and "_value" in line]
    assert len(exchanges) == 1 and "name" in exchanges[0]
