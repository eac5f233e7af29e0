import pytest

from tidemark.llm import mixing as m


def plain_targets(sizes):
    """Targets by resharing what is over a limit until nothing is."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        rest = sum(w for s, w in weight.items() if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [{"b": 10, "a": 1000, None: 50, "é": 3, "z": 0}, {"a": 5}, {"a": 1, "b": 1, "c": 100, "d": 2}])
def test_targets(spark, sizes):
    rows = m.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(plain_targets(sizes))


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 97 + 3 + 2000 * (i % 500 == 0)), f"s{i % 3 if i % 2 else 0}") for i in range(6000)],
                                 "doc_id long, text string, source string")
    plan = m.plan_mix(docs, group=16).collect()
    assert sorted(r.doc_id for r in plan) == list(range(6000))
    for target in {r.target for r in plan}:
        assert sum(r.taken for r in plan if r.target == target) == pytest.approx(target, rel=0.005)
    assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 3 for r in plan)
    assert sorted(plan) == sorted(m.plan_mix(docs.repartition(7), group=16).collect())


def test_rounding_is_fair(spark):
    """Documents with equal fractions are taken equally often wherever they stand in a group."""
    docs = spark.createDataFrame([(i, i % 10, str(i // 10), 0.3) for i in range(20_000)], "doc_id long, size long, source string, copies double")
    taken = m.round_copies(docs).groupBy("size").sum("copies").collect()
    assert all(abs(r[1] / 2000 - 0.3) < 0.05 for r in taken)


def test_odd_documents(odd_docs, no_docs):
    plan = m.plan_mix(odd_docs).collect()
    assert sorted(r.doc_id for r in plan) == [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9]
    assert all(r.taken == 0 for r in plan if r.doc_id < 3)
    assert m.mix(odd_docs).columns == odd_docs.columns
    assert m.plan_mix(no_docs).count() == m.mix(no_docs).count() == 0


def test_sources_of_the_documents_at_hand_reach_their_targets(spark, sf001):
    plan = m.document_mix(spark, sf001).groupBy("source_size", "target").sum("taken").collect()
    assert len(plan) > 5 and all(abs(r[2] / r.target - 1) < 0.02 for r in plan)
