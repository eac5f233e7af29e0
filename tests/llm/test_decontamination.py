import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import decontamination as d


def slow_distance(text, stretch):
    row = [0] * (len(stretch) + 1)
    for i, a in enumerate(text, 1):
        new = [i]
        for j, b in enumerate(stretch, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=90))
def test_least_distance(text, stretch):
    assert d.least_distance(d.letter_masks(text), len(text), stretch)[0] == slow_distance(text, stretch)


def test_short_texts_are_found_as_whole_words(spark):
    texts = ["Name the capital of Peru.", "Is ice cold", "水的沸点是多少", " \n", None]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([
        (0, "Question 7: name the  capital\nof Peru. Answer: Lima."), (1, "Name the capitol of Peru."),
        (2, "This ice coldly. Is ice colder? Is ice cold?"), (3, "This ice colder"), (4, "请问水的沸点是多少度"), (5, "")],
        "doc_id long, text string")
    found = {tuple(r) for r in d.find_passages(docs, benchmark).collect()}
    assert found == {(0, 0, 0, 37), (2, 1, 0, 43), (4, 2, 0, 9)}
    assert {r.doc_id for r in d.without_passages(docs, benchmark).collect()} == {1, 3, 5}


def test_plan_does_not_grow_with_the_benchmark(spark):
    texts = [f"Which of the {i} rivers named here is the longest one?" for i in range(10, 16)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = docs.withColumnRenamed("doc_id", "item_id")
    plans = []
    for block_chars in (60, d.BLOCK_CHARS):
        found = d.find_passages(docs, benchmark, error_rate=0, block_chars=block_chars)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(6)}
        plans.append(found._jdf.queryExecution().optimizedPlan().toString().splitlines())
    assert len(plans[0]) == len(plans[1])


def test_passages_with_edits_are_found_and_others_not(spark, odd_docs, no_docs):
    draw = random.Random(3)

    def words(n):
        return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(n))

    items = [(i, words(30)) for i in range(12)] + [(12, None), (13, "too short"), (0, None)]
    docs, expected = [], set()
    for i in range(60):
        item_id, text = items[i % 12]
        budget = int(len(text) * d.ERROR_RATE)
        edits = draw.choice([0, budget // 2, budget, 3 * budget])
        changed = list(text)
        for at in draw.sample(range(len(text)), edits):
            changed[at] = draw.choice(["", "Z", changed[at] + "Q"])
        docs.append((i, f"{words(40)}\n{''.join(changed)}  {words(40)}"))
        if slow_distance(text, d.plain(docs[-1][1])) <= budget:
            expected.add((i, item_id))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert len(expected) > 30
    for block_chars in (d.BLOCK_CHARS, 500):
        found = d.find_passages(docs, benchmark, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
    kept = {r.doc_id for r in d.without_passages(docs, benchmark).collect()}
    assert kept == set(range(60)) - {i for i, _ in expected}
    assert d.find_passages(odd_docs, benchmark).count() == 0
    assert d.without_passages(odd_docs, benchmark).columns == odd_docs.columns
    assert d.find_passages(no_docs, benchmark).count() == 0
    assert d.find_passages(docs, benchmark.limit(0)).count() == 0
