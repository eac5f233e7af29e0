import zlib

from pyspark.sql import functions as F

from tidemark.llm import sharding as s


def test_growth_moves_rows_only_into_the_new_shard(spark):
    ids = spark.range(20_000)
    for n in (1, 4, 5, 19, 20, 40):
        moved = ids.select(s.place(F.col("id"), [1.0] * n).shard.alias("a"), s.place(F.col("id"), [1.0] * (n + 1)).shard.alias("b")) \
            .where("a <> b").groupBy("b").count().collect()
        assert [r.b for r in moved] == [n] and abs(moved[0]["count"] - 20_000 / (n + 1)) < 600


def test_weights_set_the_shares_and_movement_stays_in_their_subtree(spark):
    ids = spark.range(30_000)
    old, new = [1.0] * 12, [1.0] * 6 + [3.0] + [1.0] * 5
    rows = ids.select(s.place(F.col("id"), old).alias("a"), s.place(F.col("id"), new).alias("b")).collect()
    assert {r.b.shard for r in rows if r.a.shard != r.b.shard} == {6}
    assert abs(sum(r.b.shard == 6 for r in rows) / 30_000 - 3 / 14) < 0.01


def test_slots_are_gapless(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    placed = docs.select("doc_id", F.lit(1).alias("size"), F.lit(0).alias("text_crc32"), (F.col("doc_id") % 3 % 2).alias("shard"))
    rows = s.with_slots(placed, 5000, 2, part_rows=100).collect()
    for shard in (0, 1):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_odd_documents(odd_docs, no_docs):
    rows = s.assign_shards(odd_docs, 2).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    assert len(rows) == 11
    assert all((r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id])) for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == 11
    assert s.assign_shards(no_docs).count() == 0
