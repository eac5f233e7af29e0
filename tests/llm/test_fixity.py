from hashlib import sha256

from pyspark.sql import functions as F

from tidemark.llm import fixity

SCHEMA = "page_id long, url string, html string, file int, record string, hash string"


def test_audit_names_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, None if i % 7 == 0 else f"u{i}", None if i % 11 == 0 else "ü" * (i % 5000), 1, "r", "h")
                                   for i in range(6000)], SCHEMA)
    ours = fixity.placed(fixity.hashed(fixity.page_records(pages)))
    # A deliberately damaged replica, made for this test.
    theirs = ours.where("page_id <> 17").withColumn("hash", F.when(F.col("page_id") == 4100, F.lit("?")).otherwise(F.col("hash")))
    theirs = theirs.union(ours.where("page_id = 5").withColumn("offset", F.lit(10 ** 12)))
    found = fixity.audit(ours, theirs).collect()
    at = {r.page_id: (r.file, r.offset) for r in ours.where("page_id in (17, 4100)").collect()}
    assert {(r.file, r.offset, r.happened) for r in found} == {
        (*at[17], "lost"), (*at[4100], "changed"), ("pages-00000000.warc", 10 ** 12, "added")}


def test_records_stand_one_after_another(spark):
    pages = spark.createDataFrame([(i, "u", "x" * i, 1, "r", "h") for i in range(50)], SCHEMA)
    records = fixity.page_records(pages)
    written = [bytes(r.record) for r in records.orderBy("page_id").collect()]
    rows = fixity.placed(fixity.hashed(records)).orderBy("page_id").collect()
    assert [r.offset for r in rows] == [sum(map(len, written[:i])) for i in range(50)]
    assert [r.hash for r in rows] == [sha256(w).hexdigest() for w in written]
    assert written[3].endswith(b"Content-Length: 3\r\n\r\nxxx\r\n\r\n")


def test_equal_and_empty_replicas(spark):
    pages = spark.createDataFrame([(1, "u", "x", 1, "r", "h")] * 2, SCHEMA)
    ours = fixity.placed(fixity.hashed(fixity.page_records(pages)))
    assert fixity.audit(ours, ours).count() == 0
    assert [r.happened for r in fixity.audit(ours, ours.limit(0)).collect()] == ["lost", "lost"]
    assert fixity.audit(ours.limit(0), ours.limit(0)).count() == 0


def test_null_records_hash_as_empty_ones(spark):
    records = spark.createDataFrame([("f", 0, None), ("f", 1, b""), ("f", 1, b"")], "file string, offset long, record binary")
    assert {(r.hash, r["size"]) for r in fixity.hashed(records).collect()} == {(sha256(b"").hexdigest(), 0)}
    assert fixity.audit(fixity.hashed(records), fixity.hashed(records.dropDuplicates())).select("offset", "happened").collect() == [(1, "changed")]
