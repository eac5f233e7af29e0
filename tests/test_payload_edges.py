"""Payloads at the edges of the rules, with their verdicts worked out by hand. All payloads are made up."""

import datetime as dt

from tidemark.functions.payload import with_payload
from tidemark.functions.uids import uid_shape
from pyspark.sql import functions as F

NESTED = "[" * 60 + "]" * 60
CASES = [
    ('{"message": 1, "uid":"x"}\n', None, 1, "x"),
    ('{"message": 1, "uid":"x"}\r\n', None, 1, "x"),
    ('{"message": 1, "uid":"x", "tags": %s}' % NESTED, None, 1, "x"),
    ('{"message": 1, "uid":"x", "tags": ["]", "[", {"a": [1]}]}', None, 1, "x"),
    ('{"message": 1, "uid":"x"}] more', "malformed", None, None),
    ('{"message": 1, "uid":"x"},{"end":"0"}', "malformed", None, None),
    ('{"message": 1, "uid":"x"} {"message": 2}', "malformed", None, None),
    ('{"message": 1, "uid":{"a":1,"a":2}}', "malformed", None, None),
    ('{"message": "7\\n", "uid":"x"}', "malformed", None, None),
    ('{"message": 1, "uid":"{a}"}', None, 1, "{a}"),
]


def test_verdicts(spark):
    rows = with_payload(spark.createDataFrame([(i, c[0].encode()) for i, c in enumerate(CASES)], "i int, value binary")).collect()
    assert {r.i: (r.reason, r.message, r.uid) for r in rows} == {i: c[1:] for i, c in enumerate(CASES)}


def test_uid_with_a_line_break_is_padded(spark):
    uid = "dde09b16-248b-4a2b-8936-109c72eb64cc"
    rows = spark.createDataFrame([(uid,), (uid + "\n",)], "uid string").select(uid_shape(F.col("uid"))).collect()
    assert [r[0] for r in rows] == ["uuid", "padded"]


def test_streaming_reads_a_folder_given_by_uri_and_late_years(spark, tmp_path):
    from tidemark.schemas import ENVELOPE
    from tidemark.streaming.jobs import stream_dedupe_redelivered
    row = (None, b'{"message": 1, "uid":"x"}', "t", 0, 5, dt.datetime(2300, 1, 1))
    spark.createDataFrame([row, row], ENVELOPE).write.parquet(f"{tmp_path}/log_records.parquet")
    found = stream_dedupe_redelivered(spark, f"file://{tmp_path}", work=f"{tmp_path}/work").collect()
    assert [(r.offset, r.timestamp.year) for r in found] == [(5, 2300)]
