"""Payload rules on hand-made payloads, checked against the plain-Python statement of the rules."""

import pytest
from pyspark.sql import functions as F

from tests.brute import canonical, lead_byte_score, read_payload
from tidemark.functions.payload import canonical_json, lead_byte_score as score, with_payload, wire_format

GOLDEN_RAW = '{"message": 1, "uid":"dde09b16-248b-4a2b-8936-109c72eb64cc"}'
GOLDEN_JSON = '{"message":1,"uid":"dde09b16-248b-4a2b-8936-109c72eb64cc"}'

# Payloads made up for the test: each bends one rule.
EDGE = [
    ('{"uid":"aa","message":2,"x":1}', None, 2, "aa"),
    ('{"uid":"ab"}', None, None, "ab"),
    ('{"message":5,"uid":""}', None, 5, ""),
    ('{"message":8,"uid":99}', None, 8, "99"),
    ("{'message':9,'uid':'a'}", None, 9, "a"),
    ('{"message":11,"uid":"éèa"}', None, 11, "éèa"),
    ('{"MESSAGE":15,"uid":"a"}', None, None, "a"),
    ('{"message":16,"message":17,"uid":"a"}', None, 17, "a"),
    ('{"message":4}', "missing_uid", 4, None),
    ('{"message":4,"uid":null}', "missing_uid", 4, None),
    ("", "empty", None, None),
    (" \t\r\n", "empty", None, None),
    ('{"message":13,', "malformed", None, None),
    ("null", "malformed", None, None),
    ("[1]", "malformed", None, None),
    ('{"message":7.5,"uid":"a"}', "malformed", None, None),
    ('{"message":"6","uid":"a"}', None, 6, "a"),
    ('{"message":"six","uid":"a"}', "malformed", None, None),
    ("{message:10,uid:\"a\"}", None, 10, "a"),
    ('{"message":14,"uid":"a"} x', "malformed", None, None),
    ('{"message":14,"uid":"a"}}', "malformed", None, None),
    ('{"message":14,"uid":"a"};', "malformed", None, None),
    ('{"message":14,"uid":"a"} {}', "malformed", None, None),
    ('{"message":12,"uid":"<a>"}', None, 12, "<a>"),
    ('\n  {"message": 3, "uid":"z"} \r\n', None, 3, "z"),
    ('{"message": 1, "uid":true}', "malformed", None, None),
    ('{"message": 1, "uid":"true"}', None, 1, "true"),
    ('{"message": 1, "uid":{"a":1}}', "malformed", None, None),
    ('{"message": 1, "uid":["a"]}', "malformed", None, None),
    ('{"message": 1, "uid":"a", "pad":{"q":[1,[2,"]"]]}}', None, 1, "a"),
    ('{"message":1,"uid":"a"}] [{"b":1}', "malformed", None, None),
    ('{"message":9223372036854775807,"uid":"a"}', None, 9223372036854775807, "a"),
    ('{"message":9223372036854775808,"uid":"a"}', "malformed", None, None),
    ('{"message":-5,"uid":" A\\t"}', None, -5, " A\t"),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(p.encode("utf-8"),) for p, *_ in EDGE] + [(None,), (b"{\"message\":1,\"uid\":\"\xff\"}",)]
    df = spark.createDataFrame(rows, "value binary")
    return {r.value: r for r in with_payload(df).collect()}


@pytest.mark.parametrize("payload,reason,message,uid", EDGE)
def test_verdicts(judged, payload, reason, message, uid):
    row = judged[payload.encode("utf-8")]
    assert (row.reason, row.uid) == (reason, uid)
    if reason in (None, "missing_uid"):
        assert row.message == message
    assert read_payload(payload.encode("utf-8"))[0] == reason


def test_tombstone_and_bad_bytes(judged):
    assert judged[None].reason == "null_value"
    assert judged[b"{\"message\":1,\"uid\":\"\xff\"}"].reason == "bad_encoding"
    assert judged[None].raw is None


def test_golden_message(spark):
    df = spark.createDataFrame([(GOLDEN_RAW.encode(),)], "value binary")
    row = with_payload(df).select(canonical_json(F.col("message"), F.col("uid")).alias("c"),
                                  score(F.col("uid")).alias("s"),
                                  wire_format(F.col("message"), F.col("uid")).alias("w")).first()
    assert row.c == GOLDEN_JSON
    assert row.s == 20_000
    assert row.w == GOLDEN_RAW


def test_canonical_escapes(spark):
    # Made-up uids holding every character class the canonical form escapes.
    uids = ["<a>&b='c'", 'q"\\', "\t\n\r\b\f", "\x01\x1f", "  ", "é日😀", ""]
    df = spark.createDataFrame([(u, m) for u, m in zip(uids, [1, None, 3, 4, 5, 6, 7])],
                               "uid string, message bigint")
    got = [r.c for r in df.select(canonical_json(F.col("message"), F.col("uid")).alias("c")).collect()]
    assert got == [canonical(m, u) for u, m in zip(uids, [1, None, 3, 4, 5, 6, 7])]


def test_score_counts_bytes(spark):
    uids = ["dde09b16", "éèa", "aAa", "", "ß", "日日"]
    df = spark.createDataFrame([(u,) for u in uids], "uid string")
    got = [r.s for r in df.select(score(F.col("uid"), 3).alias("s")).collect()]
    assert got == [lead_byte_score(u, 3) for u in uids]
