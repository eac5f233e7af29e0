"""Approximate jobs stay within their stated error bounds against exact answers."""

import math

from tests.oracle import duck_rows
from tidemark.plans import anomalies, reports, uids
from tidemark.plans.verdict_sql import bucket_sql, with_verdicts


def _rank_ok(values, value, q):
    """``value`` occurs in ``values`` at a 1-based rank within 0.01·n of ceil(q·n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    return any(v == value and abs(i + 1 - target) <= 0.01 * n for i, v in enumerate(ordered))


def test_distinct_uids_per_hour(spark, sf001):
    _, exact = duck_rows(sf001, with_verdicts(
        f"SELECT {bucket_sql(3_600_000)} AS h, count(*) AS m, count(DISTINCT uid) AS n FROM verdicts "
        "WHERE reason IS NULL GROUP BY 1"))
    got = {r.hour_start_ms: r for r in uids.approx_distinct_uids_per_hour(spark, sf001).collect()}
    assert set(got) == {h for h, _, _ in exact}
    for h, m, n in exact:
        assert got[h].messages == m
        assert abs(got[h].distinct_uids - n) <= max(1, 0.05 * n)


def test_processing_quantiles(spark, sf001):
    _, rows = duck_rows(sf001, reports.PARSE_REPORT_TEXT_SQL)
    per_session = {}
    for r in rows:
        if r[-1] and r[0] is not None:
            per_session.setdefault(r[0], []).append(r[3])
    got = reports.approx_processing_quantiles(spark, sf001).collect()
    assert {r.session_id for r in got} == set(per_session)
    for r in got:
        values = per_session[r.session_id]
        assert r.reports == len(values)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok(values, v, q)


def test_interarrival_quantiles(spark, sf001):
    _, rows = duck_rows(sf001, """
        WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records)
        SELECT topic, "partition",
               CAST(floor((epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 1000) AS BIGINT) AS g
        FROM d WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")""")
    gaps = {}
    for t, p, g in rows:
        if g is not None:
            gaps.setdefault((t, p), []).append(g)
    got = anomalies.approx_interarrival_quantiles(spark, sf001).collect()
    assert {(r.topic, r.partition) for r in got} == set(gaps)
    for r in got:
        values = gaps[(r.topic, r.partition)]
        assert r.gaps == len(values)
        assert _rank_ok(values, r.p50_ms, 0.5) and _rank_ok(values, r.p99_ms, 0.99)


def test_heavy_uids_bounds(spark, sf001):
    _, rows = duck_rows(sf001, with_verdicts("SELECT uid, count(*) FROM verdicts WHERE reason IS NULL GROUP BY uid"))
    counts = dict(rows)
    total = sum(counts.values())
    got = {r.uid: r.messages for r in uids.approx_heavy_uids(spark, sf001).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[u] >= 0.005 * total and abs(c - counts[u]) <= 0.005 * total for u, c in got.items())
