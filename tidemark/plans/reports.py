"""Jobs over printed window reports: parse them back, then judge the consumers that printed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.payload import canonical_json, with_payload
from tidemark.functions.report_text import (EXAMPLE, EXPECTED, PROCESSED, PROCESSING, RECOVERED,
                                            labelled_integer, labelled_value, report_lines)
from tidemark.operators.ranks import exact_percentiles
from tidemark.plans.verdict_sql import canonical_sql, verdicts_cte
from tidemark.sources.tables import read_reports, read_sessions


def parse_reports(reports: DataFrame) -> DataFrame:
    """Typed rows from distinct report blocks; ``complete`` when all five lines are there."""
    lines = report_lines(F.col("text"))
    parsed = reports.distinct().withColumn("_lines", lines).select(
        "session_id", "host", "printed_at",
        labelled_integer(F.col("_lines"), PROCESSING).alias("processing_ms"),
        labelled_integer(F.col("_lines"), EXPECTED).alias("expected_ms"),
        labelled_integer(F.col("_lines"), PROCESSED).alias("message_count"),
        labelled_value(F.col("_lines"), EXAMPLE).alias("example_raw"),
        labelled_value(F.col("_lines"), RECOVERED).alias("recovered_json"))
    complete = (F.col("processing_ms").isNotNull() & F.col("expected_ms").isNotNull()
                & F.col("message_count").isNotNull() & F.col("example_raw").isNotNull()
                & F.col("recovered_json").isNotNull())
    return parsed.withColumn("complete", complete)


def complete_reports(spark: SparkSession, tables: str) -> DataFrame:
    return parse_reports(read_reports(spark, tables)).where(F.col("complete"))


def parse_report_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct printed report block as a typed row."""
    return parse_reports(read_reports(spark, tables))


def report_overruns(spark: SparkSession, tables: str) -> DataFrame:
    """Per session: complete reports, how many overran the window, and the worst overrun ratio."""
    reports = complete_reports(spark, tables).where(F.col("session_id").isNotNull())
    ratio = F.when(F.col("expected_ms") > 0, F.col("processing_ms") / F.col("expected_ms"))
    return (reports.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(F.col("processing_ms") > F.col("expected_ms")).alias("overruns"),
                 F.max(ratio).alias("worst_ratio"))
            .select("session_id", "reports", "overruns",
                    (F.col("overruns") / F.col("reports")).alias("overrun_share"), "worst_ratio"))


def session_throughput(spark: SparkSession, tables: str) -> DataFrame:
    """Per session: processed messages per second of processing time, with its client kind."""
    per_session = (complete_reports(spark, tables).groupBy("session_id")
                   .agg(F.count(F.lit(1)).alias("reports"),
                        F.sum("message_count").cast("bigint").alias("messages"),
                        F.sum("processing_ms").cast("bigint").alias("processing_ms")))
    sessions = read_sessions(spark, tables).select("session_id", "client", "window_ms")
    rate = F.when(F.col("processing_ms") > 0, F.col("messages") / (F.col("processing_ms") / F.lit(1000.0)))
    return (per_session.join(sessions, "session_id")
            .select("session_id", "client", "window_ms", "reports", "messages", "processing_ms",
                    rate.alias("throughput")))


def engine_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Per client kind, window length and score factor: message rate, and how long after a window's end its report came.

    A ``dataflow`` client starts its clock with the window's first message, so the window's length is taken off there.
    """
    settings = ["client", "window_ms", "score_factor"]
    sessions = read_sessions(spark, tables).select("session_id", *settings)
    late = F.when(F.col("client") == "dataflow", F.col("expected_ms")).otherwise(0)
    reports = complete_reports(spark, tables).join(sessions, "session_id") \
        .select("session_id", *settings, "expected_ms", "message_count", (F.col("processing_ms") - late).alias("delay_ms"))
    expected = F.sum("expected_ms")
    totals = reports.groupBy(*settings, "session_id").agg(
        F.sum("message_count").alias("messages"), expected.alias("expected_ms"),
        F.count_if(F.col("delay_ms") > F.col("expected_ms")).alias("behind")).groupBy(*settings).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("messages").cast("bigint").alias("messages"),
        F.when(expected > 0, F.sum("messages") / (expected / F.lit(1000.0))).alias("messages_per_s"), F.sum("behind").alias("behind"))
    delays = exact_percentiles(reports, settings, "delay_ms", {"p50_delay_ms": 50, "p99_delay_ms": 99}, "reports")
    return totals.join(delays, settings).select(
        *settings, "sessions", "reports", "messages", "messages_per_s", "p50_delay_ms", "p99_delay_ms",
        (F.col("behind") / F.col("reports")).alias("behind_share"))


def report_json_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Per session: complete reports whose recovered JSON is the canonical form of their example."""
    reports = complete_reports(spark, tables).withColumn("_bytes", F.encode("example_raw", "UTF-8"))
    judged = with_payload(reports.withColumnRenamed("message_count", "_count"), "_bytes")
    rendered = F.when(F.col("reason").isNull(), canonical_json(F.col("message"), F.col("uid")))
    return (judged.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("checked"),
                 F.count_if(F.coalesce(F.col("recovered_json") == rendered, F.lit(False))).alias("agree"),
                 F.count_if(F.col("reason").isNotNull()).alias("invalid_example")))


def processing_time_model(spark: SparkSession, tables: str) -> DataFrame:
    """Per client kind: least-squares line of processing time against messages per window."""
    reports = complete_reports(spark, tables).select("session_id", "processing_ms", "message_count")
    sessions = read_sessions(spark, tables).select("session_id", "client")
    y, x = F.col("processing_ms").cast("double"), F.col("message_count").cast("double")
    fitted = (reports.join(sessions, "session_id").groupBy("client")
              .agg(F.count(F.lit(1)).alias("reports"), F.min(x).alias("_lo"), F.max(x).alias("_hi"),
                   F.regr_intercept(y, x).alias("intercept_ms"), F.regr_slope(y, x).alias("ms_per_message"),
                   F.regr_r2(y, x).alias("r2")))
    usable = (F.col("reports") >= 3) & (F.col("_lo") < F.col("_hi"))
    return fitted.select("client", "reports",
                         *[F.when(usable, F.col(c)).alias(c) for c in ("intercept_ms", "ms_per_message", "r2")])


def approx_processing_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Per session: report count and approximate median, 95th and 99th percentile processing time."""
    reports = complete_reports(spark, tables).where(F.col("session_id").isNotNull())
    q = F.percentile_approx("processing_ms", [0.5, 0.95, 0.99], accuracy)
    return (reports.groupBy("session_id").agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
            .select("session_id", "reports", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms")))


# Reference statements in DuckDB SQL over the tables, for tests.
def _value_sql(label: str) -> str:
    hit = f"list_filter(lines, lambda l: starts_with(l, '{label}'))[1]"
    return f"substr({hit}, {len(label) + 1})"


def _integer_sql(label: str) -> str:
    v = _value_sql(label)
    return f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"


_PARSED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM window_reports),
l AS (SELECT *, list_transform(string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10)),
                               lambda x: rtrim(x, ' ' || chr(9))) AS lines FROM d),
p AS (SELECT session_id, host, printed_at,
             {_integer_sql(PROCESSING)} AS processing_ms, {_integer_sql(EXPECTED)} AS expected_ms,
             {_integer_sql(PROCESSED)} AS message_count, {_value_sql(EXAMPLE)} AS example_raw,
             {_value_sql(RECOVERED)} AS recovered_json FROM l),
blocks AS (SELECT *, processing_ms IS NOT NULL AND expected_ms IS NOT NULL AND message_count IS NOT NULL
                     AND example_raw IS NOT NULL AND recovered_json IS NOT NULL AS complete FROM p),
complete AS (SELECT * FROM blocks WHERE complete)
"""
PARSE_REPORT_TEXT_SQL = _PARSED_SQL + "SELECT * FROM blocks"
REPORT_OVERRUNS_SQL = _PARSED_SQL + """
SELECT session_id, count(*) AS reports, count(*) FILTER (WHERE processing_ms > expected_ms) AS overruns,
       count(*) FILTER (WHERE processing_ms > expected_ms) / count(*) AS overrun_share,
       max(CASE WHEN expected_ms > 0 THEN processing_ms / expected_ms END) AS worst_ratio
FROM complete WHERE session_id IS NOT NULL GROUP BY session_id"""
SESSION_THROUGHPUT_SQL = _PARSED_SQL + """
, t AS (SELECT session_id, count(*) AS reports, CAST(sum(message_count) AS BIGINT) AS messages,
               CAST(sum(processing_ms) AS BIGINT) AS processing_ms FROM complete GROUP BY session_id)
SELECT t.session_id, s.client, s.window_ms, t.reports, t.messages, t.processing_ms,
       CASE WHEN t.processing_ms > 0 THEN t.messages / (t.processing_ms / 1000.0) END AS throughput
FROM t JOIN consumer_sessions s USING (session_id)"""
ENGINE_COMPARISON_SQL = _PARSED_SQL + """
, delays AS (SELECT s.*, c.message_count, c.expected_ms,
               c.processing_ms - CASE WHEN s.client = 'dataflow' THEN c.expected_ms ELSE 0 END AS delay
        FROM complete c JOIN (SELECT session_id, client, window_ms, score_factor FROM consumer_sessions) s USING (session_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY client, window_ms, score_factor ORDER BY delay) AS i,
             count(*) OVER (PARTITION BY client, window_ms, score_factor) AS n FROM delays)
SELECT client, window_ms, score_factor, count(DISTINCT session_id) AS sessions, count(*) AS reports,
       CAST(sum(message_count) AS BIGINT) AS messages,
       CASE WHEN sum(expected_ms) > 0 THEN sum(message_count) / (sum(expected_ms) / 1000.0) END AS messages_per_s,
       max(delay) FILTER (WHERE i = (50 * n + 99) // 100) AS p50_delay_ms,
       max(delay) FILTER (WHERE i = (99 * n + 99) // 100) AS p99_delay_ms,
       count(*) FILTER (WHERE delay > expected_ms) / count(*) AS behind_share
FROM ranked GROUP BY client, window_ms, score_factor"""
REPORT_JSON_AGREEMENT_SQL = _PARSED_SQL.rstrip() + ",\n" + \
    verdicts_cte("SELECT session_id, recovered_json, encode(example_raw) AS value FROM complete",
                 ["session_id", "recovered_json"]) + f"""
SELECT session_id, count(*) AS checked,
       count(*) FILTER (WHERE reason IS NULL AND recovered_json = {canonical_sql("message", "uid")}) AS agree,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_example
FROM verdicts GROUP BY session_id"""
PROCESSING_TIME_MODEL_SQL = _PARSED_SQL + """
, j AS (SELECT s.client, c.processing_ms::DOUBLE AS y, c.message_count::DOUBLE AS x
        FROM complete c JOIN consumer_sessions s USING (session_id)),
f AS (SELECT client, count(*) AS reports, min(x) < max(x) AND count(*) >= 3 AS ok,
             regr_intercept(y, x) AS intercept_ms, regr_slope(y, x) AS ms_per_message, regr_r2(y, x) AS r2
      FROM j GROUP BY client)
SELECT client, reports, CASE WHEN ok THEN intercept_ms END AS intercept_ms,
       CASE WHEN ok THEN ms_per_message END AS ms_per_message, CASE WHEN ok THEN r2 END AS r2 FROM f"""
