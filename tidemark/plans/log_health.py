"""Jobs that audit the topic log itself: copies, holes, lateness, encodings, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import WINDOW_MS
from tidemark.functions.payload import is_valid, with_payload
from tidemark.functions.timebuckets import HOUR_MS, MINUTE_MS, bucket_start_ms
from tidemark.operators.records import read_records, valid_records, with_copies
from tidemark.operators.sequences import DEFAULT_BLOCK, offset_block, with_previous, with_running_max_before
from tidemark.plans.verdict_sql import bucket_sql, with_verdicts
from tidemark.sources.tables import read_log

KEY = ["topic", "partition", "offset"]


# The "no timestamp" marker: one millisecond before the epoch.
NO_TIMESTAMP_MICROS = -1000


def dedupe_redelivered(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct record with its envelope and how many times it was delivered."""
    return with_copies(read_log(spark, tables))


def late_records(spark: SparkSession, tables: str, threshold_ms: int = 1000,
                 block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Records whose timestamp is at least ``threshold_ms`` behind an earlier offset of their partition."""
    log = read_log(spark, tables).select(*KEY, "timestamp")
    ahead = with_running_max_before(log.distinct(), ["topic", "partition"], "offset", "timestamp", "ahead_ts", block_size, log)
    lateness = (F.unix_micros(F.col("ahead_ts")) - F.unix_micros(F.col("timestamp")))
    lateness_ms = F.floor(lateness / F.lit(1000)).cast("bigint")
    return (ahead.withColumn("lateness_ms", lateness_ms)
            .where(F.col("lateness_ms") >= threshold_ms)
            .select(*KEY, "timestamp", "ahead_ts", "lateness_ms"))


def delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: rows, distinct records, copies, offset range and holes, invalid payloads."""
    log = read_log(spark, tables)
    per_record = (with_payload(log.select(*KEY, "value")).select(*KEY, "reason")
                  .groupBy(*KEY, "reason").agg(F.count(F.lit(1)).alias("n")))
    return (per_record.groupBy("topic", "partition")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.count_if(F.col("reason").isNotNull()).alias("invalid"))
            .select("topic", "partition", "rows", "records",
                    (F.col("rows") - F.col("records")).alias("copies"),
                    "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
                    "invalid"))


def timestamp_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: records, "no timestamp" markers, and the span of the other timestamps."""
    records = read_log(spark, tables).select(*KEY, "timestamp").distinct()
    marker = F.unix_micros(F.col("timestamp")) == NO_TIMESTAMP_MICROS
    other = F.when(~marker, F.col("timestamp"))
    return (records.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(marker).alias("no_timestamp"),
                 F.min(other).alias("min_ts"), F.max(other).alias("max_ts")))


def utf8_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: null values, invalid UTF-8, non-ASCII text and plain ASCII payloads."""
    text = F.col("value").cast("string")
    kind = (F.when(F.col("value").isNull(), "null_values").when(~F.is_valid_utf8(text), "invalid_utf8")
            .when(text.rlike("[^\\x00-\\x7F]"), "non_ascii").otherwise("ascii"))
    # Judged before copies are dropped, so that only the verdicts are shuffled.
    records = read_log(spark, tables).select(*KEY, kind.alias("kind")).distinct()
    return records.groupBy("topic").agg(*[F.count_if(F.col("kind") == name).alias(name)
                                          for name in ("null_values", "invalid_utf8", "non_ascii", "ascii")])


def payload_size_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic and hour: payload count and byte sizes, and how many exceed 1000 bytes."""
    records = (read_log(spark, tables).where(F.col("value").isNotNull())
               .select(*KEY, "timestamp", F.octet_length("value").cast("bigint").alias("bytes")).distinct())
    return (records.groupBy("topic", bucket_start_ms(F.col("timestamp"), HOUR_MS).alias("hour_start_ms"))
            .agg(F.count(F.lit(1)).alias("records"), F.min("bytes").alias("min_bytes"),
                 F.max("bytes").alias("max_bytes"), F.avg("bytes").alias("avg_bytes"),
                 F.count_if(F.col("bytes") > 1000).alias("over_1k")))


def invalid_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour and reason: invalid payloads and their share of the hour's records."""
    records = read_records(read_log(spark, tables), KEY + ["timestamp", "reason"])
    per_reason = (records.groupBy(bucket_start_ms(F.col("timestamp"), HOUR_MS).alias("hour_start_ms"), "reason")
                  .agg(F.count(F.lit(1)).alias("records")))
    hour_total = F.sum("records").over(Window.partitionBy("hour_start_ms"))
    return (per_reason.withColumn("share", F.col("records") / hour_total)
            .where(F.col("reason").isNotNull()))


def partition_window_counts(spark: SparkSession, tables: str, window_ms: int = MINUTE_MS) -> DataFrame:
    """Per partition and minute: records, valid messages, and share of the topic's records then."""
    records = read_records(read_log(spark, tables), KEY + ["timestamp", "reason"])
    counts = (records.groupBy("topic", "partition",
                              bucket_start_ms(F.col("timestamp"), window_ms).alias("window_start_ms"))
              .agg(F.count(F.lit(1)).alias("record_count"), F.count_if(is_valid()).alias("message_count")))
    topic_total = F.sum("record_count").over(Window.partitionBy("topic", "window_start_ms"))
    return counts.withColumn("share", F.col("record_count") / topic_total)


def window_gaps(spark: SparkSession, tables: str, min_windows: int = 6, window_ms: int = WINDOW_MS,
                block_windows: int = 8640) -> DataFrame:
    """Runs of at least ``min_windows`` empty windows between the log's first and last record."""
    starts = (read_log(spark, tables)
              .select(bucket_start_ms(F.col("timestamp"), window_ms).alias("window_start_ms")).distinct()
              .withColumn("_all", F.lit(0)).withColumn("_n", F.col("window_start_ms") / window_ms))
    starts = starts.withColumn("_n", F.col("_n").cast("bigint"))
    block = F.floor(F.col("_n") / F.lit(block_windows)).cast("bigint")
    paired = with_previous(starts, ["_all"], ["_n"], F.col("window_start_ms"), "prev_start", block)
    empty = ((F.col("window_start_ms") - F.col("prev_start")) / window_ms - 1).cast("bigint")
    return (paired.where(F.col("prev_start").isNotNull())
            .select((F.col("prev_start") + window_ms).alias("gap_start_ms"),
                    F.col("window_start_ms").alias("gap_end_ms"), empty.alias("empty_windows"))
            .where(F.col("empty_windows") >= min_windows))


def repeated_message_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Message numbers that occur in two or more records of a topic, as producer restarts cause."""
    records = valid_records(read_log(spark, tables), KEY + ["timestamp", "message", "uid"])
    per_uid = (records.where(F.col("message").isNotNull())
               .groupBy("topic", "message", "uid")
               .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_ts"),
                    F.max("timestamp").alias("last_ts")))
    return (per_uid.groupBy("topic", "message")
            .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_uids"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
            .where(F.col("occurrences") >= 2))


# Reference statements in DuckDB SQL over the log table, for tests.
DEDUPE_REDELIVERED_SQL = """
SELECT "key", value, topic, "partition", "offset", "timestamp", count(*) AS copies
FROM log_records GROUP BY ALL"""
LATE_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
a AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead_ts FROM d)
SELECT topic, "partition", "offset", "timestamp", ahead_ts,
       CAST(floor((epoch_us(ahead_ts) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM a WHERE epoch_us(ahead_ts) - epoch_us("timestamp") >= 1000000"""
DELIVERY_AUDIT_SQL = with_verdicts("""
, r AS (SELECT topic, "partition", count(*) AS n FROM log_records GROUP BY ALL)
SELECT v.topic, v."partition", r.n AS rows, count(*) AS records, r.n - count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid
FROM verdicts v JOIN r USING (topic, "partition") GROUP BY v.topic, v."partition", r.n""")
TIMESTAMP_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE epoch_us("timestamp") = -1000) AS no_timestamp,
       min("timestamp") FILTER (WHERE epoch_us("timestamp") <> -1000) AS min_ts,
       max("timestamp") FILTER (WHERE epoch_us("timestamp") <> -1000) AS max_ts
FROM d GROUP BY ALL"""
UTF8_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", value, TRY(decode(value)) AS t FROM log_records)
SELECT topic, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND t IS NULL) AS invalid_utf8,
       count(*) FILTER (WHERE t IS NOT NULL AND octet_length(value) > length(t)) AS non_ascii,
       count(*) FILTER (WHERE t IS NOT NULL AND octet_length(value) = length(t)) AS ascii
FROM d GROUP BY topic"""
PAYLOAD_SIZE_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM log_records WHERE value IS NOT NULL)
SELECT topic, {bucket_sql(3_600_000)} AS hour_start_ms, count(*) AS records,
       CAST(min(octet_length(value)) AS BIGINT) AS min_bytes, CAST(max(octet_length(value)) AS BIGINT) AS max_bytes,
       avg(octet_length(value)) AS avg_bytes, count(*) FILTER (WHERE octet_length(value) > 1000) AS over_1k
FROM d GROUP BY ALL"""
INVALID_REASON_COUNTS_SQL = with_verdicts(f"""
, h AS (SELECT {bucket_sql(3_600_000)} AS hour_start_ms, reason FROM verdicts)
SELECT hour_start_ms, reason, count(*) AS records, count(*) / any_value(t.n) AS share
FROM h JOIN (SELECT hour_start_ms, count(*) AS n FROM h GROUP BY 1) t USING (hour_start_ms)
WHERE reason IS NOT NULL GROUP BY hour_start_ms, reason""")
PARTITION_WINDOW_COUNTS_SQL = with_verdicts(f"""
, c AS (SELECT topic, "partition", {bucket_sql(60_000)} AS window_start_ms, count(*) AS record_count,
               count(*) FILTER (WHERE reason IS NULL) AS message_count FROM verdicts GROUP BY ALL)
SELECT *, record_count / sum(record_count) OVER (PARTITION BY topic, window_start_ms) AS share FROM c""")
WINDOW_GAPS_SQL = f"""
WITH w AS (SELECT DISTINCT {bucket_sql(10_000)} AS s FROM log_records),
n AS (SELECT s, lead(s) OVER (ORDER BY s) AS nxt FROM w)
SELECT s + 10000 AS gap_start_ms, nxt AS gap_end_ms, CAST((nxt - s) / 10000 - 1 AS BIGINT) AS empty_windows
FROM n WHERE nxt IS NOT NULL AND (nxt - s) / 10000 - 1 >= 6"""
REPEATED_MESSAGE_NUMBERS_SQL = with_verdicts("""
SELECT topic, message, count(*) AS occurrences, count(DISTINCT uid) AS distinct_uids,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM verdicts WHERE reason IS NULL AND message IS NOT NULL GROUP BY ALL HAVING count(*) >= 2""")


def offset_holes(spark: SparkSession, tables: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Each run of offsets missing between a partition's first and last record, with its length.

    Copies stay in: one follows its record without a hole.
    """
    records = read_log(spark, tables).select("topic", "partition", "offset")
    paired = with_previous(records, ["topic", "partition"], ["offset"], F.col("offset"), "prev",
                           offset_block("offset", block_size))
    return (paired.where(F.col("offset") - F.col("prev") > 1)
            .select("topic", "partition", (F.col("prev") + 1).alias("first_missing"),
                    (F.col("offset") - 1).alias("last_missing"),
                    (F.col("offset") - F.col("prev") - 1).alias("missing")))


OFFSET_HOLES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1"""
