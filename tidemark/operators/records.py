"""Distinct records of a log, and the payload verdict of each.

A log may deliver a record more than once; a redelivered copy repeats the
record's (topic, partition, offset) and is equal to it in every column. The
distinct records are therefore the distinct rows, and ``distinct()`` finds them
with a hash aggregate that drops copies on the map side before the shuffle.
The shuffle is spread by the whole row, so a hot partition or uid does not
concentrate it. Callers project the columns they need first: the narrower the
rows, the cheaper the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.payload import keep_valid, with_payload
from tidemark.schemas import ENVELOPE_COLUMNS

# Columns of a log record after its payload has been read.
READ_COLUMNS = ["topic", "partition", "offset", "timestamp", "raw", "reason", "message", "uid"]


def distinct_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct record, keeping ``columns`` (all envelope columns by default)."""
    return log.select(*(columns or ENVELOPE_COLUMNS)).distinct()


def read_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct records with their payload verdict: ``READ_COLUMNS`` or the subset given.

    The payload is read before deduplication, which costs one parse per
    redelivered copy but lets the shuffle carry the small parsed columns
    instead of the raw bytes when the caller does not need them.
    """
    cols = columns or READ_COLUMNS
    envelope = [c for c in ENVELOPE_COLUMNS if c in cols or c == "value"]
    return with_payload(log.select(*envelope)).select(*cols).distinct()


def valid_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid records, without the ``reason`` column."""
    cols = [c for c in (columns or READ_COLUMNS) if c != "reason"]
    return keep_valid(read_records(log, cols + ["reason"])).drop("reason")


def read_rows(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """As :func:`read_records`, with redelivered copies left in, for results that copies do not change."""
    return with_payload(log.select(*ENVELOPE_COLUMNS)).select(*(columns or READ_COLUMNS))


def valid_rows(log: DataFrame, columns: list[str]) -> DataFrame:
    """As :func:`valid_records`, with redelivered copies left in."""
    return keep_valid(read_rows(log, [*columns, "reason"])).drop("reason")


def with_copies(log: DataFrame) -> DataFrame:
    """Distinct records with ``copies``, the number of input rows that carry each."""
    return log.groupBy(*ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
