"""Epoch-aligned time buckets in whole milliseconds.

Buckets are half-open and aligned to the Unix epoch. Arithmetic on epoch
milliseconds keeps them independent of the session time zone, and ``pmod``
floors negative times (the -1 ms "no timestamp" marker falls in the bucket
starting at -size).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch, rounded down."""
    return F.unix_millis(ts)


def bucket_start_ms(ts: Column, size_ms: int) -> Column:
    """Start, in epoch ms, of the ``size_ms`` bucket holding ``ts``."""
    ms = epoch_ms(ts)
    return ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)
