"""Build small log folders for tests, one Parquet file per delivery, with rising modification times."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

EPOCH_2024 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])


def record(offset: int, seconds: float, uid: str, partition: int = 0, topic: str = "t", message: int | None = None):
    """A made-up log record with a valid payload."""
    msg = offset if message is None else message
    value = ('{"message": %d, "uid":"%s"}' % (msg, uid)).encode()
    return {"key": None, "value": value, "topic": topic, "partition": partition, "offset": offset,
            "timestamp": EPOCH_2024 + dt.timedelta(seconds=seconds)}


def write_file(folder: str, index: int, rows: list[dict]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))
    return path


def write_tables(folder: str, log_rows: list[dict]) -> str:
    """A tables folder holding only ``log_records.parquet``."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(log_rows, schema=SCHEMA), os.path.join(folder, "log_records.parquet"))
    return folder


def seconds_from_2024(ms: int) -> int:
    return (ms - int(EPOCH_2024.timestamp() * 1000)) // 1000
