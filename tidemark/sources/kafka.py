"""Options of Spark's Kafka source and sink for the log reads this library makes.

The file-based readers and writers in this package have Kafka counterparts with
the same envelope columns (key, value, topic, partition, offset, timestamp); a
job switches transport by building its reader from these options. The Kafka
connector must be on the cluster's class path.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def source_options(servers: str, topics: list[str], starting: str = "latest",
                   max_offsets_per_trigger: int | None = None, group_id: str | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    ``starting`` is ``latest`` (a tailing reader), ``earliest`` (a replay) or a
    JSON map of per-partition offsets (a resume from committed positions).
    ``max_offsets_per_trigger`` caps the records of one micro-batch.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingOffsets": starting}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def per_rate_cap(rate_per_partition: int, trigger_seconds: float, partitions: int) -> int:
    """Records per micro-batch that a fixed per-partition rate allows."""
    return int(rate_per_partition * trigger_seconds * partitions)


def offsets_json(positions: list[dict]) -> str:
    """``startingOffsets`` JSON from rows of (topic, partition, committed_offset)."""
    out: dict[str, dict[str, int]] = {}
    for p in positions:
        out.setdefault(p["topic"], {})[str(p["partition"])] = int(p["committed_offset"])
    return json.dumps(out, sort_keys=True)


def sink_options(servers: str, topic: str | None = None) -> dict[str, str]:
    """Options for ``write.format("kafka")`` of (key, value[, topic]) rows."""
    opts = {"kafka.bootstrap.servers": servers}
    if topic:
        opts["topic"] = topic
    return opts


def read_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    return spark.readStream.format("kafka").options(**options).load()
