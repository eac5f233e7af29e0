"""Drop redelivered copies from a log stream with a bitmap of seen offsets.

A copy repeats its record's (topic, partition, offset) and may arrive at any
delay, so a stream must remember every offset it has let through. Instead of
one state entry per record, the state is kept per (topic, partition, offset
block): a bitmap with one bit per offset of the block. A block of 65,536
offsets costs 8 KB of state, about an eighth of a byte per record, and a group
never holds more rows than its block has offsets, however hot the partition.
Within a micro-batch the first row of each offset is kept; rows whose bit is
already set are dropped.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK_BITS = 16


def _first_unseen(block_bits: int):
    size = 1 << block_bits
    mask = size - 1

    def keep_first(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = bytearray(state.get[0]) if state.exists else bytearray(size // 8)
        bits = np.frombuffer(seen, dtype=np.uint8)
        for chunk in chunks:
            slot = chunk["offset"].to_numpy(dtype=np.int64) & mask
            _, first = np.unique(slot, return_index=True)
            first.sort()
            slot = slot[first]
            byte, bit = slot >> 3, (1 << (slot & 7)).astype(np.uint8)
            fresh = (bits[byte] & bit) == 0
            np.bitwise_or.at(bits, byte[fresh], bit[fresh])
            kept = chunk.iloc[first[fresh]].drop(columns=["_blk"])
            if len(kept):
                yield kept
        state.update((bytes(seen),))

    return keep_first


def drop_redelivered(stream: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """``stream`` without rows whose (topic, partition, offset) came before, in this or any earlier batch."""
    # Timestamps pass as microseconds: pandas holds none after the year 2262.
    plain = stream.withColumns({c: F.unix_micros(c) for c, kind in stream.dtypes if kind == "timestamp"})
    keyed = plain.withColumn("_blk", F.shiftright(F.col("offset"), block_bits))
    fresh = keyed.groupBy("topic", "partition", "_blk").applyInPandasWithState(
        _first_unseen(block_bits), plain.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return fresh.withColumns({c: F.timestamp_micros(c) for c, kind in stream.dtypes if kind == "timestamp"})
