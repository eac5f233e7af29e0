"""Order-dependent values within a key, without sending a whole key to one task.

A log partition, or a uid, can hold a large share of all records, so a window
``partitionBy(key).orderBy(...)`` over the records themselves would run a hot
key in a single task. These helpers split each key's order range into blocks:
the window runs per (key, block), and what the first rows of a block need from
earlier blocks comes from one summary row per block. Block summaries are few,
so their window per key is cheap, and the join back is on the same columns the
records are already partitioned by.

Blocks are ranges of an integral order column: offsets, whose values are unique
within a partition, bound the rows of a block by the block size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def _block(order: str, block_size: int) -> Column:
    return F.floor(F.col(order) / F.lit(block_size)).cast("bigint")


def offset_block(order: str, block_size: int = DEFAULT_BLOCK) -> Column:
    """Block number of an integral order column: ``block_size`` consecutive values per block."""
    return _block(order, block_size)


def with_previous(df: DataFrame, keys: list[str], order: list[str], value: Column, alias: str,
                  block: Column) -> DataFrame:
    """Add ``alias``: ``value`` of the previous row by ``order`` within ``keys`` (null for the first).

    ``block`` must not decrease as ``order`` rises; rows of one key and block
    are ordered together, and the first row of a block takes the last value of
    the key's nearest earlier block.
    """
    blocked = df.withColumn("_blk", block).withColumn("_val", value)
    inner = Window.partitionBy(*keys, "_blk").orderBy(*order)
    rows = (blocked.withColumn("_prev_in", F.lag("_val").over(inner))
            .withColumn("_first", F.row_number().over(inner) == 1))
    last = (blocked.groupBy(*keys, "_blk")
            .agg(F.max_by(F.col("_val"), F.struct(*[F.col(c) for c in order])).alias("_last")))
    across = Window.partitionBy(*keys).orderBy("_blk")
    carried = last.select(*keys, "_blk", F.lag("_last").over(across).alias("_prev_blk"))
    return (rows.join(carried, on=[*keys, "_blk"], how="left")
            .withColumn(alias, F.when(F.col("_first"), F.col("_prev_blk")).otherwise(F.col("_prev_in")))
            .drop("_blk", "_val", "_prev_in", "_prev_blk", "_first"))


def with_running_max_before(df: DataFrame, keys: list[str], order: str, value: str, alias: str,
                            block_size: int = DEFAULT_BLOCK, raw: DataFrame | None = None) -> DataFrame:
    """Add ``alias``: the greatest ``value`` among rows of the same ``keys`` with a lower ``order``.

    ``raw`` may give the same rows with copies, which cost less to read again than to deduplicate again.
    """
    blocked = df.withColumn("_blk", _block(order, block_size))
    inner = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = blocked.withColumn("_max_in", F.max(value).over(inner))
    block_max = (df if raw is None else raw).groupBy(*keys, _block(order, block_size).alias("_blk")).agg(F.max(value).alias("_bmax"))
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*keys, "_blk", F.max("_bmax").over(across).alias("_max_before"))
    return (rows.join(carried, on=[*keys, "_blk"], how="left")
            .withColumn(alias, F.greatest("_max_in", "_max_before"))
            .drop("_blk", "_max_in", "_max_before"))


def _in_blocks(df: DataFrame, keys: list[str], order: str, tie: str | None, block_size: int, descending: bool):
    """``df`` with its ``_blk``, the window of a block's rows and the window of a key's blocks, both in order."""
    direction = F.desc if descending else F.asc
    inner = Window.partitionBy(*keys, "_blk").orderBy(direction(order), *([direction(tie)] if tie else []))
    across = Window.partitionBy(*keys).orderBy(direction("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_blk", _block(order, block_size)), inner, across


def with_sums_before(df: DataFrame, keys: list[str], order: str, sums: dict[str, str], tie: str | None = None,
                     block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add, for each alias of ``sums``, the sum of its column over earlier rows of the same ``keys``.

    Rows are ordered by ``order``, then by ``tie``.
    """
    blocked, inner, across = _in_blocks(df, keys, order, tie, block_size, descending=False)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    rows = blocked.withColumns({f"_in_{a}": F.coalesce(F.sum(c).over(before), F.lit(0)) for a, c in sums.items()})
    totals = blocked.groupBy(*keys, "_blk").agg(*[F.sum(c).alias(f"_sum_{a}") for a, c in sums.items()])
    carried = totals.select(*keys, "_blk", *[F.coalesce(F.sum(f"_sum_{a}").over(across), F.lit(0)).alias(f"_before_{a}") for a in sums])
    return (rows.join(carried, on=[*keys, "_blk"]).withColumns({a: F.col(f"_in_{a}") + F.col(f"_before_{a}") for a in sums})
            .drop("_blk", *[f"_in_{a}" for a in sums], *[f"_before_{a}" for a in sums]))


def with_least_from_here(df: DataFrame, keys: list[str], order: str, value: str, alias: str, tie: str | None = None,
                         block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``alias``: the least ``value`` among this row and later ones of the same ``keys``, by ``order`` and ``tie``."""
    blocked, inner, across = _in_blocks(df, keys, order, tie, block_size, descending=True)
    rows = blocked.withColumn("_min_in", F.min(value).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    least = blocked.groupBy(*keys, "_blk").agg(F.min(value).alias("_bmin"))
    carried = least.select(*keys, "_blk", F.min("_bmin").over(across).alias("_min_after"))
    return (rows.join(carried, on=[*keys, "_blk"]).withColumn(alias, F.least("_min_in", "_min_after"))
            .drop("_blk", "_min_in", "_min_after"))
