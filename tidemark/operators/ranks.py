"""Exact quantiles of integers per group, by counting.

Values are counted, first in bins of ``BIN`` neighbouring values and then, only within the bin that holds a wanted rank,
one by one. So no group's values are ever sorted in one task: it orders a group's bins, or the distinct values of one bin.
The bins that hold a wanted rank, one row for each group and rank, are broadcast to the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BIN = 1 << 16


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int], count: str) -> DataFrame:
    """Per ``keys``: ``count`` of the rows and, for each alias of ``percents``, the value at its rank.

    The rank of p percent of n ascending values is p * n / 100, rounded up, from 1 on. ``value`` is an integer column;
    neither it nor the keys are null.
    """
    binned = rows.select(*keys, F.floor(F.col(value) / BIN).alias("_bin"), F.col(value).alias("_value"))
    per_key = Window.partitionBy(*keys)
    before = per_key.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(percent * F.col("_all") / 100).alias("rank"))
                      for name, percent in percents.items()])
    # The bin that holds each rank.
    bins = (binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_held"))
            .withColumn("_all", F.sum("_held").over(per_key))
            .withColumn("_before", F.coalesce(F.sum("_held").over(before), F.lit(0)))
            .select(*keys, "_bin", "_all", "_held", "_before", F.inline(ranks))
            .where((F.col("rank") > F.col("_before")) & (F.col("rank") <= F.col("_before") + F.col("_held"))))
    up_to = F.sum("_n").over(Window.partitionBy(*keys, "name").orderBy("_value"))
    counts = (binned.join(F.broadcast(bins), [*keys, "_bin"]).groupBy(*keys, "name", "rank", "_all", "_before", "_value")
              .agg(F.count(F.lit(1)).alias("_n")))
    reached = (counts.withColumn("_up_to", F.col("_before") + up_to)
               .where(F.col("_up_to") >= F.col("rank")))
    return reached.groupBy(*keys).agg(F.max("_all").alias(count), *[
        F.min(F.when(F.col("name") == name, F.col("_value"))).alias(name) for name in percents])
