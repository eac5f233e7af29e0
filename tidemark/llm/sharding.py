"""Shards for documents by a weighted hash tree of regions, racks and shards.

Every shard draws an exponential value for a document from a hash of its doc_id and the shard's number, divided by
the shard's weight; the least draw wins, which gives each shard its weight's part of the documents. A rack's draw is
the least of its shards, a region's the least of its racks. A document goes down the tree along the least draws:
region, rack, shard. When a shard is added or its weight grows, only the draws on the path to it change, so
documents move within that path and only into that shard; draws taken anew at each level would also shuffle
documents between the old shards of a rack.

Shards are numbered through the tree: ``SHARDS_PER_RACK`` to a rack, ``RACKS_PER_REGION`` to a region. A new shard
fills the last rack or opens the next.

Within a shard, documents get slots from 0 without gaps. They are numbered in parts of about ``PART_ROWS``, and the
parts are laid end to end, so a large shard isn't sorted in one task.

Defined results: a null text has no bytes and the checksum of an empty text. Rows that repeat a ``doc_id`` go to the
same shard and get a slot each. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

SHARDS = 40
SHARDS_PER_RACK = 5
RACKS_PER_REGION = 4
# Bytes that a record takes besides its text.
RECORD_BYTES = 16
PART_ROWS = 100_000


def place(key: Column, weights: list[float], shards_per_rack: int = SHARDS_PER_RACK,
          racks_per_region: int = RACKS_PER_REGION) -> Column:
    """A struct of region, rack and shard for a key; shard i has ``weights[i]``, which is above 0."""
    if min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def draw(shard: int) -> Column:
        uniform = (F.xxhash64(key, F.lit(shard)).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
        return -F.log(uniform) / F.lit(float(weights[shard]))

    def least(nodes: list[Column]) -> Column:
        return F.least(*nodes) if len(nodes) > 1 else nodes[0]

    shards = [F.struct(draw(i).alias("draw"), F.lit(i // (shards_per_rack * racks_per_region)).alias("region"),
                       F.lit(i // shards_per_rack).alias("rack"), F.lit(i).alias("shard"))
              for i in range(len(weights))]
    racks = [least(shards[i:i + shards_per_rack]) for i in range(0, len(shards), shards_per_rack)]
    regions = [least(racks[i:i + racks_per_region]) for i in range(0, len(racks), racks_per_region)]
    return least(regions)


def with_slots(placed: DataFrame, rows: int, shards: int, part_rows: int = PART_ROWS) -> DataFrame:
    """Add ``slot``: the place of each row in its ``shard``, from 0 without gaps; ``rows`` is the table's size."""
    parts = max(1, -(-rows // (shards * part_rows)))
    placed = placed.withColumn("_part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts)).cast("int"))
    sizes = placed.groupBy("shard", "_part").count()
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    own = Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32", "size")
    return placed.withColumn("_row", F.row_number().over(own)).join(starts, ["shard", "_part"]) \
        .withColumn("slot", F.col("_start") + F.col("_row") - 1).drop("_part", "_start", "_row")


def assign_shards(docs: DataFrame, shards: int = SHARDS, weights: list[float] | None = None) -> DataFrame:
    """doc_id, size, text_crc32, the law ``key`` (doc_id and shards decide), shard, slot, region and rack of every
    document, and ``grown_shard``, its shard if there were one more of weight 1."""
    weights = weights or [1.0] * shards
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), place(F.col("doc_id"), weights).alias("_at"),
        place(F.col("doc_id"), [*weights, 1.0])["shard"].alias("grown_shard")) \
        .select("doc_id", "size", "text_crc32", "law", "_at.shard", "_at.region", "_at.rack", "grown_shard")
    return with_slots(placed, docs.count(), len(weights)) \
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document of a tables folder."""
    return assign_shards(read_table(spark, tables, "documents"))
