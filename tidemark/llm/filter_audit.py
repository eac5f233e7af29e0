"""How five document filters interact: what each removes, in every order in which they can be applied.

Filters, by letter, with the condition on which a document fails:

* A: it has under ``LEAST_WORDS`` words; B: under half of its words are distinct
* C: over 3 percent of its characters are capitals A to Z; D: it holds one of the symbols # $ % & * |
* E: its text equals that of a document with a smaller doc_id, whether or not that one is removed

Only E needs other documents. A counting Bloom sketch tells first which texts can't occur twice: each text falls into
``HASHES`` cells of one block of the sketch, every task counts its own documents' cells, and the counts are added up.
A text with a cell of count 1 is unique. Only the other texts are shuffled, whole, to find the smallest doc_id of each.
The sketch has ``CELLS_PER_TEXT`` cells a document and keeps one bit of each, whether its count exceeds 1. It is broadcast,
so it has at most ``MOST_BLOCKS`` blocks of 4 KB, 128 MB in all; beyond 67 million documents it fills up slowly, and
more unique texts are shuffled with the repeated ones. The results are the same.

What a document fails is a mask of five bits. All counts follow from the number of documents of each part (language)
with each mask, so the orders are worked out on at most 32 rows a part and kind of label.

Defined results: a null text counts as empty, and so equals other empty ones. A null language is the part with an empty
name. Rows that repeat a ``doc_id`` each count, and none of them is a copy of the other. Labels of one document are
merged; null labels say nothing. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

FILTERS = "ABCDE"
LEAST_WORDS = 200
SPACES = r"[\x20\x09-\x0D]+"
REPEATED = 1 << FILTERS.index("E")

HASHES = 2
CELLS_PER_TEXT = 16
BLOCK_BITS = 15
MOST_BLOCKS = 1 << 15
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_alone(text: Column) -> Column:
    """The mask of the filters A to D that a text fails."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    few = F.size(words) < LEAST_WORDS
    alike = 100 * F.size(F.array_distinct(words)) < 50 * F.size(words)
    loud = 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text)
    symbols = text.rlike("[#$%&*|]")
    return sum((fails.cast("int") * (1 << bit) for bit, fails in enumerate((few, alike, loud, symbols))), F.lit(0))


def cells(hashed: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The block of a sketch into which a text's 64-bit hash falls, and its cells there."""
    in_block = F.lit((1 << BLOCK_BITS) - 1)
    own = [F.shiftrightunsigned(hashed, i * BLOCK_BITS).bitwiseAND(in_block).cast("int") for i in range(HASHES)]
    return F.pmod(F.shiftright(hashed, HASHES * BLOCK_BITS), F.lit(blocks)).cast("int"), own


def count_texts(hashes: DataFrame, documents: int) -> tuple[DataFrame, int]:
    """The merged sketch of a column ``hash``: a bitmap of the cells counted twice or more, by block; and its blocks."""
    blocks = min(MOST_BLOCKS, 1 + documents * CELLS_PER_TEXT // (1 << BLOCK_BITS))
    block, own = cells(F.col("hash"), blocks)
    counts = hashes.select(block.alias("block"), F.explode(F.array_distinct(F.array(*own))).alias("cell")) \
        .groupBy("block", "cell").count().where("count > 1")
    sketch = counts.groupBy("block").agg(F.bitmap_construct_agg(F.col("cell").cast("long")).alias("crowded"))
    return stored(hashes.sparkSession, sketch, "filter_sketch"), blocks


def maybe_repeated(docs: DataFrame, sketch: DataFrame, blocks: int) -> DataFrame:
    """The rows whose column ``hash`` may occur twice."""
    block, own = cells(F.col("hash"), blocks)

    def is_crowded(cell: Column) -> Column:
        byte = F.conv(F.hex(F.substr("crowded", F.shiftright(cell, 3) + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, cell.bitwiseAND(F.lit(7))) == 1

    held = docs.withColumn("_block", block).join(F.broadcast(sketch), F.col("_block") == F.col("block"))
    for cell in own:
        held = held.where(is_crowded(cell))
    return held.select(*docs.columns)


def failed_masks(docs: DataFrame) -> DataFrame:
    """doc_id, ``part`` and ``mask`` of the failed filters of every document (doc_id, text, lang)."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash"))
    alone = stored(spark, docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                                      failed_alone(text).alias("mask"), F.xxhash64(text).alias("hash")), "filter_masks")
    sketch, blocks = count_texts(alone, alone.count())
    first = maybe_repeated(texts, sketch, blocks).groupBy("text").agg(F.min("doc_id").alias("doc_id")) \
        .select("doc_id", F.xxhash64("text").alias("hash"))
    copies = maybe_repeated(alone.select("doc_id", "hash"), sketch, blocks).distinct() \
        .join(stored(spark, first, "filter_first_texts"), ["doc_id", "hash"], "left_anti")
    copies = stored(spark, copies.withColumn("copy", F.lit(REPEATED)), "filter_copies")
    return alone.join(copies, ["doc_id", "hash"], "left") \
        .select("doc_id", "part", (F.col("mask") + F.coalesce("copy", F.lit(0))).alias("mask"))


def steps_by_mask(spark: SparkSession) -> DataFrame:
    """What a document with each ``mask`` adds to the measures of each step of each order: 32 rows a step."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        bits = [1 << FILTERS.index(letter) for letter in order]
        steps += [(order, i + 1, bit, sum(bits[:i])) for i, bit in enumerate(bits)]
    mask, bit, earlier = F.col("mask"), F.col("bit"), F.col("earlier")
    fails, gone = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(earlier) != 0
    orders = len(steps) // len(FILTERS)
    # In how many orders this filter removes the document: those in which it comes before the others that do.
    first = F.when(fails, F.lit(orders) / F.bit_count(mask)).otherwise(0)
    return spark.createDataFrame(steps, "filter_order string, step int, bit int, earlier int") \
        .withColumn("mask", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1)))) \
        .select("filter_order", "step", "mask", (~fails & ~gone).cast("long").alias("kept"),
                (fails & ~gone).cast("long").alias("removed"), (fails & gone).cast("long").alias("redundant"),
                (mask == bit).cast("long").alias("unique_fails"), first.cast("long").alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row per part, order of the filters and step, with the ``MEASURES`` of the step's filter.

    ``labels`` (doc_id, quality, toxic) say which documents are good and which toxic.
    """
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = failed_masks(docs).join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    adds = {name: F.col(name) * F.col("docs") for name in MEASURES if not name.endswith("_lost")}
    adds |= {"good_lost": F.col("removed") * F.col("good"), "toxic_lost": F.col("removed") * F.col("toxic")}
    return counts.join(F.broadcast(steps_by_mask(docs.sparkSession)), "mask").groupBy("part", "filter_order", "step") \
        .agg(*[F.sum(adds[name]).cast("long").alias(name) for name in MEASURES])


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all documents of a tables folder, with their labels."""
    return audit(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
