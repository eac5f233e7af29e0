"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words, hence every document of it the same expected number of copies, its
target over its size. The whole part of that is taken; the fractions are rounded to 0 or 1 such that their sum
stays whole. Two documents with fractions a and b meet, and one gives to the other, at random but fairly, until one
of them holds 0 or 1 and is decided; the other goes on to meet the next. Groups of about ``GROUP`` documents of one
source and similar size do this side by side, each leaving one undecided document; these meet in groups of the
next level, and so on up a tree. So a source takes almost exactly the expected number of documents in every
range of sizes, which independent draws don't achieve.

Still, one very long document more or less can move a small source far from its target. So documents are rounded in
stages, the longest first, by the powers of their source's size in ``STAGES`` that their own size exceeds. Each stage
shares what the ones before it left of the target, and so makes up for their misses.

All random choices are hashes of doc_ids, so a rerun takes the same documents.

Defined results: a null or empty text has size 0 and is taken as 0 words. A null source is a source of its own, after
all others. Rows that repeat a ``doc_id`` each keep a row and are rounded one by one; in :func:`mix` they get equal
copies. Other columns are ignored by the plan and kept by :func:`mix`. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
GROUP = 128
STAGES = (0.8, 0.7, 0.6, 0.5)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Each source's target, from rows (source, source_size): one row a source is all that meets here.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on. They share all words by weight; none
    gets over ``most_copies`` times its size, and what is over goes to the others by weight. Sources reach that
    limit in the order of limit over weight, so each one's level follows from the sums over those before it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, WEIGHTS))[(F.row_number().over(by_name) - 1) % len(WEIGHTS)]
    rows = sizes.withColumn("weight", weight).withColumn("limit", most_copies * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    # The level if exactly the sources before this one stop at their limits.
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))) \
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    rows = rows.withColumn("level", F.when(F.col("limit") >= level * F.col("weight"), level))
    # The first source that stays below its limit sets the level; from there on the computed levels only fall.
    limit, level = F.col("limit").cast("double"), F.max("level").over(every)
    return rows.withColumn("target", F.least(limit, F.coalesce(level * F.col("weight"), limit))) \
        .select("source", "source_size", "target")


def _meet(group: Column) -> Column:
    """Round the fractions of a sorted array of documents: the decided ones, and the one left with a fraction.

    The first document is held; each next one meets it, and whichever stays undecided is held for the one after.
    """
    def step(state: Column, new: Column) -> Column:
        held = state["held"]
        a, b = held["fraction"], new["fraction"]
        total = a + b
        draw = F.xxhash64(held["doc_id"], new["doc_id"], F.lit("meet")).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
        # Below 1 in total, one takes all; else one is filled up to 1. Either way expectations stay as they were.
        new_wins = F.when(total < 1, draw * total < b).otherwise(draw * (2 - total) < 1 - a)
        winner, loser = F.when(new_wins, new).otherwise(held), F.when(new_wins, held).otherwise(new)
        few = total < 1
        decided = F.when(few, loser.withField("taken", F.lit(0))).otherwise(winner.withField("taken", F.lit(1)))
        left = F.when(few, winner).otherwise(loser).withField("fraction", F.when(few, total).otherwise(total - 1))
        return F.struct(left.alias("held"), F.concat(state["done"], F.array(decided)).alias("done"))

    first = F.struct(group[0].alias("held"), F.slice(group, 1, 0).alias("done"))
    return F.aggregate(F.slice(group, 2, F.greatest(F.size(group) - 1, F.lit(0))), first, step)


def round_copies(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """Round the expected ``copies`` of rows (doc_id, size, source, copies) down or up, keeping sums within a source."""
    spark = docs.sparkSession
    # Half-octaves of size; a source has some dozens, each with groups of its own, numbered through in order of size.
    docs = docs.withColumn("_class", F.floor(2 * F.log2(F.col("size") + 1)).cast("int"))
    classes = docs.groupBy("source", "_class").agg(F.ceil(F.count("*") / group).alias("_groups"))
    before = Window.partitionBy("source").orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    classes = stored(spark, classes.withColumn("_before", F.coalesce(F.sum("_groups").over(before), F.lit(0))), "mix_classes")
    left = classes.agg(F.max(F.col("_before") + F.col("_groups"))).first()[0] or 0
    same = docs["source"].eqNullSafe(classes["source"]) & (docs["_class"] == classes["_class"])
    document = F.struct("size", "doc_id", F.floor("copies").alias("whole"), (F.col("copies") % 1).alias("fraction"),
                        F.lit(0).alias("taken"))
    level = docs.join(classes, same).select(
        docs["source"], (F.col("_before") + F.pmod(F.xxhash64("doc_id", F.lit("group")), "_groups")).alias("_group"),
        document.alias("_doc"))
    decided = None
    while True:
        met = stored(spark, level.groupBy("source", "_group").agg(F.array_sort(F.collect_list("_doc")).alias("_docs"))
                     .select("source", "_group", _meet(F.col("_docs")).alias("_met")), "mix_level")
        done = met.select("source", F.explode("_met.done").alias("_doc"))
        decided = done if decided is None else decided.union(done)
        level = met.select("source", F.floor(F.col("_group") / group).alias("_group"), F.col("_met.held").alias("_doc"))
        if left <= 1:
            break
        left = -(-left // group)
    draw = F.xxhash64("_doc.doc_id", F.lit("last")).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
    last = level.select("source", F.col("_doc").withField("taken", (draw < F.col("_doc.fraction")).cast("int")).alias("_doc"))
    return decided.union(last).select("source", "_doc.doc_id", "_doc.size",
                                      (F.col("_doc.whole") + F.col("_doc.taken")).cast("int").alias("copies"))


def _expected(words: Column, size: Column, most_copies: int) -> Column:
    """Copies of each document that take so many words from documents of this size in all."""
    return F.when(size > 0, F.greatest(F.least(words / size, F.lit(float(most_copies))), F.lit(0.0))).otherwise(0.0)


def plan_mix(docs: DataFrame, most_copies: int = MOST_COPIES, group: int = GROUP) -> DataFrame:
    """doc_id, size in words, source_size, target, copies and taken words of every document."""
    spark = docs.sparkSession
    sizes = stored(spark, docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                      .cast("long").alias("size")), "mix_sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), most_copies)
    targets = stored(spark, targets.withColumnRenamed("source", "_source"), "mix_targets")
    own_target = F.col("source").eqNullSafe(F.col("_source"))
    stage = sum(((F.col("size") <= F.pow("source_size", F.lit(power))).cast("int") for power in STAGES), F.lit(0))
    each = sizes.join(targets, own_target).withColumn("stage", stage).select("source", "doc_id", "size", "stage")
    left = targets.select("_source", F.col("target").alias("_words"), F.col("source_size").alias("_size"))
    rounded = each.limit(0).select("source", "doc_id", "size", F.lit(0).alias("copies"))
    for (number,) in sorted(each.select("stage").distinct().collect()):
        copies = _expected(F.col("_words"), F.col("_size"), most_copies)
        own = each.where(F.col("stage") == number).join(left, own_target).select("source", "doc_id", "size", copies.alias("copies"))
        own = stored(spark, round_copies(own, group), "mix_rounded")
        rounded = rounded.union(own)
        used = own.groupBy(F.col("source").alias("_from")).agg(
            F.sum("size").alias("_used"), F.sum(F.col("size") * F.col("copies")).alias("_taken"))
        left = stored(spark, left.join(used, F.col("_source").eqNullSafe(F.col("_from")), "left").select(
            "_source", (F.col("_words") - F.coalesce("_taken", F.lit(0))).alias("_words"),
            (F.col("_size") - F.coalesce("_used", F.lit(0))).alias("_size")), "mix_left")
    return rounded.join(targets, own_target).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of all sources takes from each document of a tables folder."""
    return plan_mix(read_table(spark, tables, "documents"))


def mix(docs: DataFrame, **parameters) -> DataFrame:
    """The mixed documents with all their columns: each row as often as the plan takes it."""
    copies = plan_mix(docs, **parameters).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    # About as many rows as documents: never a table to broadcast, however few there are.
    return docs.join(stored(docs.sparkSession, copies, "mix_copies").hint("merge"), "doc_id") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
