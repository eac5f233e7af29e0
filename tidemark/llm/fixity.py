"""Fixity of WARC archives: Merkle trees over records and offset ranges, compared between replicas.

Every record is hashed with SHA-256. The records of a mebibyte of a file, by the offset at which they start, form a
range; 64 ranges form a span; then come files, groups of files and the archive's root. A node's hash covers its
children's keys and hashes in order. Two replicas with equal roots are equal. Otherwise only the children of nodes
that differ are compared, level by level, down to the records that were changed, lost or added.

A range is cut by offsets, not by counting records, so a lost record touches no range but its own.

Defined results: a null record is hashed as empty. Rows that repeat a file and offset form one record with the
hashes of all. Other columns are ignored. Empty archives have no nodes; a record of only one replica is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

RANGE_BYTES = 1 << 20
SPAN_RANGES = 64
FILE_GROUPS = 4096
PAGES_PER_FILE = 4096
# Each level's nodes are named by the keys up to its own.
LEVELS = ("file_group", "file", "span", "range", "offset")


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages (page_id, url, html) as WARC records: page_id, ``file`` and the ``record``'s bytes.

    A file holds the pages of ``PAGES_PER_FILE`` consecutive ids in order, one record after another.
    """
    html = F.coalesce("html", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("about:blank")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n")).cast("binary")
    file = F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / PAGES_PER_FILE))
    return pages.select("page_id", file.alias("file"), record.alias("record"))


def hashed(records: DataFrame) -> DataFrame:
    """``records`` with the ``hash`` and the ``size`` of each in place of its bytes."""
    record = F.coalesce(F.col("record"), F.lit(b""))
    return records.withColumns({"hash": F.sha2(record, 256), "size": F.octet_length(record).cast("long")}).drop("record")


def placed(records: DataFrame) -> DataFrame:
    """:func:`hashed` records of pages with the ``offset`` at which each starts in its file.

    Stored once, so that each page is hashed once however many steps follow; its text is never shuffled.
    """
    rows = stored(records.sparkSession, records, "fixity_hashes")
    earlier = Window.partitionBy("file").orderBy("page_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum("size").over(earlier), F.lit(0)))


def merkle_tree(records: DataFrame) -> dict[str, DataFrame]:
    """The nodes of each level with their ``hash``, stored, for records (file, offset, hash)."""
    spark = records.sparkSession
    keyed = records.select(
        F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS)).alias("file_group"), "file",
        F.floor(F.col("offset") / (RANGE_BYTES * SPAN_RANGES)).alias("span"),
        F.floor(F.col("offset") / RANGE_BYTES).alias("range"), "offset", "hash")
    tree = {"offset": stored(spark, keyed.groupBy(*LEVELS).agg(F.concat_ws(" ", F.sort_array(F.collect_list("hash"))).alias("hash")),
                             "fixity_records")}
    for i in range(len(LEVELS) - 1, 0, -1):
        child = F.struct(F.col(LEVELS[i]).alias("key"), "hash")
        children = F.transform(F.array_sort(F.collect_list(child)), lambda c: F.concat_ws(" ", c["key"].cast("string"), c["hash"]))
        tree[LEVELS[i - 1]] = stored(spark, tree[LEVELS[i]].groupBy(*LEVELS[:i]).agg(
            F.sha2(F.concat_ws("\n", children), 256).alias("hash")), f"fixity_{LEVELS[i - 1]}")
    return tree


def root(tree: dict[str, DataFrame]) -> str:
    """The hash over the archive's file groups, of which there are ``FILE_GROUPS`` at most."""
    return tree["file_group"].agg(F.sha2(F.concat_ws("\n", F.transform(
        F.array_sort(F.collect_list(F.struct("file_group", "hash"))),
        lambda c: F.concat_ws(" ", c["file_group"].cast("string"), c["hash"]))), 256)).first()[0]


def compare(ours: dict[str, DataFrame], theirs: dict[str, DataFrame]) -> DataFrame:
    """The records in which two replicas differ: file, offset, what ``happened`` in the second, and both hashes."""
    if root(ours) == root(theirs):
        return ours["offset"].select("file", "offset", F.lit("changed").alias("happened"), F.col("hash").alias("our_hash"),
                                     F.col("hash").alias("their_hash")).limit(0)
    differing = None
    for i, level in enumerate(LEVELS, 1):
        a, b = ours[level], theirs[level]
        if differing is not None:
            a, b = (side.join(differing, list(LEVELS[:i - 1]), "left_semi") for side in (a, b))
        pair = a.withColumnRenamed("hash", "our_hash").join(b.withColumnRenamed("hash", "their_hash"), list(LEVELS[:i]), "full")
        pair = pair.where(~F.col("our_hash").eqNullSafe(F.col("their_hash")))
        differing = stored(ours[level].sparkSession, pair, f"fixity_differing_{level}")
    happened = F.when(F.col("their_hash").isNull(), "lost").when(F.col("our_hash").isNull(), "added").otherwise("changed")
    return differing.select("file", "offset", happened.alias("happened"), "our_hash", "their_hash")


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Compare two replicas of an archive, given as their :func:`hashed` records (file, offset, hash)."""
    return compare(merkle_tree(ours), merkle_tree(theirs))
