"""A Merkle manifest of a dataset: a root over all rows, and a witness for each that it belongs to it.

Each document is a leaf, the hash of its columns. The leaves of a language, in the order of their doc_ids, form a tree:
every ``FAN`` (8) consecutive nodes become one, the hash of theirs, until one is left, the subroot. The subroots, in the
order of their languages, form the top tree in the same way. A leaf's witness lists the siblings on its way to the root;
with them anyone who holds the document can recompute the root.

Trees grow by appending. A task appends the leaves of one aligned block of ``BLOCK`` (32,768) in order and keeps only the
subtrees still open. When ``FAN`` siblings are complete, each one's partial witness is extended by the others, and their
parent is appended one level up. A block's root is then appended to the tree above as any leaf is to its own, and the
witness that it gets there extends those of its leaves. So no task holds more than a block, however large a language is.
A witness is kept once for every ``FAN`` neighbouring leaves, which share all of it but each other.

Hashes are SHA-256 over the inputs one after another, hashes themselves as lower-case hexadecimal text.

Defined results: a null column is hashed as ``-``, a value as its length in bytes, a colon and the value, so that empty
texts differ from null ones. Rows that repeat a ``doc_id`` are each a leaf, in the order of their hashes. Null doc_ids come
first. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

FAN = 8
BLOCK_LEVELS = 5
BLOCK = FAN ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The siblings of a node on the way up: those left and right of it at each level, as one text each.
WITNESS = "array<struct<left: string, right: string>>"
CHECKED = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]




def leaf_hash(values: dict[str, Column]) -> Column:
    """The hash of a row's values, in their order."""
    texts = [value.cast("string") for value in values.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def around(hashes: list[str], at: int) -> dict[str, str]:
    """The step of a witness that the siblings of ``hashes[at]`` make."""
    return {"left": "".join(hashes[:at]), "right": "".join(hashes[at + 1:])}


class GrowingTree:
    """A tree to which nodes are appended in order, with one witness for every ``FAN`` neighbours.

    ``levels[i]`` holds the open siblings of level i, each with the witnesses of the appended nodes below it.
    """

    def __init__(self):
        self.levels: list[list[tuple[str, list[list]]]] = [[]]
        self.witnesses: list[list[dict]] = []

    def append(self, node: str, level: int = 0, below: list[list] | None = None) -> None:
        if level == len(self.levels):
            self.levels.append([])
        if not level and not self.levels[0]:
            self.witnesses.append([])
        self.levels[level].append((node, below or []))
        if len(self.levels[level]) == FAN:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Let the open siblings of a level extend each other's witnesses, and append their parent one level up."""
        siblings, self.levels[level] = self.levels[level], []
        hashes = [node for node, _ in siblings]
        for i, (_, below) in enumerate(siblings):
            for witness in below:
                witness.append(around(hashes, i))
        # Neighbours share their witness, so their own step is left to whoever reads it.
        below = [w for _, held in siblings for w in held] if level else self.witnesses[-1:]
        self.append(digest("".join(hashes)), level + 1, below)

    def close(self, levels: int | None = None) -> str:
        """The root after completing what is open, on so many levels or else until one node is left."""
        at = 0
        while at < levels if levels is not None else len(self.levels[at]) > 1 or any(self.levels[at + 1:]):
            if self.levels[at]:
                self.complete(at)
            at += 1
        return self.levels[at][0][0]


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``pos``, their place in their ``tree`` by ``order``, and ``size``, the number of its leaves."""
    spark = leaves.sparkSession
    # The row id holds the number of the task above its 33 lower bits, and the row's place in the task in these.
    rows = stored(spark, leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("_row", F.monotonically_increasing_id()), "manifest_leaves")
    rows = rows.withColumn("_task", F.shiftright("_row", 33))
    own = Window.partitionBy("tree")
    earlier = own.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    held = rows.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_held")).select(
        "tree", "_task", (F.coalesce(F.sum("_held").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_held").over(own).alias("size"))
    return rows.join(stored(spark, held, "manifest_sizes"), ["tree", "_task"]) \
        .withColumn("pos", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")


def grow(leaves: DataFrame, payload: list[str]) -> DataFrame:
    """Append the leaves (tree, pos, size, hash and ``payload``) of every block to a tree of its own; stored.

    A row for every ``FAN`` neighbours: tree, the tree's size, ``block``, the block's ``root``, the neighbours' ``hash``
    and ``payload`` as arrays, and the ``witness`` in the block that they share.
    """
    kinds = dict(leaves.dtypes)

    def append_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        held = {c: rows[c].to_pylist() for c in ["hash", *payload]}
        tree, size = GrowingTree(), rows["size"][0].as_py()
        for node in held["hash"]:
            tree.append(node)
        root = tree.close(BLOCK_LEVELS if size > BLOCK else None)
        same = {"tree": rows["tree"][0].as_py(), "size": size, "block": rows["pos"][0].as_py() // BLOCK, "root": root}
        return pa.Table.from_pylist([
            same | {c: v[i * FAN:(i + 1) * FAN] for c, v in held.items()} | {"witness": witness}
            for i, witness in enumerate(tree.witnesses)], schema=arrow)

    text, number = pa.string(), pa.int64()
    arrow = pa.schema([("tree", text), ("size", number), ("block", number), ("root", text), ("hash", pa.list_(text))]
                      + [(c, pa.list_({"string": text, "bigint": number}[kinds[c]])) for c in payload]
                      + [("witness", pa.list_(pa.struct([("left", text), ("right", text)])))])
    schema = "tree string, size long, block long, root string, hash array<string>, " \
        + "".join(f"{c} array<{kinds[c]}>, " for c in payload) + f"witness {WITNESS}"
    grown = leaves.withColumn("_block", F.floor(F.col("pos") / BLOCK)).groupBy("tree", "_block").applyInArrow(append_block, schema)
    return stored(leaves.sparkSession, grown, "manifest_blocks")


def full_witnesses(nodes: DataFrame, key: str) -> DataFrame:
    """tree, ``key``, the ``top`` of the tree and the whole ``path`` to it, for nodes (tree, pos, size, hash, ``key``)."""
    grown = grow(nodes, [key])
    each = grown.join(block_witnesses(grown), ["tree", "block"]).select("*", F.posexplode(key).alias("_at", "_key"))
    own = F.struct(F.array_join(F.slice("hash", F.lit(1), F.col("_at")), "").alias("left"),
                   F.array_join(F.slice("hash", F.col("_at") + 2, F.lit(FAN)), "").alias("right"))
    path = F.when(F.col("size") > 1, F.concat(F.array(own), "witness", "path")).otherwise(F.array().cast(WITNESS))
    return each.select("tree", F.col("_key").alias(key), "top", path.alias("path"))


def block_witnesses(grown: DataFrame) -> DataFrame:
    """tree, block, the ``top`` of the tree and the ``path`` to it from the root of each block of :func:`grow`."""
    blocks = grown.groupBy("tree", "block").agg(F.first("root").alias("hash"), F.first("size").alias("size"))
    if grown.where(F.col("size") > BLOCK).isEmpty():
        return blocks.select("tree", "block", F.col("hash").alias("top"), F.array().cast(WITNESS).alias("path"))
    nodes = blocks.select("tree", F.col("block").alias("pos"), F.col("block").alias("node"),
                          F.ceil(F.col("size") / BLOCK).alias("size"), "hash")
    return full_witnesses(nodes, "node").withColumnRenamed("node", "block")


def fold(node: str, path: list[dict[str, str]]) -> str:
    """The root that a node and its witness lead to."""
    for step in path:
        node = digest(step["left"] + node + step["right"])
    return node


def check_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold each leaf of groups of neighbours, as they are found now, up to the root."""
    for batch in batches:
        out = []
        for group in batch.to_pylist():
            shared = group["witness"] + group["path"] + group["top_path"]
            siblings = "".join(step["left"] + step["right"] for step in shared)
            for i, (doc_id, leaf, found) in enumerate(zip(group["doc_id"], group["hash"], group["found"])):
                own = around(group["hash"], i)
                folded = fold(found, [own, *shared] if group["size"] > 1 else shared)
                out.append((doc_id, leaf, group["subroot"], group["root"], digest(own["left"] + own["right"] + siblings),
                            folded, folded == group["root"]))
        types = [pa.int64()] + [pa.string()] * 5 + [pa.bool_()]
        columns = zip(*out) if out else [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], CHECKED)


def verify(docs: DataFrame, found: dict[str, Column] | None = None) -> DataFrame:
    """Make the manifest of ``docs`` and check each document against it as it is found now.

    ``found`` gives the present values of those of ``FIELDS`` that may have changed since. Returns doc_id, ``leaf``,
    ``subroot`` and ``root`` of the manifest, ``proof_sha256`` (the hash of the witness), ``folded_root`` (what the document
    found and the witness lead to) and ``verified``: whether that is the root.
    """
    spark = docs.sparkSession
    recorded = {c: F.col(c) for c in FIELDS}
    # Without a language a tree has an empty name, which sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_hash(recorded).alias("hash"),
                         leaf_hash(recorded | (found or {})).alias("found"))
    # Stored before they are sorted, which would otherwise hash every text twice: to find the ranges, and to fill them.
    grown = grow(numbered(stored(spark, leaves, "manifest_hashes"), ["doc_id", "hash"]), ["doc_id", "found"])
    blocks = stored(spark, block_witnesses(grown).withColumnRenamed("top", "subroot"), "manifest_paths")
    subroots = blocks.groupBy("tree").agg(F.first("subroot").alias("hash")).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    top = full_witnesses(numbered(subroots, ["name"]), "name") \
        .select(F.col("name").alias("tree"), F.col("top").alias("root"), F.col("path").alias("top_path"))
    return grown.drop("root").join(blocks, ["tree", "block"]).join(stored(spark, top, "manifest_top"), "tree") \
        .mapInArrow(check_leaves, f"doc_id long, {' string, '.join(CHECKED[1:-1])} string, verified boolean")
