"""Merkle manifest of a dataset: one root digest for all rows, and a short proof for each.

Every row is a leaf. The leaves of one part (here a language), ordered by id, are
hashed in pairs up to the part's root; the roots of all parts are hashed in the same
way to the root of the dataset. A node's digest is the SHA-256 of its children's
digests, written as lower-case hex; a last node without a partner is hashed alone.

Only every few levels are stored (``SPAN``). A proof lists what has to be hashed
beside a leaf on its way up. To give proofs, the nodes between two stored levels are
computed again for one aligned subtree at a time, from its stored nodes, and dropped
again. So storage stays near one digest per row, and no task holds more than a
subtree, however large a part is.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Levels between stored nodes: 2 ** SPAN nodes are hashed by one task at a time.
SPAN = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
STEP = "struct<left:string,right:string>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)), 256)


def part_key(name: str) -> Column:
    """The part as a string that is never null, sorts null first and then by bytes."""
    return F.when(F.col(name).isNull(), "").otherwise(F.concat(F.lit("="), F.col(name).cast("string")))


def number_leaves(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with ``place``, from 0 within ``part`` in ``order``, and ``size``, the rows of the part.

    Rows are dealt by ranges of part and order, so a large part spreads over many
    tasks. They are stored at ``path`` first: a task that runs again must find them
    in the same places.
    """
    spark = rows.sparkSession
    (rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_row", 33))
    runs = stored.groupBy("part", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row for each task that holds a piece of the part.
    so_far = W.partitionBy("part").orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    runs = runs.select("part", "_range", "_first", F.coalesce(F.sum("_n").over(so_far), F.lit(0)).alias("_before"),
                       F.sum("_n").over(W.partitionBy("part")).alias("size"))
    return (stored.join(runs, ["part", "_range"])
            .withColumn("place", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_row", "_range", "_first", "_before"))


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def _levels(size: int, level: int) -> int:
    """Levels to hash from stored ``level`` on in a tree of ``size`` leaves: up to the next stored one or the root."""
    return max(0, min(SPAN, (size - 1).bit_length() - level))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Stored nodes gathered by aligned subtree: ``part, size, block, nodes`` in order of their places."""
    others = [c for c in nodes.columns if c not in ("part", "size", "place")]
    return (nodes.groupBy("part", "size", F.shiftright("place", SPAN).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("place", *others))).alias("nodes")))


def _tops(subtrees: DataFrame, level: int) -> DataFrame:
    """The top node of each subtree, as a node of the next stored level."""
    @F.arrow_udf("string")
    def top(sizes: pa.Array, nodes: pa.Array) -> pa.Array:
        out = []
        for size, row in zip(sizes.to_pylist(), nodes.to_pylist()):
            for _ in range(_levels(size, level)):
                row = _parents(row)
            out.append(row[0])
        return pa.array(out, pa.string())

    return subtrees.select("part", "size", F.col("block").alias("place"), top("size", "nodes.digest").alias("digest"))


def _paths(subtrees: DataFrame, level: int) -> DataFrame:
    """The nodes of each subtree with their ``steps`` to its top, followed by the subtree's own ``steps``."""
    @F.arrow_udf(f"array<array<{STEP}>>")
    def inner(sizes: pa.Array, nodes: pa.Array) -> pa.Array:
        out = []
        for size, row in zip(sizes.to_pylist(), nodes.to_pylist()):
            steps: list[list[dict]] = [[] for _ in row]
            for height in range(_levels(size, level)):
                for i, own in enumerate(steps):
                    at = i >> height
                    other = row[at ^ 1] if at ^ 1 < len(row) else ""
                    own.append({"left": other, "right": ""} if at & 1 else {"left": "", "right": other})
                row = _parents(row)
            out.append(steps)
        return pa.array(out, pa.list_(pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))))

    found = subtrees.withColumn("inner", inner("size", "nodes.digest"))
    return found.select("part", "size", "subroot", "steps", F.explode(F.arrays_zip("nodes", "inner")).alias("x")).select(
        "part", "size", "subroot", F.concat("x.inner", "steps").alias("steps"), "x.nodes.*")


class Manifest:
    """The trees over numbered leaves, stored below ``path``.

    ``leaves`` has ``part, size, place, digest``; other columns are kept with the leaf.
    """

    def __init__(self, leaves: DataFrame, path: str):
        self.spark, self.path = leaves.sparkSession, path
        leaves.write.parquet(f"{path}/level=0")
        largest = self.nodes(0).agg(F.max("size")).first()[0] or 1
        self.levels = list(range(0, max(1, (largest - 1).bit_length()), SPAN))
        for level in self.levels:
            # A part that has its root doesn't go on.
            unfinished = self.nodes(level).where(F.col("size") > 2 ** level)
            _tops(_subtrees(unfinished), level).write.parquet(f"{path}/level={level + SPAN}")

    def nodes(self, level: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/level={level}")

    def roots(self) -> DataFrame:
        """``part, size, digest`` of every part's root."""
        found = self.nodes(0).where("size = 1").select("part", "size", "digest")
        for level in self.levels:
            top = self.nodes(level + SPAN).where(F.col("size") <= 2 ** (level + SPAN))
            found = found.unionByName(top.select("part", "size", "digest"))
        return found

    def proofs(self, above: DataFrame | None = None) -> DataFrame:
        """The leaves with ``subroot``, their part's root, and ``steps``.

        Each level has a step: the digests left and right of the node, '' for none.
        ``above`` (``part, steps``) goes on from the root of each part.
        """
        tops = self.roots().withColumnRenamed("digest", "subroot")
        tops = (tops.join(above, "part") if above is not None
                else tops.withColumn("steps", F.array().cast(f"array<{STEP}>"))).withColumn("block", F.lit(0).cast("long"))
        paths = tops.limit(0)
        for level in reversed(self.levels):
            least = 2 ** level if level else 0
            start = tops.where((F.col("size") > least) & (F.col("size") <= 2 ** (level + SPAN)))
            subtrees = _subtrees(self.nodes(level).where(F.col("size") > least))
            paths = _paths(subtrees.join(paths.unionByName(start), ["part", "size", "block"]), level)
            if level:
                paths = paths.drop("digest").withColumnRenamed("place", "block")
        return paths


def fold(leaf: str, steps: str) -> Column:
    """The root that a leaf and its proof lead to; a row is unchanged if it is the dataset's."""
    return F.aggregate(steps, F.col(leaf), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def siblings(steps: str) -> Column:
    """The digests of a proof, in order from leaf to root, as one string."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), "")


def prove(rows: DataFrame, path: str, part: str = "lang", order: str = "doc_id", fields: list[str] = FIELDS) -> DataFrame:
    """``rows`` with ``leaf, subroot, root, steps``: their digests and the proof that they belong to the dataset.

    The manifest is stored below ``path``. ``fields`` make the leaf; all columns are returned
    but ``text``. Rows of one part with equal ids are ordered by their digests. Null parts are a part of their own.
    An empty table has no root and gives no rows.
    """
    spark = rows.sparkSession
    payload = F.struct(*(c for c in rows.columns if c != "text"))
    leaves = rows.select(part_key(part).alias("part"), F.col(order).alias("id"),
                         leaf_digest(*map(F.col, fields)).alias("digest"), payload.alias("payload"))
    parts = Manifest(number_leaves(leaves, ["id", "digest"], f"{path}/leaves").drop("id"), f"{path}/rows")
    names = parts.roots().select(F.lit("").alias("part"), F.col("part").alias("name"), "digest")
    whole = Manifest(number_leaves(names, ["name"], f"{path}/parts"), f"{path}/whole")
    root = whole.roots().first()
    above = whole.proofs().select(F.col("name").alias("part"), "steps")
    return parts.proofs(above).select(
        "payload.*", F.col("digest").alias("leaf"), "subroot",
        F.lit(root.digest if root else None).cast("string").alias("root"), "steps")
