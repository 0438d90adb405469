"""A Merkle manifest of the documents: one digest for all, a short proof for each.

Every document is a leaf.  Per language the leaves, in the order of doc_id, are the
bottom of a binary tree whose top stands for the language; these tops, in the order
of the languages, are the bottom of the last tree, whose top is the root.

The trees are stored as records that lead from a digest to its children.  A record
spans LEVELS levels, so it has at most 2**LEVELS children whatever the number of
documents.  Proofs are found from the root down: the digits of a leaf's rank choose
a child in every record, and the children not chosen are its proof.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tidewater.llm.store import stored

LEVELS = 6
NO_LANGUAGE = "-"        # sorts before the names of languages, which follow a colon


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def _field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each with its length, so none can run into the next."""
    return F.sha2(F.concat(*map(_field, values)), 256)


def _layers(digests: list[str], levels: int) -> list[list[str]]:
    """The digests and the ``levels`` layers above them; a node without a partner is hashed alone."""
    layers = [list(digests)]
    for _ in range(levels):
        below = layers[-1]
        layers.append([_hash("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return layers


@F.pandas_udf(StringType())
def _top(digests: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([_layers(d, n)[-1][0] for d, n in zip(digests, levels, strict=True)], dtype=str)


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _ways_down(digests: pd.Series, levels: pd.Series) -> pd.Series:
    """For every child of a record, what was not chosen on the way down to it.

    A step is "<" and the digest of a partner on the left, ">" and that of one on the
    right, or only ">" where there is no partner.
    """
    def ways(children, count):
        layers = _layers(children, count)
        found = []
        for child in range(len(children)):
            way = []
            for level in range(count - 1, -1, -1):
                node = child >> level
                partner = layers[level][node ^ 1:(node ^ 1) + 1]
                way.append("<>"[1 - node % 2] + "".join(partner))
            found.append(way)
        return found
    return pd.Series([ways(d, n) for d, n in zip(digests, levels, strict=True)], dtype=object)


@F.pandas_udf(StringType())
def fold(leaf: pd.Series, way: pd.Series) -> pd.Series:
    """The root that follows from a leaf and the steps from the root down to it."""
    def root(node, steps):
        for step in reversed(steps):
            node = _hash(step[1:] + node if step[0] == "<" else node + step[1:])
        return node
    return pd.Series([root(a, list(b)) for a, b in zip(leaf, way, strict=True)], dtype=str)


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``rank``, from 0 in each group, and ``size``, the rows of the group.

    Rows are sorted in ranges over all groups and counted per range, so that a group
    may be of any size.  ``group`` has no nulls.
    """
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("part", F.spark_partition_id())
                    .withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    groups = Window.partitionBy(group)
    parts = (placed.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .withColumn("size", F.sum("n").over(groups))
             .withColumn("shift", F.sum("n").over(groups.orderBy("part")) - F.col("n")
                         - F.col("first"))
             .select(group, "part", "size", "shift"))
    return (placed.join(stored(parts, "manifest-ranges"), [group, "part"])
            .withColumn("rank", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _records(nodes: DataFrame, *carried: str) -> DataFrame:
    """Group nodes (tree, rank, size, digest) into records, the nodes of the level above."""
    children = F.sort_array(F.collect_list(F.struct("rank", "digest", *carried)))
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    return stored(
        nodes.groupBy("tree", F.shiftright("rank", LEVELS).alias("block"), "size")
        .agg(children.alias("children"))
        .withColumn("levels", F.least(height, F.lit(LEVELS)))
        .withColumn("digest", _top("children.digest", "levels"))
        .select("tree", F.col("block").alias("rank"), "digest", "levels", "children",
                F.shiftright(F.col("size") + (2 ** LEVELS - 1), LEVELS).alias("size")),
        "manifest-records")


def tree_records(leaves: DataFrame, *carried: str) -> list[DataFrame]:
    """Records of the trees over ranked leaves (tree, rank, size, digest), lowest level first.

    The last level has one record for each tree: its top.
    """
    levels = [_records(leaves, *carried)]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(_records(levels[-1]))
    return levels


def _descend(requests: DataFrame, records: DataFrame, *kept: str) -> DataFrame:
    """Lead every request (tree, rank, digest, way) to all children of its record."""
    ways = _ways_down("children.digest", "levels")
    return (requests.join(records.select("tree", "rank", "digest", "children", "levels"),
                          ["tree", "rank", "digest"])
            .withColumn("ways", ways)
            .select("tree", "way", *kept, F.inline(F.arrays_zip("children", "ways")))
            .select("tree", "children.*", *kept, F.concat("way", "ways").alias("way")))


def manifest_proofs(docs: DataFrame) -> DataFrame:
    """Every document's leaf, its proof, and whether its present state still fits the root.

    ``docs`` needs doc_id, source, lang, n_chars, text and ``now_chars``, the n_chars to
    verify with; other columns are ignored.  Any value may be null.  Documents of one
    doc_id are ordered by their leaves; repeated rows are leaves of their own.

    Returns doc_id, leaf, subroot (top of the language), root, proof_sha256 (of the
    proof's digests from the leaf up), folded_root (from the present state and the proof)
    and verified (folded_root is the root).  Without documents the result is empty.
    """
    def leaf(n_chars):
        return leaf_digest(*(F.col(name) for name in ("doc_id", "source", "lang")),
                           F.col(n_chars), F.col("text"))
    leaves = docs.select(
        F.coalesce(F.concat(F.lit(":"), "lang"), F.lit(NO_LANGUAGE)).alias("tree"), "doc_id",
        leaf("n_chars").alias("digest"),
        F.when(F.col("now_chars").eqNullSafe(F.col("n_chars")), None)
        .otherwise(leaf("now_chars")).alias("changed"))
    languages = tree_records(ranked(stored(leaves, "manifest-leaves"), "tree", "doc_id", "digest"),
                             "doc_id", "changed")
    tops = languages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    world = tree_records(ranked(tops, "tree", "member"), "member")

    at = world[-1].select("tree", "rank", "digest", F.col("digest").alias("root"),
                          F.array().cast("array<string>").alias("way"))
    for records in reversed(world):
        at = _descend(at, records, "root")
    at = at.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("rank"), "digest",
                   "root", F.col("digest").alias("subroot"), "way")
    for records in reversed(languages):
        at = _descend(at, records, "root", "subroot")
    partners = F.transform(F.reverse("way"), lambda step: F.substring(step, 2, 64))
    return (at.withColumn("folded_root", fold(F.coalesce("changed", "digest"), "way"))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                    F.sha2(F.array_join(partners, ""), 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
