"""Join documents to a table that concerns only some of them, without moving the others.

Documents may have any further columns; ``out_of_the_way`` keeps their names from clashing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids are told apart by a bitmap of this many classes.  Its table has at most
# CLASSES / 32768 rows of 4096 bytes, 8 MB in all, whatever the number of documents.
CLASSES = 1 << 26


def out_of_the_way(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but those ``used`` renamed by number, and the selection that
    gives every column its place and name back."""
    names = {c: c if c in used else f"column {i}" for i, c in enumerate(docs.columns)}
    return (docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]),
            [F.col(f"`{name}`").alias(c) for c, name in names.items()])


def _place(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(CLASSES)) + 1


def join_named(docs: DataFrame, named: DataFrame, on: Column, how: str) -> DataFrame:
    """``docs.join(named, on, how)`` for a left or left anti join on the document's id.

    ``named`` is a stored table with the ids in ``_id``; ``on`` must demand
    ``doc_id = _id``.  A bitmap of its ids, which is small enough to be sent to every
    task, picks the documents that the table can concern.  Only their texts take part
    in the join; all others pass as they are read.  ``docs`` is read twice for this.
    """
    bits = (named.groupBy(F.bitmap_bucket_number(_place("_id")).alias("_part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(_place("_id"))).alias("_bits")))
    at = F.bitmap_bit_position(_place("doc_id"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    is_named = F.coalesce(F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1, F.lit(False))
    placed = docs.join(F.broadcast(bits),
                       F.bitmap_bucket_number(_place("doc_id")) == F.col("_part"), "left")
    others = placed.where(~is_named).select(*docs.columns)
    concerned = placed.where(is_named).select(*docs.columns).join(named, on, how)
    return concerned.unionByName(others, allowMissingColumns=True)
