"""Nearest neighbours by inner product, with vantage-point trees.

An extra coordinate lifts all vectors onto one sphere, where the largest inner
product is the smallest distance.  Vectors are dealt into shards of bounded size.
In each, a tree splits them again and again by their distance to a vantage point.
The triangle inequality then bounds how near the vectors of a leaf can be to a
query; leaves are visited nearest bound first until the bound, times a factor,
exceeds the worst neighbour held.  Factor one gives exact results, a larger one
skips leaves that are unlikely to matter.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import read_table, stored

SHARD_ROWS = 8192
BLOCK_QUERIES = 2048
LEAF_ROWS = 128
TIE = 1e-6          # distances this near to each other, relatively, may be equal


class VantageTree:
    """A vantage-point tree over the rows of a matrix, kept as its leaves.

    For each leaf it knows, per vantage point above it, the least and greatest
    distance of the leaf's rows to that point.
    """

    def __init__(self, rows: np.ndarray):
        self._rows = rows
        self.points: list[int] = []
        self.leaves: list[np.ndarray] = []
        self._bounds: list[dict[int, tuple[float, float]]] = []
        waiting = [(np.arange(len(rows)), {})]
        while waiting:
            members, bounds = waiting.pop()
            if len(members) <= LEAF_ROWS:
                self.leaves.append(members)
                self._bounds.append(bounds)
                continue
            # The row farthest from the middle splits best.
            middle = rows[members].mean(axis=0)
            point = members[np.argmax(((rows[members] - middle) ** 2).sum(axis=1))]
            away = np.sqrt(((rows[members] - rows[point]) ** 2).sum(axis=1))
            order = np.argsort(away, kind="stable")
            name = len(self.points)
            self.points.append(int(point))
            for part in np.array_split(order, 2):
                near, far = float(away[part[0]]), float(away[part[-1]])
                waiting.append((members[part], bounds | {name: (near, far)}))

    def least_distances(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf, a distance below which the leaf has no row."""
        least = np.zeros((len(queries), len(self.leaves)))
        if self.points:
            away = distances(queries, self._rows[self.points])
            for leaf, bounds in enumerate(self._bounds):
                for point, (near, far) in bounds.items():
                    gap = np.maximum(near - away[:, point], away[:, point] - far)
                    np.maximum(least[:, leaf], gap, out=least[:, leaf])
        return least

    def search(self, queries: np.ndarray, count: int, factor: float) -> list[np.ndarray]:
        """Row numbers of the ``count`` nearest rows found per query, and of all as near as
        the last of them."""
        least = self.least_distances(queries)
        order = np.argsort(least, axis=1)
        found = np.full((len(queries), count), -1)
        away = np.full((len(queries), count), np.inf)
        left_out = np.full(len(queries), np.inf)     # the nearest row that was seen but not kept
        going = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            leaves = order[going, turn]
            # Rounding must not hide a leaf that touches the bound.
            visit = factor * (least[going, leaves] - 1e-7) <= away[going, -1]
            going, leaves = going[visit], leaves[visit]
            if not len(going):
                break
            for leaf in np.unique(leaves):
                asking, members = going[leaves == leaf], self.leaves[leaf]
                gap = np.concatenate([away[asking], distances(queries[asking],
                                                              self._rows[members])], axis=1)
                rows = np.concatenate([found[asking], np.tile(members, (len(asking), 1))], axis=1)
                order_here = np.argpartition(gap, count - 1, axis=1)
                best, others = order_here[:, :count], order_here[:, count:]
                left_out[asking] = np.minimum(
                    left_out[asking], np.take_along_axis(gap, others, axis=1).min(axis=1))
                gap = np.take_along_axis(gap, best, axis=1)
                rows = np.take_along_axis(rows, best, axis=1)
                worst = np.argmax(gap, axis=1)[:, None]
                for table, values in ((away, gap), (found, rows)):
                    last = np.take_along_axis(values, worst, axis=1)
                    np.put_along_axis(values, worst, values[:, -1:].copy(), axis=1)
                    values[:, -1:] = last
                    table[asking] = values
        near = [rows[rows >= 0] for rows in found]
        reach = away[:, -1] + TIE * (1 + away[:, -1])
        for query in np.flatnonzero(left_out <= reach):
            leaves = np.flatnonzero(factor * (least[query] - 1e-7) <= reach[query])
            members = np.concatenate([self.leaves[leaf] for leaf in leaves])
            gap = distances(queries[query:query + 1], self._rows[members])[0]
            near[query] = members[gap <= reach[query]]
        return near


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = (left ** 2).sum(axis=1)[:, None] + (right ** 2).sum(axis=1)[None, :]
    return np.sqrt(np.maximum(squares - 2 * left @ right.T, 0))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _search_shard(count: int, factor: float, radius: float):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not rows.num_rows or not queries.num_rows:
            return _FOUND.empty_table()
        rows = rows.sort_by("vec_id")
        ids, query_ids = (t.column("vec_id").to_numpy() for t in (rows, queries))
        asked = _matrix(queries)
        # Equal vectors are one entry: a query needs only the first few ids of each.
        vectors, which = np.unique(_matrix(rows), axis=0, return_inverse=True)
        copies = np.argsort(which.reshape(-1), kind="stable")
        starts = np.searchsorted(which.reshape(-1)[copies], np.arange(len(vectors) + 1))
        lift = np.sqrt(np.maximum(radius - (vectors ** 2).sum(axis=1), 0))
        tree = VantageTree(np.column_stack([vectors, lift]))
        near = tree.search(np.column_stack([asked, np.zeros(len(asked))]), count + 1, factor)
        parts = []
        for at, query in enumerate(query_ids):
            hits = near[at]
            scores = (vectors[hits] * asked[at]).sum(axis=1)
            taken = [copies[starts[hit]:min(starts[hit + 1], starts[hit] + count + 1)]
                     for hit in hits]
            found = ids[np.concatenate(taken)]
            scores = np.repeat(scores, [len(part) for part in taken])
            other = found != query
            best = np.lexsort((found[other], -scores[other]))[:count]
            parts.append((np.full(len(best), query), found[other][best], scores[other][best]))
        return pa.Table.from_arrays([pa.array(np.concatenate(column))
                                     for column in zip(*parts, strict=True)], schema=_FOUND)
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20,
                       factor: float = 1.5) -> DataFrame:
    """For each query row, the ``count`` other rows of largest inner product.

    ``vectors`` needs vec_id (unique, not null) and embedding; other columns are
    ignored.  ``is_query`` picks the rows that ask.  Returns query_id, rank (from
    1), vec_id and score, the inner product in double precision; equal scores are
    ordered by vec_id.  Vectors that are null, zero, or hold null or non-finite
    numbers take no part, nor do those whose length is not the most frequent one.
    Every shard is searched for every query; ``factor`` one is exact.
    """
    usable = F.expr("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
                    " AND exists(embedding, x -> x != 0)")
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                    is_query.alias("asks"), F.size("embedding").alias("width")))
    measured = (rows.groupBy("width").agg(
        F.count("*").alias("rows"), F.count_if("asks").alias("asking"),
        F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * double(x))")).alias("radius"))
        .orderBy(F.desc("rows"), "width").first())
    if measured is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.col("width") == measured.width)
    shards = math.ceil(measured.rows / SHARD_ROWS)
    blocks = max(math.ceil(measured.asking / BLOCK_QUERIES), 1)
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    index = rows.select("vec_id", "vector", deal(shards).alias("shard"),
                        every(blocks).alias("block"))
    queries = rows.where("asks").select("vec_id", "vector", every(shards).alias("shard"),
                                        deal(blocks).alias("block"))
    found = stored(index.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
                   .applyInArrow(_search_shard(count, factor, measured.radius),
                                 "query_id long, vec_id long, score double"), "neighbours")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all ``embeddings``."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
