"""Join helpers for keys that may be null.

In an inner equi join Spark drops rows with a null key before the shuffle.  In
an outer, semi or anti join it cannot, and every such row hashes to the same
partition: a column that is null in a few percent of a very large table then
lands in one task.  ``spread_nulls`` adds a spreading column to the join keys:
rows whose key has a null get a bucket from a hash of the whole row, all
other rows, and every right row, get bucket 0.  A null key never equals
anything, so results are unchanged; only the placement of those rows is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_BUCKETS = 1024


def spread_nulls(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]],
                 residual: Column | None = None, how: str = "left",
                 buckets: int = NULL_BUCKETS) -> DataFrame:
    """``left.join(right, ...)`` on ``left_col == right_col`` for each pair and
    ``residual``, with null-key rows of ``left`` spread over ``buckets`` partitions.

    Column names on the two sides must not clash (rename first).
    """
    any_null = reduce(lambda a, b: a | b, [F.col(lk).isNull() for lk, _ in pairs])
    spread = F.when(any_null, F.pmod(F.xxhash64(*left.columns), F.lit(buckets))).otherwise(
        F.lit(0)).cast("long")
    lhs = left.withColumn("_spreadLeft", spread)
    # Always 0, but computed from the right key rather than written as a
    # literal: a constant would be folded into the join condition and stop
    # being a hash key of the join.
    rhs = right.withColumn("_spreadRight",
                           F.pmod(F.xxhash64(*[rk for _, rk in pairs]), F.lit(1)).cast("long"))
    cond = reduce(lambda a, b: a & b,
                  [F.col(lk) == F.col(rk) for lk, rk in pairs]
                  + [F.col("_spreadLeft") == F.col("_spreadRight")])
    if residual is not None:
        cond = cond & residual
    joined = lhs.join(rhs, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined.drop("_spreadLeft")
    return joined.drop("_spreadLeft", "_spreadRight")
