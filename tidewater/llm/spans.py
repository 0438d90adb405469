"""Unite overlapping spans of documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = "doc_id long, start int, end int"
BLOCK = 1 << 16          # spans that start within this many places are united in one task


def united(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join overlapping and adjoining spans, which are sorted by document and start."""
    if not len(doc):
        return doc, start, end
    number = np.zeros(len(doc), np.int64)
    number[1:] = np.cumsum(doc[1:] != doc[:-1])
    reached = np.maximum.accumulate((number << 32) + end)
    begins = np.ones(len(doc), bool)
    begins[1:] = (number[1:] << 32) + start[1:] > reached[:-1]
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], (reached[last] - (number[last] << 32)).astype(end.dtype)


def _unite(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            list(map(pa.array, united(*(batch.column(name).to_numpy()
                                        for name in ("doc_id", "start", "end"))))),
            names=["doc_id", "start", "end"])


def spans_by_document(spans: DataFrame) -> DataFrame:
    """One row per document of ``spans`` (doc_id, start, end), with its few united spans.

    Returns _id and spans, an array of (start, end) in order.  Spans are united in blocks
    of a document first, so many overlapping ones never meet in one row.
    """
    return (spans.repartition("doc_id", F.floor(F.col("start") / BLOCK))
            .sortWithinPartitions("doc_id", "start").mapInArrow(_unite, SPANS)
            .groupBy(F.col("doc_id").alias("_id"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
