"""Stored outputs of a stream's micro-batches, each batch committed by one record.

``<out>/<output>/batchId=<n>/attempt=<a>`` holds what one attempt at batch *n* wrote to
one of its outputs.  When all outputs are complete, ``<out>/commits/batchId=<n>`` gets a
record that names the attempt.  Readers only use attempts with a record, so what a
failure left half-written is never seen and nothing is overwritten or removed.  A
batch replayed after a failure sees the same input; with the checkpoint, each batch
then counts exactly once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Attempt:
    """One attempt at writing the outputs of a micro-batch."""

    def __init__(self, spark: SparkSession, out_dir: str, batch_id: int):
        self.spark, self.out_dir, self.batch_id = spark, out_dir, batch_id
        self.name = f"a{uuid.uuid4().hex}"

    def write(self, output: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` and return them read back."""
        path = f"{self.out_dir}/{output}/batchId={self.batch_id}/attempt={self.name}"
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        record = self.spark.range(0, 1, 1, 1).select(F.lit(self.name).alias("attempt"))
        record.write.mode("append").parquet(f"{self.out_dir}/commits/batchId={self.batch_id}")


def _records(spark: SparkSession, path: str) -> DataFrame | None:
    """Commit records (attempt, batchId) under ``path``, or None if there is no such folder.

    The first record may still be on its way, so the schema is not taken from the files.
    """
    try:
        return spark.read.schema("attempt string, batchId long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_batch(spark: SparkSession, out_dir: str, output: str, schema: StructType,
               batch_id: int) -> DataFrame:
    """An output of one batch; empty before the first batch.

    Only that batch's folders are listed, so the cost does not grow with the number of
    batches.  A missing commit record is an error: going on without the batch would lose
    everything it holds.
    """
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    records = _records(spark, f"{out_dir}/commits/batchId={batch_id}")
    attempt = None if records is None else records.agg(F.min("attempt")).first()[0]
    if attempt is None:
        raise RuntimeError(f"batch {batch_id} of {out_dir} is missing; restore it, or start "
                           "again with a new output folder")
    return spark.read.schema(schema).parquet(
        f"{out_dir}/{output}/batchId={batch_id}/attempt={attempt}")


def read_latest(spark: SparkSession, out_dir: str, output: str, schema: StructType) -> DataFrame:
    """An output of the newest committed batch; empty if there is none."""
    records = _records(spark, f"{out_dir}/commits")
    latest = None if records is None else records.agg(F.max("batchId")).first()[0]
    return read_batch(spark, out_dir, output, schema, -1 if latest is None else latest)


def read_all(spark: SparkSession, out_dir: str, output: str, schema: StructType) -> DataFrame:
    """An output of all committed batches, with ``batchId``."""
    records = _records(spark, f"{out_dir}/commits")
    if records is None:
        return spark.createDataFrame([], StructType(schema.fields).add("batchId", "long"))
    chosen = records.groupBy("batchId").agg(F.min("attempt").alias("attempt"))
    return (spark.read.parquet(f"{out_dir}/{output}").join(chosen, ["batchId", "attempt"])
            .select(*schema.fieldNames(), F.col("batchId").cast("long").alias("batchId")))


class RunningTable:
    """A table that every batch replaces by a new version of it."""

    def __init__(self, out_dir: str, output: str, schema: StructType):
        self.out_dir, self.output, self.schema = out_dir, output, schema
        self._latest: tuple[int, DataFrame] | None = None

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The version that batch ``batch_id`` starts from."""
        if self._latest and self._latest[0] == batch_id - 1:
            return self._latest[1]
        return read_batch(spark, self.out_dir, self.output, self.schema, batch_id - 1)

    def replace(self, attempt: Attempt, rows: DataFrame) -> None:
        """Store the new version and commit the attempt."""
        written = attempt.write(self.output, rows)
        attempt.commit()
        self._latest = attempt.batch_id, written


def run_until_stopped(query, stopped: Callable[[], bool], poll_seconds: float = 1.0,
                      grace_seconds: float = 60.0) -> None:
    """Keep a streaming query running until ``stopped()`` is true; its errors are raised.

    The batch in progress may end within ``grace_seconds``.  One that is cut off has no
    commit record and is done again at the next start.
    """
    while not query.awaitTermination(poll_seconds):
        if stopped():
            deadline = time.monotonic() + grace_seconds
            while query.status["isTriggerActive"] and time.monotonic() < deadline:
                time.sleep(0.05)
            query.stop()
            return
