"""Writers for job results.

Small, bounded results (maxima, one row per year and country) are written as a
single ordered file.  Large results (security prices) keep the job parallel and
only bound the number of output files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidewater.session import run_dir


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if ``path`` exists, before a job starts to read its input."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    raise FileExistsError(f"{path} already exists")


def write_single_text(lines: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write a one-column frame as one text file, rows in ``order_by`` order.

    Everything upstream stays parallel: only the final, already aggregated rows
    meet in one task.  Fails if ``path`` exists.
    """
    single = lines.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    single.select(lines.columns[0]).write.mode("errorifexists").text(path)


def write_single_csv(rows: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write headerless CSV as one file; fails if ``path`` exists.

    Values are written as they are: leading and trailing spaces are kept, so a
    blank country stays distinguishable from an empty one.
    """
    single = rows.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    (single.write.mode("errorifexists")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def write_table(rows: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                max_files: int | None = None) -> None:
    """Write ``rows`` in ``fmt``; values are stored as they are.

    CSV keeps leading and trailing spaces (Spark's CSV writer trims them by
    default), so every format reads back to the same rows.  ``max_files``
    bounds the file count with a round-robin repartition, which keeps the
    stages that compute ``rows`` at full parallelism (a ``coalesce`` would
    narrow them) and gives files of even size whatever the key skew.
    """
    if max_files is not None:
        rows = rows.repartition(max_files)
    writer = rows.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = (writer.option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    writer.save(path)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh folder under the shared one; return it read back.

    A lost executor then costs nothing before this point, and later joins know its size.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
