"""Delete repeated runs of lines, keeping the first copy of each.

Documents are sequences of line ids.  Prefix doubling names every run of 2, 4, 8
... lines by the names of its halves, so that equal names are equal runs and stand
together in the order of suffixes.  Any run is named by two such runs that overlap:
one from its first line on, one up to its last.

For each line the shortest run from there with enough words is looked up.  Lines
whose runs share a name form a common-prefix interval; all but the earliest
are later copies.  A later copy that overlaps the earliest loses only the lines beyond it.
Overlapping copies join into the maximal repeated runs, which are cut out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.mixing import WORD
from tidewater.llm.named_documents import join_named, out_of_the_way
from tidewater.llm.store import read_table, stored

LEAST_WORDS = 50


def _text_key(docs: DataFrame) -> DataFrame:
    """doc_id and text with a hash that tells apart different texts under one id."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Later copies of runs of lines with ``least_words`` words or more, joined where they touch.

    The first copy is that in the smallest doc_id, furthest up in the document.  Words
    are separated by any ASCII white space; lines without a word are skipped over.
    Returns doc_id, text_key, first_line and last_line (from 0).
    """
    document = ["doc_id", "text_key"]
    lines = (_text_key(docs).select(*document, F.posexplode(F.split("text", "\n"))
                                    .alias("line_no", "line"))
             .where(F.col("line").rlike(WORD))
             .select(*document, "line_no", F.xxhash64("line").alias("name"),
                     F.regexp_count("line", F.lit(WORD)).alias("words"))
             .repartition(*document).dropDuplicates([*document, "line_no"]))
    in_order = Window.partitionBy(*document).orderBy("line_no")
    lines = lines.withColumn("before", F.sum("words").over(in_order) - F.col("words"))

    # name_k names the 2**k lines from here on, and up_to_k those that end here.
    levels = range(max(least_words - 1, 1).bit_length() + 1)
    lines = lines.withColumnRenamed("name", "name_0").withColumn("up_to_0", F.col("name_0"))
    for k in levels[1:]:
        half = 2 ** (k - 1)
        following = F.lead(f"name_{k - 1}", half).over(in_order)
        lines = lines.withColumn(f"name_{k}", F.when(
            following.isNotNull(), F.xxhash64(f"name_{k - 1}", following)))
        lines = lines.withColumn(f"up_to_{k}", F.lag(f"name_{k}", 2 * half - 1).over(in_order))

    # From each line as many lines as it takes to reach the least number of words.
    reach = Window.partitionBy(*document).orderBy("before").rangeBetween(0, least_words - 1)
    lines = (lines.withColumn("length", F.count("*").over(reach))
             .withColumn("last_line", F.last("line_no").over(reach))
             .withColumn("end_words", F.last(F.col("before") + F.col("words")).over(reach))
             .withColumns({f"end_{k}": F.last(f"up_to_{k}").over(reach) for k in levels}))
    run = F.coalesce(*(F.when(F.col("length") >= 2 ** k,
                              F.xxhash64("length", f"name_{k}", f"end_{k}"))
                       for k in reversed(levels)))
    runs = stored(lines.where(F.col("end_words") - F.col("before") >= least_words)
                  .select(*document, "line_no", "last_line", run.alias("run")), "line-runs")
    place = F.struct(*document, "line_no", "last_line")
    intervals = stored(runs.groupBy("run").agg(F.min(place).alias("earliest"),
                                               F.count("*").alias("copies"))
                       .where("copies > 1").select("run", "earliest"), "line-intervals")
    beside_first = F.struct(*document) == F.struct(*[F.col(f"earliest.{c}").alias(c) for c in document])
    after_first = F.greatest("line_no", F.when(beside_first, F.col("earliest.last_line") + 1))
    later = (runs.join(intervals, "run").where(place != F.col("earliest"))
             .select(*document, after_first.alias("line_no"), "last_line")
             .where("line_no <= last_line"))

    # Join overlapping and adjoining runs of a document into maximal ones.
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("line_no") > F.max("last_line").over(earlier) + 1, F.lit(True))
    return (later.withColumn("starts", starts.cast("int"))
            .withColumn("group", F.sum("starts").over(in_order))
            .groupBy(*document, "group")
            .agg(F.min("line_no").alias("first_line"), F.max("last_line").alias("last_line"))
            .drop("group"))


def drop_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of their texts.

    ``docs`` needs doc_id and text; other columns are kept, and n_chars, if there,
    follows the text.  Adds ``removed_lines``.  Null and empty texts stay as they
    are.  Repeated rows of a document count as one, and all keep its lines.
    """
    cuts = (repeated_runs(docs, least_words).groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("first_line", "last_line")).alias("_cuts"))
            .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_cuts"))
    kept = F.expr("""array_join(filter(split(text, '\\n'), (line, i) ->
        NOT exists(_cuts, cut -> i BETWEEN cut.first_line AND cut.last_line)), '\\n')""")
    cut = F.col("_cuts").isNotNull()
    removed = F.expr("aggregate(_cuts, 0, (n, cut) -> n + cut.last_line - cut.first_line + 1)")
    docs, columns = out_of_the_way(docs.drop("removed_lines"), "doc_id", "text", "n_chars")
    found = join_named(
        docs, stored(cuts, "line-cuts"),
        (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    found = (found.withColumn("removed_lines", F.coalesce(removed, F.lit(0)))
             .withColumn("text", F.when(cut, kept).otherwise(F.col("text"))))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(cut, length).otherwise(F.col("n_chars")))
    return found.select(*columns, "removed_lines")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without later copies of repeated line runs."""
    return drop_repeated_runs(read_table(spark, data_dir, "documents"))
