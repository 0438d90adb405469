"""Mix document sources to target sizes by Pareto order sampling.

A source that should appear 1.4 times over first gives one whole copy of every
document.  The other 0.4 is a sample without replacement: documents are ranked by
the odds of a random number divided by the odds of being chosen, and taken in that
order until the source's words are reached.  The random numbers are hashes of the
document ids, so the same corpus always gives the same mix.

The order of a whole source is never sorted in one place.  Words are summed in
narrow rank bins, and only the bin in which a source reaches its target is looked
at document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.named_documents import out_of_the_way
from tidewater.llm.store import read_table, stored

WEIGHTS = (1, 2, 3)      # of the sources in order, repeating
MOST_COPIES = 3
RANK_BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words that each source should give, from (source, size) rows.

    Targets share the words of all sources by weight.  None exceeds MOST_COPIES
    times its source; what it leaves over goes to the others by weight.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(
                   weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1))
               .withColumn("most", F.col("source_size") * MOST_COPIES))
    # Sources that fill up first come first.  The common level of the others is the
    # highest that any number of full sources leaves.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0))
    sharing = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sources.withColumn("level", left / sharing)
            .withColumn("level", F.max("level").over(everyone))
            .select("source", "source_size", F.least(
                F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _rank(share: Column) -> Column:
    """Pareto rank from 0 to 1: (u / (1 - u)) / (share / (1 - share)), squeezed."""
    draw = (F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return draw * (1 - share) / (draw * (1 - share) + share * (1 - draw))


def sampling_plan(sizes: DataFrame) -> DataFrame:
    """Per source the certain copies and the last rank that gets one copy more.

    ``sizes`` has doc_id, source and size.  Returns source, source_size, target,
    whole, share and last, a (rank, doc_id) pair that is null where nothing more is taken.
    """
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stored(source_targets(sizes).withColumn("whole", F.floor(times + 1e-12))
                  .withColumn("share", F.greatest(times - F.col("whole"), F.lit(0.0))), "mix-plan")
    same = F.col("source").eqNullSafe(F.col("of"))
    ranked = (sizes.join(plan.withColumnRenamed("source", "of").where("share > 0"), same)
              .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
              .select("source", "doc_id", "size", "wanted", _rank(F.col("share")).alias("rank"))
              .withColumn("bin", F.floor(F.col("rank") * RANK_BINS)))
    in_source = Window.partitionBy("source").orderBy("bin")
    bins = (ranked.groupBy("source", "bin", "wanted").agg(F.sum("size").alias("words"))
            .withColumn("reached", F.sum("words").over(in_source))
            .withColumn("before", F.col("reached") - F.col("words"))
            .where("before < wanted AND reached >= wanted")
            .select(F.col("source").alias("of"), F.col("bin").alias("last_bin"), "before"))
    one_by_one = (Window.partitionBy("source").orderBy("rank", "doc_id")
                  .rowsBetween(Window.unboundedPreceding, 0))
    last = (ranked.join(stored(bins, "mix-bins"), same & (F.col("bin") == F.col("last_bin")))
            .withColumn("reached", F.col("before") + F.sum("size").over(one_by_one))
            # The document on the border is taken if that comes nearer to the target.
            .withColumn("taken", F.col("reached") - F.col("size") / 2 <= F.col("wanted"))
            .groupBy("source").agg(
                F.max(F.when(F.col("taken"), F.struct("rank", "doc_id"))).alias("last"),
                F.min("bin").alias("last_bin")))
    # Where the border bin gives nothing, everything before it still counts.
    edge = F.struct((F.col("last_bin") / RANK_BINS).alias("rank"),
                    F.lit(None).cast(sizes.schema["doc_id"].dataType).alias("doc_id"))
    last = last.select(F.col("source").alias("of"), F.coalesce("last", edge).alias("last"))
    return stored(plan.join(last, same, "left").drop("of"), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to each document the columns of ``plan`` and ``copies``, how often the mix has it.

    The plan has one row per source, so no document moves for this.
    """
    rank = F.struct(_rank(F.col("share")).alias("rank"), F.col("doc_id").alias("doc_id"))
    extra = F.coalesce((F.col("share") > 0) & (rank <= F.col("last")), F.lit(False))
    return (docs.join(plan.withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("copies", (F.col("whole") + extra.cast("long")).cast("int")))


def document_sizes(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """What a mix takes of every document, in words.

    ``docs`` needs doc_id, text and source (null is a source of its own, the
    last).  Returns doc_id, size, source_size, target, taken (size times copies)
    and copies.  Null or blank texts have size 0.  Repeated rows of a document are
    taken alike.  Without documents the result is empty.
    """
    sizes = document_sizes(docs)
    return with_copies(sizes, sampling_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "copies")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The documents of a mix with ``copies``, the number of times each is in it."""
    plan = sampling_plan(document_sizes(docs))
    docs, columns = out_of_the_way(docs.drop("copies"), "doc_id", "source")
    return with_copies(docs, plan).where("copies > 0").select(*columns, "copies")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of ``documents`` to their target sizes."""
    return mixed_sizes(read_table(spark, data_dir, "documents"))
