"""Find benchmark passages in documents by winnowing.

Of every six consecutive five-word grams the one with the smallest hash is kept
as a fingerprint.  Any ten words shared by two texts hold six such grams, so both
texts keep the same one: no shared span of ten words or more is missed.
Fingerprints of documents and benchmark items are joined, and each match is
extended word by word to see whether a whole window really is shared.

Only fingerprints that may occur in the benchmark leave the document scan.  They
are picked by a bitmap of fixed size, which costs the same for any benchmark; a
large benchmark merely lets more of them through to the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import text_arrays as ta
from tidewater.llm.named_documents import join_named, out_of_the_way
from tidewater.llm.store import read_table, stored

GRAM = 5
FILTER_BITS = 1 << 20

_LOWER = ta.lower_ascii()
_WORD = np.zeros(256, bool)
_WORD[ord("0"):ord("9") + 1] = True
_WORD[ord("A"):ord("Z") + 1] = True
_WORD[ord("a"):ord("z") + 1] = True
_WORD[128:] = True


def _gram_starts(words: ta.Words, grams: np.ndarray, width: int) -> np.ndarray:
    """Mark the grams whose ``width`` words lie in one text."""
    text_end = np.repeat(words.rows[1:], np.diff(words.rows))[:len(grams)]
    return np.arange(len(grams)) + width <= text_end


def fingerprints(words: ta.Words, window: int,
                 short: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of a chunk of texts as (first word, hash, length).

    Winnowed grams, with length 0, stand for windows of ``window`` words.  For
    each of the ``short`` lengths every run of that many words is a fingerprint,
    because an item of so few words has no complete window to winnow.
    """
    gram = min(GRAM, window)
    grams = ta.gram_hashes(words.hashes, gram)
    at = np.flatnonzero(ta.winnowed(grams, window - gram + 1) & _gram_starts(words, grams, gram))
    found = [(at, grams[at], np.zeros(len(at), np.int64))]
    for length in short:
        grams = ta.gram_hashes(words.hashes, length)
        at = np.flatnonzero(_gram_starts(words, grams, length))
        found.append((at, grams[at], np.full(len(at), length, np.int64)))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _surroundings(words: ta.Words, at: np.ndarray, text: np.ndarray, window: int,
                  outside: int) -> np.ndarray:
    """Hashes of the words that any window around each gram can reach.

    Places before or after the text hold ``outside``.
    """
    gram = min(GRAM, window)
    places = at[:, None] + np.arange(gram - window, window)[None, :]
    inside = (places >= words.rows[text][:, None]) & (places < words.rows[text + 1][:, None])
    found = words.hashes[np.clip(places, 0, max(len(words.hashes) - 1, 0))]
    return np.where(inside, found, np.uint64(outside))


_PRINTS = ("array<struct<first: int, print: long, length: int, around: array<long>>>")


def _scan(key: str, window: int, short: list[int], bitmap: bytes | None, is_item: bool):
    """Map texts to (key, n_words, prints); a ``bitmap`` keeps only prints that it holds."""
    def run(batches):
        held = bitmap and np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
        for batch in batches:
            for chunk in ta.text_chunks(batch, "text"):
                data, offsets = ta.text_bytes(chunk.column("text"))
                words = ta.find_words(data, offsets, _WORD, _LOWER)
                counts = np.diff(words.rows)
                at, prints, length = fingerprints(words, window, short)
                if held is not None:
                    keep = held[prints & np.uint64(FILTER_BITS - 1)]
                    at, prints, length = at[keep], prints[keep], length[keep]
                text = np.searchsorted(words.rows, at, side="right") - 1
                if is_item:
                    keep = np.where(length == 0, counts[text] >= window, counts[text] == length)
                    at, prints, length, text = at[keep], prints[keep], length[keep], text[keep]
                order = np.argsort(text, kind="stable")
                at, prints, length, text = at[order], prints[order], length[order], text[order]
                around = _surroundings(words, at, text, window, 1 if is_item else 2)
                rows = pa.StructArray.from_arrays([
                    pa.array((at - words.rows[text]).astype(np.int32)), ta.as_longs(prints),
                    pa.array(length.astype(np.int32)),
                    ta.list_column(around.reshape(-1), np.full(len(at), around.shape[1]))],
                    names=["first", "print", "length", "around"])
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(counts)))])
                yield pa.RecordBatch.from_arrays([
                    chunk.column(key), pa.array(counts.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), rows)],
                    names=[key, "n_words", "prints"])
    return run


def _bitmap(prints: DataFrame) -> bytes:
    """Which of FILTER_BITS hash classes occur; never larger than that many bits."""
    held = np.zeros(FILTER_BITS, bool)
    classes = prints.select(F.col("print").bitwiseAND(FILTER_BITS - 1).alias("c")).distinct()
    held[[row.c for row in classes.toLocalIterator()]] = True
    return np.packbits(held).tobytes()


def _leading_true(flags: Column, size: int) -> Column:
    """How many of ``size`` flags are true before the first false one."""
    stop = F.array_position(flags, False)
    return F.when(stop == 0, size).otherwise(stop - 1)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                           short_items: bool = True) -> DataFrame:
    """Find the words of every document that lie in a passage of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, lower-cased in
    A-Z.  A passage is ``window`` consecutive words of an item, or a whole item
    of fewer words; without ``short_items`` such items match nothing.  ``docs`` needs
    doc_id (unique) and text, ``benchmark`` item_id and text; other columns are ignored.

    Returns one row per document: doc_id, n_words, n_hit (words inside any
    passage), n_items (distinct items with a passage there), items_sha256 (of
    their ids, sorted as strings and joined by commas) and contaminated
    (n_hit > 0).  Null or wordless texts have no words and no hits; items without
    words match nothing; passages of items with a null id count as hits but name
    no item.  Without documents the result is empty.
    """
    id_type = dict(benchmark.dtypes)["item_id"]
    doc_type = dict(docs.dtypes)["doc_id"]
    items = benchmark.select("item_id", "text").distinct()
    print_row = "inline(prints)"
    item_prints = stored(
        items.mapInArrow(_scan("item_id", window, list(range(1, window)) if short_items else [],
                               None, True),
                         f"item_id {id_type}, n_words long, prints {_PRINTS}")
        .selectExpr("item_id", print_row).distinct(), "benchmark-prints")
    short = sorted(row.length for row in item_prints.where("length > 0")
                   .select("length").distinct().collect())
    scanned = stored(
        docs.select("doc_id", "text").mapInArrow(
            _scan("doc_id", window, short, _bitmap(item_prints), False),
            f"doc_id {doc_type}, n_words long, prints {_PRINTS}"), "document-prints")

    gram = min(GRAM, window)
    side = window - gram
    pairs = (scanned.selectExpr("doc_id", print_row)
             .join(item_prints.select("item_id", "print", "length",
                                      F.col("around").alias("item_around")), ["print", "length"]))
    same = F.zip_with("around", "item_around", lambda a, b: a == b)
    back = _leading_true(F.reverse(F.slice(same, 1, side)), side)
    ahead = _leading_true(F.slice(same, side + gram + 1, side), side)
    spans = (pairs
             .withColumn("back", F.when(F.col("length") > 0, 0).otherwise(back))
             .withColumn("size", F.when(F.col("length") > 0, F.col("length"))
                         .otherwise(F.col("back") + gram + ahead))
             .where(f"length > 0 OR size >= {window}")
             .select("doc_id", "item_id", (F.col("first") - F.col("back")).alias("start"),
                     (F.col("first") - F.col("back") + F.col("size")).alias("end")))
    covered = F.expr("""aggregate(sort_array(collect_set(struct(start, end))),
        struct(0L AS words, 0L AS reached),
        (done, s) -> struct(done.words + greatest(0L, s.end - greatest(s.start, done.reached)),
                            greatest(done.reached, s.end)), done -> done.words)""")
    hits = spans.groupBy("doc_id").agg(
        covered.alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    no_items = F.array().cast("array<string>")
    return (scanned.select("doc_id", "n_words").join(hits, "doc_id", "left")
            .withColumn("items", F.coalesce("items", no_items))
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that share ``window`` consecutive words with a benchmark item.

    Items of fewer words reject nothing: an answer such as "yes" stands in many
    documents that have nothing to do with the benchmark.
    """
    hit = (contaminated_documents(docs, benchmark, window, short_items=False)
           .where("contaminated").select(F.col("doc_id").alias("_id")))
    docs, columns = out_of_the_way(docs, "doc_id")
    return join_named(docs, stored(hit, "benchmark-hits"), F.col("doc_id") == F.col("_id"),
                      "left_anti").select(*columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in every document of ``documents``."""
    return contaminated_documents(read_table(spark, data_dir, "documents"),
                                  read_table(spark, data_dir, "benchmark"))
