"""Find phrases whose words stand together far more often than apart.

Phrases grow word by word over occurrence relations.  A relation holds every place
where a frequent phrase of one length starts, sorted by place; the texts themselves
are the relation of single words.  Places count the words of a block of documents
and skip a number between pieces (parts of a text between punctuation marks), so two
occurrences follow each other within a piece exactly if their places do.  For the next
length a relation is merge-joined with itself by adjacent place, the joined phrases are
counted, and only occurrences of frequent ones enter the next stored relation.

That last step is a semi-join through a bitmap of fixed size.  It may let rare phrases
through, which the exact counts of the next length drop again; so its size has no
effect on results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import text_arrays as ta
from tidewater.llm.store import read_table, stored

MOST_WORDS = 4
LEAST_COUNT = 30
TOP = 2000               # phrases reported per language
SCALE = 2_000_000        # score of a phrase whose parts never stand apart, times two
COVER_PERCENT = 80       # a phrase goes if a longer one holds this share of its occurrences
CLASSES = 1 << 26        # bits of the semi-join
BUFFER = 1 << 22         # phrases that a task counts before it passes them on

_LOWER = ta.lower_ascii()
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD = ~_BREAK
_WORD[list(b" \t")] = False

# The cut (score, number of words before it, l, r) that speaks most against a phrase.
# Counts and their products may pass 64 bits, so they are decimals.
WEAKEST_CUT = f"""array_min(transform(sequence(1, words - 1), cut -> struct(
    CAST({SCALE} AS DECIMAL(7, 0)) * CAST(count AS DECIMAL(19, 0))
        div (CAST(heads[cut - 1] AS DECIMAL(19, 0)) + tails[words - cut - 1]) AS score,
    cut, heads[cut - 1] AS l, tails[words - cut - 1] AS r)))"""

Relation = tuple[np.ndarray, np.ndarray]         # places in order, phrase keys
Reader = Callable[[pa.RecordBatch], Iterator[Relation]]

def _words(chunk: pa.RecordBatch) -> tuple[ta.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts, their keys (by language), places, and lower-cased bytes."""
    data, offsets = ta.text_bytes(chunk.column("text"))
    words = ta.find_words(data, offsets, _WORD, _LOWER)
    text = np.repeat(np.arange(chunk.num_rows), np.diff(words.rows))
    breaks = np.cumsum(_BREAK[data])
    place = np.arange(len(text)) + text + (breaks[words.starts] if len(data) else 0)
    lang = chunk.column("lang_key").to_numpy(zero_copy_only=False).view(np.uint64)
    return words, ta.mix(words.hashes ^ lang[text]), place, _LOWER[data]


def _count_words(batches):
    """Count the words of every few texts, with their spelling."""
    for batch in batches:
        for chunk in ta.text_chunks(batch, "text"):
            words, keys, _, data = _words(chunk)
            found, first, count = np.unique(keys, return_index=True, return_counts=True)
            text = np.searchsorted(words.rows, first, side="right") - 1
            whole = data.tobytes()
            spelled = [whole[a:b] for a, b in zip(words.starts[first].tolist(),
                                                  words.ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("lang").take(pa.array(text)), ta.as_longs(found),
                 pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(count)],
                names=["lang", "phrase", "word", "n"])


def _of_texts(frequent: np.ndarray) -> Reader:
    """Occurrences of frequent words in a batch of texts."""
    def read(batch):
        for chunk in ta.text_chunks(batch, "text"):
            _, keys, place, _ = _words(chunk)
            keep = _held(frequent, keys)
            yield place[keep], keys[keep]
    return read


def _of_relation(batch: pa.RecordBatch) -> Iterator[Relation]:
    """Occurrences in a batch of a stored relation, block by block."""
    for place, phrase in zip(batch.column("place"), batch.column("phrase"), strict=True):
        yield (place.values.to_numpy(zero_copy_only=False),
               phrase.values.to_numpy(zero_copy_only=False).view(np.uint64))


def _held(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7) & 1).astype(bool)


def _join_adjacent(place: np.ndarray, phrase: np.ndarray):
    """Merge-join occurrences with those one place further on.

    Returns the place, key and first part of every phrase longer by a word.
    """
    at = np.flatnonzero(place[1:] == place[:-1] + 1)
    return place[at], ta.gram_hashes(phrase, 2)[at], phrase[at]


def _count_longer(read: Reader):
    """Count the phrases that are a word longer than those read."""
    def counted(parts):
        phrase, head = map(np.concatenate, zip(*parts, strict=True))
        phrase, first, count = np.unique(phrase, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [ta.as_longs(phrase), ta.as_longs(head[first]), pa.array(count)],
            names=["phrase", "head", "n"])

    def run(batches):
        parts, size = [], 0
        for batch in batches:
            for relation in read(batch):
                parts.append(_join_adjacent(*relation)[1:])
                size += len(parts[-1][0])
                if size >= BUFFER:
                    yield counted(parts)
                    parts, size = [], 0
        if size:
            yield counted(parts)
    return run


def _keep_longer(read: Reader, frequent: bytes):
    """The relation of frequent phrases that are a word longer than those read."""
    def run(batches):
        held = np.frombuffer(frequent, np.uint8)
        for batch in batches:
            for relation in read(batch):
                place, phrase, _ = _join_adjacent(*relation)
                keep = np.flatnonzero(_held(held, phrase))
                if len(keep):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([place[keep].astype(np.int32)], pa.list_(pa.int32())),
                         ta.list_column(phrase[keep], np.array([len(keep)]))],
                        names=["place", "phrase"])
    return run


def _add_tails(batches):
    """Tell the last part of every phrase from its key and its first part."""
    for batch in batches:
        phrase, head = (batch.column(name).to_numpy().view(np.uint64)
                        for name in ("phrase", "head"))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, ta.as_longs(ta.second_of_pairs(phrase, head))],
            names=[*batch.schema.names, "tail"])


def _bitmap(phrases: DataFrame) -> bytes:
    """Which of CLASSES key classes occur; never larger than that many bits."""
    bits = F.col("phrase").bitwiseAND(CLASSES - 1) + 1
    bitmap = bytearray(CLASSES // 8)
    for row in (phrases.groupBy(F.bitmap_bucket_number(bits).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bits)).alias("held"))
                .toLocalIterator()):
        start = (row.part - 1) * len(row.held)
        bitmap[start:start + len(row.held)] = row.held
    return bytes(bitmap)


def frequent_phrases(docs: DataFrame, most_words: int = MOST_WORDS,
                     least_count: int = LEAST_COUNT) -> DataFrame:
    """Phrases of up to ``most_words`` words that occur ``least_count`` times or more.

    ``docs`` needs text and lang; other columns are ignored.  Words are lower-cased in
    A-Z; phrases end at punctuation marks and line breaks.  Every language is counted on
    its own, documents without one as ``und``.  Null and empty texts have no words.

    Returns lang, phrase (a 64-bit key), words (their number), text, count,
    ``heads`` and ``tails`` (counts of the phrase's first and last 1, 2, ... words, itself
    included), head and tail (keys of the phrase without its last or first word) and
    lang_words (all words of the language).
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))
    words = stored(texts.mapInArrow(_count_words, "lang string, phrase long, word string, n long")
                   .groupBy("lang", "phrase", "word").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("lang_words"))
    own = F.array("n")
    level = stored(words.where(F.col("n") >= least_count).join(totals, "lang").select(
        "lang", "phrase", F.lit(1).alias("words"), F.col("word").alias("text"),
        F.col("n").alias("count"), own.alias("heads"), own.alias("tails"),
        F.lit(None).cast("long").alias("head"), F.lit(None).cast("long").alias("tail"),
        "lang_words"), "phrases")
    found, relation = level, texts.select("text", "lang_key")
    read = _of_texts(np.frombuffer(_bitmap(level), np.uint8))
    for length in range(2, most_words + 1):
        counts = stored(
            relation.mapInArrow(_count_longer(read), "phrase long, head long, n long")
            .groupBy("phrase", "head").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
            .mapInArrow(_add_tails, "phrase long, head long, n long, tail long"), "phrase-counts")
        if length < most_words:
            relation = stored(relation.mapInArrow(_keep_longer(read, _bitmap(counts)),
                                                  "place array<int>, phrase array<long>"),
                              "phrase-places")
            read = _of_relation
        first = level.select("lang", "lang_words", F.col("phrase").alias("head"),
                             F.col("text").alias("start"), "heads")
        last = level.select(F.col("phrase").alias("tail"), F.col("text").alias("end"), "tails")
        level = stored(
            counts.join(first, "head").join(last, "tail")
            .select("lang", "phrase", F.lit(length).alias("words"),
                    F.concat_ws(" ", "start", F.substring_index("end", " ", -1)).alias("text"),
                    F.col("n").alias("count"), F.concat("heads", own).alias("heads"),
                    F.concat("tails", own).alias("tails"), "head", "tail", "lang_words"),
            "phrases")
        found = found.unionByName(level)
    return found


def collocations(docs: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of every language by how much their words belong together.

    A phrase is cut in two where its parts, counted on their own, speak most against it:
    the score is SCALE * a / (l + r), rounded down, for a phrase that occurs a times and
    parts that occur l and r times; of equal scores the earliest cut counts.  Phrases that
    mostly occur inside a longer frequent phrase are left out.

    ``docs`` needs text and lang; see ``frequent_phrases``.  Returns lang, rank (from 1; by
    score, then a, both falling, then phrase), phrase, a, l, r, n (words of the language)
    and score.  Without frequent phrases the result is empty.
    """
    phrases = frequent_phrases(docs, least_count=least_count)
    longer = phrases.where("words > 2")
    inside = (longer.select(F.col("head").alias("phrase"), "words", "count")
              .unionByName(longer.select(F.col("tail").alias("phrase"), "words", "count"))
              # A phrase of two words more occurs no more often than the one between.
              .groupBy("phrase", (F.col("words") - 1).alias("words"))
              .agg(F.max("count").alias("covered")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    exact = "decimal(25, 0)"
    return (phrases.where("words > 1").join(inside, ["phrase", "words"], "left")
            .where(F.col("covered").isNull() | (F.col("covered").cast(exact) * 100
                                                < F.col("count").cast(exact) * COVER_PERCENT))
            .withColumn("cut", F.expr(WEAKEST_CUT))
            .select("lang", F.col("text").alias("phrase"), F.col("count").alias("a"), "cut.l",
                    "cut.r", F.col("lang_words").alias("n"), "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases in ``documents`` whose words belong together."""
    return collocations(read_table(spark, data_dir, "documents"))
