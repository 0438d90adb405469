"""Cut out passages of words that occur more than once in the corpus.

Seeds are winnowed: of the word grams in a window the one with the smallest hash is
its seed, so equal windows have equal seeds.  Consecutive windows with one seed form a
seed match of bounded length.  Documents are joined on their seeds; a seed that occurs
once is done, and whole seed matches that equal another one are repeats throughout.

The others, around the borders of copied passages, are extended from the seed word by
word in both directions.  All matches of a seed are extended together: those that still
agree share a hash, so the work follows their number and not that of their pairs.  What
is shared over a whole window or more is kept; overlapping finds join into maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import text_arrays as ta
from tidewater.llm.named_documents import join_named
from tidewater.llm.spans import spans_by_document, united
from tidewater.llm.store import read_table, stored

WINDOW = 35              # words that a repeat has at least
GRAM = 8                 # words of a seed
MATCHES = 1 << 16        # seed matches that a task extends at once

_SAME = np.arange(256, dtype=np.uint8)
_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False


def _seed_matches(words: ta.Words, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Seed matches as (text, first window, last window, seed hash, place of the seed).

    Of equal smallest grams the first is the seed, so its place in a window depends on
    the window alone.
    """
    seeds = ta.gram_hashes(words.hashes, gram)
    span = window - gram + 1
    if len(seeds) < span:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    lowest = ta.window_minimum(seeds, span)
    start = np.arange(len(lowest))
    # The next place of its hash at or after a window's start is the first minimum.
    chosen = np.flatnonzero(ta.winnowed(seeds, span))
    values, number = np.unique(seeds[chosen], return_inverse=True)
    places = np.sort(number * len(seeds) + chosen)
    wanted = np.searchsorted(values, lowest) * len(seeds) + start
    seed = places[np.searchsorted(places, wanted)] % len(seeds)

    text = np.searchsorted(words.rows, start, side="right") - 1
    inside = start + window <= words.rows[text + 1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    return text[first], first, np.flatnonzero(ends), lowest[first], seed[first]


def _find_seeds(window: int, gram: int):
    """Seed matches of every text, with a hash of all their words."""
    def run(batches):
        for batch in batches:
            for chunk in ta.text_chunks(batch, "text"):
                words = ta.find_words(*ta.text_bytes(chunk.column("text")), _WORD, _SAME)
                text, first, last, seed, place = _seed_matches(words, window, gram)
                edge = ta.gram_hashes(words.hashes, window)
                # The first and the last window overlap, so together they tell all words.
                content = ta.mix(edge[first] ^ ta.mix(edge[last] + (last - first).astype(np.uint64)))
                start = words.rows[text]
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id").take(pa.array(text)),
                     *(pa.array((at - start).astype(np.int32)) for at in (first, last, place)),
                     ta.as_longs(seed), ta.as_longs(content)],
                    names=["key", "first", "last", "place", "seed", "content"])
    return run


def _read_surroundings(window: int):
    """The words of the listed seed matches of every text."""
    def run(batches):
        for batch in batches:
            for chunk in ta.text_chunks(batch, "text"):
                words = ta.find_words(*ta.text_bytes(chunk.column("text")), _WORD, _SAME)
                listed = chunk.column("matches")
                match = listed.flatten()
                text = np.repeat(np.arange(chunk.num_rows), listed.value_lengths().to_numpy())
                first, last = (match.field(name).to_numpy() for name in ("first", "last"))
                length = last - first + window
                begin = words.rows[text] + first
                at = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
                yield pa.RecordBatch.from_arrays(
                    [match.field("seed"), match.field("block"), match.field("many"),
                     chunk.column("doc_id").take(pa.array(text)), match.field("first"),
                     match.field("last"), match.field("place"),
                     ta.list_column(words.hashes[at], length)],
                    names=["seed", "block", "many", "key", "first", "last", "place", "words"])
    return run


def extended(seed: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray,
             words: np.ndarray, begin: np.ndarray, window: int, gram: int):
    """Extend seed matches together and name every window around a seed.

    The words of match i begin at ``words[begin[i]]``.  Returns the match, start and name
    of all windows; two have one name exactly if they agree in the seed and in every
    word that it was extended by.
    """
    side = window - gram
    centre = begin + place - first
    end = len(words) - 1
    before, after = [seed], [seed]
    for step in range(side):
        back = words[np.clip(centre - 1 - step, 0, end)]
        ahead = words[np.clip(centre + gram + step, 0, end)]
        before.append(ta.mix(before[-1] + back))
        after.append(ta.mix(after[-1] + ahead))
    match, start, name = [], [], []
    for back in range(side + 1):
        inside = np.flatnonzero((place - back >= first) & (place - back <= last))
        match.append(inside)
        start.append(place[inside] - back)
        name.append(ta.mix(before[back][inside] ^ ta.mix(after[side - back][inside]
                                                         + np.uint64(back))))
    return tuple(map(np.concatenate, (match, start, name)))


def _whole_seeds(batches, size: int) -> Iterator[pa.Table]:
    """Rows sorted by seed and block in tables of about ``size``, no seed's block cut in two."""
    waiting, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        rows += batch.num_rows
        if rows < size:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        seed, block = (table.column(name).to_numpy() for name in ("seed", "block"))
        other = np.flatnonzero((seed != seed[-1]) | (block != block[-1]))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield table.slice(0, cut)
        waiting, rows = table.slice(cut).to_batches(), table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _extend_matches(window: int, gram: int, size: int):
    """Spans of windows that occur twice among the matches of a seed.

    Where a seed has several blocks, one row for each different window also goes out with
    its name, to be compared between blocks.
    """
    def run(batches):
        for table in _whole_seeds(batches, size):
            seed, block, many, key, first, last, place = (
                table.column(name).to_numpy()
                for name in ("seed", "block", "many", "key", "first", "last", "place"))
            lists = table.column("words").combine_chunks()
            begin = lists.offsets.to_numpy()[:-1].astype(np.int64)
            words = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
            match, start, name = extended(seed.view(np.uint64), place, first, last, words, begin,
                                          window, gram)
            # Blocks of one seed are told apart here, also where they meet in a task.
            _, one, kind, count = np.unique(
                ta.mix(name + block[match].astype(np.uint64)), return_index=True, return_inverse=True,
                return_counts=True)
            twice = np.flatnonzero(count[kind] > 1)
            twice = twice[np.lexsort((start[twice], match[twice]))]
            spans = united(match[twice], start[twice], start[twice] + window)
            yield _rows(key[spans[0]], spans[1], spans[2], None)
            one = one[many[match[one]]]
            yield _rows(key[match[one]], start[one], start[one] + window, ta.as_longs(name[one]))
    return run


def _rows(key: np.ndarray, start: np.ndarray, end: np.ndarray, name: pa.Array | None):
    return pa.RecordBatch.from_arrays(
        [pa.array(key), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
         pa.nulls(len(key), pa.int64()) if name is None else name],
        names=["doc_id", "start", "end", "name"])


def shared_passages(keyed: DataFrame, window: int = WINDOW) -> DataFrame:
    """Maximal runs of ``window`` words or more whose every window occurs more than once.

    ``keyed`` has text and doc_id, a long that equal rows share and no others.  Returns
    _id and spans, an array of word positions (start, end) in order; documents without
    such runs are left out.
    """
    gram = min(GRAM, window)
    at = ["first", "last", "place"]
    seeds = stored(keyed.mapInArrow(
        _find_seeds(window, gram),
        "key long, first int, last int, place int, seed long, content long"), "passage-seeds")
    # Stored, so that the join can split a seed that very many documents share.
    repeated = stored(seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1")
                      .select("seed"), "passage-repeated")
    matches = stored(seeds.join(repeated, "seed"), "passage-matches")
    contents = stored(matches.groupBy("seed", "content")
                      .agg(F.count("*").alias("n"), F.min(F.struct("key", *at)).alias("at")),
                      "passage-contents")
    copies = (matches.join(contents.where("n > 1").select("seed", "content"), ["seed", "content"])
              .select(F.col("key").alias("doc_id"), F.col("first").alias("start"),
                      (F.col("last") + window).alias("end")))

    # What is left differs within a seed.  A seed with very many matches is dealt out.
    differing = contents.groupBy("seed").agg(F.count("*").alias("matches")).where("matches > 1")
    blocks = F.ceil(F.col("matches") / MATCHES)
    borders = (contents.join(differing, "seed").select("at.*", "seed", blocks.alias("blocks"))
               .withColumn("block", F.pmod(F.xxhash64("key", "first"), "blocks").cast("int"))
               .groupBy(F.col("key").alias("_id"))
               .agg(F.collect_list(F.struct("seed", "block", (F.col("blocks") > 1).alias("many"),
                                            *at)).alias("matches")))
    surrounded = (join_named(keyed, stored(borders, "passage-borders"),
                             F.col("doc_id") == F.col("_id"), "left")
                  .where("matches IS NOT NULL").select("doc_id", "text", "matches")
                  .mapInArrow(_read_surroundings(window), "seed long, block int, many boolean, "
                              "key long, first int, last int, place int, words array<long>"))
    extensions = stored(surrounded.repartition("seed", "block")
                        .sortWithinPartitions("seed", "block")
                        .mapInArrow(_extend_matches(window, gram, MATCHES),
                                    "doc_id long, start int, end int, name long"),
                        "passage-extensions")
    between = extensions.where("name IS NOT NULL")
    several = between.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    return spans_by_document(
        copies.unionByName(extensions.where("name IS NULL").drop("name"))
        .unionByName(between.join(several, "name").drop("name")))


def _cut(batches):
    """Drop the words in spans and join the others by single spaces."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            words = (text.as_py() or "").encode("utf-8").split()
            kept, at = [], 0
            for span in spans.as_py() or ():
                kept += words[at:span["start"]]
                at = max(at, span["end"])
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        counts, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"])


def without_shared_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is left of every document without passages that occur more than once.

    Words are separated by ASCII white space.  A word goes if any ``window`` consecutive
    words over it also start elsewhere, in another document or in the same one; no copy
    stays, the first one included.  ``docs`` needs doc_id and text; other columns are
    ignored.  Repeated rows are copies of each other.

    Returns doc_id, n_words, n_removed and kept, the words left, joined by single spaces.
    Null texts have no words; texts of fewer than ``window`` words lose nothing.
    """
    # The key tells apart different texts under one doc_id.
    keyed = docs.select(F.col("doc_id").alias("document"), "text",
                        F.xxhash64("doc_id", "text").alias("doc_id"))
    spans = stored(shared_passages(keyed.select("doc_id", "text"), window), "passage-spans")
    return (join_named(keyed, spans, F.col("doc_id") == F.col("_id"), "left")
            .select("document", "text", "spans")
            .mapInArrow(_cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, "
                        "n_removed long, kept string"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that ``documents`` keep without shared passages, as a digest."""
    return (without_shared_passages(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
