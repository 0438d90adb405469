"""Cut out text that repeats byte for byte, whatever its borders.

A string of LEAST bytes belongs to the smallest hash among the 36-byte grams in
it, so equal strings belong to equal hashes.  Consecutive strings with one owner
form a stretch.  Most stretches occur once and are done; whole copies of an earlier
stretch are removed outright.

What is left are stretches that share an owner but differ, around the ends of
copied passages.  Those of one owner get an enhanced suffix array: their suffixes in
order, with the length of the prefix that neighbours share.  A stack scan of those
lengths gives the tree of common-prefix intervals.  An interval whose occurrences
follow different bytes cannot be extended to the left either: it is a maximal
repeat, and all its occurrences but the earliest are removed.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import text_arrays as ta
from tidewater.llm.spans import spans_by_document, united
from tidewater.llm.store import read_table, stored

LEAST = 100                  # bytes that a repeat has at least
GRAM = 36
WINDOW = LEAST - GRAM + 1    # grams in a string of LEAST bytes
PLACE_CLASSES = 1 << 26      # bits that pick the stretches to read again
ARRAY_STRETCHES = 2000       # owners with more different stretches are compared by Spark,
ARRAY_BYTES = 1 << 19        # and those with more bytes: a suffix takes some 400 bytes of memory
STRING_ROWS = 1 << 20        # strings that leave a task in one batch


def _shared(left: bytes, right: bytes, least: int) -> int:
    """Length of the common prefix, or 0 if it is under ``least``."""
    if left[:least] != right[:least]:
        return 0
    low, high = least, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[:middle] == right[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class SuffixArray:
    """The suffixes of some texts in order, as far as repeats of ``least`` bytes need them.

    Suffixes are compared over twice ``least`` bytes; a longer repeat comes as
    overlapping ones of that length.
    """

    def __init__(self, texts: list[bytes], least: int = LEAST):
        self.texts, self.least = texts, least
        self.suffixes = sorted((text[start:start + 2 * least], number, start)
                               for number, text in enumerate(texts)
                               for start in range(len(text) - least + 1))

    def _left(self, at: int) -> int:
        """The byte before a suffix; where its text starts, a value of its own."""
        _, number, start = self.suffixes[at]
        return self.texts[number][start - 1] if start else -2 - number

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Every maximal repeat as (length, first, end): its occurrences are
        ``suffixes[first:end]``.  Longer repeats come before those that hold them.
        """
        stack: list[list[int]] = []      # length, first suffix, the byte to the left or -1
        for at in range(len(self.suffixes)):
            shared = 0
            if at + 1 < len(self.suffixes):
                shared = _shared(self.suffixes[at][0], self.suffixes[at + 1][0], self.least)
            first, left = at, self._left(at) if stack or shared else -1
            while stack and stack[-1][0] > shared:
                length, first, inside = stack.pop()
                left = left if left == inside else -1
                if left == -1 or length == 2 * self.least:
                    yield length, first, at + 1
            if shared and stack and stack[-1][0] == shared:
                if stack[-1][2] != left:
                    stack[-1][2] = -1
            elif shared:
                stack.append([shared, first, left])


class Stretches(NamedTuple):
    text: np.ndarray        # number of the text
    first: np.ndarray       # where its first and last string of LEAST bytes start
    last: np.ndarray
    owner: np.ndarray       # smallest gram hash of each of these strings
    content: np.ndarray     # hash of all its bytes
    repeats: np.ndarray     # whether it may hold a string twice
    data: np.ndarray
    offsets: np.ndarray


def _stretches(chunk: pa.RecordBatch) -> Stretches:
    data, offsets = ta.text_bytes(chunk.column("text"))
    grams = ta.rolling_hashes(data, GRAM)
    owners = ta.window_minimum(grams, WINDOW) if len(data) >= LEAST else np.empty(0, np.uint64)
    starts = np.arange(len(owners))
    text = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + LEAST <= offsets[text + 1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (owners[1:] != owners[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    last = np.flatnonzero(ends)
    content = ta.span_hashes(data, first, last + LEAST)

    # A stretch with its owner at several places may repeat within itself.
    chosen = np.flatnonzero(ta.winnowed(grams, WINDOW))
    values, number = np.unique(grams[chosen], return_inverse=True)
    places = np.sort(number * len(grams) + chosen)
    own = np.searchsorted(values, owners[first]) * len(grams)
    repeats = (np.searchsorted(places, own + last + WINDOW)
               - np.searchsorted(places, own + first)) > 1
    return Stretches(text[first], first, last, owners[first], content, repeats, data, offsets)


def _find_stretches(batches):
    for batch in batches:
        for chunk in ta.text_chunks(batch, "text"):
            text, first, last, owner, content, repeats, _, offsets = _stretches(chunk)
            yield pa.RecordBatch.from_arrays([
                chunk.column("doc_id").cast(pa.int64()).take(pa.array(text)),
                pa.array((first - offsets[text]).astype(np.int32)),
                pa.array((last - offsets[text]).astype(np.int32)),
                ta.as_longs(owner), ta.as_longs(content), pa.array(repeats)],
                names=["doc_id", "first", "last", "owner", "content", "repeats"])


def _read_stretches(bitmap: bytes):
    """The bytes of the stretches whose place class is in the bitmap."""
    def run(batches):
        held = np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            for chunk in ta.text_chunks(batch, "text"):
                text, first, last, owner, content, _, data, offsets = _stretches(chunk)
                ids = chunk.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)[text]
                start = first - offsets[text]
                place = (content.view(np.int64) ^ ids ^ (start << 20)) & (PLACE_CLASSES - 1)
                keep = np.flatnonzero(held[place >> 3] >> (place & 7) & 1)
                whole = data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[keep]), pa.array(start[keep].astype(np.int32)),
                    ta.as_longs(owner[keep]),
                    pa.array([whole[a:b + LEAST] for a, b in
                              zip(first[keep].tolist(), last[keep].tolist(), strict=True)],
                             pa.binary())], names=["doc_id", "first", "owner", "bytes"])
    return run


def later_copies(stretches: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """Spans (doc_id, start, end) that maximal repeats of (doc_id, start, bytes) remove.

    Each occurrence is removed once, by the longest repeat in which it is not the
    earliest; so one scan is enough however deep repeats are nested.
    """
    array = SuffixArray([stretch[2] for stretch in stretches])
    waiting: list[tuple[int, int, int]] = []     # suffix, doc_id, start of those not yet removed
    reached = 0
    for length, first, end in array.maximal_repeats():
        for at in range(reached, end):
            _, number, start = array.suffixes[at]
            waiting.append((at, stretches[number][0], stretches[number][1] + start))
        reached = max(reached, end)
        inside = len(waiting)
        while inside and waiting[inside - 1][0] >= first:
            inside -= 1
        group = waiting[inside:]
        del waiting[inside:]
        earliest = min(group, key=lambda place: place[1:])
        for place in group:
            if place is not earliest:
                yield place[1], place[2], place[2] + length
        waiting.append(earliest)


def _compare_owners(batches):
    """``later_copies`` of each owner's stretches, which arrive sorted by owner."""
    rows = (row for batch in batches
            for row in zip(*(batch.column(name).to_pylist()
                             for name in ("owner", "doc_id", "first", "bytes")), strict=True))
    spans = (span for _, group in itertools.groupby(rows, key=lambda row: row[0])
             for span in later_copies([row[1:] for row in group]))
    while part := list(itertools.islice(spans, 100_000)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in
             zip(zip(*part, strict=True), (pa.int64(), pa.int32(), pa.int32()), strict=True)],
            names=["doc_id", "start", "end"])


def _strings(batches):
    """Compare the strings of LEAST bytes in a part of the stretches by their hashes.

    All but the earliest copy of a string in the part go out as spans.  The earliest goes
    out with its hash, to be compared with those of other parts.
    """
    for batch in batches:
        for chunk in ta.text_chunks(batch, "bytes"):
            data, offsets = ta.text_bytes(chunk.column("bytes"))
            hashes = ta.rolling_hashes(data, LEAST)
            start = np.arange(len(hashes))
            row = np.searchsorted(offsets, start, side="right") - 1
            keep = np.flatnonzero(start + LEAST <= offsets[row + 1])
            start, row, hashes = start[keep], row[keep], hashes[keep]
            doc = chunk.column("doc_id").to_numpy()[row]
            start = chunk.column("first").to_numpy()[row] + start - offsets[row]
            order = np.lexsort((start, doc, hashes))
            copy = np.zeros(len(order), bool)
            copy[1:] = hashes[order[1:]] == hashes[order[:-1]]
            later = order[copy]
            later = later[np.lexsort((start[later], doc[later]))]
            spans = united(doc[later], start[later], start[later] + LEAST)
            yield _places(*spans, pa.nulls(len(spans[0]), pa.int64()))
            first = order[~copy]
            for at in range(0, len(first), STRING_ROWS):
                part = first[at:at + STRING_ROWS]
                yield _places(doc[part], start[part], start[part] + LEAST,
                              ta.as_longs(hashes[part]))


def _places(doc: np.ndarray, start: np.ndarray, end: np.ndarray, string: pa.Array):
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), string],
        names=["doc_id", "start", "end", "string"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans (doc_id, start, end) covered by strings that also start earlier.

    Spans of a document may overlap or repeat.
    """
    runs = docs.mapInArrow(_find_stretches, "doc_id long, first int, last int, owner long, "
                           "content long, repeats boolean")
    by_owner = Window.partitionBy("owner")
    same = Window.partitionBy("owner", "content").orderBy("doc_id", "first")
    # One shuffle by owner serves both windows.
    marked = stored(
        runs.repartition("owner").withColumn("copy", F.row_number().over(same))
        .withColumn("different", F.count_if(F.col("copy") == 1).over(by_owner))
        .where("copy > 1 OR different > 1 OR repeats"), "text-stretches")
    copies = marked.where("copy > 1").select(
        "doc_id", F.col("first").alias("start"), (F.col("last") + LEAST).alias("end"))

    place = F.expr(f"((content ^ doc_id ^ shiftleft(bigint(first), 20)) & {PLACE_CLASSES - 1}) + 1")
    bitmap = bytearray(PLACE_CLASSES // 8)
    for row in (marked.where("copy = 1").groupBy(F.bitmap_bucket_number(place).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
                .toLocalIterator()):
        start = (row.part - 1) * len(row.bits)
        bitmap[start:start + len(row.bits)] = row.bits
    edges = stored(docs.mapInArrow(_read_stretches(bytes(bitmap)),
                                   "doc_id long, first int, owner long, bytes binary"),
                   "text-edges")
    many = stored(edges.groupBy("owner")
                  .agg(F.count("*").alias("n"), F.sum(F.length("bytes")).alias("size"))
                  .where(f"n > {ARRAY_STRETCHES} OR size > {ARRAY_BYTES}")
                  .select("owner", F.ceil(F.greatest(F.col("n") / ARRAY_STRETCHES,
                                                     F.col("size") / ARRAY_BYTES)).alias("parts")),
                  "text-owners")
    repeats = (edges.join(many, "owner", "left_anti").repartition("owner")
               .sortWithinPartitions("owner")
               .mapInArrow(_compare_owners, "doc_id long, start int, end int"))
    # A frequent owner is dealt out in parts, which settle their own copies first.
    compared = stored(
        edges.join(many, "owner")
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "first"), "parts"))
        .repartition("owner", "part").sortWithinPartitions("owner", "part")
        .select("doc_id", "first", "bytes")
        .mapInArrow(_strings, "doc_id long, start int, end int, string long"), "text-strings")
    strings = compared.where("string IS NOT NULL")
    earliest = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("earliest"),
                                             F.count("*").alias("n")).where("n > 1")
    common = (strings.join(stored(earliest, "text-earliest"), "string")
              .where(F.struct("doc_id", "start") != F.col("earliest"))
              .select("doc_id", "start", "end")
              .unionByName(compared.where("string IS NULL").drop("string")))
    return copies.unionByName(repeats).unionByName(common)


def _cut(batches):
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = (text.as_py() or "").encode("utf-8")
            kept, removed, cuts, at = hashlib.sha256(), 0, 0, 0
            reached = -1
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                start, end = span
                cuts += start > reached
                kept.update(data[at:max(start, at)])
                removed += max(0, end - max(start, reached))
                at = reached = max(reached, end)
            kept.update(data[at:])
            rows.append((len(data), removed, cuts, kept.hexdigest()))
        columns = zip(*rows, strict=True) if rows else [[], [], [], []]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns, kinds)],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def measure_repeats(docs: DataFrame) -> DataFrame:
    """What removing repeated text leaves of every document.

    ``docs`` needs doc_id (unique) and text; other columns are ignored.  A byte is
    removed if a string of LEAST bytes over it also starts earlier: in a smaller
    doc_id, or further up in the same document.  Returns doc_id, n_bytes, n_removed,
    n_spans (removed runs) and kept_sha256 of the rest.  Null is an empty text;
    texts under LEAST bytes lose nothing.
    """
    docs = docs.select("doc_id", "text")
    spans = stored(spans_by_document(repeated_spans(docs)), "text-spans")
    return (docs.join(spans, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, "
                        "n_removed long, n_spans long, kept_sha256 string"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated text in every document of ``documents``."""
    return measure_repeats(read_table(spark, data_dir, "documents"))
