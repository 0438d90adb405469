"""Near-duplicate documents by MinHash with one permutation.

Every document's word shingles are hashed once.  The hash space is cut into bins
and the smallest hash of each bin is the signature; an empty bin borrows from a
filled one chosen by a fixed random order of its own, which keeps estimates
unbiased for short texts too.  Signatures are cut into bands, and equal bands put
documents into a bucket.

Within a bucket only a star is compared: every member with one centre, so a
bucket of n texts costs n comparisons, not n².  Links are confirmed on the full
shingle sets.  Members of a bucket that are still unconnected afterwards are
compared in a second pass, between different components only, so no link inside
a bucket is lost.  Small buckets list those pairs; large ones are compared block by
block inside tasks, which return only what connects components.  Equal shingle sets are one entry throughout.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import text_arrays as ta
from tidewater.llm.components import connected_components
from tidewater.llm.named_documents import join_named, out_of_the_way
from tidewater.llm.store import read_table, stored

BINS = 256
BAND_ROWS = 6
BANDS = 21
LISTED_PAIRS = 64     # larger buckets are compared in blocks, not as listed pairs
BLOCK_SETS = 512
COLUMNS = 1 << 14
# Documents are picked for a second reading by a bitmap of this many id classes.
ID_CLASSES = 1 << 26
# Two sets at the least similarity differ in about (1 - similarity) / 2 of the
# sketch bits; this many standard deviations more are let through.
SKETCH_DEVIATIONS = 6

_LOWER = ta.lower_ascii()
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
_BIN_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(56)
# For each bin, the order in which it tries the other bins when it is empty.
_BORROW_ORDER = np.random.default_rng(17).random((BINS, BINS))


def shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a batch, in order.

    A text with fewer than ``words`` words has its whole word sequence as one
    shingle; a text without words, or null, has none.
    """
    for chunk in ta.text_chunks(batch, "text"):
        data, offsets = ta.text_bytes(chunk.column("text"))
        found = ta.find_words(data, offsets, _NOT_SPACE, _LOWER)
        grams = ta.gram_hashes(found.hashes, words)
        for start, end in zip(found.rows[:-1].tolist(), found.rows[1:].tolist(), strict=True):
            if end - start >= words:
                hashes = np.sort(grams[start:end - words + 1])
                keep = np.ones(len(hashes), bool)
                np.not_equal(hashes[1:], hashes[:-1], out=keep[1:])
                yield hashes[keep]
            elif end > start:
                yield ta.gram_hashes(found.hashes[start:end], end - start)
            else:
                yield np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash per bin of a sorted, non-empty set, empty bins filled by borrowing."""
    first = np.searchsorted(shingles, _BIN_EDGES)
    lowest = shingles[np.minimum(first, len(shingles) - 1)]
    filled = (first < len(shingles)) & ((lowest >> np.uint64(56)) == np.arange(BINS))
    donors = np.flatnonzero(filled)
    if len(donors) < BINS:
        empty = np.flatnonzero(~filled)
        lowest[empty] = lowest[donors[_BORROW_ORDER[np.ix_(empty, donors)].argmin(axis=1)]]
    return lowest


def _band_hashes(lowest: np.ndarray) -> np.ndarray:
    rows = lowest[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    hashes = np.arange(BANDS, dtype=np.uint64)
    for step in range(BAND_ROWS):
        hashes = ta.mix(hashes ^ rows[:, step])
    return hashes


_SIGNED = ("doc_id long, n_shingles long, set_a long, set_b long, "
           "sketch array<long>, bands array<long>")


def _sign(words: int):
    def run(batches):
        for batch in batches:
            sizes, totals, sketches, bands = [], [], [], []
            for shingles in shingle_sets(batch, words):
                sizes.append(len(shingles))
                totals.append((np.add.reduce(shingles), np.add.reduce(ta.mix(shingles))))
                if len(shingles):
                    lowest = signature(shingles)
                    sketches.append(np.packbits((ta.mix(lowest) & np.uint64(1)).astype(bool))
                                    .view(np.uint64))
                    bands.append(_band_hashes(lowest))
            has = np.array(sizes, np.int64) > 0
            sums = np.array(totals, np.uint64).reshape(-1, 2)
            none = np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                ta.as_longs(sums[:, 0].copy()), ta.as_longs(sums[:, 1].copy()),
                ta.list_column(np.concatenate(sketches or [none]), has * (BINS // 64)),
                ta.list_column(np.concatenate(bands or [none]), has * BANDS),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"])
    return run


def _id_class() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(ID_CLASSES))


def _id_bitmap(ids: DataFrame) -> bytes:
    """Which id classes occur among ``ids``: at most ID_CLASSES bits, summed up by Spark."""
    place = _id_class() + 1
    held = bytearray(ID_CLASSES // 8)
    for row in (ids.groupBy(F.bitmap_bucket_number(place).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
                .toLocalIterator()):
        start = (row.part - 1) * len(row.bits)
        held[start:start + len(row.bits)] = row.bits
    return bytes(held)


def _hash_sets(words: int, bitmap: bytes):
    """Shingle sets of the documents whose id class is in the bitmap."""
    def run(batches):
        held = np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            place = batch.column("id_class").to_numpy()
            batch = batch.filter(pa.array((held[place >> 3] >> (place & 7) & 1).astype(bool)))
            sets = list(shingle_sets(batch, words))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()),
                ta.list_column(np.concatenate(sets or [np.empty(0, np.uint64)]),
                               np.array([len(s) for s in sets], np.int64)),
            ], names=["doc_id", "shingles"])
    return run


def _similar(percent: int):
    """Keep the pairs whose shingle sets are similar enough."""
    def run(batches):
        for batch in batches:
            sides = []
            for name in ("left", "right"):
                column = batch.column(name)
                sides.append((column.flatten().to_numpy(zero_copy_only=False),
                              np.concatenate([[0], np.cumsum(column.value_lengths()
                                              .to_numpy(zero_copy_only=False))]).astype(int)))
            (left, left_at), (right, right_at) = sides
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                both = np.concatenate([left[left_at[i]:left_at[i + 1]],
                                       right[right_at[i]:right_at[i + 1]]])
                total = len(both)
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = 100 * shared >= percent * (total - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _component_links(sets: list[np.ndarray], components: np.ndarray,
                     percent: int) -> list[tuple[int, int]]:
    """One pair of similar sets for every two components that have any, by position."""
    names, sizes = np.unique(components, return_counts=True)
    few = np.flatnonzero(components != names[np.argmax(sizes)])
    lengths = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), lengths)
    shared = np.zeros((len(few), len(sets)), np.float32)
    for start in range(0, len(values) if len(few) else 0, COLUMNS):
        here = (column >= start) & (column < start + COLUMNS)
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[row[here], column[here] - start] = 1
        shared += table[few] @ table.T
    total = lengths[few][:, None] + lengths[None, :] - shared
    left, right = np.nonzero((100 * shared >= percent * total)
                             & (components[few][:, None] != components[None, :]))
    left = few[left]
    _, first = np.unique(np.stack([components[left], components[right]]), axis=1, return_index=True)
    return [(int(left[i]), int(right[i])) for i in first]


def _link_blocks(percent: int):
    """Links between the components of each block pair, which arrive sorted."""
    def run(batches):
        rows = ((key, doc, component, shingles.values.to_numpy()) for batch in batches
                for key, doc, component, shingles in zip(
                    zip(*(batch.column(c).to_pylist() for c in ("bucket", "low", "high")),
                        strict=True),
                    batch.column("id").to_pylist(), batch.column("component").to_pylist(),
                    batch.column("shingles"), strict=True))
        for _, group in itertools.groupby(rows, key=lambda row: row[0]):
            _, ids, components, sets = zip(*group, strict=True)
            links = [(ids[i], ids[j]) for i, j in
                     _component_links(list(sets), np.array(components), percent)]
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(side, pa.int64()) for side in zip(*links, strict=True)],
                    names=["a", "b"])
    return run


def _sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents in ``ids`` (doc_id, distinct).

    The texts are read again, but only the sets that are asked for move.
    """
    ids = stored(ids, "near-named")
    return stored(docs.select("doc_id", "text", _id_class().alias("id_class"))
                  .mapInArrow(_hash_sets(words, _id_bitmap(ids)),
                              "doc_id long, shingles array<long>")
                  .join(ids, "doc_id", "left_semi"), "near-sets")


def confirmed_links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose full shingle sets are similar enough."""
    pairs = stored(pairs.select("a", "b").distinct(), "near-pairs")
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(),
                    words)
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
                  .mapInArrow(_similar(percent), "a long, b long"), "near-links")


def links_in_large_buckets(docs: DataFrame, members: DataFrame, words: int,
                           percent: int) -> DataFrame:
    """Links between components of buckets that are too large to list their pairs.

    ``members`` has bucket, id, component and members (the bucket's size).  A
    bucket is dealt into blocks; every two blocks are compared in one task as a
    matrix product, which returns one link per pair of components.
    """
    sets = _sets_of(docs, members.select(F.col("id").alias("doc_id")).distinct(), words)
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return stored(
        members.withColumn("blocks", blocks).withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", "id", "component", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"))
        .join(sets.withColumnRenamed("doc_id", "id"), "id")
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_link_blocks(percent), "a long, b long"), "near-block-links")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Two documents are linked when 100 * shared shingles >= ``percent`` * all
    shingles of both.  Returns one row per document: doc_id, n_shingles,
    component_id (the smallest doc_id reachable by links, itself included) and
    kept (whether the document is that one).  Null, empty and blank texts have
    no shingles and stand alone.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_sign(words), _SIGNED), "near-signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    firsts = stored(signed.where("n_shingles > 0").groupBy(*same_set)
                    .agg(F.min("doc_id").alias("first")), "near-firsts")
    distinct = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = stored(distinct.select(
        F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"),
        F.col("n_shingles").cast("int").alias("n")), "near-buckets")

    # The centre is drawn by a hash that differs from bucket to bucket, so the
    # stars of several buckets overlap and hold a large group together.
    centres = stored(members.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("bucket", "id").alias("draw"), "id", "n")).alias("centre"),
        F.count("*").alias("members")).where("members > 1")
        .select("bucket", F.col("centre.id").alias("centre"), F.col("centre.n").alias("centre_n")),
        "near-centres")
    sizes_fit = f"100 * least(n, centre_n) >= {percent} * greatest(n, centre_n)"
    shared = stored(members.join(centres, "bucket"), "near-shared")
    star = (shared.where(f"id != centre AND {sizes_fit}")
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")))
    links = confirmed_links(docs, star, words, percent)
    groups = connected_components(links)

    # Second pass: buckets whose members still lie in different components.
    placed = (shared.join(groups, F.col("id") == F.col("node"), "left")
              .select("bucket", "id", "n", F.coalesce("component", "id").alias("component")))
    open_buckets = stored(placed.groupBy("bucket")
                          .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                               F.count("*").alias("members"))
                          .where("low < high").select("bucket", "members"), "near-open-buckets")
    open_members = placed.join(open_buckets, "bucket")
    large = links_in_large_buckets(docs, open_members.where(f"members > {LISTED_PAIRS}"),
                                   words, percent)
    sketches = distinct.select(F.col("doc_id").alias("id"), "sketch")
    open_members = stored(open_members.where(f"members <= {LISTED_PAIRS}").join(sketches, "id"),
                          "near-open")
    differing = " + ".join(f"bit_count(l.sketch[{i}] ^ r.sketch[{i}])" for i in range(BINS // 64))
    share = (100 - percent) / 200
    most = BINS * share + SKETCH_DEVIATIONS * (BINS * share * (1 - share)) ** 0.5
    across = (open_members.alias("l").join(open_members.alias("r"), F.expr(
        "l.bucket = r.bucket AND l.component < r.component"
        f" AND 100 * least(l.n, r.n) >= {percent} * greatest(l.n, r.n)"
        f" AND (least(l.n, r.n) < {BINS // 4} OR {differing} <= {most:.0f})"))
        .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"))
        .distinct().join(stored(star.distinct(), "near-stars"), ["a", "b"], "left_anti"))
    more = confirmed_links(docs, across, words, percent).unionByName(large)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    placed_sets = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "first").alias("component"))
    return (signed.select("doc_id", *same_set)
            .join(stored(placed_sets, "near-groups"), same_set, "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group (that of smallest doc_id).

    Equal rows of one doc_id count as one document.
    """
    named = stored(near_duplicate_groups(docs, words, percent).groupBy(F.col("doc_id").alias("_id"))
                   .agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows"))
                   .where("NOT _kept OR _rows > 1"), "near-copies")
    docs, columns = out_of_the_way(docs, "doc_id")
    same = F.col("doc_id") == F.col("_id")
    left = join_named(docs, named, same, "left_anti")
    repeated = named.where("_kept")
    if not repeated.isEmpty():
        left = left.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates())
    return left.select(*columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, similarity 0.85."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=85)
