"""Ties, overlapping repeats, very long texts, repeated rows and clashing column names.

All texts, labels and vectors are made up for the tests.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import (decontamination, line_runs, mixing, near_duplicates, neighbours,
                           toxicity)


def test_equally_near_vectors_are_ordered_by_id(spark):
    draw = random.Random(4)
    rows = [(i, [float(draw.randint(-1, 1)) for _ in range(5)]) for i in range(900)]
    found = neighbours.nearest_neighbours(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
        F.col("vec_id") % 30 == 0, count=7, factor=1.0).orderBy("query_id", "rank").collect()
    usable = {i: np.array(v) for i, v in rows if any(v)}
    expected = []
    for query in (i for i in usable if i % 30 == 0):
        best = sorted((-float(v @ usable[query]), i) for i, v in usable.items() if i != query)[:7]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_first_copy_of_an_overlapping_run_stays_whole(spark):
    line = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "\n".join([line] * 8)), (2, "\n".join(["x", *[line] * 5]))],
                                 "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(docs).collect()}
    assert left == {1: "\n".join([line] * 5), 2: "x"}


def test_line_runs_equal_brute_force(spark):
    draw = random.Random(8)
    lines = [" ".join([letter] * words) for letter, words in (("a", 3), ("b", 9), ("c", 4), ("d", 1))]
    texts = [[draw.choice(lines) for _ in range(draw.randint(0, 14))] for _ in range(25)]
    first, cut = {}, {i: set() for i in range(len(texts))}
    for doc, text in enumerate(texts):
        for start in range(len(text)):
            sizes = itertools.accumulate(len(line.split()) for line in text[start:])
            end = next((start + n for n, size in enumerate(sizes, 1) if size >= 20), None)
            if end is None:
                continue
            home, stop = first.setdefault(tuple(text[start:end]), (doc, end))
            if (home, stop) != (doc, end):
                cut[doc].update(range(max(start, stop) if home == doc else start, end))
    docs = spark.createDataFrame([(i, "\n".join(text)) for i, text in enumerate(texts)],
                                 "doc_id long, text string")
    found = line_runs.drop_repeated_runs(docs, least_words=20).collect()
    assert {r.doc_id: r.text for r in found} == {
        i: "\n".join(line for at, line in enumerate(text) if at not in cut[i])
        for i, text in enumerate(texts)}


def test_many_moderate_passages_count_in_a_very_long_text():
    scores = np.zeros(1)
    # Clean text reaches a sum of 5 twenty times in a million words.
    rarity = np.interp(np.arange(0, 100, toxicity.SUM_STEP), [0, 5, 100],
                       [np.log(10), np.log(50_000), np.log(50_000) + 95])
    model = toxicity.ToxicityModel(scores, 1.0, rarity)
    usual = np.concatenate([np.full(20, 5.0), np.full(99_980, 0.01)])
    assert model.evidence(usual, 1_000_000) < 0
    assert model.evidence(np.full(1000, 5.0), 1_000_000) == 60
    assert model.evidence(np.full(200, 5.0), 1_000_000) > 20


def test_two_fits_on_the_same_texts_agree(spark):
    words = ["calm", "river", "stone", "winter", "nasty", "vile"]
    texts = [(i, " ".join(random.Random(i % 40).choices(words[:4 + 2 * (i % 2)], k=30)))
             for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    one, two = (toxicity.fit_toxicity(docs.repartition(parts), labels) for parts in (2, 5))
    assert np.array_equal(one.scores, two.scores) and np.array_equal(one.rarity, two.rarity)


def test_filters_take_repeated_rows_and_columns_named_as_their_own(spark):
    copy = " ".join(f"word{n}" for n in range(40))
    rows = [(1, copy), (1, copy), (2, copy), (3, "a short text"), (3, "a short text"), (4, None)]
    names = ["_id", "_kept", "_part", "target", "share", "last", "whole", "source_size"]
    docs = spark.createDataFrame([(i, text, "s", *range(len(names))) for i, text in rows],
                                 "doc_id long, text string, source string, "
                                 + ", ".join(f"{name} int" for name in names))
    items = spark.createDataFrame([(1, "nothing in common")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    kept = near_duplicates.keep_one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    for result in (kept, decontamination.drop_contaminated(docs, items),
                   toxicity.drop_toxic(docs, labels),
                   line_runs.drop_repeated_runs(docs).drop("removed_lines"),
                   mixing.mix_sources(docs).drop("copies")):
        assert result.columns == docs.columns
        assert result.first()[3:] == tuple(range(len(names)))
