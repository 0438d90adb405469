"""Shared passages against a plain search of all windows, on texts made up for the tests."""

from __future__ import annotations

import collections
import random

import pytest

from tidewater.llm import shared_passages, spans

DOCS = "doc_id long, text string, spans int, place int, key string, document string"


def expected(rows, window):
    texts = [(row[1] or "").encode("utf-8").split() for row in rows]
    count = collections.Counter(tuple(words[i:i + window]) for words in texts
                                for i in range(len(words) - window + 1))
    found = []
    for row, words in zip(rows, texts, strict=True):
        gone = {i + k for i in range(len(words) - window + 1)
                if count[tuple(words[i:i + window])] > 1 for k in range(window)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone).decode("utf-8")
        found.append((row[0], len(words), len(gone), kept))
    return sorted(found, key=str)


def texts_of(draw, vocabulary, passages, count):
    def some(low, high):
        return " ".join(draw.choices(vocabulary, k=draw.randint(low, high)))
    shared = [some(5, 60).split() for _ in range(passages)]
    for _ in range(count):
        parts = []
        for _ in range(draw.randint(0, 4)):
            passage = draw.choice(shared)
            start = draw.randint(0, len(passage) // 2)
            parts += [some(0, 20), " ".join(passage[start:start + draw.randint(1, 60)])]
        yield draw.choice([" ", "\n", "\t  "]).join(parts)


@pytest.mark.parametrize("matches, size", [(1 << 16, 400), (3, 40)])    # 3: seeds dealt out
def test_kept_words_equal_plain_search(spark, monkeypatch, matches, size):
    monkeypatch.setattr(shared_passages, "MATCHES", matches)
    monkeypatch.setattr(spans, "BLOCK", 16)
    draw = random.Random(size)
    vocabulary = [f"w{i}" for i in range(size)] + ["é", "W1", "w1,", " "]
    texts = [*texts_of(draw, vocabulary, 6, 150), None, "", " \n", "la " * 500, "la " * 34,
             "a b c " * 40, "one " + "la " * 35]
    rows = [(i, text, i, i, "x", "y") for i, text in enumerate(texts)]
    rows += [rows[3], rows[3], (3, texts[7], 1, 1, "x", "y"), (None, texts[9], 1, 1, "x", "y")]
    for window in (12, 35):
        got = shared_passages.without_shared_passages(
            spark.createDataFrame(rows, DOCS).repartition(4), window)
        assert sorted(map(tuple, got.collect()), key=str) == expected(rows, window)


def test_no_documents_share_nothing(spark):
    docs = spark.createDataFrame([], DOCS)
    assert shared_passages.without_shared_passages(docs).collect() == []
