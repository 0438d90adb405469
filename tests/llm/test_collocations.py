"""Collocations against plain counting, on texts made up for the tests."""

from __future__ import annotations

import collections
import random
import re

from tidewater.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase string, n long, words int"


def expected(rows, top, least):
    counts, total = collections.Counter(), collections.Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        folded = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", folded):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p))
               for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1
               and 100 * a >= 80 * counts[(p[0], *p[i:j])]}
    found = collections.defaultdict(list)
    for p, a in frequent.items():
        if p not in covered:
            cuts = [(counts[p[:k]], counts[(p[0], *p[k:])]) for k in range(2, len(p))]
            score, _, (left, right) = min((2_000_000 * a // sum(cut), k, cut)
                                          for k, cut in enumerate(cuts))
            found[p[0]].append((-score, -a, " ".join(p[1:]).encode("utf-8"), left, right))
    return [(lang, rank, phrase.decode("utf-8"), -a, left, right, total[lang], -score)
            for lang, rows in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]


def test_collocations_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BUFFER", 50)
    draw = random.Random(5)
    vocabulary = ["New", "york", "é", "É", "of", "the", "a", "zu m", "x-y", "𝄞"]
    rows = [(i, "".join(draw.choice(vocabulary) + draw.choice([" "] * 9 + ["\t", ". ", ",", "\n"])
                        for _ in range(draw.randint(0, 90))), draw.choice(["en", "fr", None, "und"]),
             "x", i, i) for i in range(120)]
    rows += [(200, None, "en", "x", 1, 1), (201, "", None, "x", 1, 1), (202, "a " * 4000, "fr", "x", 1, 1),
             (203, " .,;", "de", "x", 1, 1), *[(204, "One two three four five", "en", "x", 1, 1)] * 12]
    got = collocations.collocations(spark.createDataFrame(rows, DOCS).repartition(3), 60, 8)
    want = expected(rows, 60, 8)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == sorted(want)


def test_counts_beyond_64_bits_stay_exact(spark):
    huge = 3 * 10 ** 18
    cut = spark.createDataFrame([(huge, 3, [huge + 9, huge + 1, huge], [huge + 5, huge + 2, huge])],
                                "count long, words int, heads array<long>, tails array<long>"
                                ).selectExpr(f"{collocations.WEAKEST_CUT} AS cut").first().cut
    assert tuple(cut) == (2_000_000 * huge // (2 * huge + 11), 1, huge + 9, huge + 2)


def test_no_documents_give_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []
