"""Corpus operators against brute force, exact round trips and odd rows.

All texts, labels and pages are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm import (decontamination, language, line_runs, mixing, near_duplicates,
                           neighbours, repeated_text, token_counts, toxicity, warc)
from tidewater.llm.named_documents import join_named

DOCS = "doc_id long, text string, lang string, source string, spans int, owner string"


def docs_of(spark, texts, langs=None, sources=None):
    """Documents with two extra columns whose names operators also use inside."""
    rows = [(i, text, (langs or {}).get(i), (sources or {}).get(i), i, "x")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7)))
                    for _ in range(words))


ODD = [None, "", "   ", "\n\n", "é", "word", "word", "Aa " * 3000]


@pytest.mark.parametrize("listed", [near_duplicates.LISTED_PAIRS, 1])    # 1: all in blocks
def test_near_duplicates_equal_brute_force(spark, monkeypatch, listed):
    monkeypatch.setattr(near_duplicates, "LISTED_PAIRS", listed)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    base = sentence(1, 80).split()
    texts = [*ODD, *(" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 80, 8)),
             " ".join(base).upper(), sentence(2), sentence(2) + " more"]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(
        docs_of(spark, texts), words=3, percent=85).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return ({tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2
                else {tuple(words)} - {()})
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(group))
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}


def test_decontamination_finds_every_shared_window(spark):
    item, short = sentence(3, 30), "only four words here"
    words = item.split()
    texts = [*ODD, "x " + " ".join(words[4:14]) + " y", " ".join(words[4:13]),
             sentence(4) + " " + item.upper().replace(" ", ", "), "Only four; words here!"]
    items = spark.createDataFrame([(7, item), (12, short), (3, None), (7, item)],
                                  "item_id long, text string")
    got = decontamination.contaminated_documents(docs_of(spark, texts), items).orderBy("doc_id")
    assert [r.n_hit for r in got.collect()] == [0] * 8 + [10, 0, 30, 4]
    named = got.where("doc_id = 11").first()
    assert named.n_items == 1 and named.items_sha256 == hashlib.sha256(b"12").hexdigest()


def test_short_benchmark_items_reject_no_documents(spark):
    passage = sentence(5, 10)
    docs = docs_of(spark, ["Well, yes of course", f"so {passage} it goes", sentence(6), None])
    items = spark.createDataFrame([(1, "yes"), (2, passage), (3, sentence(6, 9))],
                                  "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items).collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 3]
    found = decontamination.contaminated_documents(docs, items).where("contaminated").collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2]


def test_repeated_text_equals_brute_force(spark):
    shared = sentence(5, 40)
    texts = [*ODD, sentence(6) + shared + sentence(7), "é" + shared + "ü" + shared[:130],
             shared[20:150] + sentence(8), "ab" * 400, sentence(6) + shared + sentence(7)]
    seen, expected = set(), []
    for text in texts:
        data = (text or "").encode()
        cut = set()
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                cut.update(range(at, at + 100))
            seen.add(piece)
        kept = bytes(byte for at, byte in enumerate(data) if at not in cut)
        expected.append((len(data), len(cut), hashlib.sha256(kept).hexdigest()))
    for limit in (repeated_text.ARRAY_STRETCHES, 1):     # 1: owners are compared by Spark
        usual, repeated_text.ARRAY_STRETCHES = repeated_text.ARRAY_STRETCHES, limit
        try:
            got = repeated_text.measure_repeats(docs_of(spark, texts)).orderBy("doc_id").collect()
        finally:
            repeated_text.ARRAY_STRETCHES = usual
        assert [(r.n_bytes, r.n_removed, r.kept_sha256) for r in got] == expected


def test_long_runs_of_one_character_are_not_compared_in_one_task(spark, monkeypatch):
    def compared(stretches):
        assert sum(len(stretch[2]) for stretch in stretches) <= repeated_text.ARRAY_BYTES
        return iter(())
    monkeypatch.setattr(repeated_text, "later_copies", compared)
    size = repeated_text.ARRAY_BYTES * 4
    row = repeated_text.measure_repeats(docs_of(spark, ["start " + "=" * size])).first()
    assert (row.n_bytes, row.n_removed, row.n_spans) == (size + 6, size - 1, 1)


def test_line_runs_keep_the_first_copy(spark):
    run = "\n".join(sentence(i, 20) for i in range(4))
    texts = [*ODD, "first\n" + run + "\nend", "other\n" + run + "\n\nlast", run.split("\n")[0]]
    got = line_runs.drop_repeated_runs(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [*texts[:9], "other\n\nlast", texts[10]]
    assert got[9].removed_lines == 4 and got[9].owner == "x"


def test_line_runs_count_words_between_any_white_space(spark):
    tabbed = sentence(7, 60).replace(" ", "\t")
    padded = "two" + " " * 60 + "words"
    docs = docs_of(spark, [f"{tabbed}\none", f"{tabbed}\n\t\ntwo", f"{padded}\nthree", padded])
    left = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(docs).collect()}
    assert left == {0: f"{tabbed}\none", 1: "\t\ntwo", 2: f"{padded}\nthree", 3: padded}


def test_mix_reaches_targets(spark):
    texts = [None, "", *("word " * (i % 7 + 1) for i in range(600))]
    sources = {i: [None, "a", "b", "tiny"][i % 3 if i > 9 else 3] for i in range(len(texts))}
    docs = docs_of(spark, texts, sources=sources)
    got = mixing.mixed_sizes(docs).toPandas()
    got["source"] = got.doc_id.map(sources).fillna("null")
    by_source = got.groupby("source").agg({"size": "sum", "source_size": "first",
                                           "target": "first", "taken": "sum"})
    assert (by_source["size"] == by_source.source_size).all()
    assert ((by_source.taken - by_source.target).abs() <= 4).all()
    assert abs(by_source.target.sum() - got["size"].sum()) < 1e-6
    assert by_source.target["tiny"] == 3 * by_source.source_size["tiny"]
    assert (got.taken <= 3 * got["size"]).all()
    assert mixing.mix_sources(docs).columns == [*docs.columns, "copies"]


def test_neighbours_are_exact_with_factor_one(spark):
    draw = random.Random(9)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(700)]
    rows += [(i, rows[5][1]) for i in range(700, 740)]
    bad = [(800, None), (801, [0.0] * 6), (802, [1.0, None] * 3), (803, [float("nan")] * 6), (804, [])]
    got = neighbours.nearest_neighbours(
        spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>"),
        F.col("vec_id") % 100 == 0, count=5, factor=1.0).orderBy("query_id", "rank").collect()
    import numpy as np
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    expected = []
    for query in range(0, 740, 100):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = sorted((i for i in range(740) if i != query), key=lambda i: (-scores[i], i))[:5]
        expected += [(query, rank + 1, i) for rank, i in enumerate(best)]
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == expected


def test_token_prefixes_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    texts = [*ODD, "it's  12 naïve\n\n 日本語🙂 _x_ ²", "a<|endoftext|> b", sentence(10, 400)]
    got = token_counts.count_tokens(docs_of(spark, texts), path, budget=20, prefixes=True)
    for row, text in zip(got.orderBy("doc_id").collect(), texts, strict=True):
        text = text or ""
        assert row.n_tokens == size(text)
        assert row.n_bytes == len(text.encode())
        fitting = text.encode()[:row.fitting_bytes].decode()
        assert size(fitting) <= 20
        if "<|" not in text:
            step = max(1, len(text) // 50)
            assert row.prefix_tokens[::step] == [
                size(text[:end]) for end in range(0, len(text) + 1, step)]


def test_language_of_unseen_texts(spark):
    words = {"one": "the river and stone of winter", "two": "der fluss und stein im winterwald"}
    texts, langs = [], {}
    for i in range(80):
        lang = ("one", "two")[i % 2]
        langs[i] = lang
        texts.append(" ".join(random.Random(i).choices(words[lang].split(), k=30)))
    docs = docs_of(spark, texts, langs)
    found = language.identify_language(docs, language.learn_dictionaries(docs.where("doc_id < 40")))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == langs
    odd = language.identify_language(docs_of(spark, [None, "", "12 + 3"]), {"one": b"the river"})
    assert [(r.lang_pred, r.score) for r in odd.collect()] == [("und", 0.0)] * 3
    assert language.learn_dictionaries(docs.where("false")) == {}


def test_toxicity_of_held_out_texts(spark):
    bad = ["rotten", "nasty", "vile"]
    texts = [sentence(i) + (" " + " ".join(random.Random(i).choices(bad, k=5)) if i % 4 == 0 else "")
             for i in range(600)]
    docs = docs_of(spark, [*texts, None, "", "..."])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)],
                                   "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored if 400 <= r.doc_id < 600]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r.score < 0.5 for r in scored if r.doc_id >= 600)
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).count() == 603


@pytest.mark.parametrize("seed", range(20))
def test_maximal_segments_are_the_best_disjoint_runs(seed):
    import numpy as np

    scores = np.random.default_rng(seed).integers(-4, 5, 25).astype(float)

    def best(low, high):
        """The definition: the best run, then the best on either side of it."""
        runs = [(scores[a:b].sum(), a - b, -a) for a in range(low, high)
                for b in range(a + 1, high + 1)]
        total, length, start = max(runs, default=(0, 0, 0))
        if total <= 0:
            return []
        start, end = -start, -start - length
        return best(low, start) + [(start, end, total)] + best(end, high)
    found = toxicity.maximal_segments(scores)
    assert sum(run[2] for run in found) == sum(run[2] for run in best(0, 25))
    assert max((run[2] for run in found), default=0) == max((r[2] for r in best(0, 25)), default=0)


def test_archives_round_trip_and_survive_damage(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a.example/ é", "<p>ü</p>"), (2, None, "<p>ü</p>"), (3, "u", None), (4, "v", ""),
         (5, "w", "WARC/1.1\r\n" * 50)], "page_id long, url string, html string")
    path = f"{tmp_path}/archives"
    warc.write_archives(pages.coalesce(1), path)
    rows = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i: r.record_type for i, r in rows.items()} == {
        "urn:page:1": "revisit", "urn:page:2": "response", "urn:page:3": "revisit",
        "urn:page:4": "response", "urn:page:5": "response"}
    assert rows["urn:page:1"].refers_to == "urn:page:2"
    assert bytes(rows["urn:page:2"].payload).decode() == "<p>ü</p>"

    records = [warc.make_record(i, "u", b"text %d" % i * 40, None) for i in range(6)]
    packed = [gzip.compress(record) for record in records]
    packed[2] = packed[2][:40] + b"damaged here" + packed[2][52:]
    found = list(warc.read_archive(b"".join(packed)[:-5]))
    assert [e.get("record_id", "gap") for e in found] == [
        "urn:page:0", "urn:page:1", "gap", "urn:page:3", "urn:page:4", "urn:page:5", "gap"]
    assert found[2]["end"] - found[2]["start"] == len(packed[2])
    plain = records[0] + records[1].replace(b"text 1", b"tEXT 1", 1) + records[2]
    assert [e.get("problem") for e in warc.read_archive(plain)] == [
        None, "block digest differs", None]


def test_records_around_a_fault_in_one_gzip_member_are_read():
    # Random bytes, made up for the test, so that the records stay large when compressed.
    records = [warc.make_record(i, "u", random.Random(i).randbytes(50_000), None) for i in range(6)]

    def found(data):
        entries = list(warc.read_archive(data))
        for entry in entries:
            assert 0 <= entry["start"] < entry["end"] <= len(data)
        return [int(e["record_id"][-1]) if "record_id" in e else "gap" for e in entries]
    bad = records[2].replace(b"Length: 5", b"Length: 6")
    whole = gzip.compress(b"".join(records))
    assert found(whole) == [0, 1, 2, 3, 4, 5]
    assert found(gzip.compress(b"".join([*records[:2], bad, *records[3:]]))) == [
        0, 1, "gap", 3, 4, 5]
    assert found(gzip.compress(b"".join([*records[:5], bad]))) == [0, 1, 2, 3, 4, "gap"]
    assert found(whole[:-60_000] + gzip.compress(records[5])) in (
        [0, 1, 2, 3, "gap", 5], [0, 1, 2, 3, 4, "gap", 5])
    assert found(whole[:-60_000]) == [0, 1, 2, 3, "gap"]
    assert found(whole[:-8] + b"checksum" + gzip.compress(records[0])) == [
        0, 1, 2, 3, 4, 5, "gap", 0]


def test_empty_tables_give_empty_results(spark):
    none = docs_of(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicate_groups(none), mixing.mixed_sizes(none),
                   decontamination.contaminated_documents(none, items),
                   repeated_text.measure_repeats(none), line_runs.drop_repeated_runs(none),
                   neighbours.nearest_neighbours(
                       spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_join_of_named_documents_equals_a_plain_join(spark, how):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(300)] + [(None, "no id"), (6, None)],
                                 "doc_id long, text string")
    named = spark.createDataFrame([(i, i * 2) for i in range(0, 300, 3)], "_id long, twice long")
    on = F.col("doc_id") == F.col("_id")
    found = join_named(docs, named, on, how).collect()
    assert sorted(map(str, found)) == sorted(map(str, docs.join(named, on, how).collect()))
