"""Merkle manifests against a plain recursive version, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars int, text string, tree string, way int"


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def leaf_of(row, extra=0):
    n_chars = None if row[3] is None else row[3] + extra
    return sha("".join("-" if v is None else f"{len(str(v).encode('utf-8'))}:{v}"
                       for v in (*row[:3], n_chars, row[4])))


def climb(nodes):
    """The top over some nodes and, per node, the partners on the way up with their side."""
    paths = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            partner = nodes[place ^ 1:(place ^ 1) + 1]
            paths[leaf].append((place & 1, "".join(partner)))
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        places = [place // 2 for place in places]
    return nodes[0], paths


def expected(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode("utf-8")))
    trees = {}
    for lang in langs:
        members = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[lang] = members, *climb([leaf_of(row) for row in members])
    root, upper = climb([trees[lang][1] for lang in langs])
    found = []
    for lang, above in zip(langs, upper, strict=True):
        members, subroot, paths = trees[lang]
        for row, path in zip(members, paths, strict=True):
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            node = leaf_of(row, int(tampered))
            for left, partner in path + above:
                node = sha(partner + node if left else node + partner)
            proof = sha("".join(partner for _, partner in path + above))
            found.append((row[0], leaf_of(row), subroot, root, proof, node, node == root))
    return sorted(found, key=str)


def rows_of(sizes):
    rows, at = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            rows.append((at * 37 % 1009, f"s{at % 3}" if at % 5 else None, lang,
                         at if at % 4 else None, "é" * (at % 6) if at % 7 else None, "x", at))
            at += 1
    return rows


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {None: 3, "en": 1}, {"en": 64, "de": 65, None: 2, "-": 1, "é": 130, "": 5},
    {"en": 300}])
def test_proofs_equal_recursive_trees(spark, sizes):
    rows = rows_of(sizes)
    rows += [rows[0]] * 3 + [(None, None, rows[0][2], None, None, None, None)]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = manifest.manifest_proofs(docs.withColumn("now_chars", F.when(
        tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars")))).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_large_records_of_equal_rows_do_not_multiply(spark):
    docs = spark.createDataFrame([(5, "s", "en", 1, "same", "x", 1)] * 200, DOCS)
    got = manifest.manifest_proofs(docs.withColumn("now_chars", F.col("n_chars")))
    assert got.count() == 200 and got.where("verified").count() == 200


def test_no_documents_give_no_proofs(spark):
    docs = spark.createDataFrame([], DOCS).withColumn("now_chars", F.lit(1))
    assert manifest.manifest_proofs(docs).collect() == []
