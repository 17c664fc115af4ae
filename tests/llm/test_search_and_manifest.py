"""Hard negatives, the document manifest and piece ids against plain versions, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tradelens.llm import hard_negatives, manifest, marked_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, place long, node string, up int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree: list[list[str]], at: int) -> list[str]:
    found = []
    for nodes in tree[:-1]:
        run = at // 8 * 8
        found += nodes[run:at] + nodes[at + 1:run + 8]
        at //= 8
    return found


@pytest.fixture(scope="module")
def documents(spark):
    """One language with more documents than a stored subtree has, small ones, nulls, and equal rows."""
    rows = [(i, f"Text {i}", "en", "site", i, 1, "clash", 2) for i in range(600)]
    rows += [(700, None, "de", None, None, 1, "clash", 2), (701, "", "de", "ß", 0, 1, "clash", 2)]
    rows += [(800, "alone", None, "site", 5, 1, "clash", 2)] + 2 * [(900, "Twice", "", "site", 5, 1, "clash", 2)]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), DOCS)


def test_manifest_equals_a_plain_tree(documents):
    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    by_language = {}
    for row in documents.collect():
        leaf = sha(*map(value, (row.doc_id, row.source, row.lang, row.n_chars, row.text)))
        by_language.setdefault(row.lang, []).append((row.doc_id, leaf))
    languages = sorted(by_language, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([leaf for _, leaf in sorted(by_language[name])]) for name in languages}
    top = levels([trees[name][-1][0] for name in languages])
    want = sorted((doc_id, leaf, trees[name][-1][0], top[-1][0], sha(*siblings(trees[name], at), *siblings(top, k)))
                  for k, name in enumerate(languages) for at, (doc_id, leaf) in enumerate(sorted(by_language[name])))
    found = manifest.manifest(documents).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == want
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_manifest_finds_changed_texts(documents):
    changed = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = {r.doc_id: r.verified for r in manifest.manifest(documents, changed).collect()}
    assert all(ok == (i % 2 == 1 or i in (700, 800)) for i, ok in found.items())


def test_manifest_of_no_documents_is_empty(documents):
    assert manifest.manifest(documents.limit(0)).count() == 0


def nearest(rows, anchor, positives, negatives):
    """Every pair scored, in plain Python."""
    def in_order(same):
        scored = [(-sum(a * b for a, b in zip(anchor[2], v, strict=True)), i) for i, label, v in rows
                  if (label == anchor[1]) == same and i != anchor[0]]
        return [(i, -score) for score, i in sorted(scored)]

    apart = in_order(False)
    for i, score in in_order(True)[:positives]:
        band = [(n, s) for n, s in apart if 30 * score <= 100 * s <= 90 * score]
        yield from ((anchor[0], i, k + 1, n, score, s) for k, (n, s) in enumerate(band[:negatives]))


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "SHARE_ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "STRIDE", 8)
    draw = np.random.default_rng(5)
    vectors = draw.integers(-9, 10, (200, 6)) + 4
    vectors[40:90] = vectors[40]  # equal vectors tie in every search
    vectors[7] = 0
    rows = [(i, int(draw.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None, [1] * 6), (301, 1, None), (302, 1, [1, None, 1, 1, 1, 1]), (None, 1, [1] * 6), rows[5], rows[5]]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows + odd], "vec_id long, label int, vector array<long>, block int, low int")
    want = {found for r in rows if r[0] % 10 == 0 for found in nearest(rows, r, 5, 10)}
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(want) and set(found) == want
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_are_found_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "SHARE_ANCHORS", 5)
    draw = np.random.default_rng(8)
    rows = [(i, int(draw.integers(0, 3)), v.tolist()) for i, v in enumerate(draw.integers(-9, 10, (200, 6)) + 4)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    want = sorted(found for r in rows if r[0] % 10 == 0 for found in nearest(rows, r, 5, 10))
    # Small partitions are otherwise merged into one, where every block meets every anchor.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.set(merging, before)
    assert sorted(map(tuple, found)) == want


def test_large_components_keep_exact_scores(spark):
    rows = [(0, 1, [2**30 + 1, 3]), (1, 1, [2**30 + 1, 5]), (2, 2, [2**29, 1]), (3, 2, [2**29 + 1, 0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    found = {tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()}
    assert found == set(nearest(rows, rows[0], 5, 10))


def test_piece_ids_equal_the_reference_segmentation(spark):
    path = marked_words.model_file(os.environ["TOKENIZER_DIR"])
    model = SentencePieceProcessor(model_file=path)
    draw = random.Random(3)
    texts = [None, "", " ", "  ", "a ", " a  b ", "▁x▁ y", "\n \t\r\n", "<s> </s> <unk>", "\x00 \x00", "x" * 5000,
             "漢字　かな", "é ﻿​ \U0001f600\U0001f1e9", "word " * 3000]
    texts += ["".join(draw.choices(" ▁\nä中\U0001f600aeinrstT.,1", k=draw.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, "  ", 1)], "doc_id long, text string, ids int")
    for row in marked_words.encode_texts(docs, path, decoded=True).collect():
        ids = model.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == model.decode(ids)
