"""The tree of beginnings, the quality classifier and whitening, against plain versions on small made-up rows."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import quality, whitening
from salesmart.llm.conversation_trie import ZFastTrie, conversation_prefixes, handle_depth
from salesmart.llm.queries import quality_scores

# Made-up chats as letters, one a turn: shared beginnings, equal chats, one inside another, and a long one.
CHATS = {1: "ab", 2: "abc", 3: "abd", 4: "ab", 5: "x", 6: "abcdefghijkl", 7: "abcdefgxyz", 8: "q" * 40, 9: "q" * 37 + "r", 12: "abcdefghijkl"}
SILENT = [10, 11]


def _rows():
    # A null text counts as empty and a null turn comes first; equal turn numbers are ordered by what they say.
    return [(c, None if i == 0 else i, "user", None if x == "x" else f"{x} two") for c, chat in CHATS.items() for i, x in enumerate(chat)]


def _expected():
    said = {c: tuple("" if x == "x" else f"{x} two" for x in chat) for c, chat in CHATS.items()} | {c: () for c in SILENT}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(said.items()):
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    rows = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y != x and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1].split()) for x in below if x)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("segment", [3, 1 << 14])
def test_beginnings_match_brute_force(spark, segment):
    turns = spark.createDataFrame([*_rows(), (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("place", F.lit("clash"))
    silent = spark.createDataFrame([(c,) for c in [*SILENT, 10, 1, None]], "conv_id long")
    found = conversation_prefixes(turns.repartition(5), silent, segment)
    assert sorted(map(tuple, found.collect()), key=str) == _expected()


def test_no_conversations_give_no_beginnings(spark):
    assert conversation_prefixes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_handles_are_the_fattest_numbers():
    for low in range(20):
        for high in range(low + 1, 40):
            assert handle_depth(low, high) == max(range(low + 1, high + 1), key=lambda x: (x & -x))


def test_exit_depth_matches_brute_force():
    random, trie, seen = np.random.default_rng(1), ZFastTrie(), [()]
    for _ in range(400):
        turns = tuple(random.integers(0, 2, random.integers(0, 30)).tolist())
        path = b"".join(hashlib.md5(str(turns[:d]).encode()).digest() for d in range(len(turns) + 1))
        if trie.tops:
            shared = max(d for x in seen for d in range(min(len(x), len(turns)) + 1) if x[:d] == turns[:d])
            assert trie.exit_of(trie.tops[path[:16]], path, len(turns))[1] == shared
        trie.insert({(0, path): (np.ones(len(turns), int), 1, 1)})
        seen.append(turns)


def test_held_out_quality(spark, medium_folder):
    scored = quality_scores(spark, medium_folder).where("held_out")
    labels = spark.read.parquet(os.path.join(medium_folder, "labels.parquet"))
    rows = scored.join(labels, "doc_id").select("quality", "predicted").collect()
    assert np.mean([r["quality"] == r["predicted"] for r in rows]) >= 0.95


def test_quality_of_odd_texts(spark):
    # Made-up texts: junk marked 0, sentences marked 1, and odd rows.
    texts = [(i, "buy $$$ now $$$ " * 3 if i % 2 else "A plain sentence, and another one.", i % 2) for i in range(60)]
    odd = [(100, None, 0), (101, "", 0), (102, "word " * 200_000, 0), (None, "no id", 0)]
    documents = spark.createDataFrame(texts + odd, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, 1 - bad) for i, _, bad in texts] + [(None, 1), (100, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_documents(documents, quality.fit_classifier(documents, labels)).collect()}
    assert len(scores) == 64 and scores[0] > 0.7 > scores[1] and scores[100] == scores[101] and all(0 <= x <= 1 for x in scores.values())
    unknown = quality.fit_classifier(documents, labels.limit(0))
    assert {r["score"] for r in quality.score_documents(documents, unknown).collect()} == {0.5}
    assert quality.score_documents(documents.limit(0), unknown).collect() == []


def test_whitening_matches_a_direct_solution(spark):
    random = np.random.default_rng(2)
    x = (random.normal(size=(300, 70)) * np.linspace(0.2, 1, 70)).astype(np.float32)
    odd = [(900, None), (901, []), (902, [None] * 70), (903, [float("nan")] * 70), (904, [float("inf")] * 70), (905, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist())] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("x", F.lit(1))
    got = sorted(whitening.whiten_embeddings(table).collect())
    whole = np.floor(64 * np.vstack([x, x[:1]]).astype(float)) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 301)
    want = np.abs(centred @ vectors[:, ::-1][:, :32] / np.sqrt(values[::-1][:32]))
    assert len(got) == 301 * 32 and got[0]["n"] == 301 and got[0]["identity_error"] < 1e-9
    one = [r for r in got if r["vec_id"] == 7]
    assert np.allclose([abs(r["whitened"]) for r in one], want[7], atol=1e-7)
    assert np.allclose([r["explained"] for r in one], values[::-1][:32] / values.sum())
    assert one[0]["deviation"] == sum(int(d) ** 2 for d in 301 * whole[7] - whole.sum(axis=0))


@pytest.mark.parametrize("rows, components", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]], 1)])
def test_components_without_variance_are_left_out(spark, rows, components):
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    assert whitening.whiten_embeddings(table).count() == len(rows) * components
