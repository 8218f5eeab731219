"""Document-level operators against brute-force versions on small made-up texts with odd rows."""

import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import decontamination, line_dedup, near_dedup, repeated_passages, toxicity
from salesmart.llm.components import connected_components
from salesmart.llm.words import NOT_ALPHANUMERIC, Words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORDS = [f"w{i}ö" if i % 7 == 0 else f"Word{i}" for i in range(400)]


def _text(start, n, changed=()):
    return " ".join("changed" if i in changed else WORDS[(start + i) % 400] for i in range(n))


# Made-up texts: copies, edited copies, a shared passage, short, blank, null and very long ones.
TEXTS = {
    1: _text(0, 100), 2: _text(0, 100), 3: _text(0, 100, {50}), 4: _text(0, 100, {20, 50}), 5: _text(0, 100, {20, 50, 80}),
    6: "", 7: None, 8: "one two", 9: "ONE  two", 10: " \n\t ", 11: _text(200, 60) + "\n" + _text(30, 25),
    12: _text(300, 30) + " " + _text(300, 30), 13: _text(5, 5000), 14: "lone",
}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [("extra", i, text, "en") for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, "band string, doc_id long, text string, lang string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_brute_force(documents):
    sets = {}
    for i, text in TEXTS.items():
        words = _words((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: tuple(r)[1:] for r in near_dedup.near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_one_document_of_each_group_stays(documents):
    kept = near_dedup.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {1, 6, 7, 8, 10, 14} <= ids and not {2, 3, 9} & ids


def test_repeated_passages_match_brute_force(documents):
    seen, want = set(), {}
    for i, text in sorted(TEXTS.items()):
        words, gone = _words(text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        want[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.remove_repeated_passages(documents).collect()}
    assert got == want


def test_test_passages_match_brute_force(spark, documents):
    items = [(1, _text(40, 30)), (1, _text(40, 30)), (2, "ONE, two!"), (3, None), (4, "..."), (5, _text(395, 12)), (None, "lone")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words and item else 0):
            windows[tuple(words[k : k + 10])].add(str(item))
    want = {}
    for i, text in TEXTS.items():
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= items_here
        want[i] = len(words), len(hit), sorted(found)
    for block in (1_000_000, 1):  # one block of items, and one item a block
        got = decontamination.repeated_passages(documents, benchmark, block_words=block).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got} == want
    longest = {r["doc_id"]: {x["item_id"]: tuple(x)[1:] for x in r["longest"]} for r in got}
    assert longest[1]["1"] == (0, 40, 30)
    left = {r["doc_id"] for r in decontamination.remove_contaminated(documents, benchmark).collect()}
    assert left == {i for i in want if not want[i][1]}


def test_longest_matches_of_passages_that_both_sides_repeat(monkeypatch):
    # Made-up items that share a prompt, and texts that repeat it many times.
    prompt = " ".join(f"w{i}" for i in range(14))
    items = [f"{prompt} q{i} r{i} {prompt}" for i in range(6)] + ["q1 r1"]
    texts = [f"{prompt} q{i} r{i} x " * 5 + f"{prompt} q2" for i in range(3)] + ["", f"q1 r1 {prompt}"]
    test = decontamination.ItemWords(pa.table({"item_id": [str(i) for i in range(len(items))], "text": items}))
    words = Words(pa.array(texts), NOT_ALPHANUMERIC, lower=True)
    shard = decontamination.Shard(words, words.hashes(), test)
    start = words.text_word[:-1] + np.arange(len(texts))

    def longest(a, b):
        size = max(((n, -j) for i in range(len(a)) for j in range(len(b))
                    if (n := next((k for k, (x, y) in enumerate(zip(a[i:], b[j:])) if x != y), min(len(a) - i, len(b) - j))) >= min(10, len(a))),
                   default=None)
        return size and (size[0], -size[1])

    want = {(t, i): m for t, text in enumerate(texts) for i, item in enumerate(items) if (m := longest(item.split(), text.split()))}
    for pairs in (1_000_000, 3):
        monkeypatch.setattr(decontamination, "BLOCK_PAIRS", pairs)
        found = decontamination.longest_matches(test, shard, start).tolist()
        assert {(t, i): (size, at - start[t]) for t, i, size, at, _ in found} == want
    # One pair for each repetition of the prompt, however many windows it has.
    assert sum(len(suffix) for suffix, _ in shard.matches(test)) < len(items) * 2 * 18


def test_repeated_lines_leave_the_first_of_each_kind(spark):
    line = "The quick brown fox jumps over the lazy dog near the old river bank at dawn today"
    rows = [
        (1, f"{line}\nsomething else entirely"), (2, f"unique words here\n{line}\n\n  "), (3, line.replace("dawn", "dusk")),
        (4, None), (5, ""), (6, line),
    ]
    got = {r[0]: r[1] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "unique words here\n\n  ", 3: "", 4: None, 5: "", 6: ""}


def test_short_and_unspaced_lines_meet(spark):
    # Made-up lines, each followed by a near copy.
    lines = [
        "COPYRIGHT", "Copyright", "Terms of service", "Terms of service.", "ok", "OK", "Read more", "read More",
        "https://example.org/a/long/path/to/some/page?id=12345", "https://example.org/a/long/path/to/some/page?id=12346",
        "これは空白のない長い一行の文章でありその終わりだけが違う", "これは空白のない長い一行の文章でありその終わりだけが違う。",
    ]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table).collect()}
    assert got == {i: "" if i % 2 else line for i, line in enumerate(lines)}


def test_few_similar_short_lines_are_missed():
    # Made-up pairs of lines with 18 shingles each, of which they share 16: a similarity of 0.8, the least that counts.
    lines = [f"{i:05}{i * 7919 % 100003:06}{i * 104729 % 1000003:07}abcd" for i in range(2000)]
    a, b = (
        line_dedup.band_keys(line_dedup.signatures(*line_dedup.line_shingles(pa.array(x))))
        for x in (lines, [x[:-2] + "yz" for x in lines])
    )
    assert (~(a == b).any(axis=1)).sum() < 20


def test_only_bands_of_several_lines_go_on():
    # Made-up bands, cut inside one: band 2 holds lines 5 and 6, the others one line each, some of them repeated.
    rows = [(1, 4), (1, 4), (2, 5), (2, 5), (2, 6), (3, 5), (3, 5)]
    for cut in range(len(rows) + 1):
        parts = [np.array(x, np.int64).reshape(-1, 2) for x in (rows[:cut], rows[cut:])]
        got = line_dedup._shared_bands(line_dedup._band_batch(x) for x in parts)
        assert [tuple(r.values()) for batch in got for r in batch.to_pylist()] == [(2, 5), (2, 6)]


def _repeating(lines):
    """Which lines the first of their kind makes superfluous, comparing every two."""
    sets = [{x.lower()[i : i + 5] for i in range(max(1, len(x) - 4))} for x in lines]
    group = list(range(len(lines)))
    for _ in lines:
        for i, a in enumerate(sets):
            for k, b in enumerate(sets):
                if len(a & b) >= 0.8 * len(a | b):
                    group[i] = group[k] = min(group[i], group[k])
    return {i for i, root in enumerate(group) if i != root}


def test_repeated_lines_match_brute_force(spark, monkeypatch):
    # Made-up lines: chains in which only neighbours are alike, unlike lines, short ones, and bands cut into blocks of two lines.
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 2)
    lines = [_text(20 * i, 14) + "".join(" +another" for _ in range(k)) for i in range(8) for k in range(6)]
    lines += ["a", "A", "ab", "b", "é", "É", "x" * 300, "x" * 200, "😀😀😀😀😀😀😀", "😀😀😀😀😀😀😀😀"]
    table = spark.createDataFrame([(i, x, "clash", "clash") for i, x in enumerate(lines)], "doc_id long, text string, places string, key string")
    got = line_dedup.remove_repeated_lines(table)
    assert got.columns == table.columns
    assert {r["doc_id"] for r in got.collect() if not r["text"]} == _repeating(lines)


@pytest.mark.parametrize("groups", [1, 7])
def test_links_join_the_lines_of_each_group_that_are_alike(groups):
    random = np.random.default_rng(groups)
    words = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta"]
    lines = [" ".join(random.choice(words[:3] if i % 3 else words, 9)) for i in range(140)]
    group = np.sort(random.integers(0, groups, 140))
    a, b = line_dedup.linked_lines(group, *line_dedup.line_shingles(pa.array(lines)), 0.8)
    root = np.arange(140)
    for _ in root:
        for x, y in zip(a, b):
            root[x] = root[y] = min(root[x], root[y])
    for g in range(groups):
        mine = np.flatnonzero(group == g)
        assert {i for i in range(len(mine)) if root[mine[i]] != mine[i]} == _repeating([lines[i] for i in mine])


def test_lines_that_nothing_links_do_not_hold_up_a_large_group():
    # Made-up lines: 6,000 near copies in one group with 60 others that are like nothing else.
    random = np.random.default_rng(5)
    copy = " ".join(random.choice(WORDS, 25))
    lines = [f"{copy} {i}" for i in range(6000)] + [" ".join(random.choice(WORDS, 25)) for _ in range(60)]
    shingles = line_dedup.line_shingles(pa.array(lines))
    start = time.process_time()
    a, b = line_dedup.linked_lines(np.zeros(len(lines), np.int64), *shingles, 0.8)
    assert time.process_time() - start < 2
    assert set(a) | set(b) == set(range(6000))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7000, 7000), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_toxicity_tells_held_out_texts_apart(spark):
    # Made-up texts; one made-up rude word marks the toxic ones.
    rows = [(i, _text(i * 3, 40) + (" you grumbleface" if i % 4 == 0 else " my friend"), "en", int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_classifier(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(table, model).collect()}
    right = sum((scores[i] >= 0.3) == bool(toxic) for i, _, _, toxic in rows[400:])
    assert right >= 195
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r["score"] < 0.3 for r in toxicity.score_documents(odd, model).collect())


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert near_dedup.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert decontamination.repeated_passages(none, benchmark).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert toxicity.remove_toxic(documents, labels).count() == len(TEXTS)
