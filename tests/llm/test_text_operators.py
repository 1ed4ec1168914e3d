"""Every text operator against a brute-force version, on small rows with odd ones among them.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import banding, decontamination, line_dedup, near_dedup, packing, repeats, rolling, sharding, suffix_dedup, window_dedup
from ledgerloom.llm.personal_data import find_personal_data
from ledgerloom.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, source string, size int, shard string, key string"
RNG = random.Random(5)


def words(n: int) -> str:
    return " ".join("".join(RNG.choice("abcdefgh") for _ in range(6)) for _ in range(n))


PASSAGE, BASE, LONG = words(60), words(200), words(9000)
NEAR = BASE.rsplit(" ", 2)[0] + " changed end"
TEXTS = [BASE, NEAR, BASE, None, "", "   ", "short", "short", "é ü ß", LONG, f"{words(30)}\n{PASSAGE} {words(20)}",
         f"{words(10)} {PASSAGE}\n\n{words(40)}", f"{PASSAGE} {PASSAGE}", words(50) + "\n" + words(40)]
ROWS = [(i, t, None if i == 3 else "one source", 1, "x", "y") for i, t in enumerate(TEXTS)]


@pytest.fixture(params=["rows", "none"])
def docs(spark, request):
    """Rows with NULLs, copies and column names that the operators use themselves; or no rows."""
    return spark.createDataFrame(ROWS if request.param == "rows" else [], SCHEMA)


@pytest.fixture
def scratch(spark):
    return Scratch(spark)


def text_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_shards_hold_every_row_once_and_evenly(docs, scratch):
    rows = sharding.shuffle_into_shards(scratch, docs, 4, size="coalesce(octet_length(text), 0)", bucket_bytes=5000).collect()
    assert sorted(r.row.doc_id for r in rows) == sorted(text_of(docs))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_repeated_windows_match_a_plain_count(docs, scratch):
    texts = {i: t.split() for i, t in text_of(docs).items()}
    seen = Counter(tuple(t[k:k + 35]) for t in texts.values() for k in range(len(t) - 34))
    for r in window_dedup.remove_repeated_windows(scratch, docs, bits=20).collect():
        t = texts.pop(r.doc_id)
        gone = {j for k in range(len(t) - 34) if seen[tuple(t[k:k + 35])] > 1 for j in range(k, k + 35)}
        assert (r.n_words, r.n_removed) == (len(t), len(gone))
        assert bytes(r.kept).decode() == " ".join(w for j, w in enumerate(t) if j not in gone)
    assert not texts


def test_repeated_bytes_match_a_plain_search(docs, scratch):
    texts, seen = text_of(docs), set()
    found = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(scratch, docs, bits=20).collect()}
    assert found.keys() == texts.keys()
    for i in sorted(texts):
        t, gone = texts[i].encode(), set()
        for k in range(len(t) - 99):
            if t[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(t[k:k + 100])
        assert (found[i].n_bytes, found[i].n_removed) == (len(t), len(gone))
        assert bytes(found[i].kept) == bytes(b for j, b in enumerate(t) if j not in gone)


def test_merged_runs_are_sorted_and_know_their_prefixes():
    runs = [sorted(bytes(RNG.choices(b"ab", k=RNG.randint(1, 12))) for _ in range(n)) for n in (40, 1, 0, 25, 60)]

    def common(a: bytes, b: bytes) -> int:
        return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    shared = [[0, *(common(a, b) for a, b in zip(r, r[1:]))][:len(r)] for r in runs]
    order, prefix = suffix_dedup.merge_runs(runs, shared)
    at, merged = [0] * len(runs), []
    for run in order:
        merged.append(runs[run][at[run]])
        at[run] += 1
    assert merged == sorted(t for r in runs for t in r)
    assert prefix[1:] == [common(a, b) for a, b in zip(merged, merged[1:])]


def test_near_duplicates_form_groups_and_blank_texts_stay(docs, scratch):
    rows = {r.doc.doc_id: (r.group_id, r.kept) for r in near_dedup.mark_near_duplicates(scratch, docs).collect()}
    assert rows.keys() == text_of(docs).keys()
    if rows:
        assert [rows[i] for i in (0, 1, 2)] == [(0, True), (0, False), (0, False)]
        assert rows[7] == (6, False)
        assert all(rows[i] == (i, True) for i in rows if i not in (1, 2, 7))


def test_one_row_stays_of_repeated_rows(spark, scratch):
    rows = [(1, BASE), (2, NEAR), (1, BASE), (None, PASSAGE), (None, PASSAGE), (3, ""), (3, "")]
    found = near_dedup.mark_near_duplicates(scratch, spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()
    assert Counter((r.doc.doc_id, r.doc.text) for r in found) == {(1, BASE): 1, (None, PASSAGE): 1, (3, ""): 2}


def test_every_pair_in_a_crowded_bucket_is_compared(spark, scratch):
    # half of each text is the same everywhere; only the two of a pair are similar
    shared = words(40)
    texts = [f"{shared} {own}{end}" for own in (words(40) for _ in range(100)) for end in ("", " more")]
    nodes = RNG.sample(range(-10**12, 10**12), len(texts))
    signed = scratch.write(spark.createDataFrame([(n, [7], t) for n, t in zip(nodes, texts)],
                                                 "node long, keys array<long>, text string"))
    found = {r.node: r.component for r in banding.group_similar(scratch, signed, near_dedup.word_shingles, 0.8).collect()}
    assert {n: found.get(n, n) for n in nodes} == {n: min(pair) for pair in zip(nodes[::2], nodes[1::2]) for n in pair}


@pytest.mark.parametrize("block", [500, 30])
def test_a_crowd_of_similar_texts_takes_few_rows(spark, scratch, monkeypatch, block):
    # the smallest node is like no other, and the others are all alike; two more are like each other only
    monkeypatch.setattr(banding, "BLOCK_MEMBERS", block)
    shared, own = words(100), words(60)
    texts = [words(50), own, f"{own} more", *(f"{shared} {words(2)}" for _ in range(120))]
    signed = scratch.write(spark.createDataFrame([(n, [7], t) for n, t in enumerate(texts)],
                                                 "node long, keys array<long>, text string"))
    written, write = [], scratch.write

    def counted(df):
        table = write(df)
        written.append(table.count())
        return table

    monkeypatch.setattr(scratch, "write", counted)
    found = {r.node: r.component for r in banding.group_similar(scratch, signed, near_dedup.word_shingles, 0.8).collect()}
    assert [found.get(n, n) for n in range(len(texts))] == [0, 1, 1, *[3] * 120]
    assert max(written) < 12 * len(texts)       # there are 7,140 pairs


def test_few_needless_keys_are_kept_however_many_there_are(spark, scratch, monkeypatch):
    # 40,000 keys of which two repeat are far more than one sketch of 2^16 cells can tell apart
    monkeypatch.setattr(repeats, "MAX_BITS", 16)
    keys = [RNG.getrandbits(63) for _ in range(40_000)]
    lists = [keys[i:i + 20] for i in range(0, len(keys), 20)] + [[keys[0], keys[-1]], []]
    signed = scratch.write(spark.createDataFrame(list(enumerate(lists)), "node long, keys array<long>"))
    found = [(r.node, r.key) for r in banding.shared_keys(scratch, signed).collect()]
    assert {(0, keys[0]), (2000, keys[0]), (1999, keys[-1]), (2000, keys[-1])} <= set(found)
    assert len(found) == len(set(found)) < 4_000


def test_smallest_products_match_a_plain_search(monkeypatch):
    monkeypatch.setattr(line_dedup, "VALUES_AT_ONCE", 7)
    values = np.array([RNG.getrandbits(32) for _ in range(60)], np.uint32)
    starts, factors = np.array([0, 1, 4, 20, 23, 59]), np.array([3, 2654435761], np.uint32)
    expected = [[min(int(v) * int(f) % 2**32 for v in run) for f in factors] for run in np.split(values, starts[1:])]
    assert line_dedup.smallest_products(values, starts, factors).tolist() == expected


def test_shingles_of_lines_match_a_plain_search(monkeypatch):
    monkeypatch.setattr(line_dedup, "BYTES_AT_ONCE", 20)
    lines = ["abcdefg", "", "cd", None, "äbcde日本語", "xabcde", "cd", "x\U0001F600"]
    expected = [(i, line[k:k + 5]) for i, line in enumerate(lines) if line for k in range(max(1, len(line) - 4))]
    rows, hashes = map(np.concatenate, zip(*line_dedup.char_shingles(pa.array(lines)), strict=True))
    assert rows.tolist() == [i for i, _ in expected]
    pairs = set(zip(hashes.tolist(), (shingle for _, shingle in expected), strict=True))
    assert len(pairs) == len(set(hashes.tolist())) == len({shingle for _, shingle in expected})


def test_marks_never_refuse_similar_texts(spark):
    # texts of 300 words share most shingles or about half; short and full marks must pass all similar pairs
    base = [words(300) for _ in range(20)]
    pairs = [(b, " ".join(b.split()[cut:] + words(cut + 1).split())) for b in base for cut in (1, 20, 30, 120)]
    left, right = (pa.array(side) for side in zip(*pairs))
    shared, of_a, of_b = banding.count_shared(near_dedup.word_shingles, left, right)
    sides = [spark.createDataFrame([(i, int(size), *map(int, mark)) for i, (size, mark) in enumerate(zip(*banding.mark_texts(
        near_dedup.word_shingles, texts)))], ["i", "size", *banding.MARKS]) for texts in (left, right)]
    similar = set(np.flatnonzero(shared >= 0.8 * (of_a + of_b - shared)).tolist())
    passed = []
    for marks, folded in ((banding.MARKS, banding.MARKS), (banding.SHORT_MARKS, banding.short_marks())):
        a, b = (side.select("i", "size", *folded).alias(name) for side, name in zip(sides, "ab"))
        both = a.join(b, F.col("a.i") == F.col("b.i")).where(banding.may_be_similar(0.8, marks))
        passed.append({r.i for r in both.select("a.i").collect()})
    assert similar and similar <= passed[0] <= passed[1] and len(passed[0]) < len(pairs)


def test_runs_of_rows_are_bounded_in_bytes_and_rows(monkeypatch):
    monkeypatch.setattr(banding, "BYTES_AT_ONCE", 10)
    monkeypatch.setattr(banding, "PAIRS_AT_ONCE", 3)
    texts = pa.array(["x" * n for n in (4, 4, 50, 1, 0, 0, 0, 9)] + [None])
    assert list(banding.runs_of_rows(texts)) == [(0, 2), (2, 1), (3, 3), (6, 3)]
    assert list(banding.runs_of_rows(texts.slice(0, 0))) == []


def test_smallest_hash_is_found_in_texts_of_any_length(monkeypatch):
    hashes = rolling.mix(np.arange(1, 1000, dtype=np.uint64))
    whole = rolling.smallest_in_windows(hashes, 7)
    monkeypatch.setattr(rolling, "PLACE_BITS", 5)
    masked = hashes & ~np.uint64(31)
    assert rolling.smallest_in_windows(masked, 7).tolist() == [
        i + int(np.argmin(masked[i:i + 7])) for i in range(len(masked) - 6)]
    assert len(whole) == len(hashes) - 6


def test_one_line_stays_of_similar_lines(docs, scratch):
    rows = {r.doc.doc_id: r for r in line_dedup.dedup_lines(scratch, docs).collect()}
    assert rows.keys() == text_of(docs).keys()
    if rows:
        assert rows[0].kept_text == BASE and rows[1].kept_text == rows[2].kept_text == ""
        assert rows[3].kept_text is None and rows[3].n_lines == 0
        assert rows[5].kept_text == "   " and rows[7].n_removed == 1
        assert rows[11].kept_text == TEXTS[11] and rows[13].kept_text == TEXTS[13]


def test_short_lines_with_one_changed_word_are_joined(spark, scratch):
    lines = [words(11) for _ in range(5)]           # of 76 characters
    rows = [(2 * i + k, line[:38] + end + line[39:]) for i, line in enumerate(lines) for k, end in enumerate("xy")]
    found = line_dedup.dedup_lines(scratch, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc.doc_id: r.n_removed for r in found} == {i: i % 2 for i in range(10)}


def test_unlike_lines_from_one_vocabulary_seldom_meet():
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(120)]
    lines = [" ".join(rng.choices(vocabulary, k=40)) for _ in range(400)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array(lines), pa.nulls(400)], ["node", "text", "place"])
    (signed,) = line_dedup._signed([batch])
    met = sum(n * (n - 1) // 2 for n in Counter(signed["keys"].flatten().to_pylist()).values())
    assert met < 10         # of 79,800 pairs
    missed = (1 - line_dedup.MIN_JACCARD ** line_dedup.BAND_ROWS) ** line_dedup.BANDS
    assert missed < 0.003


def test_items_are_found_inside_long_documents(spark, docs, scratch):
    inside = " ".join(LONG.split()[4000:4030])
    items = spark.createDataFrame([(1, PASSAGE), (2, inside), (3, words(30)), (4, "too short"), (5, None)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(scratch, docs, items).collect()}
    assert found == ({(9, 2), (10, 1), (11, 1), (12, 1)} if text_of(docs) else set())
    assert not decontamination.find_benchmark_items(scratch, docs, items.limit(0)).collect()


def test_few_items_at_the_edge_of_their_size_class_are_missed():
    # such an item, 80% contained, shares about 19% of the shingles of its window
    assert (1 - 0.19) ** decontamination.HASHES < 1e-4


def test_bins_keep_capacity_sources_and_clusters(docs):
    rows = packing.pack_texts(docs, capacity=300, per_source=2, block_rows=1000).collect()
    sizes = {i: len(t.split()) for i, t in text_of(docs).items()}
    assert {i: sum(r.n_words for r in rows if r.doc_id == i) for i in sizes} == sizes
    bins: dict = {}
    for r in rows:
        bins.setdefault(r.bin_id, []).append(r)
    assert all(r.n_words == 0 for r in bins.pop(None, []))
    for members in bins.values():
        assert sum(r.n_words for r in members) == members[0].bin_words <= 300
        assert len(members) <= 2 and not {0, 2} <= {r.doc_id for r in members}


def test_the_tightest_compatible_bin_is_taken():
    # 60 and 70 open bins; 30 fits the second best, but conflicts there and goes to the first
    assert packing.best_fit([70, 60, 30], "aab", ["x", "y", "x"], 100, 2) == [0, 1, 1]
    assert packing.best_fit([70, 60, 30], "aab", ["x", "y", "z"], 100, 2) == [0, 1, 0]


@pytest.mark.parametrize("text,spans", [
    ("mail ann.b@mail.example.com or 10.0.0.255", "email:5:27,ip:31:41"),
    ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", "card:5:24"),
    ("call +1 (555) 555-0100 now", "phone:5:22"),
    ("write to ann [at] mail (dot) example (dot) com", "email:9:46"),
    ("аnn@mail.example.com", "email:0:20,email:1:20"),          # begins with a Cyrillic letter
    ("dial plus one five five five five five five oh one oh oh", "phone:5:56"),
    ("host one nine two dot one six eight dot zero dot one", "ip:5:52"),
    ("host 10 [dot] 0 [dot] 0 [dot] 5 is up", "ip:5:31"),
    ("host 192 dot one six eight dot 0 dot 1", "ip:5:38"),
    ("dial plus one five 5 five 5 five 5 oh one 0 oh", "phone:5:46"),
    ("host 10.0.0.1 one of 2", "ip:5:13"),
    ("ann@mail [dot] example [dot] com", "email:0:32"),
    ("one two. Look at example.com, met at noon.Then", ""),
    ("one two. Write ann at example dot com", "email:15:37"),
    ("999.1.1.1 and a@b and 12", ""), ("", ""), (None, "")])
def test_personal_data_spans(spark, text, spans):
    rows = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [r.spans for r in rows] == [spans]
