"""Token records, the filter audit and ranked search against plain versions.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import filter_audit, lexical_search, token_records
from ledgerloom.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, mask int, score string, file string, words int"
RNG = random.Random(11)
SOME = ["thin", "That", "it's", "naïve", "über", "12", "a.b", "x y", "日本語", "ÉTÉ", "end.", "#1", "don't!", "🙂", "<|endoftext|>"]


def text_of(words: int, gap: str = " ") -> str:
    return gap.join(RNG.choice(SOME) for _ in range(words))


TEXTS = [text_of(40), text_of(150), None, "", "  ", "one", "one", text_of(30, "\n"), text_of(20, "  "), "AB CD EF",
         " ".join(f"word{i}" for i in range(120)), text_of(20, "\r\n"), " lead", "trail ", "...", text_of(6000)]
ROWS = [(100 - i, t, [None, "en", "de"][i % 3], "one source", 1, "x", "y", 2) for i, t in enumerate(TEXTS)]
ROWS += [ROWS[1], (None, "one", "en", None, None, None, None, None)]


@pytest.fixture(params=["rows", "none"])
def docs(spark, request):
    """Rows with NULLs, repeated rows, long texts and clashing column names; or no rows."""
    return spark.createDataFrame(ROWS if request.param == "rows" else [], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_records.TOKENIZER), encoding="utf-8") as file:
        return file.read()


def plain_ids(tokenizer_json: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_encoder_gives_the_ids_of_whole_texts(tokenizer_json, monkeypatch):
    monkeypatch.setattr(token_records, "ENCODE_BYTES", 500)     # so that these texts count as very long
    monkeypatch.setattr(token_records, "KNOWN_PIECES", 300)
    characters = ["a", "B", "é", "ж", "語", "1", ".", ",", "'", "'s", " ", " ", "\n", "\t", " ", " ", "\x0b", "🙂", "×"]
    texts = ["".join(RNG.choices(characters, k=RNG.choice([0, 1, 5, 80, 3000]))) for _ in range(300)]
    got = [i.tolist() for run in token_records.Encoder(tokenizer_json)(pa.array(texts)) for i in run]
    assert got == plain_ids(tokenizer_json, texts)


def test_masked_checksums():
    known = np.frombuffer(b"123456789" + b"\0" * 32 + b"\xff" * 32, np.uint8)       # published CRC-32C values
    crc = np.array([0xE3069283, 0x8A9136AA, 0x62A8AB43, 0], np.uint64)
    want = ((crc >> np.uint64(15) | crc << np.uint64(17)) + np.uint64(0xA282EAD8)) & np.uint64(0xFFFFFFFF)
    assert token_records.masked_checksums(known, np.array([9, 32, 32, 0])).tolist() == want.tolist()


def test_records_come_back_in_any_order(spark, docs, tokenizer_json):
    folder = Scratch(spark).root + "/tokens"
    index = token_records.write_records(docs, tokenizer_json, folder, file_bytes=20_000)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    want = [(r.doc_id, ids + [0]) for r, ids in zip(rows, plain_ids(tokenizer_json, [r.text or "" for r in rows]), strict=True)]
    placed = index.orderBy("file_no", "offset")
    for order in (placed, index.orderBy(F.rand(3))):
        got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in token_records.read_records(order, folder, 2).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert [r.doc_id for r in placed.collect()] == [i for i, _ in want]


def test_a_damaged_record_is_found(spark, tokenizer_json):
    good = np.frombuffer(token_records.frame_records([np.arange(300, dtype="<u2")]), np.uint8)
    assert np.array_equal(token_records._checked(good, np.array([600]), "f")[0].view("<u2"), np.arange(300))
    for place in (0, 9, 50, len(good) - 1):
        bad = good.copy()
        bad[place] ^= 1
        with pytest.raises(token_records.CorruptRecord):
            token_records._checked(bad, np.array([600]), "f")


def failing(text: str, is_copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, failed in (
        ("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)),
        ("C", 10 * len(re.findall("[A-Z]", text)) > len(text)), ("D", re.search(r"[#$%&*|]", text)), ("E", is_copy)) if failed)


def test_audit_equals_running_every_order(spark, docs):
    labels = spark.createDataFrame([(99, 1, 0), (95, 1, 1), (95, 1, 1), (90, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {99, 95}, {95, 90}
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    seen, cases = set(), []
    for r in rows:
        cases.append((r.lang or "", failing(r.text or "", (r.text or "") in seen), r.doc_id))
        seen.add(r.text or "")
    want, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {c[0] for c in cases}:
            left = [c for c in cases if c[0] == part]
            for step, name in enumerate(order, 1):
                out = [c for c in left if name in c[1]]
                left = [c for c in left if name not in c[1]]
                failed = [c for c in cases if c[0] == part and name in c[1]]
                shapley[part, name] += len(out)
                want[part, order, step] = (len(left), len(out), len(failed) - len(out), sum(c[1] == name for c in failed),
                                           sum(c[2] in good for c in out), sum(c[2] in toxic for c in out))
    got = filter_audit.audit_orders(Scratch(spark), filter_audit.count_failures(docs, labels, "lang")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {
        k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t)
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


@pytest.mark.parametrize("item_bytes", [1, 1 << 20])
def test_ranking_equals_scoring_every_document(spark, docs, item_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)       # one byte: a pass over the corpus per few items
    items = [(1, "That naïve ÜBER 12"), (2, "one word3 word3 x"), (3, None), (4, "not there"), (5, ""), (6, "thin"), (6, "b END"), (None, "one")]
    counts = [(r.doc_id, Counter(terms_of(r.text))) for r in docs.collect() if terms_of(r.text)]
    n, size = len(counts), sum(c.total() for _, c in counts)
    want = []
    for item in {i for i, _ in items}:
        terms, scores = {t for i, x in items if i == item for t in terms_of(x)}, []
        for doc_id, c in counts:
            length = 50 + 50 * c.total() * n // size
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in counts) + 1))) for t in terms if t in c}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t, w in weight.items()), doc_id is None, doc_id))
        want += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in
                 enumerate(sorted(s for s in scores if s[0] < 0)[:4], 1)]
    got = lexical_search.rank_documents(Scratch(spark), docs, spark.createDataFrame(items, "item_id int, text string"), 4)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_search_skips_documents_but_loses_none():
    """Many made-up documents in one block: pair bounds leave most of them unscored."""
    rng = np.random.default_rng(2)
    terms = [np.flatnonzero(rng.random(8) < 0.3) for _ in range(3000)]
    counts = [rng.integers(1, 5, len(t)) for t in terms]
    index = pa.RecordBatch.from_pydict({"doc_id": np.arange(3000), "words": rng.integers(10, 90, 3000),
                                        "terms": terms, "counts": counts},
                                       pa.schema([("doc_id", pa.int64()), ("words", pa.int64()),
                                                  ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))
    pairs, item = np.array([[0, 1], [2, 3], [4, 5], [6, 6]]), np.arange(4)
    block = lexical_search.Block(index, np.arange(1, 9) * 100, pairs, 3000, 150_000)
    everything, scores = block.search(item, pairs, 1)
    least = np.sort(scores)[-10]
    best, kept = block.search(item, pairs, least)
    assert sorted(zip(best, kept)) == sorted((d, s) for d, s in zip(everything, scores) if s >= least)
    assert (block.any <= np.array([sum(block.one[i] for _ in range(2)) for i in range(4)])).all()
