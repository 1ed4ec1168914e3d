"""Rank all documents for each of a set of short texts, by MaxScore with pair bounds.

Scores are BM25 in whole numbers, so that equal inputs give equal scores everywhere.

An index holds the terms of every document that any item asks for.  It is searched block
by block.  A block first inverts its documents: a posting list per term with the term's
highest impact, and an intersection list per pair of terms with the pair's highest joint
impact.  Terms seldom peak in the same document, so a pair's bound is lower than the sum
of two terms' bounds.  An item adds up the bounds of its pairs and skips every document
that cannot reach the scores found so far; if one term of a pair is not enough, only the
documents in the intersection list are looked at.  Nothing that could rank is skipped.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm import rolling
from ledgerloom.llm.scratch import Scratch
from ledgerloom.sources.tables import read_table

BEST = 50
BLOCK_BYTES = 4 << 20
ITEM_BYTES = 4 << 20        # text of the items that are searched in one pass over the corpus
INDEX_ROWS = "doc_id long, words long, terms array<int>, counts array<int>"
SPARSE = 8


def _terms(texts: pa.Array):
    """Per run of texts: first row, all terms in order, and the texts' bounds among them.

    A term is a run of letters, digits and characters beyond ASCII; A to Z are lower-cased.
    """
    for row, data, bounds in rolling.text_blocks(texts, BLOCK_BYTES):
        data = rolling.LOWER_CASE[data]
        start, end, cuts = rolling.words_of(data, bounds, rolling.ASCII_PUNCTUATION)
        # terms and the gaps between them, as one array over the same bytes
        edges = np.stack([start, end], axis=1).ravel().astype(np.int32)
        if len(edges):
            pieces = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
            yield row, pieces.take(pa.array(np.arange(0, len(pieces), 2))), cuts


def index_documents(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Return (doc_id, words, terms, counts) of each document that has a term at all.

    ``words`` counts all its terms; ``terms`` are places in ``vocabulary``, ascending.
    """
    def indexed(batches):
        known = pa.array(vocabulary, pa.binary())
        for batch in batches:
            for row, terms, cuts in _terms(batch["text"]):
                words = np.diff(cuts)
                number = pc.index_in(terms, value_set=known).fill_null(-1).to_numpy()
                text = np.repeat(np.arange(len(words)), words)[number >= 0]
                found, counts = np.unique(text * len(known) + number[number >= 0], return_counts=True)
                held = np.flatnonzero(words)
                bounds = np.append(np.searchsorted(found, held * len(known)), len(found)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row + held)), pa.array(words[held], pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(found % len(known), pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))],
                    ["doc_id", "words", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(indexed, INDEX_ROWS)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Block:
    """Some documents, inverted: posting lists with impacts, and intersection lists of pairs."""

    def __init__(self, index: pa.RecordBatch, weights: np.ndarray, pairs: np.ndarray, documents: int, words: int):
        self.size = index.num_rows
        doc = np.repeat(np.arange(self.size), pc.list_value_length(index["terms"]).to_numpy())
        term, count = (index[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        length = 50 + 50 * index["words"].to_numpy() * documents // words
        impact = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc]))
        order = np.argsort(term, kind="stable")
        self._doc, self._impact = doc[order], impact[order]
        self._start = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self._total = np.zeros(self.size, np.int64)
        highest = np.zeros(len(weights), np.int64)
        np.maximum.at(highest, term, impact)
        self.one = highest[pairs].max(axis=1)           # bound of documents with one term of the pair
        self.both, joint = [], np.zeros(len(pairs), np.int64)
        for i, (a, b) in enumerate(pairs):
            docs, impacts = self.postings(a)
            self._total[docs] = impacts
            other, impacts = self.postings(b)
            shared = (self._total[other] > 0) & (a != b)
            self.both.append(other[shared])
            if len(self.both[-1]):
                joint[i] = (self._total[other] + impacts)[shared].max()
            self._total[docs] = 0
        self.any = np.maximum(self.one, joint)          # bound of all documents

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self._start[term], self._start[term + 1])
        return self._doc[at], self._impact[at]

    def search(self, item: np.ndarray, pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores.  ``item`` lists its pairs."""
        item = item[np.argsort(self.any[item], kind="stable")]
        reach = np.cumsum(self.any[item])               # no more than this from a pair and those before it
        open_ = np.zeros(self.size, bool)
        for i in range(len(item) - 1, -1, -1):          # pair i is the last one that the document matches
            if reach[i] < least:
                break
            if self.one[item[i]] + reach[i] - self.any[item[i]] < least:
                open_[self.both[item[i]]] = True
            else:
                for term in pairs[item[i]]:
                    open_[self.postings(term)[0]] = True
        docs = np.flatnonzero(open_)
        self._total[:] = 0
        for i in range(len(item) - 1, -1, -1):
            for term in set(pairs[item[i]].tolist()):
                holding, impact = self.postings(term)
                if len(docs) * SPARSE < len(holding):
                    at = np.minimum(np.searchsorted(holding, docs), len(holding) - 1)
                    self._total[docs] += np.where(holding[at] == docs, impact[at], 0)
                else:
                    self._total[holding] += impact
            rest = reach[i] - self.any[item[i]]
            docs = docs[self._total[docs] + rest >= least]
        return docs, self._total[docs]


def _best(ids: pa.Array, scores: np.ndarray, count: int) -> tuple[pa.Array, np.ndarray]:
    """The highest scores, equal ones by ascending id."""
    order = pc.sort_indices(pa.table({"score": scores, "id": ids}),
                            sort_keys=[("score", "descending"), ("id", "ascending")]).slice(0, count)
    return ids.take(order), scores[order.to_numpy()]


def search_items(scratch: Scratch, docs: DataFrame, items: list, count: int = BEST) -> DataFrame:
    """The best ``count`` documents of each (item_id, text), from one pass over ``docs``."""
    wanted = [{t for _, terms, _ in _terms(pa.array([text], pa.string())) for t in terms.to_pylist()} for _, text in items]
    vocabulary = sorted(set().union(*wanted))
    index = scratch.write(index_documents(docs, vocabulary))
    documents, words = index.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    place = {term: i for i, term in enumerate(vocabulary)}
    number: dict[tuple[int, int], int] = {}
    queries = []
    for (item_id, _), terms in zip(items, wanted, strict=True):     # frequent terms go together, as items share them
        ranked = sorted((place[t] for t in terms), key=lambda t: (-holding[t], t))
        paired = zip(ranked[::2], ranked[1::2] + ranked[-1:] * (len(ranked) % 2), strict=True)
        queries.append((item_id, np.array([number.setdefault(p, len(number)) for p in paired], np.int64)))
    pairs = np.array(list(number), np.int64).reshape(-1, 2)

    def searched(batches):
        found = [(pa.array([], pa.int64()), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            block = Block(batch, weights, pairs, documents, words)
            for q, (_, item) in enumerate(queries):
                ids, scores = found[q]
                at, more = block.search(item, pairs, max(1, scores[-1]) if len(scores) == count else 1)
                if len(at):
                    found[q] = _best(pa.concat_arrays([ids, batch["doc_id"].take(pa.array(at))]),
                                     np.concatenate([scores, more]), count)
        for (item_id, _), (ids, scores) in zip(queries, found, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(ids), pa.int64()), ids, pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    found = scratch.write(index.mapInArrow(searched, "item_id long, doc_id long, score long"))
    scratch.drop(index)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def rank_documents(scratch: Scratch, docs: DataFrame, items: DataFrame, count: int = BEST) -> DataFrame:
    """Return (item_id, rank, doc_id, score): the ``count`` best documents of every item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A NULL or empty text has no
    terms: such a document is not counted, such an item finds nothing.  Rows that share an
    item_id are one item with the terms of all.  A repeated document is ranked as often as it
    occurs.  Equal scores rank by doc_id, NULL last.  Only scores above 0 are returned.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // ITEM_BYTES + 1
    whole = (items.groupBy(F.col("item_id").cast("long").alias("item_id"))
             .agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
             .withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts))))
    return reduce(DataFrame.unionByName, [
        search_items(scratch, docs, [(r.item_id, r.text) for r in whole.where(F.col("part") == part).collect()], count)
        for part in range(parts)])


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return rank_documents(Scratch(spark), docs, items)
