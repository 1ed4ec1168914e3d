"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as the sum of trained vectors for the word itself and for
the characters it starts and ends with, so that unseen forms of a known word are
recognised.  The network reads windows of 32 words, each sharing 8 with the next; a
document scores as high as its worst window.

The network is trained with numpy on a bounded sample of labelled documents.  Labels
hold for documents, not windows: after a first stretch on all windows, only those
windows of a toxic document count as toxic that the network itself finds so.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import rolling
from ledgerloom.sources.tables import read_table

SAMPLE_PER_LABEL = 1500     # labelled documents of each class that training may use
WINDOW, STRIDE = 32, 24
TABLE_BITS, WIDTH, HIDDEN = 15, 12, 8
STEPS, BATCH = 200, 384
THRESHOLD = 0.3
RARE = 0.2
FADE = 0.98
EDGES = (3, 4, 5, 6)        # characters (bytes) at a word's start that get a vector of their own


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the vector table for every word (words x features), and the texts' word bounds."""
    start, end, cuts = rolling.words_of(data, bounds, rolling.ASCII_PUNCTUATION)
    first = [start] * (1 + len(EDGES)) + [np.maximum(end - 3, start)]
    last = [end, *(np.minimum(start + k, end) for k in EDGES), end]
    hashes = rolling.span_hashes(rolling.byte_values(rolling.LOWER_CASE[data], 7), np.concatenate(first), np.concatenate(last), 7)
    kind = np.repeat(np.arange(len(first), dtype=np.uint64), len(start))
    rows = rolling.mix(hashes + kind) >> np.uint64(64 - TABLE_BITS)
    return rows.astype(np.int32).reshape(len(first), -1).T, cuts


def _windows(cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of overlapping windows; every text has one at least."""
    words = np.diff(cuts)
    count = np.maximum(-(-(words - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(words)), count)
    return text, cuts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_network(seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"vectors": (1 << TABLE_BITS, WIDTH), "inputs": (2, WIDTH, 3 * HIDDEN), "loops": (2, HIDDEN, 3 * HIDDEN),
              "gates": (2, 3 * HIDDEN), "attention": (2 * HIDDEN,), "output": (2 * HIDDEN,), "bias": (1,)}
    scales = {"gates": 0, "bias": 0, "vectors": 0.02}       # words that were never seen stay quiet
    return {k: (rng.standard_normal(s) * scales.get(k, 0.3)).astype(np.float32) for k, s in shapes.items()}


def read_windows(net: dict, fed: np.ndarray, filled: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Logits of windows.  ``fed``: (direction, word, window, 3 * HIDDEN) inputs of the gates.

    ``filled`` marks the words (word, window) that exist.  With ``keep`` the values that
    training needs are appended to it.
    """
    steps, count = filled.shape
    states = np.zeros((steps, count, 2 * HIDDEN), np.float32)
    for way in (0, 1):
        h = np.zeros((count, HIDDEN), np.float32)
        for t in range(steps) if not way else range(steps - 1, -1, -1):
            loop = h @ net["loops"][way]
            gate = _sigmoid(fed[way, t, :, :2 * HIDDEN] + loop[:, :2 * HIDDEN])
            reset, update = gate[:, :HIDDEN], gate[:, HIDDEN:]
            fresh = np.tanh(fed[way, t, :, 2 * HIDDEN:] + reset * loop[:, 2 * HIDDEN:])
            new = np.where(filled[t, :, None], fresh + update * (h - fresh), h)
            if keep is not None:
                keep.append((way, t, h, loop, reset, update, fresh))
            h = states[t, :, way * HIDDEN:(way + 1) * HIDDEN] = new
    weight = np.exp(np.clip(states @ net["attention"], -30, 30)) * filled
    weight /= np.maximum(weight.sum(axis=0), 1e-9)
    pooled = (weight[..., None] * states).sum(axis=0)
    if keep is not None:
        keep.append((states, weight, pooled))
    return pooled @ net["output"] + net["bias"][0]


def _gradients(net: dict, rows: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the log loss; ``rows``: (word, window, feature) rows of the vector table."""
    x = net["vectors"][rows].sum(axis=2)
    fed = np.stack([x @ net["inputs"][way] + net["gates"][way] for way in (0, 1)])
    kept: list = []
    logits = read_windows(net, fed, filled, kept)
    states, weight, pooled = kept.pop()
    error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    out = {k: np.zeros_like(v) for k, v in net.items()}
    out["bias"][0], out["output"] = error.sum(), error @ pooled
    d_pooled = error[:, None] * net["output"]
    d_score = weight * ((states - pooled) * d_pooled).sum(axis=2)
    out["attention"] = np.einsum("tb,tbh->h", d_score, states)
    d_states = weight[..., None] * d_pooled + d_score[..., None] * net["attention"]
    d_x = np.zeros_like(x)
    behind = np.zeros((2, len(labels), HIDDEN), np.float32)
    for way, t, h, loop, reset, update, fresh in reversed(kept):
        alive = filled[t, :, None]
        d = d_states[t, :, way * HIDDEN:(way + 1) * HIDDEN] + behind[way]
        live = d * alive
        d_fresh = live * (1 - update) * (1 - fresh * fresh)
        d_update = live * (h - fresh) * update * (1 - update)
        d_reset = d_fresh * loop[:, 2 * HIDDEN:] * reset * (1 - reset)
        d_fed = np.concatenate([d_reset, d_update, d_fresh], axis=1)
        d_loop = np.concatenate([d_reset, d_update, d_fresh * reset], axis=1)
        out["loops"][way] += h.T @ d_loop
        out["inputs"][way] += x[t].T @ d_fed
        out["gates"][way] += d_fed.sum(axis=0)
        d_x[t] += d_fed @ net["inputs"][way].T
        behind[way] = d_loop @ net["loops"][way].T + np.where(alive, live * update, d)
    flat = np.repeat(d_x.reshape(-1, 1, WIDTH), rows.shape[2], axis=1).reshape(-1, WIDTH)
    for k in range(WIDTH):
        out["vectors"][:, k] = np.bincount(rows.ravel(), flat[:, k], 1 << TABLE_BITS)
    return out


def _gathered(rows: np.ndarray, cuts: np.ndarray, text: np.ndarray, first: np.ndarray):
    """Words of the given windows (word, window, ...) and which of them exist."""
    at = first + np.arange(WINDOW)[:, None]
    filled = at < cuts[text + 1]
    return rows[np.where(filled, at, 0)] if len(rows) else np.zeros((*at.shape, *rows.shape[1:]), rows.dtype), filled


def score_texts(net: dict, texts: pa.Array) -> np.ndarray:
    """The highest window logit of every text."""
    out = []
    for _, data, bounds in rolling.text_blocks(texts):
        features, cuts = _features(data, bounds)
        x = np.zeros((len(features), WIDTH), np.float32)
        for k in range(features.shape[1]):
            x += net["vectors"][features[:, k]]
        fed = np.concatenate([x @ net["inputs"][way] + net["gates"][way] for way in (0, 1)], axis=1)
        text, first = _windows(cuts)
        logits = np.empty(len(text), np.float32)
        for lo in range(0, len(text), 2048):
            part = slice(lo, lo + 2048)
            words, filled = _gathered(fed, cuts, text[part], first[part])
            logits[part] = read_windows(net, np.stack(np.split(words, 2, axis=2)), filled)
        out.append(np.maximum.reduceat(logits, np.flatnonzero(np.diff(text, prepend=-1))))
    return np.concatenate(out) if out else np.zeros(0, np.float32)


def _sample_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts together, made in small runs to spare the driver's memory."""
    rows, cuts, at = [np.zeros((0, len(EDGES) + 2), np.int32)], [np.zeros(1, np.int64)], 0
    for _, data, bounds in rolling.text_blocks(texts):
        features, ends = _features(data, bounds)
        rows.append(features)
        cuts.append(at + ends[1:])
        at += len(features)
    return np.concatenate(rows), np.concatenate(cuts)


def train(texts: list[str], labels: np.ndarray, steps: int = STEPS, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit a network to labelled texts.  Without both classes it calls everything clean."""
    net, rng = new_network(seed), np.random.default_rng(seed)
    if not len(labels) or labels.min() == labels.max():
        return net | {"output": net["output"] * 0, "bias": np.array([-5], np.float32)}
    column = pa.array(texts, pa.string())
    features, cuts = _sample_features(column)
    text, first = _windows(cuts)
    toxic = np.asarray(labels)[text] > 0
    positive, negative = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    confused = negative         # clean windows that the network finds worst
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        if step in (steps // 4, steps // 2, steps * 3 // 4):     # keep the windows that make a text toxic
            logits = np.empty(len(text), np.float32)
            for lo in range(0, len(text), 4096):
                part = slice(lo, lo + 4096)
                rows, filled = _gathered(features, cuts, text[part], first[part])
                x = net["vectors"][rows].sum(axis=2)
                logits[part] = read_windows(net, np.stack([x @ net["inputs"][w] + net["gates"][w] for w in (0, 1)]), filled)
            worst = np.maximum.reduceat(logits, np.flatnonzero(np.diff(text, prepend=-1)))[text]
            positive = np.flatnonzero(toxic & (logits > np.minimum(worst - 1e-3, 0)))
            confused = negative[np.argsort(-logits[negative])[:len(negative) // 20 + 1]]
        chosen = np.concatenate([rng.choice(part, BATCH // 3) for part in (positive, negative, confused)])
        rows, filled = _gathered(features, cuts, text[chosen], first[chosen])
        for k, g in _gradients(net, rows, filled, toxic[chosen].astype(np.float32)).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            size = np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7
            if k == "vectors":      # what few windows hold moves little, or the network learns them by heart
                size = np.maximum(size, RARE * size.max())
                net[k] *= FADE
            net[k] -= 0.02 * (mean[k] / (1 - 0.9 ** step)) / size
    # move the output so that the threshold parts the classes of the sample best
    scores, labels = score_texts(net, column), np.asarray(labels) > 0
    order = np.argsort(scores)
    errors = np.concatenate([[0], np.cumsum(labels[order])]) + np.concatenate([np.cumsum(~labels[order][::-1])[::-1], [0]])
    edges = np.concatenate([[scores.min() - 1], scores[order], [scores.max() + 1]])
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    net["bias"] = net["bias"] - (edges[widest] + edges[widest + 1]) / 2 + np.float32(np.log(THRESHOLD / (1 - THRESHOLD)))
    return net


def held_out():
    """One document in four is never learnt from: crc32 of doc_id, as text, leaves 2 modulo 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> dict[str, np.ndarray]:
    """Train on at most ``per_label`` labelled documents of either class, chosen by hash.

    ``labels`` has doc_id and toxic; rows without a label are left out."""
    known = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")).where(~held_out()))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.union(part)
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return train([r.text for r in rows], np.array([r.toxic for r in rows]))


def score_documents(docs: DataFrame, net: dict[str, np.ndarray]) -> DataFrame:
    """(doc: struct of all columns, score) for every row of ``docs``; whole texts are read.

    NULL and empty texts are scored as a window without words."""
    network = docs.sparkSession.sparkContext.broadcast(net)

    def scored(texts):
        for text in texts:
            yield pa.array(_sigmoid(score_texts(network.value, text).astype(np.float64)))

    score = F.arrow_udf(scored, "double", F.ArrowUDFType.SCALAR_ITER)
    return docs.select(F.struct("*").alias("doc"), score("text").alias("score"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, from a network trained on ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    net = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return score_documents(docs, net).select("doc.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
