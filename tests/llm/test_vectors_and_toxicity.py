"""Vector links against all pairs, and what the toxicity network learns from made-up texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import toxicity, vector_dedup
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.scratch import Scratch


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((12, 20))
    x = np.concatenate([base, base + 0.13 * rng.standard_normal((12, 20)), base[:3] * 2, base[:2]])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)]
    odd = [None, [0.0] * 20, [float("nan")] * 20, [None] * 20, [1.0, 2.0], []]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, x[0].tolist(), None)]
    schema = "vec_id long, embedding array<double>, label int"
    found = {r.vec_id: r for r in vector_dedup.link_vectors(Scratch(spark), spark.createDataFrame(rows, schema)).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    reach = np.linalg.matrix_power(linked.astype(float), len(x)) > 0
    assert linked.sum() > len(x)
    for i in range(len(x)):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, np.flatnonzero(reach[i])[0])
    assert all(found[i].n_links == 0 and found[i].kept for i in (*range(100, 106), 200))
    assert not vector_dedup.link_vectors(Scratch(spark), spark.createDataFrame([], schema)).collect()


def test_long_chains_and_stars_become_one_component(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1300)]
    links = spark.createDataFrame(chain + star + [(5, 5)], "a long, b long").repartition(7)
    found = connected_components(Scratch(spark), links).groupBy("component").agg(F.count("*").alias("n")).collect()
    assert {r.component: r.n for r in found} == {0: 60, 1000: 299}


def test_network_finds_marked_texts_it_has_not_seen():
    rng = np.random.default_rng(2)

    def text(toxic: bool) -> str:
        words = ["".join(rng.choice(list("abcdefg"), 5)) for _ in range(80)]
        if toxic:
            for k in rng.integers(0, 80, 6):
                words[k] = "vilexx" + words[k][:2]      # a made-up insult in changing forms
        return " ".join(words)

    labels = np.arange(400) % 2
    texts = [text(bool(y)) for y in labels]
    net = toxicity.train(texts[:300], labels[:300], steps=120)
    import pyarrow as pa
    logits = toxicity.score_texts(net, pa.array([*texts[300:], "", None]))
    predicted = 1 / (1 + np.exp(-logits[:100])) >= toxicity.THRESHOLD
    assert len(logits) == 102 and (predicted == labels[300:]).mean() >= 0.9


def test_gradients_match_differences():
    rng = np.random.default_rng(4)
    net = {k: v.astype(np.float64) for k, v in toxicity.new_network().items()}
    rows = rng.integers(0, 50, (toxicity.WINDOW, 5, 3))
    filled = np.arange(toxicity.WINDOW)[:, None] < [32, 20, 1, 7, 32]
    labels = np.array([1, 0, 1, 0, 0.0])

    def loss() -> float:
        x = net["vectors"][rows].sum(axis=2)
        z = toxicity.read_windows(net, np.stack([x @ net["inputs"][w] + net["gates"][w] for w in (0, 1)]), filled)
        return float(np.mean(np.log1p(np.exp(z)) - labels * z))

    gradients = toxicity._gradients(net, rows, filled, labels)
    for name, at in (("inputs", (0, 1, 2)), ("loops", (1, 2, 3)), ("attention", (3,)), ("output", (9,)), ("gates", (1, 17))):
        kept = net[name][at]
        net[name][at] = kept + 1e-2
        up = loss()
        net[name][at] = kept - 1e-2
        slope = (up - loss()) / 2e-2
        net[name][at] = kept
        assert abs(slope - gradients[name][at]) < 2e-3 * max(1, abs(slope) * 20), name
