import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination as dc
from strata.llm import neighbours
from tests.llm.texts import no_documents, odd_documents, prose


def _vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    found = [(i, (centres[i % 6] * rng.uniform(0.5, 2) + 0.3 * rng.normal(size=8)).tolist()) for i in range(400)]
    found += [(400 + i, found[0][1]) for i in range(40)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, []), (None, found[1][1]), (920, [1.0, 2.0])]
    return found, spark.createDataFrame(found + odd, "vec_id long, embedding array<double>").repartition(3)


@pytest.mark.parametrize("shard", [20_000, 60])
def test_factor_one_is_exact_search(spark, monkeypatch, shard):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", shard)
    rows, table = _vectors(spark)
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    got: dict = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, relax=1.0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == {int(i) for i in ids if i % 20 == 0}
    for query, hits in got.items():
        scores = (points * points[list(ids).index(query)]).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert [h[:2] for h in sorted(hits)] == [(n + 1, int(ids[i])) for n, i in enumerate(order)]
        assert np.allclose([h[2] for h in sorted(hits)], scores[order], rtol=1e-12)


def test_relaxed_search_finds_nearly_all(spark):
    _, table = _vectors(spark)
    asked = F.col("vec_id") % 20 == 0
    exact, relaxed = (neighbours.nearest_neighbours(table, asked, 5, f).select("query_id", "vec_id") for f in (1.0, neighbours.RELAX))
    assert exact.intersect(relaxed).count() >= 0.9 * exact.count()
    assert neighbours.nearest_neighbours(table.limit(0), asked).count() == 0


def test_planted_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(8)
    items = [prose(rng, n, "xb") for n in (6, 14, 20, 33, 60, 90)]
    docs, want = [], set()
    for i in range(80):
        text = prose(rng, rng.randint(0, 200))
        if i % 4 == 0:
            item = i // 4 % len(items)
            text += "\n" + items[item].upper().replace("Ö", "ö").replace(" ", ", ") + "! " + prose(rng, 9)
            want.add((i, item))
        docs.append((i, text, "mine"))
    long_copy = items[5].split()
    long_copy[0] = "changed"
    docs += [(80, " ".join(long_copy), None), (81, None, None), (82, "", None), (83, " ".join(items[4].split()[:30]), None)]
    want.add((80, 5))
    table = spark.createDataFrame(docs, "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "  ")], "item_id long, text string")
    found = dc.benchmark_passages(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all(r.similarity >= 0.8 for r in found)
    kept = dc.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(range(84)) - {d for d, _ in want}


def test_a_benchmark_may_take_several_passes_or_be_empty(spark, monkeypatch):
    monkeypatch.setattr(dc, "ITEMS_AT_ONCE", 2)
    docs = odd_documents(spark)
    texts = docs.where("n_chars > 100").limit(5).select(F.col("doc_id").alias("item_id"), "text")
    found = dc.benchmark_passages(docs, texts).collect()
    assert {r.item_id for r in texts.collect()} <= {r.item_id for r in found}
    assert dc.benchmark_passages(docs, texts.limit(0)).count() == 0
    assert dc.benchmark_passages(no_documents(spark), texts).count() == 0


def _every_hit(items, text):
    """The best match of each item over all places of a text, the earliest of equals."""
    words, found = dc.plain_words(text), {}
    for i, item in enumerate(items):
        alike = [(dc.similarity(item, words[s : s + len(item)]), -s) for s in range(len(words))]
        if alike and max(alike)[0] >= dc.SIMILARITY:
            found[i] = (max(alike)[0], -max(alike)[1])
    return found


def test_items_edited_at_either_end_are_found_as_by_brute_force():
    rng = random.Random(12)
    items = [prose(rng, n, "xb").split() for n in (16, 16, 24, 27, 40, 40, 59) for _ in range(6)]
    texts = []
    for item in items:
        for edits in range(1, len(item) // 8 + 1):
            new = [f"new{i}" for i in range(edits)]
            texts += [" ".join([*new, *item[edits:], "and more"]), " ".join(["so", *item[:-edits], *new, prose(rng, 20)])]
    items = [dc.plain_words(" ".join(i).encode()) for i in items]
    texts = [t.encode() for t in texts]
    want = [_every_hit(items, t) for t in texts]
    assert sum(map(len, want)) > len(items)
    assert dc.PassageFinder(items).find(texts) == want


def test_passages_cut_off_by_the_end_of_a_text_are_found():
    rng = random.Random(13)
    items = [prose(rng, n, "xb").split() for n in (38, 40, 50)]
    cut = [items[0][:-1], items[1][:-3], items[2][:-4]]
    texts = [" ".join(c).encode() for c in cut] + [f"{prose(rng, 70)} {' '.join(c)}".encode() for c in cut]
    items = [dc.plain_words(" ".join(i).encode()) for i in items]
    found = dc.PassageFinder(items).find(texts)
    assert [set(f) for f in found] == [{0}, {1}, {2}] * 2
    assert found == [_every_hit(items, t) for t in texts]


@pytest.mark.parametrize("length", [1.0, 10.0, 1000.0])
def test_one_long_vector_hides_no_neighbours(length):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(40, 64))[rng.integers(0, 40, 6000)] + 0.5 * rng.normal(size=(6000, 64))
    points /= np.sqrt((points**2).sum(1))[:, None]
    points[17] *= length
    index = neighbours.ShardIndex(np.arange(6000), points, length)
    asked = np.array([17, *range(100, 200)])
    found = {(q, i) for q, i, _ in index.nearest(asked, points[asked], 10, neighbours.RELAX)}
    scores = points[asked] @ points.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = {(int(q), int(i)) for q, row in zip(asked, np.argsort(-scores, axis=1)[:, :10], strict=True) for i in row}
    assert len(best & found) >= 0.9 * len(best)
