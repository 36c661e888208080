"""Both exact searches equal brute force, ties, repeated and odd rows included."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwise.llm import exact_search, ranked_search
from pitwise.llm.exact_search import exact_nearest, whole_numbers
from pitwise.llm.ranked_search import best_documents

VECTORS = "vec_id long, embedding array<float>, row int"


def vectors_with_ties(count: int) -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = centres[rng.integers(0, 6, count)] + rng.normal(scale=0.3, size=(count, 8))
    rows[: count // 3] = rows[0]
    return [(k, [float(np.float32(x)) for x in row], 1) for k, row in enumerate(rows)]


def nearest_by_brute_force(rows: list[tuple], step: int, k: int) -> dict:
    whole = np.array([[math.floor(256 * x) for x in vector] for _, vector, _ in rows])
    found = {}
    for place, (vec_id, _, _) in enumerate(rows):
        if vec_id % step == 0:
            scores = whole @ whole[place]
            best = sorted((-int(score), other) for there, (score, (other, _, _)) in enumerate(zip(scores, rows)) if there != place)[:k]
            found[vec_id] = [(other, -score) for score, other in best]
    return found


@pytest.mark.parametrize("part, cells", [(8192, 1), (40, 5)])
def test_nearest_equal_brute_force(spark, monkeypatch, part, cells):
    monkeypatch.setattr(exact_search, "PART", part)
    rows = vectors_with_ties(900)
    df = spark.createDataFrame(rows, VECTORS).withColumn("vector", whole_numbers("embedding", 256))
    got = defaultdict(list)
    for row in exact_nearest(df, F.col("vec_id") % 7 == 0).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    assert got == nearest_by_brute_force(rows, 7, 5)


def test_nearest_with_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 0.0]), (None, [3.0, 1.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0]), (6, [float("inf"), 0.0]), (7, [1e30, 1.0]), (8, [0.0, 0.0])]
    df = spark.createDataFrame([(*row, 1) for row in rows], VECTORS).withColumn("vector", whole_numbers("embedding", 1))
    got = exact_nearest(df, F.col("vec_id") == 0).collect()
    assert sorted((row.rank, -1 if row.vec_id is None else row.vec_id, row.score) for row in got) == [(1, -1, 3), (1, -1, 5), (2, 0, 1), (2, 0, 1), (3, 8, 0), (3, 8, 0)]
    assert exact_nearest(df.limit(0), F.col("vec_id") == 0).collect() == []
    assert exact_nearest(df, F.col("vec_id") == 99).collect() == []


def ranked_by_brute_force(docs: list[tuple], items: list[tuple], k: int) -> dict:
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total, words = sum(bool(x) for _, x in counts), sum(x.total() for _, x in counts)
    holders = Counter(term for _, x in counts for term in x)
    found = {}
    for item_id, text in items:
        scores = []
        for doc_id, own in counts:
            if own:
                m = 50 + (50 * own.total() * total) // words
                weigh = lambda term: math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
                scores.append((-sum(weigh(t) * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t in set(terms(text))), doc_id))
        found[item_id] = [(doc_id, -score) for score, doc_id in sorted(scores)[:k] if score < 0]
    return {item: best for item, best in found.items() if best}


@pytest.mark.parametrize("items_at_once", [5000, 4])
def test_ranking_equals_brute_force(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", items_at_once)
    rng = np.random.default_rng(4)
    words = [f"wort{k}ä" if k % 5 == 0 else f"Word{k}" for k in range(300)]
    text = lambda size: " ".join(words[k] for k in rng.zipf(1.3, size) % 300)
    docs = [(k, text(rng.integers(1, 60))) for k in range(1500)]
    docs += [(1500 + k, docs[3][1]) for k in range(90)] + [(1600, None), (1601, ""), (1602, "?!\x00_"), (1603, text(40_000))]
    items = [(k, text(12)) for k in range(9)] + [(9, "nowhere to be found"), (10, None), (11, docs[3][1])]
    got = defaultdict(list)
    found = best_documents(spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int"), spark.createDataFrame(items, "item_id long, text string"))
    for row in found.orderBy("item_id", "rank").collect():
        got[row.item_id].append((row.doc_id, row.score))
        assert row.rank == len(got[row.item_id])
    assert got == ranked_by_brute_force(docs, items, 50)


def test_ranking_with_odd_rows(spark):
    docs = spark.createDataFrame([(None, "apple"), (3, "Apple pie"), (3, "apple")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "APPLE"), (1, "APPLE"), (None, "pie")], "item_id int, text string")
    got = [(row.item_id, row.rank, row.doc_id) for row in best_documents(docs, items).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, None), (1, 2, 3), (1, 3, 3), (None, 1, 3)], key=str)
    assert best_documents(docs.limit(0), items).collect() == [] == best_documents(docs, items.limit(0)).collect()
