"""Hard negatives against all scores, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spreadlens.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string"


def all_scores(rows: list, k: int = 5) -> list[tuple]:
    usable = [(i, c, np.floor(256 * np.array(v, float)).astype(int)) for i, c, v, _ in rows
              if None not in (i, c, v) and len(v) == 8 and all(x is not None and np.isfinite(x) and abs(x) < 1e5 for x in v)]
    ids, labels, vectors = (np.array(column) for column in zip(*usable))
    found = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [p for p in order if labels[p] == labels[a] and ids[p] != ids[a]][:k]:
            fits = [n for n in order if labels[n] != labels[a] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]][:k]
            found |= {tuple(map(int, (ids[a], ids[p], rank + 1, ids[n], scores[p], scores[n]))) for rank, n in enumerate(fits)}
    return sorted(found)


def mined(spark, rows: list) -> list[tuple]:
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, hard_negatives.mine(table, "id", F.col("label"), "vector", F.col("id") % 10 == 0).collect()))


@pytest.fixture(scope="module")
def vectors() -> list:
    """Clusters of several lengths, with equal vectors, a class of two rows, and rows that take no part."""
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(6, 8))
    rows = [(i, i % 7 % 3, (centres[i % 6] * (1 + i % 4) + chance.normal(size=8) * 0.1).tolist(), "clash") for i in range(400)]
    rows += [(400 + i, i % 2, rows[5][2], "equal") for i in range(30)] + [(440, 9, rows[1][2], "pair"), (441, 9, rows[2][2], "pair")]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [3e38] * 8, [1.0], [], [0.0] * 8]
    return rows + [(450 + 10 * i, 1, v, "odd") for i, v in enumerate(odd)] + [(None, 1, [1.0] * 8, "no id"), (600, None, [1.0] * 8, "no label")]


def test_equals_a_search_of_all_scores(spark, vectors, monkeypatch):
    expected = all_scores(vectors)
    assert len(expected) > 100 and mined(spark, vectors) == expected


def test_ranges_of_coordinates_lose_no_row(vectors, monkeypatch):
    """Small buckets and look-ups for every anchor give what one product over all rows gives."""
    usable = [r for r in vectors if r[0] is not None and r[0] < 440]
    own = {"id": np.array([r[0] for r in usable]), "label": np.array([r[1] for r in usable]),
           "vector": np.floor(256 * np.array([r[2] for r in usable]))}
    asked = {name: column[::7] for name, column in own.items()} | {"low": np.full(len(own["id"][::7]), -1e15), "high": np.full(len(own["id"][::7]), 1e15)}
    whole = hard_negatives.highest(asked, own, 5, True)
    monkeypatch.setattr(hard_negatives, "BUCKET", 40)
    monkeypatch.setattr(hard_negatives, "SHARE", 2.0)
    for a, b in zip(hard_negatives.highest(asked, own, 5, True), whole):
        assert a.tolist() == b.tolist()


def test_no_vectors_and_no_anchors(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, 1, [1.0], ""), (2, 2, [1.0], "")]) == []
