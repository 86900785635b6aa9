"""Clusters and searches of embedding vectors against plain loops over all pairs; all vectors are made up."""

import hashlib

import numpy as np
import pytest

from inboxlens.llm import clustering, search

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, cluster int, cutoff int"
ODD = [None, [], [None] * 8, [float("nan")] * 8, [0.5] * 7 + [float("inf")], [1.0] * 7 + [None], [0.5] * 5, [1e30] * 8]


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x", 1, 2, 3) for i, v in rows], SCHEMA).repartition(5)


def whole(vector):
    return [int(x) for x in np.clip(np.floor(np.array(vector, np.float32).astype(float) * 256), -(1 << 26), 1 << 26)]


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(8)
    centres = r.normal(size=(6, 8))
    made = [(i, (centres[i % 6] + r.normal(size=8) * 0.3).tolist()) for i in range(400)]
    return made + [(400 + i, made[3][1]) for i in range(150)] + [made[10], made[10]] + [(600 + i, v) for i, v in enumerate(ODD)]


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(np.float32(x)) for x in vector)


def lloyd(rows, clusters, rounds):
    data = [(i, whole(v)) for i, v in rows if usable(v) and len(v) == 8]
    first = sorted(data, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def nearest(v):
        distances = ((np.array(centroids) - v) ** 2).sum(1)
        return int(distances.argmin()), int(distances.min())

    for _ in range(rounds):
        labels = [nearest(v)[0] for _, v in data]
        groups = [[v for (_, v), label in zip(data, labels) if label == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *nearest(v)) for i, v in data]
    total = [sum(d for _, k, d in found if k == c) for c in range(len(centroids))]
    return sorted((i, k, d, total[k], sum(total), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                  for i, k, d in found)


@pytest.mark.parametrize("clusters", [7, 1000])
def test_clusters(spark, rows, clusters):
    rows = [r for r in rows if r[1] != ODD[-1]]
    found = clustering.cluster_vectors(table(spark, rows), clusters=clusters, rounds=3, dimensions=8)
    assert sorted(map(tuple, found.collect())) == lloyd(rows, clusters, 3)


def test_subvector_dictionaries_lose_nothing():
    part = np.random.default_rng(1).integers(-3, 3, (500, 2)).astype(np.int32)
    distinct, codes = clustering.encode_block(part)
    assert len(distinct) == 36 and (distinct[codes] == part).all()


@pytest.mark.parametrize("chunk", [3, 64, 4096])
def test_top_scores(spark, rows, monkeypatch, chunk):
    monkeypatch.setattr(search, "VECTORS", chunk)
    data = [(i, whole(v)) for i, v in rows if usable(v)]
    want = []
    for i, query in {i: v for i, v in data if i % 50 == 0}.items():
        scores = sorted((-sum(a * b for a, b in zip(query, v)), j) for j, v in data if j != i)
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1)]
    vectors = table(spark, [*rows, (None, rows[0][1])])
    found = search.top_scores(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_few_or_no_vectors(spark, rows):
    few, none = table(spark, rows[:3]), table(spark, rows).limit(0)
    assert sorted((r.query_id, r.rank) for r in search.top_scores(few, few).collect()) == [(i, k) for i in range(3) for k in (1, 2)]
    assert search.top_scores(few, none).count() == search.top_scores(none, few).count() == 0
    assert clustering.cluster_vectors(none).count() == 0
    assert clustering.cluster_vectors(few, dimensions=8, clusters=2, rounds=0).count() == 3
