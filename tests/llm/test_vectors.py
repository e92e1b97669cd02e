"""Whitening against numpy's eigenvectors, and nearest neighbours against all distances."""

import numpy as np
import pytest

from shopvalue.llm import neighbours, small_world, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string, shard string"


@pytest.fixture(scope="module")
def odd_vectors():
    """Made-up vectors in three groups: copies, nulls, zeros and other lengths among them."""
    draw = np.random.default_rng(4)
    points = draw.normal(size=(400, 8)) + draw.normal(size=(3, 8))[np.arange(400) % 3] * 3
    rows = [(i, [float(np.float32(v)) for v in p], 1, "x", "y") for i, p in enumerate(points)]
    rows += [(1000 + i, rows[7][1], 1, "x", "y") for i in range(60)]
    rows += [rows[3], (501, None, 1, None, None), (502, [], 1, None, None), (503, [0.0] * 8, 1, None, None), (504, [1.0, 2.0], None, None, None)]
    rows += [(505, [float("nan")] * 8, 1, None, None), (506, [float("inf")] + [0.0] * 7, 1, None, None), (507, [None] + [1.0] * 7, 1, None, None)]
    return rows


def whole(rows, zero=True):
    return [(r[0], np.array(r[1], float)) for r in rows if r[1] and len(r[1]) == 8 and None not in r[1]
            and np.isfinite(r[1]).all() and (zero or any(r[1]))]


def test_whitening_equals_eigenvectors(spark, odd_vectors):
    found = whitening.whiten(spark.createDataFrame(odd_vectors, SCHEMA).repartition(4)).collect()
    grid = np.array([np.floor(v * 256) for _, v in whole(odd_vectors)]).astype(int)
    distinct = np.unique(grid, axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = sorted((i, *np.abs((x - distinct.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4]))) for (i, _), x in zip(whole(odd_vectors), grid))
    assert np.allclose(sorted((r.vec_id, *map(abs, r.whitened)) for r in found), expected, atol=1e-9)
    assert np.allclose(found[0].explained, values[:4] / values.sum())
    assert {r.n for r in found} == {len(distinct)} and max(r.identity_error for r in found) < 1e-9
    deviation = {i: int(d) for (i, _), d in zip(whole(odd_vectors), ((len(distinct) * grid - distinct.sum(0)) ** 2).sum(1))}
    assert all(int(r.deviation) == deviation[r.vec_id] for r in found)
    assert {r.label for r in found} == {1} and "shard" in found[0]


def test_whitening_with_few_directions(spark):
    def of(*vectors):
        return whitening.whiten(spark.createDataFrame([(i, list(v)) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))

    line = of((0.0, 0.0, 1.0), (1.0, 2.0, 1.0), (2.0, 4.0, 1.0), (2.0, 4.0, 1.0)).collect()
    assert [len(r.whitened) for r in line] == [1] * 4 and line[0].explained == pytest.approx([1.0])
    assert [r.whitened for r in of((1.0, 2.0), (1.0, 2.0)).collect()] == [[], []]
    assert of().collect() == []
    far = of((1e300, 0.0), (-1e300, 1.0), (0.5, 0.5)).collect()
    assert all(np.isfinite(r.whitened).all() for r in far)


def test_small_eigenvalues_are_exact():
    draw = np.random.default_rng(0)
    turn, _ = np.linalg.qr(draw.normal(size=(30, 30)))
    values = np.logspace(0, -9, 30)
    found, components = whitening.principal_components((turn * values) @ turn.T)
    assert np.allclose(found, values, rtol=1e-5)
    assert np.allclose(np.abs((components * turn).sum(0)), 1, atol=1e-5)


def nearest(rows, query, most):
    """Ids and distances by comparing the query with every row."""
    rows = {i: v for i, v in whole(rows, zero=False)}
    return sorted((float(np.sqrt(((v - rows[query]) ** 2).sum())), i) for i, v in rows.items() if i != query)[:most]


def test_neighbours_of_small_tables_are_exact(spark, odd_vectors):
    df = spark.createDataFrame(odd_vectors, SCHEMA).repartition(3)
    index = neighbours.build_index(df, most=5, shard_vectors=150)
    assert index.select("shard").distinct().count() > 1
    asked = df.where("vec_id % 9 = 0 or vec_id > 500")
    found = {}
    for r in neighbours.search(index, asked, most=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    ids = {i for i, _ in whole(odd_vectors, zero=False) if i % 9 == 0 or i > 500}
    assert found == {i: nearest(odd_vectors, i, 5) for i in ids}


def test_fewer_rows_than_neighbours(spark):
    def of(*vectors):
        df = spark.createDataFrame([(i, list(v)) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        return [(r.query_id, r["rank"], r.vec_id, r.score) for r in neighbours.search(neighbours.build_index(df), df.where("vec_id < 1")).collect()]

    assert of((1.0, 0.0), (4.0, 4.0), (1.0, 0.0)) == [(0, 1, 2, 0.0), (0, 2, 1, 5.0)]
    assert of((1.0, 0.0)) == [] and of((0.0, 0.0), (1.0, 1.0)) == [] and of() == []


def test_recall_where_directions_are_random():
    draw = np.random.default_rng(1)
    points = draw.normal(size=(6000, 48))
    graph = small_world.SmallWorld(points, small_world.levels(6000, 0))
    graph.build(neighbours.BUILD_WIDTH)
    queries = draw.normal(size=(100, 48))
    found = graph.search(queries, neighbours.SEARCH_WIDTH)
    true = np.argsort(((queries[:, None, :] - points[None]) ** 2).sum(2), 1)[:, :10]
    assert np.mean([np.isin(t, f).mean() for t, f in zip(true, found)]) >= 0.95
