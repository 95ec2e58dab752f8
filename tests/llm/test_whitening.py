"""Exact components against numpy, and whitening of small made-up vectors."""

import numpy as np

from jobmart.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def test_characteristic_polynomial_of_known_matrices():
    assert whitening.characteristic_polynomial([[2, 1], [1, 2]]) == [3, -4, 1]
    assert whitening.characteristic_polynomial([[2, 0, 0], [0, 2, 0], [0, 0, 0]]) == [0, 4, -4, 1]
    rng = np.random.default_rng(4)
    a = rng.integers(-2 ** 20, 2 ** 20, (12, 6)).astype(object)
    matrix = [[int(v) for v in row] for row in a.T @ a]
    polynomial = whitening.characteristic_polynomial(matrix)
    roots = whitening.largest_roots(polynomial, 6, sum(matrix[i][i] for i in range(6)))
    assert np.allclose([r / 2 ** 64 for r in roots], np.linalg.eigvalsh(np.array(matrix, float))[::-1], rtol=1e-12)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    c = rng.normal(size=(400, 12)) * np.linspace(0.1, 1, 12)
    c[:100] = c[0]  # a third of the rows are copies, nearly
    odd = [(None, c[1].tolist()), (7, None), (8, [float("nan")] * 12), (9, [None] * 12), (10, []), (11, [1.0]), (12, [float("inf")] * 12)]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(c)] + [(i, v, "x") for i, v in odd], SCHEMA)
    found = whitening.whiten(rows.repartition(5), "vec_id", "embedding").collect()
    x = np.floor(1024 * np.concatenate([c, c[1:2]])).astype(np.int64) + 100_000
    n, values = len(x), np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert len(found) == 8 * n and {r["n"] for r in found} == {n} and found[0]["identity_error"] < 1e-9
    white = np.zeros((400, 8))
    for r in found:
        assert abs(r["explained"] / (values[r["component"] - 1] / values.sum()) - 1) < 1e-9
        if r["vec_id"] is not None:
            white[r["vec_id"], r["component"] - 1] = r["whitened"]
            assert r["deviation"] == ((n * x[r["vec_id"]] - x.sum(axis=0)) ** 2).sum()
    axes = np.linalg.eigh(np.cov(x.T, bias=True))[1][:, ::-1][:, :8]
    plain = (x[:400] - x.mean(axis=0)) @ axes / np.sqrt(values[:8])
    assert np.allclose(np.abs(white), np.abs(plain), atol=1e-8)


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i % 2), 3.0, -float(i % 2)], "x") for i in range(10)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding").collect()
    assert len(found) == 10 and all(abs(abs(r["whitened"]) - 1) < 1e-12 and r["explained"] == 1 for r in found)
    same = spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, SCHEMA)
    assert whitening.whiten(same, "vec_id", "embedding").count() == 0
    assert whitening.whiten(same.limit(0), "vec_id", "embedding").count() == 0


def test_very_large_entries_add_up_exactly(spark):
    # Made-up vectors whose products exceed what a double holds exactly.
    rows = spark.createDataFrame([(i, [float(2 ** 25 + i), float(i * i)], "x") for i in range(6)], SCHEMA)
    n, s, matrix = whitening.scatter(rows.withColumnRenamed("embedding", "vector"))
    x = [[1024 * (2 ** 25 + i), 1024 * i * i] for i in range(6)]
    assert n == 6 and s == [sum(a) for a in zip(*x)]
    assert matrix == [[6 * sum(r[i] * r[j] for r in x) - s[i] * s[j] for j in range(2)] for i in range(2)]
