"""Whitened coordinates against numpy's eigenvectors."""

import numpy as np

from carelake.llm.whitening import fit, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def test_equals_a_direct_decomposition(spark):
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(300, 12)) * np.linspace(1, 2, 12)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    copies = [(1000 + i, vectors[0].tolist(), None) for i in range(200)]
    odd = [(None, vectors[1].tolist(), None), (1, None, None), (2, [], None), (3, [1.0, 2.0], None),
           (4, [None] * 12, None), (5, [float("nan")] * 12, None), (6, [float("-inf")] * 12, None)]
    table = spark.createDataFrame(rows + copies + odd, SCHEMA)
    found = fit(table)

    whole = np.unique(np.floor(vectors.astype(float) * 256), axis=0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert found.count == len(whole)
    assert np.allclose(found.variances, values, rtol=1e-12)
    assert np.allclose(np.abs(np.sum(found.directions * axes, axis=0)), 1, atol=1e-12)
    assert np.isclose(found.total_variance, np.cov(whole.T, bias=True).trace()) and found.identity_error < 1e-9

    got = whiten(table, found).collect()
    assert len(got) == len(rows) + len(copies) + 1
    row = next(r for r in got if r.vec_id == 17)
    x = np.floor(vectors[17].astype(float) * 256)
    assert row.deviation == sum((len(whole) * int(a) - int(s)) ** 2 for a, s in zip(x, whole.sum(axis=0)))
    expected = (x - whole.mean(axis=0)) @ axes / np.sqrt(values)
    assert np.allclose(np.abs(row.whitened), np.abs(expected), atol=1e-9)


def test_too_little_variance_gives_fewer_components(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0], None) for i in range(20)], SCHEMA)
    assert len(fit(line).variances) == 1
    assert {len(r.whitened) for r in whiten(line, fit(line)).collect()} == {1}
    for table in (line.limit(0), line.limit(1), line.filter("vec_id = 3").unionAll(line.filter("vec_id = 3"))):
        assert whiten(table, fit(table)).count() == 0


def test_equal_variances_are_still_certified(spark):
    corners = [(i, [float(i >> b & 1) for b in range(6)], None) for i in range(64)]
    found = fit(spark.createDataFrame(corners, SCHEMA))
    assert np.allclose(found.variances, 128.0 ** 2) and found.identity_error < 1e-9
