"""Whitened vectors against numpy on small tables made up here."""

import numpy as np

from feedloom.llm.whitening import whitened_vectors

VECTORS = "vec_id long, embedding array<long>, index string, x string"


def test_projections_match_numpy(spark):
    draw = np.random.default_rng(2)
    x = (draw.normal(size=(3000, 12)) @ draw.normal(size=(12, 12)) * 20).astype(int) + 1_000_000
    x[2000:] = x[7]  # a third are copies of one vector
    x[:, 11] = x[:, 0] + x[:, 1]  # no direction of its own
    odd = [(9001, None), (9002, []), (9003, [None, *[1] * 11]), (9004, [1, 2])]
    table = spark.createDataFrame([(i, v, "i", "x") for i, v in [*enumerate(x.tolist()), *odd]], VECTORS)
    found = whitened_vectors(table).toPandas()

    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[:0:-1], directions[:, :0:-1]
    expected = (n * x - sums) / n @ directions / np.sqrt(variances)
    whitened = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert whitened.shape == expected.shape == (3000, 11)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-8)
    assert set(found.n) == {n} and found.identity_error.max() < 1e-8
    assert np.allclose(found.groupby("component").explained.first(), variances / variances.sum())
    assert found.groupby("vec_id").deviation.first().tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_tables_without_two_different_vectors(spark):
    for rows in ([], [(1, [1, 2], "i", "x")], [(1, [1, 2], "i", "x"), (2, [1, 2], "i", "x")]):
        assert whitened_vectors(spark.createDataFrame(rows, VECTORS)).count() == 0
