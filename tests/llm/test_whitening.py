"""Whitened vectors against numpy's own eigendecomposition."""

import numpy as np
import pytest

from gridstrain.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 7, 30])
def test_updates_keep_the_decomposition(size):
    rng = np.random.default_rng(size)
    rows = np.floor(rng.normal(0, 30, (150, size)))
    rows[3], rows[9], rows[20:30, : size // 2] = rows[2], 0, 0
    if size == 7:
        rows[:, 4] = rows[:, 5]
    values, vectors = np.zeros(size), np.eye(size)
    for n, row in enumerate(rows, 1):
        values, vectors = whitening.rank_one_update(values, vectors, row)
        whole = rows[:n].T @ rows[:n]
        assert np.allclose(vectors * values @ vectors.T, whole, atol=1e-10 * max(1, whole.max()))
        assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-11)


def embeddings(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, component string").repartition(5)


def test_tables_without_variance(spark):
    assert whitening.whiten(embeddings(spark, [])).count() == 0
    assert whitening.whiten(embeddings(spark, [[1, 2]] * 5)).count() == 0
    line = whitening.whiten(embeddings(spark, [[0, 0], [1, 1], [3, 3]])).toPandas()
    assert sorted(line["component"]) == [1, 1, 1] and np.isclose(line["whitened"].pow(2).mean(), 1)


def test_unequal_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="from 1 to 2 components"):
        whitening.whiten(embeddings(spark, [[1], [1, 2]]))
