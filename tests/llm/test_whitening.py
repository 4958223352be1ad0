"""Whitening against a plain numpy version, on small vectors."""

import numpy as np
import pytest

from quarterdeck.llm.whitening import whiten


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(2)
    values = np.floor(rng.normal(size=(3000, 5)) * [90, 50, 20, 9, 4]).astype(int) + 1_000_000
    values[:900] = values[0]  # copies of one vector count once
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)] + [(-1, None, "x"), (-2, [], "x"), (-3, [1, 2], "x")]
    got = whiten(spark.createDataFrame(rows, "id long, v array<long>, N string"), "v", 3).orderBy("id").toPandas()
    assert got.id.tolist() == list(range(len(values)))

    fit = np.unique(values, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (values - sums / n) @ axes[:, :1:-1] / np.sqrt(variance[:1:-1])
    white = np.stack(got.whitened)
    assert np.abs(white * np.sign((white * want).sum(0)) - want).max() < 1e-9
    assert np.stack(got.explained)[0] == pytest.approx(variance[:1:-1] / variance.sum())
    assert (got.deviation == ((n * values - sums) ** 2).sum(1)).all()
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows, n", [([], 0), ([(1, None)], 0), ([(1, [3, 4]), (2, [3, 4])], 2)])
def test_vectors_without_variance_have_no_components(spark, rows, n):
    got = whiten(spark.createDataFrame(rows, "id long, v array<long>"), "v").collect()
    assert len(got) == n
    assert all(r.whitened == [] and r.deviation == 0 and r.n == 1 for r in got)
