"""Whitening against its defining properties and a plain computation in one process."""

import numpy as np
import pytest

from sheetload.llm import whitening as W


@pytest.mark.parametrize("variances", [
    [5, 4, 3, 2, 1, 0.5], [3, 1, 1, 1, 0.2, 0.1], [2, 2, 1 + 1e-9, 1, 1 - 1e-9, 0.3], [1, 1, 1, 1, 1, 1], [4, 1e-7, 2e-7, 0, 0, 0]])
def test_refined_eigenvectors_are_exact_to_double_precision(variances):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0]
    a = turn @ np.diag(variances) @ turn.T
    a = (a + a.T) / 2
    values, x = W.eigenvectors(a)
    assert np.abs(values - sorted(variances, reverse=True)).max() < 1e-14 * max(variances)
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-15 * 6
    assert np.abs(a @ x - x * values).max() < 3e-15 * max(variances)


def test_whitened_table(spark):
    """Long vectors with a large common offset, repeated and incomplete ones among them."""
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 40).astype(int) + 1_000_000
    rows = [(i, v, "a") for i, v in enumerate(x.tolist())]
    odd = [(900, x[0].tolist(), "a"), (901, None, "a"), (902, [1, None, 3, 4, 5], "a"), (903, [1, 2], "a"), (904, [], "a")]
    found, model = W.whiten(spark.createDataFrame(rows + odd, "id long, vector array<long>, whitened string").drop("whitened"), 3)
    got = {r.id: r.whitened for r in found.collect()}
    assert sorted(got) == [*range(300), 900] and got[900] == got[0]
    distinct = np.unique(x, axis=0)
    values, turn = np.linalg.eigh(np.cov(distinct.T, bias=True))
    plain = (x - distinct.mean(axis=0)) @ turn[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    ours = np.array([got[i] for i in range(300)])
    assert np.abs(np.abs(ours) - np.abs(plain)).max() < 1e-9
    assert model.count == len(distinct) and model.sums == distinct.sum(axis=0).tolist()
    assert model.identity_error < 1e-10 and abs(model.trace / values.sum() - 1) < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [float("nan"), 1.0])], [(1, [2.0, 3.0]), (1, [2.0, 3.0])]])
def test_without_variance_there_are_no_components(spark, rows):
    found, model = W.whiten(spark.createDataFrame(rows, "id long, vector array<double>"), 3)
    assert all(r.whitened == [] for r in found.collect()) and not len(model.variances)
