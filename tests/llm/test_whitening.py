from fractions import Fraction

import numpy as np
import pytest

from tallyline.llm.whitening import fit_whitening, whitened_components, whitened_embeddings


def made_up(spark, folder, dims=6, n=300):
    rng = np.random.default_rng(4)
    mix = rng.normal(size=(dims, dims))
    rows = [(i, (rng.normal(size=dims) @ mix).tolist()) for i in range(n)]
    rows[10:40] = [(i, rows[0][1]) for i in range(10, 40)]  # copies count once in the fit
    rows[3], rows[4], rows[5] = (3, None), (4, [None] * dims), (5, [float("nan")] * dims)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return {i: [int(np.floor(np.float64(np.float32(c)) * 64)) + 1_000_000 for c in v] for i, v in rows if i not in (3, 4, 5)}


def test_components_equal_a_plain_decomposition(spark, tmp_path):
    whole = made_up(spark, str(tmp_path))
    rows = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == 6 * len(whole) == len({(r["vec_id"], r["component"]) for r in rows})
    fit = np.array(sorted(set(map(tuple, whole.values()))), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    off = n * fit - sums
    covariance = np.array([[float(Fraction(int(c), n**3)) for c in row] for row in off.T @ off])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    signs = {}
    for r in rows:
        k, x = r["component"] - 1, np.array(whole[r["vec_id"]], dtype=object)
        assert r["n"] == n and r["deviation"] == ((n * x - sums) ** 2).sum()
        assert r["explained"] == pytest.approx(values[k] / np.trace(covariance), rel=1e-9)
        want = ((n * x - sums) / n).astype(float) @ axes[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, 1 if want * r["whitened"] > 0 else -1)
        assert sign * r["whitened"] == pytest.approx(want, abs=1e-8)
        assert r["identity_error"] < 1e-9


def test_large_entries_stay_exact(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-(2**40), 2**40, (50, 3)) + 2**45
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id int, x array<long>")
    model = fit_whitening(df, 3)
    assert np.allclose(model.values, np.sort(np.linalg.eigvalsh(np.cov(x.T.astype(float), bias=True)))[::-1], rtol=1e-9)
    assert {r["deviation"] for r in whitened_components(df, "id").collect()} == {None}


def test_no_variance_no_components(spark):
    rows = [(1, [5, 5, 1]), (2, [5, 5, 1]), (None, [5, 5, 3])]
    df = spark.createDataFrame(rows, "id int, x array<long>")
    got = whitened_components(df, "id").collect()
    assert [(r["id"], r["component"], abs(r["whitened"]), r["explained"]) for r in got] == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0), (None, 1, 1.0, 1.0)]
    assert whitened_components(df.where("id > 0"), "id").count() == whitened_components(df.limit(0), "id").count() == 0
