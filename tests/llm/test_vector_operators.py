"""Vector operators against brute force, on small made-up rows with odd cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickfold.llm.hard_negatives import hard_negatives
from clickfold.llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, whitened_rows


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")


def test_whitening_matches_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    data = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 12)) * 50 + rng.normal(size=(300, 12)) + 100_000).astype(int)
    rows = [(i, 0, x.tolist()) for i, x in enumerate(data)]
    rows += [(900, 0, None), (901, 0, [1, None]), (902, 0, [1, 2]), (903, 0, [])]
    got = whitened_rows(vectors(spark, rows).withColumn("whitened", F.lit(1)), 8).toPandas()
    assert len(got) == 300 * 8 and set(got["n"]) == {300}
    values, axes = np.linalg.eigh(np.cov(data.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (data - data.mean(axis=0)) @ axes[:, :8] / np.sqrt(values[:8])
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got.groupby("component")["explained"].first(), values[:8] / values.sum())
    assert got["identity_error"].max() < 1e-9
    exact = {i: sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x, data.sum(axis=0))) for i, x in enumerate(data)}
    assert dict(zip(got["vec_id"], got["deviation"])) == exact


def test_factor_and_rotations_keep_the_matrix():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (5, 3), (9, 9), (4, 0)):
        half = rng.normal(size=(size, rank)) * 3.0 ** -np.arange(rank)
        factor, order = pivoted_cholesky(half @ half.T)
        assert factor.shape == (size, rank)
        w = orthogonal_columns(factor)
        assert np.allclose(w @ w.T, (half @ half.T)[order][:, order])
        assert np.allclose(w.T @ w, np.diag((w ** 2).sum(axis=0)), atol=1e-14)


@pytest.mark.parametrize("rows", [[], [(1, 0, None)], [(1, 0, [5, 5]), (2, 0, [5, 5])]])
def test_rows_without_variance_have_no_components(spark, rows):
    assert whitened_rows(vectors(spark, rows)).collect() == []


def test_repeated_rows_count_each_time_and_far_vectors_have_no_exact_deviation(spark):
    rows = [(1, 0, [0, 0]), (1, 0, [0, 0]), (2, 0, [3, 1]), (3, 0, [2**31, 0])]
    assert fit_whitening(vectors(spark, rows), 2).n == 4
    got = {r.vec_id: r.deviation for r in whitened_rows(vectors(spark, rows)).collect()}
    assert got[3] is None and got[1] == 0 + (2**31 + 3) ** 2 + 1


def expected_negatives(rows, every):
    """Hard negatives by comparing every anchor with every row."""
    rows = {(i, y, tuple(v)) for i, y, v in rows if i is not None and y is not None and v is not None and None not in v}
    out = set()
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * z for x, z in zip(v, w)), i, y) for i, y, w in rows if i != a and len(w) == len(v))
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fit = [(i, -s) for s, i, y in scored if y != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out |= {(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fit, 1)}
    return out


def test_hard_negatives_match_all_pairs(spark):
    rng = random.Random(2)
    centres = [[rng.randint(-40, 40) for _ in range(20)] for _ in range(3)]
    rows = [(i, rng.randrange(3), [x + rng.randint(-25, 25) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(i, i % 2, centres[0]) for i in range(400, 460)]  # many ties
    rows += [rows[7], (501, None, centres[1]), (502, 1, None), (503, 1, [1, None]), (None, 1, centres[1]), (510, 0, [2, 3]), (511, 0, [2, 2]), (512, 1, [2, 2]), (520, 1, [])]
    got = hard_negatives(vectors(spark, rows).withColumn("rank", F.lit(0)), F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in got.collect()]
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert len(found) == len(set(found)) and set(found) == expected_negatives(rows, 10)


def test_hard_negatives_of_no_rows(spark):
    assert hard_negatives(vectors(spark, []), F.col("vec_id") > 0).collect() == []
