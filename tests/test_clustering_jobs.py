"""The clustering jobs against the laws of k-means, recomputed from their customers in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll import jobs
from tillroll.operators import clustering
from tillroll.schema import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def customers(spark, tables):
    return {r.customer_id: np.array([r[f] for f in FEATURE_COLUMNS], float) for r in jobs.rfm_inliers(spark, tables).collect()}


@pytest.fixture(scope="module")
def curve(spark, tables):
    return {r.k: r.wcss for r in jobs.wcss_curve(spark, tables).collect()}


def labelled(customers, rows):
    """Features, cluster ids and the mean of each cluster."""
    assert len(rows) == len({r.customer_id for r in rows})
    x, labels = np.array([customers[r.customer_id] for r in rows]), np.array([r.cluster_id for r in rows])
    return x, labels, {c: x[labels == c].mean(axis=0) for c in np.unique(labels).tolist()}


def test_costs_fall_with_each_further_cluster(spark, tables, customers, curve):
    x = np.array(list(customers.values()))
    assert sorted(curve) == list(range(1, 11))
    assert curve[1] == pytest.approx(((x - x.mean(axis=0)) ** 2).sum())
    assert all(curve[k + 1] < curve[k] for k in range(1, 10))
    fit = jobs.kmeans_fit(spark, tables).collect()
    assert [(r.k, r.n_customers, r.wcss) for r in fit] == [(3, len(customers), curve[3])]


def test_the_elbow_lies_farthest_from_the_chord(spark, tables, curve):
    rows = {r.k: r for r in jobs.elbow_k(spark, tables).collect()}
    chord = np.array([9.0, curve[10] - curve[1]])
    for k, row in rows.items():
        own = np.array([k - 1.0, curve[k] - curve[1]])
        assert row.distance == pytest.approx(abs(chord[0] * own[1] - chord[1] * own[0]) / np.hypot(*chord))
    assert [k for k, r in rows.items() if r.is_elbow] == [max(rows, key=lambda k: (rows[k].distance, -k))]


def test_customers_are_in_the_cluster_whose_mean_is_nearest(spark, tables, customers, curve):
    chosen = next(r.k for r in jobs.elbow_k(spark, tables).collect() if r.is_elbow)
    rows = jobs.cluster_customers(spark, tables).collect()
    x, labels, means = labelled(customers, rows)
    assert len(rows) == len(customers) and sorted(means) == list(range(chosen))
    distances = np.array([((x - means[c]) ** 2).sum(axis=1) for c in range(chosen)]).T
    own = distances[np.arange(len(x)), labels]
    assert (own <= distances.min(axis=1) * (1 + 1e-9)).all() and own.sum() == pytest.approx(curve[chosen])
    for row in jobs.cluster_centroids(spark, tables).collect():
        assert [row[f] for f in FEATURE_COLUMNS] == pytest.approx(means[row.cluster_id].tolist())
        assert row["size"] == (labels == row.cluster_id).sum()


def test_segments_are_named_by_value(spark, tables, customers):
    rows = jobs.segment_customers(spark, tables).collect()
    assert {r.customer_id for r in rows} == set(customers)
    _, _, means = labelled(customers, rows)
    names = {r.cluster_id: r.cluster for r in rows}
    spent = sorted(means, key=lambda c: -means[c][FEATURE_COLUMNS.index("monetary")])
    assert names[spent[0]] == "oro" and names[spent[-1]] == "bronce"


def test_fixed_names_go_to_three_of_ten_clusters(spark, tables, customers, curve):
    rows = jobs.segment_customers_as_coded(spark, tables).collect()
    assert {(r.cluster_id, r.cluster) for r in rows} == {(0, "oro"), (1, "bronce"), (2, "plata")}
    x, labels, means = labelled(customers, rows)
    sizes = {r.cluster_id: r["size"] for r in jobs.kmeans_models(spark, tables).where("k = 10").collect()}
    assert all((labels == c).sum() == sizes[c] for c in means) and len(rows) < len(customers)


def spread_points(spark, n):
    x = np.random.default_rng(5).normal(size=(n, 3)) * [10, 10, 300]
    rows = [(f"c{i}", *map(float, p)) for i, p in enumerate(x)]
    return x, spark.createDataFrame(rows, "customer_id string, recency double, frequency double, monetary double")


@pytest.mark.parametrize("own", [100_000, 200])
def test_few_passes_over_all_points_settle_every_start(spark, monkeypatch, own):
    passes, one_pass = [], clustering.lloyd_pass
    monkeypatch.setattr(clustering, "lloyd_pass", lambda *a: passes.append(1) or one_pass(*a))
    monkeypatch.setattr(clustering, "POINTS_PER_MODEL", own)
    x, points = spread_points(spark, 2000)
    sweep = clustering.kmeans_sweep(points, [1, 6], n_init=3)
    assert len(sweep.fits) == 6 and max(f.iterations for f in sweep.fits) > len(passes)
    for fit in sweep.fits:
        d2 = ((x[:, None] - fit.centres[None]) ** 2).sum(axis=2)
        labels = d2.argmin(axis=1)
        assert np.allclose([x[labels == c].mean(axis=0) for c in range(fit.k)], fit.centres, atol=1e-6)
        assert fit.wcss == pytest.approx(d2.min(axis=1).sum()) and fit.sizes == np.bincount(labels).tolist()
