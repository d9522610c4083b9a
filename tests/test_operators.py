"""Small hand-built inputs for single operators, including odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import day_first_time, parse_invoice_date
from tillroll.functions.quantiles import box_stats, exact_quantile_values, exact_quantiles, fence_values
from tillroll.operators import cleaning, clustering, fences, reports, tiers
from tillroll.plans import preparation
from tillroll.sources import csv_files
from tillroll.sources.tables import normalize_name


def test_normalize_name():
    assert normalize_name(" Unit Price ") == "unit_price"
    assert normalize_name("UnitPrice") == "unitprice"
    assert normalize_name("a  b") == "a__b"


def test_day_first_time(spark):
    df = spark.createDataFrame([("1/2/2011 8:26",), (None,), ("31/02/2011 08:26",), ("2011-02-01 08:26",)], "t string")
    got = [r[0] for r in df.select(day_first_time(F.col("t"))).collect()]
    assert str(got[0]) == "2011-02-01 08:26:00"
    assert got[1:] == [None, None, None]


def test_parse_invoice_date_fails_on_impossible_time(spark):
    df = spark.createDataFrame([("31/02/2011 08:26",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_invoice_date(F.col("t"))).collect()


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    n, (q1, q3) = exact_quantile_values(df, "v", [0.25, 0.75])
    assert n == 4 and q1 == 1.75 and q3 == 4.75


@pytest.mark.parametrize("split_points", [1, 2, 64])
def test_quantiles_exact_with_any_split_points(spark, split_points):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 50, 997).astype(float).tolist()
    df = spark.createDataFrame([(v,) for v in values], "v double")
    _, got = exact_quantile_values(df, "v", [0.1, 0.25, 0.5, 0.75, 0.9], split_points=split_points)
    assert np.allclose(got, np.quantile(values, [0.1, 0.25, 0.5, 0.75, 0.9]))


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(g, float(v)) for g in "abc" for v in rng.normal(size=101 + ord(g))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q1"], r["q3"]) for r in exact_quantiles(df, "v", [0.25, 0.75], ["q1", "q3"], ["g"],
                                                                  split_points=4).collect()}
    for g in "abc":
        vals = [v for k, v in rows if k == g]
        assert np.allclose(got[g], np.quantile(vals, [0.25, 0.75]))


def test_fence_keeps_values_on_the_bound(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 7]], "q long")
    f = fence_values(df, "q")
    assert (f["lower_bound"], f["upper_bound"]) == (-1.0, 7.0)
    assert fences.iqr_filter(df, "q").count() == 5


def test_fence_with_zero_spread(spark):
    df = spark.createDataFrame([(v,) for v in [5, 5, 5, 5, 6]], "q long")
    assert sorted(r[0] for r in fences.iqr_filter(df, "q").collect()) == [5, 5, 5, 5]


def test_mask_blanks_outliers_and_keeps_rows(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "id long, x double")
    got = sorted((r["id"], r["x"]) for r in fences.iqr_mask(df, ["x"]).collect())
    assert got == [(0, 1.0), (1, 2.0), (2, 3.0), (3, None)]


def test_box_stats(spark):
    df = spark.createDataFrame([("r", float(v)) for v in [1, 2, 3, 10]], "g string, v double")
    r = box_stats(df, "v", ["g"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 4.75)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 4.75, 1)


def test_drop_zero_price_keeps_null_negative_and_nan(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (-1.0,), (None,), (2.0,)], "unit_price double")
    assert sorted(cleaning.drop_zero_price(df).collect(), key=str) == sorted(
        spark.createDataFrame([(-1.0,), (None,), (2.0,)], "unit_price double").collect(), key=str)


def test_surplus_copies_is_the_multiset_difference(spark):
    rows = [("a", 1)] * 5 + [("b", None)] * 2 + [("c", 3)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(3)
    got = sorted(cleaning.surplus_copies(df).collect(), key=str)
    assert [tuple(r) for r in got] == [("a", 1)] * 4 + [("b", None)]


def test_top_products_breaks_ties_by_description(spark):
    df = spark.createDataFrame([(f"p{i:02d}", 1) for i in range(1, 13)], "description string, quantity long")
    assert [r[0] for r in reports.top_products(df).collect()] == [f"p{i:02d}" for i in range(1, 11)]


def test_classification_partitions_rows(spark):
    df = spark.createDataFrame([("POST", 1), ("post", 1), ("A", 0), ("A", None), (None, -2), ("m", -1), ("B", 3)],
                               "stock_code string, quantity long")
    got = [r["transaction_type"] for r in preparation.classify(df).collect()]
    assert got == ["ventas", "otros", "otros", "otros", "devoluciones", "otros", "ventas"]


def test_nearest_centroid_lowest_id_wins_a_tie(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0)], "recency double, frequency double, monetary double")
    got = tiers.assign_nearest(df, [(2, [0, 0, 0]), (1, [0, 0, 2])]).first()["cluster_id"]
    assert got == 1


def test_rank_tier_names():
    assert tiers.rank_tier_names([(0, 200.0, 250.0), (1, 2000.0, 5.0), (2, 1100.0, 60.0)]) == {
        1: "oro", 2: "plata", 0: "bronce"}
    assert tiers.rank_tier_names([(4, 1.0, 1.0)]) == {4: "plata"}


def test_elbow_picks_farthest_point():
    curve = list(zip(range(1, 11), [1000, 400, 100, 90, 80, 70, 60, 50, 40, 30]))
    assert [k for k, _, _, e in clustering.elbow(curve) if e] == [3]
    flat = [(k, 5.0) for k in range(1, 11)]
    assert [k for k, _, _, e in clustering.elbow(flat) if e] == [1]
    assert clustering.elbow([(1, 7.0)]) == [(1, 7.0, 0.0, True)]


def _three_groups(spark):
    centres = [(5, 40, 2000), (60, 15, 1100), (250, 3, 200)]
    rows = []
    for g, (r, f, m) in enumerate(centres):
        for dr in (-1, 0, 1):
            for df_ in (-1, 0, 1):
                for dm in (-1, 0, 1):
                    rows.append((f"c{g}-{dr}{df_}{dm}", r + dr, f + df_, float(m + dm)))
    return spark.createDataFrame(rows, "customer_id string, recency long, frequency long, monetary double")


def test_kmeans_sweep_finds_separated_groups(spark):
    points = _three_groups(spark)
    sweep = clustering.kmeans_sweep(points, range(1, 11), n_init=3, seed=0)
    fit = sweep.best[3]
    assert fit.converged and sorted(fit.sizes) == [27, 27, 27]
    assert fit.wcss == pytest.approx(162.0)
    assert [k for k, _, _, e in clustering.elbow(sweep.curve()) if e] == [3]
    w1 = sweep.best[1].wcss
    assert all(0 <= w <= w1 + 1e-6 for _, w in sweep.curve())


def test_kmeans_fit_is_a_local_optimum(spark):
    rng = np.random.default_rng(11)
    rows = [(f"p{i}", float(a), float(b), float(c)) for i, (a, b, c) in enumerate(rng.normal(size=(300, 3)) * 10)]
    points = spark.createDataFrame(rows, "customer_id string, recency double, frequency double, monetary double")
    fit = clustering.kmeans_sweep(points, [4], n_init=2, seed=1).best[4]
    x = np.array([r[1:] for r in rows])
    d2 = ((x[:, None, :] - fit.centres[None]) ** 2).sum(2)
    labels = d2.argmin(1)
    means = np.array([x[labels == c].mean(0) for c in range(4)])
    assert np.allclose(means, fit.centres, atol=1e-6)
    assert fit.wcss == pytest.approx(float(((x - means[labels]) ** 2).sum()), rel=1e-9)


def test_kmeans_caps_k_at_distinct_points(spark):
    rows = [("a", 1.0, 1.0, 1.0), ("b", 1.0, 1.0, 1.0), ("c", 2.0, 2.0, 2.0)]
    points = spark.createDataFrame(rows, "customer_id string, recency double, frequency double, monetary double")
    sweep = clustering.kmeans_sweep(points, range(1, 11), n_init=2)
    assert sorted(sweep.best) == [1, 2]
    assert sweep.best[2].wcss == pytest.approx(0.0)


def test_fixed_id_map_then_named_tier_filter(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "cluster_id int")
    kept = tiers.filter_named_tiers(tiers.name_tiers(df)).orderBy("cluster_id").collect()
    assert [(r.cluster_id, r.cluster) for r in kept] == [(0, "oro"), (1, "bronce"), (2, "plata")]


def test_tier_means_weigh_customers_by_lines(spark):
    df = spark.createDataFrame([("oro", 1, 1, 10.0)] * 3 + [("oro", 1, 1, 50.0)],
                               "cluster string, recency long, frequency long, monetary double")
    assert tiers.tier_means(df).first()["monetary"] == 20.0


def test_value_ranked_tiers_on_separated_groups(spark):
    points = _three_groups(spark)
    fit = clustering.kmeans_sweep(points, [3], n_init=2).best[3]
    labelled = tiers.assign_nearest(points, clustering.centres_as_list(fit))
    means = labelled.groupBy("cluster_id").agg(F.avg("monetary").alias("m"), F.avg("recency").alias("r")).collect()
    names = tiers.rank_tier_names([(r.cluster_id, r.m, r.r) for r in means])
    named = tiers.name_tiers(labelled, names)
    by_group = {r.customer_id[:2]: r.cluster for r in named.collect()}
    assert by_group == {"c0": "oro", "c1": "plata", "c2": "bronce"}
    assert _tier_counts(named) == {"oro": 27, "plata": 27, "bronce": 27}


def _tier_counts(df):
    from collections import Counter

    return Counter(r.cluster for r in df.collect())


def test_classification_options(spark):
    df = spark.createDataFrame([("POST", 1), ("Gift", 2), ("gift", -1)], "stock_code string, quantity long")
    folded = [r.transaction_type for r in preparation.classify(df, ignore_case=True).collect()]
    assert folded == ["otros", "ventas", "devoluciones"]
    custom = [r.transaction_type for r in preparation.classify(df, codes=["gift"], ignore_case=True).collect()]
    assert custom == ["ventas", "otros", "otros"]


def test_a_csv_folder_has_no_long_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "LINES_PER_FILE", 10)
    csv_files.write_csv(spark.range(35).coalesce(1), str(tmp_path / "out"))
    lengths = [len(f.read_text().splitlines()) for f in (tmp_path / "out").glob("*.csv")]
    assert sorted(lengths) == [6, 11, 11, 11]
    assert csv_files.read_csv_text(spark, str(tmp_path / "out")).count() == 35
