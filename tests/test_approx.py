"""Approximate quantiles stay within a 1% rank error; counts and means are exact."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import duck
from tillroll import jobs


def _within(values: np.ndarray, p: float, v: float, err: float = 0.01) -> bool:
    n = len(values)
    return (values < v).sum() <= (p + err) * n and (values > v).sum() <= (1 - p + err) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_iqr_bounds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    got = {r.column_name: r for r in jobs.approx_iqr_bounds_job(spark, tables).collect()}
    for column in ["quantity", "unit_price"]:
        values = np.array([v for (v,) in con.execute(
            f"SELECT CAST({column} AS DOUBLE) FROM invoice_lines WHERE {column} IS NOT NULL").fetchall()])
        values = values[~np.isnan(values)]
        r = got[column]
        assert _within(values, 0.25, r.q1) and _within(values, 0.75, r.q3)
        assert r.lower_bound == r.q1 - 1.5 * (r.q3 - r.q1) and r.upper_bound == r.q3 + 1.5 * (r.q3 - r.q1)


def test_approx_rfm_fences(spark, data_root):
    tables = f"{data_root}/sf0.01"
    features = jobs.rfm_table(spark, tables).toPandas()
    for r in jobs.approx_rfm_fences(spark, tables).collect():
        values = features[r.column_name].dropna().to_numpy(dtype=float)
        assert _within(values, 0.25, r.q1) and _within(values, 0.75, r.q3)


def test_approx_region_price_distribution(spark, data_root):
    tables = f"{data_root}/sf0.01"
    prepared = jobs.prepared_lines(spark, tables).select("region", "unit_price").toPandas()
    for r in jobs.approx_region_price_distribution(spark, tables).collect():
        values = prepared.loc[prepared.region == r.region, "unit_price"].dropna().to_numpy()
        assert r.n == len(values) and r.mean == pytest.approx(values.mean(), rel=1e-9)
        for p, v in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            assert _within(values, p, v)
