"""Product bundles against a plain count, and the laws of the normal revenue range."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.test_customers_and_products import line, prepared
from tillroll import jobs
from tillroll.operators import bundles, revenue_days


def test_bundles_match_a_plain_count(spark):
    # Invoices made up for the test; some products repeat within one.
    baskets = [set("ABCD") if i % 4 else set("ABCE") | {str(i)} for i in range(40)] + [{"A"}, {"B", "C"}] * 5
    rows = [line(invoice=f"i{i}", code=code) for i, basket in enumerate(baskets) for code in sorted(basket) * 2]
    rows += [line(invoice=None, code="A"), line(code=None), line(kind="devoluciones", quantity=-1)]
    held = Counter(c for b in baskets for n in (1, 2, 3, 4, 5) for c in combinations(sorted(b), n))
    want = {c: (len(c), n, n / 50, n / 50 / math.prod(held[(p,)] / 50 for p in c)) for c, n in held.items() if len(c) > 2 and n >= 10}
    got = {tuple(r.products): (r.n_products, r.n_invoices, r.share, r.lift)
           for r in bundles.product_bundles(prepared(spark, *rows)).collect()}
    assert got.keys() == want.keys() and all(got[c] == pytest.approx(want[c]) for c in want)
    assert bundles.product_bundles(prepared(spark)).count() == 0


def test_pattern_trees_get_only_products_of_possible_bundles(spark, monkeypatch):
    # Invoices made up for the test: A, B and C are often bought together, D and E only in pairs, the rest once.
    baskets = [f"ABC{'DE'[i % 2]}" if i < 12 else "DE" for i in range(30)]
    rows = [line(invoice=f"i{i}", code=code) for i, basket in enumerate(baskets) for code in [*basket, f"x{i}"]]
    seen, fit = [], bundles.FPGrowth.fit

    def watched(self, held):
        seen.extend(sorted(r["items"]) for r in held.collect())
        return fit(self, held)

    monkeypatch.setattr(bundles.FPGrowth, "fit", watched)
    found = bundles.product_bundles(prepared(spark, *rows)).collect()
    assert [(r.products, r.n_invoices) for r in found] == [(["A", "B", "C"], 12)]
    assert seen == [["A", "B", "C"]] * 12


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_normal_revenue_range(spark, data_root, folder):
    by_region = defaultdict(list)
    for r in jobs.unusual_revenue_days(spark, f"{data_root}/{folder}").orderBy("region", "day").collect():
        by_region[r.region].append(r)
    active = {r.region for r in jobs.prepared_lines(spark, f"{data_root}/{folder}").selectExpr("region", "date(invoice_date) d")
              .distinct().groupBy("region").count().where(f"count >= {0.9 * len(next(iter(by_region.values())))}").collect()}
    ranged, unusual, error, naive = 0, 0, 0.0, 0.0
    for region, days in by_region.items():
        assert all((r.day - days[0].day).days == i for i, r in enumerate(days))
        assert all(r.expected is None and not r.unusual for r in days[:56])
        for i, r in enumerate(days[56:], 56):
            median = statistics.median(d.revenue for d in days[i - 56:i])
            assert r.lower <= r.expected <= r.upper and r.unusual == (not r.lower <= r.revenue <= r.upper)
            assert r.unusual or not 0 < 10 * median < r.revenue
            if region in active:
                ranged, unusual = ranged + 1, unusual + r.unusual
                error, naive = error + abs(r.revenue - r.expected), naive + abs(r.revenue - days[i - 7].revenue)
    assert unusual <= 0.03 * ranged and error <= naive


def test_a_planted_day_is_found(spark):
    days = [dt.datetime(2023, 1, 1) + dt.timedelta(days=i) for i in range(100)]
    rows = [line(when=day, price=500.0 if i == 80 else 10.0 + i % 7) for i, day in enumerate(days)]
    found = revenue_days.unusual_revenue_days(prepared(spark, *rows)).where("unusual").collect()
    assert [r.day for r in found] == [days[80].date()]
