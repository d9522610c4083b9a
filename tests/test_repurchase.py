"""Chances of buying again: better than recency alone, and blind to what came later."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tests.test_customers_and_products import line, prepared
from tillroll.operators import repurchase

END = dt.datetime(2023, 12, 31, 12)
CUT = END - dt.timedelta(days=90)


def made_up_sales():
    """Customers invented for the test: each buys at a rate of their own, and some stop for good."""
    chance = random.Random(7)
    rows = [line(customer="c0", when=END)]
    for number in range(2500):
        rate, now = chance.gammavariate(1.2, 1 / 80), END - dt.timedelta(days=chance.uniform(100, 700))
        while now < END:
            rows.append(line(customer=f"c{number}", when=now))
            now += dt.timedelta(days=chance.expovariate(rate))
            if chance.random() < 0.05:
                break
    return rows


def test_forecast_beats_the_share_of_buyers_by_recency(spark):
    rows = made_up_sales()
    days = defaultdict(list)
    for row in rows:
        days[row[6]].append(row[4])
    got = {r.customer_id: r for r in repurchase.repurchase_chance(prepared(spark, *rows)).collect()}
    assert got.keys() == days.keys()
    groups = defaultdict(list)
    for customer, r in got.items():
        before = [day for day in days[customer] if day <= CUT]
        assert r.bought == any(day > CUT for day in days[customer])
        assert 0 <= r.chance <= 1 and (r.test_chance is None) == (not before)
        if before:
            groups[(CUT - max(before)).days // 30].append((r.test_chance, r.bought))
    error = naive = 0.0
    for members in groups.values():
        share = sum(bought for _, bought in members) / len(members)
        error += sum((forecast - bought) ** 2 for forecast, bought in members)
        naive += sum((share - bought) ** 2 for _, bought in members)
    assert sum(map(len, groups.values())) >= 2000 and error < naive


def test_the_test_forecast_does_not_see_later_sales(spark):
    rows = made_up_sales()[:1500]
    fewer = [row for row in rows if row[4] <= CUT or row[4] == END]
    forecasts = [{r.customer_id: r.test_chance and round(r.test_chance, 6)
                  for r in repurchase.repurchase_chance(prepared(spark, *lines)).where("test_chance IS NOT NULL").collect()}
                 for lines in (rows, fewer)]
    assert forecasts[0] == forecasts[1] != {}


def test_chances_of_short_histories(spark):
    assert repurchase.repurchase_chance(prepared(spark)).collect() == []
    first, again = CUT, CUT + dt.timedelta(seconds=1)
    rows = prepared(spark, line(when=END), line(when=END), line(customer="2", when=first), line(customer="3", when=again),
                    line(customer="4", when=None), line(customer=None), line(customer="5", kind="devoluciones"))
    got = {r.customer_id: r for r in repurchase.repurchase_chance(rows).collect()}
    assert {c: (r.test_chance, r.bought) for c, r in got.items()} == {
        "1": (None, True), "2": (0.5, False), "3": (None, True)}
    assert all(0 < r.chance < 1 for r in got.values())
