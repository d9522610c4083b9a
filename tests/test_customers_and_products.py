"""Demand forecasts and CSV exports, and edge cases of returns, names and cohorts.

All invoice lines written out here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll import jobs
from tillroll.operators import products, purchases, tiers
from tillroll.schema import PREPARED_SCHEMA
from tillroll.sources import csv_files


def line(customer="1", code="A", when=dt.datetime(2023, 1, 1), quantity=1, kind="ventas", invoice="i", price=1.0):
    return (invoice, code, "thing", quantity, when, price, customer, "Spain", quantity * price,
            when and when.month, when and when.year, kind)


def prepared(spark, *rows):
    return spark.createDataFrame(list(rows), PREPARED_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_the_month_before(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = jobs.forecast_product_demand(spark, tables).collect()
    sales = jobs.prepared_lines(spark, tables).where("transaction_type = 'ventas' AND stock_code IS NOT NULL")
    month = rows[0].last_month
    before = (month - dt.timedelta(days=1)).replace(day=1)
    units = {(r.stock_code, r.m): r.n for r in sales.selectExpr("stock_code", "trunc(invoice_date, 'month') m", "quantity")
             .groupBy("stock_code", "m").agg({"quantity": "sum"}).toDF("stock_code", "m", "n").collect()}
    assert {r.stock_code for r in rows} == {code for code, m in units if m and m <= month}
    assert all(r.last_units == units.get((r.stock_code, month), 0) for r in rows)
    assert all(0 <= r.forecast < float("inf") and 0 <= r.test_forecast < float("inf") for r in rows)
    error = sum(abs(r.test_forecast - r.last_units) for r in rows)
    assert error <= sum(abs(units.get((r.stock_code, before), 0) - r.last_units) for r in rows)


def test_forecast_of_short_histories(spark):
    assert products.forecast_demand(prepared(spark)).collect() == []
    one_month = prepared(spark, line())
    assert products.forecast_demand(one_month).collect() == []
    two_months = prepared(spark, line(quantity=4), line(when=dt.datetime(2023, 2, 3)))
    [row] = products.forecast_demand(two_months).collect()
    assert tuple(row) == ("A", dt.date(2023, 1, 1), 4, None, 4.0)


def test_returns_trace_to_the_latest_purchase_up_to_their_time(spark):
    day = dt.datetime(2023, 3, 1, 12)
    rows = prepared(
        spark, line(when=day, quantity=2), line(when=day, quantity=3, invoice="j"), line(when=day + dt.timedelta(days=9)),
        line(when=day + dt.timedelta(hours=47), quantity=-1, kind="devoluciones"),
        line(when=day, quantity=-2, kind="devoluciones"), line(when=None, quantity=-3, kind="devoluciones"),
        line(customer="2", when=day, quantity=-4, kind="devoluciones"), line(code=None, quantity=-5, kind="devoluciones"))
    got = {r.quantity: (r.sold_at, r.sold_quantity, r.kept_days) for r in purchases.match_returns(rows).collect()}
    nothing = (None, None, None)
    assert got == {-1: (day, 5, 1), -2: (day, 5, 0), -3: nothing, -4: nothing, -5: nothing}


def test_cohorts_keep_months_without_sales(spark):
    rows = prepared(spark, line(), line(when=dt.datetime(2023, 3, 5), quantity=2), line(customer="2"))
    got = sorted(tuple(r)[1:] for r in purchases.cohort_retention(rows).collect())
    assert got == [(0, 2, 2, 1.0, 2.0), (1, 2, 0, 0.0, 0.0), (2, 2, 1, 0.5, 2.0)]
    assert purchases.cohort_retention(prepared(spark)).collect() == []


def test_catalogue_cleans_every_kind_of_white_space(spark):
    rows = spark.createDataFrame(
        [(" a1 ", "red　 mug "), ("A1", "Red Mug"), ("A1", "straße"), ("a1", None), (" \t", "x"),
         (None, "x"), ("b", " ")], "stock_code string, description string")
    got = {tuple(r) for r in products.product_catalogue(rows).collect()}
    assert got == {("A1", "RED MUG", 4, 3), ("B", None, 1, 1)}


def test_new_reports_of_no_lines_are_empty(spark):
    none = prepared(spark)
    assert products.similar_products(none).collect() == []
    assert purchases.match_returns(none).collect() == []
    assert tiers.segment_dashboard(none.selectExpr("*", "'oro' AS cluster")).collect() == []


def test_csv_export_is_prepared_into_the_given_folder(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    headers = ["Invoice No", "Stock Code", "Description", "Quantity", "Invoice Date", "Unit Price", "Customer ID", "Region"]
    raw = jobs.raw_invoice_columns(spark, tables).toDF(*headers)
    export, results = str(tmp_path / "export"), str(tmp_path / "results")
    csv_files.write_csv(raw.select(*reversed(headers)), export, sep="|")
    for _ in range(2):
        jobs.prepare_csv_export(spark, export, results, sep="|", results_sep=";")
    got, want = csv_files.read_prepared_csv(spark, results, sep=";"), jobs.prepared_lines(spark, tables)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    csv_files.write_csv(raw.drop("Region"), export)
    with pytest.raises(ValueError, match="region"):
        jobs.prepare_csv_export(spark, export, results)
