"""End-to-end checks of preparation, RFM, uploads and CSV on small built inputs."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators import reports, rfm
from tillroll.plans import preparation
from tillroll.schema import INVOICE_COLUMNS, LINE_COLUMNS, PREPARED_SCHEMA, RAW_TYPES
from tillroll.sources import csv_files, uploads

# A small invoice file with every kind of dirt the preparation handles; all
# values are made up for the test.
GOLDEN_CSV = """ Invoice No,Stock Code,DESCRIPTION,Quantity,Invoice Date,Unit Price,Customer ID,Region
1001,A1,MUG,2,01/12/2010 08:26,2.5,1,France
1001,A1,MUG,2,01/12/2010 08:26,2.5,1,France
1001,B2,,4,01/12/2010 08:26,1.5,1,France
1001,B2,unknown,4,01/12/2010 08:26,1.5,1,France
1002,C3,"7"" FRAME, CAFÉ",3,8/12/2011 23:00,3.0,2,Germany
1003,POST,POSTAGE,1,9/12/2011 1:00,4.0,3,United Kingdom
1003,post,POSTAGE,1,9/12/2011 1:00,4.0,3,United Kingdom
C1004,A1,MUG,-1,10/12/2011 09:00,2.5,1,France
C1005,m,MANUAL,-2,05/03/2011 10:00,2.0,2,Germany
1006,A1,MUG,500,05/03/2011 11:00,2.5,2,Germany
1007,D4,LAMP,2,05/03/2011 12:00,90.0,2,Germany
1008,A1,MUG,3,05/03/2011 13:00,0.0,1,France
1009,A1,MUG,3,05/03/2011 14:00,2.5,,France
1010,A1,MUG,0,05/03/2011 15:00,2.5,3,United Kingdom
1011,B2,BOWL,5,05/03/2011 16:00,1.5,4,
"""


def _golden_raw(spark):
    folder = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    with open(f"{folder}/lines.csv", "w", encoding="latin-1") as fh:
        fh.write(GOLDEN_CSV)
    return csv_files.scan_raw_csv(spark, f"{folder}/lines.csv", encoding="latin1")


def test_golden_preparation(spark):
    raw = _golden_raw(spark)
    prepared = preparation.prepare(raw).cache()
    assert prepared.count() == 9
    types = Counter(r[0] for r in prepared.select("transaction_type").collect())
    assert types == {"ventas": 5, "otros": 3, "devoluciones": 1}
    months = {r["month"]: r["total_cost"] for r in reports.monthly_revenue(prepared).collect()}
    assert months == {3: 3.5, 12: 25.5}
    assert [r["description"] for r in reports.top_products(prepared).collect()] == [
        "BOWL", "unknown", '7" FRAME, CAFÉ', "POSTAGE", "MUG", "MANUAL"]
    table = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"])
             for r in rfm.rfm_table(prepared).collect()}
    assert table == {"1": (372, 2, 11.0), "2": (0, 1, 9.0), "3": (0, 1, 4.0), "4": (278, 1, 7.5)}
    assert sorted(r[0] for r in rfm.rfm_inliers(rfm.rfm_table(prepared)).collect()) == ["2", "3", "4"]


def test_golden_null_counts_after_critical_drop(spark):
    _, counts = preparation.resolve_nulls(preparation.ingest(_golden_raw(spark)))
    assert {r[0]: r[1] for r in counts.collect()} == {"description": 1, "customer_id": 0}


def test_rejects_and_prepared_give_back_the_ingested_lines(spark):
    raw = _golden_raw(spark)
    ingested = preparation.ingest(raw)
    filled = ingested.withColumn("description", F.coalesce("description", F.lit("unknown")))
    kept = preparation.prepare(raw).select(*LINE_COLUMNS)
    rejected = preparation.rejects(raw)
    both = Counter(tuple(r) for r in kept.unionByName(rejected.select(*LINE_COLUMNS)).collect())
    assert both == Counter(tuple(r) for r in filled.collect())
    assert Counter(r["reason"] for r in rejected.collect()) == {
        "duplicate": 2, "critical_null": 1, "zero_price": 1, "quantity_outlier": 1, "price_outlier": 1}


def test_copies_are_found_whatever_the_sign_of_a_zero_amount(spark):
    line = ("1", "A", "MUG", -1, "01/12/2010 08:26", 0.0, "1", "France")
    lines = preparation.ingest(spark.createDataFrame([line, line[:5] + (-0.0,) + line[6:]], ", ".join(
        f"{c} {RAW_TYPES[c].simpleString()}" for c in INVOICE_COLUMNS)))
    for found in (preparation.distinct_lines(lines), preparation.repeated_lines(lines)):
        assert [str(r["total_cost"]) for r in found.collect()] == ["0.0"]


def test_ingest_fails_on_a_missing_column(spark):
    raw = _golden_raw(spark).drop("region")
    try:
        preparation.ingest(raw)
    except ValueError as err:
        assert "region" in str(err)
    else:
        raise AssertionError("ingest accepted a table without region")


def test_csv_round_trip_keeps_every_value(spark):
    rows = [
        ("1", "A", 'say "hi", then', 2, dt.datetime(2023, 1, 2, 3, 4), 1.25, "c", " padded ", 2.5, 1, 2023, "ventas"),
        ("2", "B", "", -1, None, 0.1, "d", "Zürich", -0.1, None, None, "devoluciones"),
        ("3", None, "two\nlines", None, dt.datetime(2023, 12, 31, 23, 59), None, "e", None, None, 12, 2023, "otros"),
    ]
    df = spark.createDataFrame(rows, PREPARED_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    csv_files.write_csv(df, path)
    csv_files.write_csv(df, path)
    back = csv_files.read_prepared_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


# Upload files invented for the test: one good file with ';' separators and
# bad lines, one whose header lacks a column.
FEED = [
    ("up/f1.csv", 1, "Region; Invoice No ;Stock Code;Description;QUANTITY;Invoice Date;Unit Price;Customer ID"),
    ("up/f1.csv", 2, 'France;1;A;"MUG; ""BIG""";2;1/2/2023 8:26;2.50;7'),
    ("up/f1.csv", 3, "France;1;A;MUG;2.5;1/2/2023 8:26;2.50;7"),
    ("up/f1.csv", 4, "France;1;A;MUG;2;1/2/2023 8:26;2,50;7"),
    ("up/f1.csv", 5, "France;1;A;MUG;2;31/02/2023 8:26;2.50;7"),
    ("up/f1.csv", 6, "France;1;A;MUG;2"),
    ("up/f1.csv", 7, ""),
    ("up/f1.csv", 8, "NA;1;A; padded ;;1/2/2023 8:26;;None"),
    ("up/f2.csv", 1, "Invoice No,Stock Code,Description,Quantity,Invoice Date,UnitPrice,Customer ID,Region"),
    ("up/f2.csv", 2, "1,A,MUG,2,1/2/2023 8:26,2.5,7,France"),
]


def test_upload_parsing_and_quarantine(spark):
    text = spark.createDataFrame(FEED, "file_name string, line_no bigint, text string")
    files = spark.createDataFrame([("up/f1.csv", ";"), ("up/f2.csv", ",")], "file_name string, sep string")
    parsed = uploads.parse_lines(text, files)
    good = {r["line_no"]: r for r in uploads.typed_lines(parsed).collect()}
    assert sorted(good) == [2, 8]
    assert good[2]["description"] == 'MUG; "BIG"' and good[2]["unit_price"] == 2.5
    assert good[2]["invoice_date"] == dt.datetime(2023, 2, 1, 8, 26)
    assert good[8]["region"] is None and good[8]["description"] == " padded " and good[8]["quantity"] is None
    bad = {(r["file_name"], r["line_no"]): r["reason"]
           for r in uploads.quarantined_lines(parsed, text, files).collect()}
    assert bad == {("up/f1.csv", 3): "bad_quantity", ("up/f1.csv", 4): "bad_price",
                   ("up/f1.csv", 5): "bad_date", ("up/f1.csv", 6): "field_count",
                   ("up/f2.csv", 1): "missing_column"}


def test_upload_summary_covers_every_data_line(spark, data_root):
    from tillroll import jobs

    for folder in ["sf0.001", "odd"]:
        rows = jobs.upload_ingest_summary(spark, f"{data_root}/{folder}").collect()
        assert rows
        for r in rows:
            if r.header_ok:
                assert r.ingested_lines + r.quarantined_lines + r.empty_lines == r.data_lines
            else:
                assert r.ingested_lines == 0 and r.quarantined_lines == 0


def test_empty_input_gives_empty_results(spark):
    import pytest

    from tillroll.operators import clustering

    schema = ("invoice_no string, stock_code string, description string, quantity bigint, invoice_date string, "
              "unit_price double, customer_id string, region string")
    prepared = preparation.prepare(spark.createDataFrame([], schema))
    assert prepared.count() == 0
    assert reports.monthly_revenue(prepared).count() == 0
    assert reports.region_price_distribution(prepared).count() == 0
    features = rfm.rfm_table(prepared)
    assert features.count() == 0
    assert rfm.rfm_inliers(features).count() == 0
    with pytest.raises(ValueError):
        clustering.kmeans_sweep(features, [1, 2])


def test_segmentation_pipeline_on_prepared_lines(spark, data_root):
    import numpy as np

    from tillroll.plans import segmentation
    from tillroll.sources.tables import invoice_lines

    prepared = preparation.prepare(invoice_lines(spark, f"{data_root}/sf0.001")).cache()
    result = segmentation.segment(prepared, range(1, 6), n_init=2, seed=3)
    curve = result.curve.orderBy("k").collect()
    assert [r.is_elbow for r in curve].count(True) == 1 and curve[[r.is_elbow for r in curve].index(True)].k == result.k
    customers = result.customers.collect()
    assert len(customers) == rfm.rfm_inliers(rfm.rfm_table(prepared)).count()
    x = np.array([[c.recency, c.frequency, c.monetary] for c in customers], float)
    labels = np.array([c.cluster_id for c in customers])
    means = np.array([x[labels == c].mean(0) for c in range(result.k)])
    own = ((x - means[labels]) ** 2).sum(1)
    assert (own <= ((x[:, None] - means[None]) ** 2).sum(2).min(1) * (1 + 1e-9) + 1e-6).all()
    tiers_by_value = sorted({(c.cluster, c.cluster_id) for c in customers}, key=lambda t: -means[t[1], 2])
    if result.k > 1:
        assert tiers_by_value[0][0] == "oro" and tiers_by_value[-1][0] == "bronce"
    assert result.lines.count() <= prepared.count()


def test_raw_csv_scan_rejects_bad_input(spark):
    import pytest

    folder = tempfile.mkdtemp(prefix="bad-csv-", dir="/tmp")
    open(f"{folder}/empty.csv", "w").close()
    with pytest.raises(ValueError):
        csv_files.scan_raw_csv(spark, f"{folder}/empty.csv")
    with open(f"{folder}/no_region.csv", "w", encoding="latin-1") as fh:
        fh.write(GOLDEN_CSV.replace(",Region", "").replace(",France", "").replace(",Germany", ""))
    with pytest.raises(ValueError, match="region"):
        preparation.ingest(csv_files.scan_raw_csv(spark, f"{folder}/no_region.csv"))
    with open(f"{folder}/short.csv", "w", encoding="latin-1") as fh:
        fh.write(GOLDEN_CSV.splitlines()[0] + "\n1001,A1,MUG\n")
    with pytest.raises(Exception):
        csv_files.scan_raw_csv(spark, f"{folder}/short.csv").collect()
    missing = csv_files.scan_raw_csv(spark, f"{folder}/short.csv", mode="PERMISSIVE").collect()
    assert missing[0]["region"] is None


def test_upload_parsing_agrees_with_a_line_by_line_csv_reader(spark, data_root):
    import csv

    from tillroll.schema import INVOICE_COLUMNS, NULL_TOKENS
    from tillroll.sources.tables import read_table

    for folder in ["sf0.001", "odd"]:
        text = read_table(spark, f"{data_root}/{folder}", "feed_text")
        files = read_table(spark, f"{data_root}/{folder}", "feed_files")
        heads = {r.file_name: (r.sep, r.names) for r in uploads.header_table(text, files).collect()}
        for r in uploads.parse_lines(text, files).collect():
            sep, names = heads[r.file_name]
            fields = next(csv.reader([r.text], delimiter=sep, quotechar='"', doublequote=True))
            assert len(fields) == r.n_fields
            if r.reason is None:
                want = {n: (None if f in NULL_TOKENS else f) for n, f in zip(names, fields)}
                assert {c: r[c] for c in INVOICE_COLUMNS} == {c: want[c] for c in INVOICE_COLUMNS}


def _expected_reason(fields, names):
    import re
    from datetime import datetime

    from tillroll.schema import NULL_TOKENS

    if len(fields) != 8:
        return "field_count"
    row = {n: (None if f in NULL_TOKENS else f) for n, f in zip(names, fields)}
    if row["quantity"] is not None and not re.fullmatch(r"[+-]?\d{1,18}", row["quantity"]):
        return "bad_quantity"
    if row["unit_price"] is not None and not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", row["unit_price"]):
        return "bad_price"
    if row["invoice_date"] is not None:
        text = row["invoice_date"]
        if not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}", text):
            return "bad_date"
        try:
            datetime.strptime(text, "%d/%m/%Y %H:%M")
        except ValueError:
            return "bad_date"
    return None


def test_upload_reasons_agree_with_plain_python_rules(spark, data_root):
    import csv

    from tillroll.sources.tables import read_table

    for folder in ["sf0.001", "odd"]:
        text = read_table(spark, f"{data_root}/{folder}", "feed_text")
        files = read_table(spark, f"{data_root}/{folder}", "feed_files")
        heads = {r.file_name: (r.sep, r.names, r.complete) for r in uploads.header_table(text, files).collect()}
        parsed = uploads.parse_lines(text, files)
        got = {(r.file_name, r.line_no): r.reason for r in uploads.quarantined_lines(parsed, text, files).collect()}
        good = {(r.file_name, r.line_no) for r in uploads.typed_lines(parsed).collect()}
        for r in text.collect():
            if r.file_name not in heads:
                continue
            sep, names, complete = heads[r.file_name]
            key = (r.file_name, r.line_no)
            if r.line_no == 1:
                assert got.get(key) == (None if complete else "missing_column")
                continue
            if not complete or r.text == "":
                assert key not in got and key not in good
                continue
            want = _expected_reason(next(csv.reader([r.text], delimiter=sep, quotechar='"')), names)
            assert got.get(key) == want and (key in good) == (want is None), (key, r.text)
