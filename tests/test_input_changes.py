"""Inputs that are folders, grow, or hold unusual lines."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.test_restarts import LINES, SCHEMA
from tillroll import jobs, store
from tillroll.operators import cleaning, rfm
from tillroll.plans import upload_ingest
from tillroll.session import shared_dir
from tillroll.sources import csv_files


def landed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("received_at", F.to_timestamp_ntz("received_at"))


@pytest.fixture(scope="module")
def same_table_twice(spark, data_root):
    """One table as a single file, and the same lines as a folder of three files."""
    folder = tempfile.mkdtemp(prefix="folder-table-", dir="/tmp")
    spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet").repartition(3).write.parquet(
        f"{folder}/invoice_lines.parquet")
    return f"{data_root}/sf0.001", folder


def test_a_changed_input_replaces_the_prepared_lines(spark):
    folder = tempfile.mkdtemp(prefix="changing-", dir="/tmp")
    landed(spark, LINES["a"]).write.parquet(f"{folder}/invoice_lines.parquet")
    before = jobs.prepare_transactions(spark, folder)
    assert before.count() == 2
    landed(spark, LINES["b"]).write.mode("append").parquet(f"{folder}/invoice_lines.parquet")
    after = jobs.prepare_transactions(spark, folder)
    place = lambda df: {os.path.dirname(file) for file in df.inputFiles()}
    assert after.count() == 3 and place(after) == place(before)
    # Nothing is rebuilt while the input stays as it is.
    files = after.inputFiles()
    assert jobs.prepare_transactions(spark, folder).inputFiles() == files


def test_only_own_scratch_folders_are_removed(spark):
    folder = store.scratch_folder(spark, "test")
    spark.range(3).write.parquet(f"{folder}/table")
    store.discard(spark, folder)
    assert not os.path.exists(folder)
    with pytest.raises(ValueError, match="not a scratch folder"):
        store.discard(spark, tempfile.mkdtemp(prefix="other-", dir="/tmp"))


def test_added_rows_show_at_once(spark):
    folder = tempfile.mkdtemp(prefix="growing-", dir="/tmp")
    landed(spark, LINES["a"]).write.parquet(f"{folder}/invoice_lines.parquet")
    assert jobs.ingest_transactions(spark, folder).count() == 3
    before = jobs.fingerprint(spark, folder, "invoice_lines")
    landed(spark, LINES["b"]).write.mode("append").parquet(f"{folder}/invoice_lines.parquet")
    assert jobs.ingest_transactions(spark, folder).count() == 5
    assert jobs.fingerprint(spark, folder, "invoice_lines") != before


def test_tables_are_kept_in_the_configured_folder(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


# Upload text invented for the test.
NAMES = ["Invoice No", "Stock Code", "Description", "Quantity", "Invoice Date", "Unit Price", "Customer ID", "Region"]


def test_upload_lines_by_name_separator_and_range(spark):
    good = ["1", "A", '"MUG\t""L"""', str(2**63 - 1), "1/2/2023 8:26", "2.5", "7", "France"]
    text = [("tab", 1, "\t".join(NAMES)), ("tab", 2, "\t".join(good)), ("tab", 3, "\t".join(["1", "A", "MUG", str(2**63), *good[4:]])),
            ("nine", 1, ",".join([*NAMES, "Note"])), ("nine", 2, "1,A,MUG,2,1/2/2023 8:26,2.5,7,France"),
            ("nine", 3, "1,A,MUG,2,1/2/2023 8:26,2.5,7,France,x"), ("later", 1, ",".join(NAMES)),
            ("later", 2, "3,C,JUG,1,1/2/2023 8:26,2.5,7,France")]
    feed = spark.createDataFrame(text, "file_name string, line_no bigint, text string")
    files = [("tab", "\t"), ("nine", ",")]
    out = tempfile.mkdtemp(prefix="uploads-", dir="/tmp")
    ingest = lambda known: upload_ingest.ingest_uploads(
        spark, feed, spark.createDataFrame(known, "file_name string, sep string"), out)
    lines, bad = ingest(files)
    found = {(r.file_name, r.line_no): (r.description, r.quantity, r.region) for r in lines.collect()}
    assert found == {("tab", 2): ('MUG\t"L"', 2**63 - 1, "France"), ("nine", 2): ("MUG", 2, "France")}
    assert {(r.file_name, r.line_no, r.reason) for r in bad.collect()} == {
        ("tab", 3, "bad_quantity"), ("nine", 3, "field_count")}
    # The manifest row of the third file comes later, and so do its lines.
    lines, _ = ingest([*files, ("later", ",")])
    assert lines.where("file_name = 'later'").count() == 1 and lines.count() == 3


def test_recency_ignores_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The clocks change in between.
        times = spark.sql("select timestamp_ntz'2023-03-11 12:00:00' a, timestamp_ntz'2023-03-12 12:15:00' b, "
                          "timestamp_ntz'2023-11-05 11:59:00' c, timestamp_ntz'2023-11-04 12:00:00' d")
        assert tuple(times.select(rfm.complete_days(F.col("a"), F.col("b")),
                                  rfm.complete_days(F.col("d"), F.col("c"))).first()) == (1, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_copies_of_one_row_spread_over_tasks(spark):
    repeated = spark.range(20_001).select(F.lit("x").alias("a"), F.lit(None).cast("int").alias("b"))
    copies = cleaning.surplus_copies(repeated.unionByName(spark.createDataFrame([("y", 1)], "a string, b int")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = [r["count"] for r in copies.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(per_task) == 20_000 and len(per_task) > 2 and max(per_task) < 10_000


def test_prepared_csv_with_another_separator(spark, data_root):
    prepared = jobs.prepared_lines(spark, f"{data_root}/sf0.001")
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/prepared"
    csv_files.write_csv(prepared, path, sep=";")
    back = csv_files.read_prepared_csv(spark, path, sep=";")
    assert back.exceptAll(prepared).count() == 0 and back.count() == prepared.count()
