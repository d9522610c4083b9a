"""Restarts: streams and upload ingest take in new input once, never twice."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from tillroll.plans import upload_ingest

# Landed lines made up for the test; the third file re-sends two lines of the first.
LINES = {
    "a": [("landing/d1/a.csv", "1", "X", "MUG", 2, "1/2/2023 8:26", 2.5, "7", "France", "2023-02-01 09:00:00"),
          ("landing/d1/a.csv", "1", "Y", "BOWL", 1, "1/2/2023 8:26", 4.0, "7", "France", "2023-02-01 09:00:00"),
          ("landing/d1/a.csv", "1", "Y", "BOWL", 1, "1/2/2023 8:26", 4.0, "7", "France", "2023-02-01 09:00:00")],
    "b": [("landing/d2/b.csv", "2", "Z", "LAMP", 3, "2/3/2023 10:00", 1.5, "8", None, "2023-03-06 10:00:00"),
          ("landing/d2/b.csv", "3", "post", "POSTAGE", 1, "2/3/2023 10:00", 0.0, "8", "Spain", "2023-03-02 11:00:00")],
    "c": [("landing/d9/c_resend.csv", "1", "X", "MUG", 2, "01/02/2023 08:26", 2.5, "7", "France", "2023-02-09 09:00:00"),
          ("landing/d9/c_resend.csv", "1", "Y", "BOWL", 1, "1/2/2023 8:26", 4.0, "7", "France", "2023-02-09 09:00:00")],
}
SCHEMA = ("source_file string, invoice_no string, stock_code string, description string, quantity bigint, "
          "invoice_date string, unit_price double, customer_id string, region string, received_at string")


def _land(spark, folder, name):
    df = spark.createDataFrame(LINES[name], SCHEMA).withColumn("received_at", F.to_timestamp_ntz("received_at"))
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _all(spark, names):
    rows = [r for n in names for r in LINES[n]]
    return spark.createDataFrame(rows, SCHEMA).withColumn("received_at", F.to_timestamp_ntz("received_at"))


# Upload files invented for the test.
FEED_1 = [("up/f1.csv", 1, "Invoice No,Stock Code,Description,Quantity,Invoice Date,Unit Price,Customer ID,Region"),
          ("up/f1.csv", 2, "1,A,MUG,2,1/2/2023 8:26,2.5,7,France"),
          ("up/f1.csv", 3, "1,A,MUG,two,1/2/2023 8:26,2.5,7,France")]
FEED_2 = [("up/f2.csv", 1, "Invoice No,Stock Code,Description,Quantity,Invoice Date,Unit Price,Customer ID,Region"),
          ("up/f2.csv", 2, "2,B,BOWL,1,2/2/2023 9:00,4.0,8,Spain")]


def test_upload_ingest_skips_ingested_files_and_redoes_an_uncommitted_batch(spark):
    out = tempfile.mkdtemp(prefix="uploads-", dir="/tmp")
    files = spark.createDataFrame([("up/f1.csv", ","), ("up/f2.csv", ",")], "file_name string, sep string")
    schema = "file_name string, line_no bigint, text string"
    lines, bad = upload_ingest.ingest_uploads(spark, spark.createDataFrame(FEED_1, schema), files, out)
    assert (lines.count(), bad.count()) == (1, 1)
    # A stopped run that wrote lines for the next batch but not its ledger.
    spark.createDataFrame(FEED_2, schema).write.mode("overwrite").parquet(f"{out}/lines/batch_id=1")
    both = spark.createDataFrame(FEED_1 + FEED_2, schema)
    lines, bad = upload_ingest.ingest_uploads(spark, both, files, out)
    assert sorted((r.file_name, r.line_no) for r in lines.collect()) == [("up/f1.csv", 2), ("up/f2.csv", 2)]
    assert bad.count() == 1
    lines, bad = upload_ingest.ingest_uploads(spark, both, files, out)
    assert lines.count() == 2 and bad.count() == 1
    assert upload_ingest.committed_batches(spark, out) == [0, 1]
