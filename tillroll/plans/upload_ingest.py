"""Incremental, restart-safe ingestion of uploaded CSV files.

Each run takes the files not yet ingested, parses them, and writes three
folders for the run's batch: the typed lines, the quarantine and the ledger
of the batch's files.  The ledger folder is written last and is the commit:
readers only see batches whose ledger is complete.  A run that stops half
way leaves an uncommitted batch, which the next run overwrites, so a restart
neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillroll.session import complete_subfolders
from tillroll.sources.uploads import parse_lines, quarantined_lines, typed_lines

LINES_SCHEMA = ("file_name string, line_no bigint, invoice_no string, stock_code string, description string, "
                "quantity bigint, invoice_date timestamp_ntz, unit_price double, customer_id string, region string")
QUARANTINE_SCHEMA = "file_name string, line_no bigint, text string, reason string"


def committed_batches(spark: SparkSession, out_dir: str) -> list[int]:
    """Batch numbers whose ledger folder was completely written."""
    return complete_subfolders(spark, f"{out_dir}/ledger", "batch_id")


def _read_batches(spark: SparkSession, folder: str, batches: list[int], schema: str) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/batch_id={b}" for b in batches])


def ingest_uploads(spark: SparkSession, feed_text: DataFrame, feed_files: DataFrame,
                   out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ingest every upload file not yet in the ledger; return all committed
    typed lines and quarantined lines."""
    done = committed_batches(spark, out_dir)
    pending = feed_text
    if done:
        seen = _read_batches(spark, f"{out_dir}/ledger", done, "file_name string")
        pending = feed_text.join(seen, "file_name", "left_anti")
    # A file whose manifest row is still missing waits for a later run.
    pending = pending.join(feed_files.select("file_name").distinct(), "file_name", "left_semi")
    files = pending.select("file_name").distinct()
    if not files.isEmpty():
        batch = (max(done) + 1) if done else 0
        parsed = parse_lines(pending, feed_files).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            typed_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/lines/batch_id={batch}")
            quarantined_lines(parsed, pending, feed_files).write.mode("overwrite").parquet(
                f"{out_dir}/quarantine/batch_id={batch}")
            files.write.mode("overwrite").parquet(f"{out_dir}/ledger/batch_id={batch}")
        finally:
            parsed.unpersist()
        done = committed_batches(spark, out_dir)
    return (_read_batches(spark, f"{out_dir}/lines", done, LINES_SCHEMA),
            _read_batches(spark, f"{out_dir}/quarantine", done, QUARANTINE_SCHEMA))
