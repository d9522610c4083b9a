"""Written tables: where jobs keep prepared data, snapshots and results.

A table is a Parquet folder under the session's shared folder.  It is only read
back once it is marked with what it was made from, so a job that stops half way
or finds a changed input builds the table again, in the same place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import hadoop_fs, path_exists, shared_dir


def table_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "tillroll", *parts])


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to ``path``, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


# Folders that this process made for intermediate tables.
_made: set[str] = set()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder for intermediate tables, removed when the application ends."""
    folder = table_path(spark, "work", f"{name}-{uuid.uuid4().hex}")
    fs, jpath = hadoop_fs(spark, folder)
    fs.mkdirs(jpath)
    fs.deleteOnExit(jpath)
    _made.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a scratch folder, or a table within one, that nothing reads any more."""
    if not any(folder == made or folder.startswith(f"{made}/") for made in _made):
        raise ValueError(f"{folder} is not a scratch folder of this process")
    fs, jpath = hadoop_fs(spark, folder)
    fs.delete(jpath, True)
    _made.discard(folder)


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder, for a result that several later steps read."""
    return write_table(df, f"{scratch_folder(df.sparkSession, 'kept')}/table")


def materialize(spark: SparkSession, path: str, version: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table at ``path`` if it is complete and of this ``version``, else build it and replace it.

    Reading back a written table also cuts the lineage: later stages restart
    from the files, not from the raw input, when an executor is lost.
    """
    # Spark leaves out files that start with an underscore, and removes them with the table.
    mark = f"{path}/_made_from_{version}"
    if not path_exists(spark, mark):
        # Kept tables hold every line several times over: a quarter less disk than with the default.
        write_table(build(), path, compression="zstd")
        fs, jpath = hadoop_fs(spark, mark)
        fs.create(jpath).close()
    return spark.read.parquet(path)
