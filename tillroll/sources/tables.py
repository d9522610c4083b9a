"""Reading the invoice tables by column name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import INVOICE_COLUMNS, RAW_TYPES


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, named ``<name>.parquet``."""
    return spark.read.parquet(table_location(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it yields fewer splits than slots.

    A table stored as a few large row groups reads as a few tasks, and every
    step before the first shuffle would run on them alone.  Rows are placed
    by a hash of their position in the split, which needs no sort, spreads
    even many copies of one row, and puts a row in the same partition when a
    lost task is run again.  Large inputs of many files already have more
    splits than slots and pass unchanged.  Filters do not pass through, so only
    jobs that parse every row spread their input.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Without access to the plan's splits (a remote session), read as is.
        return df
    if splits < slots:
        return df.repartition(slots, F.monotonically_increasing_id())
    return df


def normalize_name(name: str) -> str:
    """Snake-case a header name: lower-case, strip, each space becomes '_'.

    Only spaces change, so 'Unit Price' gives unit_price, 'UnitPrice' gives
    unitprice and 'a  b' gives a__b.
    """
    return name.lower().strip().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_name``; names that collide fail."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; it has {df.columns}")


def select_typed(df: DataFrame, columns: Iterable[str], types: dict | None = None) -> DataFrame:
    """Pick ``columns`` by name, in the given order, cast to their declared types."""
    types = types or RAW_TYPES
    columns = list(columns)
    require_columns(df, columns)
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in columns])


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed invoice lines, all ten columns, as stored."""
    return read_table(spark, tables_dir, "invoice_lines")


def invoice_columns(raw: DataFrame) -> DataFrame:
    """The eight invoice columns of a raw table, found by normalised name."""
    return select_typed(normalize_headers(raw), INVOICE_COLUMNS)
