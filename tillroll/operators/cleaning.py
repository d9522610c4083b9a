"""Row-level cleaning: duplicates, missing values, zero prices, profiles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.values import nan_to_null
from tillroll.schema import CRITICAL_COLUMNS, FILL_COLUMNS, FILL_TEXT


# Copies of a repeated row that are written out together.
COPIES_PER_CHUNK = 1000


def dedup_rows(df: DataFrame, deal_by: Sequence[str] = ()) -> DataFrame:
    """One copy of each distinct row over all columns; nulls equal nulls.

    Rows are dealt out by their values first.  Most rows are there only once, so a
    table of them in every reading task would grow with the file and overflow
    to disk, for hardly a row less in the shuffle.

    ``deal_by`` may name columns that neighbouring rows share, but never very many
    rows.  These then stay together, and what they share is compressed in the shuffle.
    """
    return df.repartition(*(deal_by or df.columns)).dropDuplicates()


def surplus_copies(df: DataFrame, deal_by: Sequence[str] = ()) -> DataFrame:
    """The copies ``dedup_rows`` removes: for a row present c times, c - 1 copies.

    Copies are counted first, with rows dealt out as in ``dedup_rows``.  Each count is cut into chunks that are dealt out
    before they are expanded, so the copies of one row spread over all tasks.
    """
    cols = df.columns
    surplus = df.repartition(*(deal_by or cols)).groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias("_extra")).where("_extra > 0")
    chunks = surplus.withColumn("_first", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("_extra") - 1, F.lit(COPIES_PER_CHUNK).cast("bigint"))))
    size = F.least(F.col("_extra") - F.col("_first"), F.lit(COPIES_PER_CHUNK)).cast("int")
    return (chunks.repartition(F.xxhash64(*cols, "_first"))
            .select(*cols, F.explode(F.array_repeat(F.lit(0), size)).alias("_copy")).drop("_copy"))


def drop_critical_nulls(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``columns``; repeats stay."""
    return df.dropna(subset=list(columns))


def critical_null(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS):
    """Predicate true for a row that ``drop_critical_nulls`` removes."""
    cond = F.lit(False)
    for c in columns:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            cond = cond | col.isNull() | F.isnan(col)
        else:
            cond = cond | col.isNull()
    return cond


def fill_unknown(df: DataFrame, columns: Iterable[str] = FILL_COLUMNS, text: str = FILL_TEXT) -> DataFrame:
    """Replace nulls in ``columns`` with ``text``; other values stay as they are.

    Columns are cast to text first, so numeric columns are filled too.
    """
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(text)) for c in columns})


def drop_zero_price(df: DataFrame, price: str = "unit_price") -> DataFrame:
    """Drop rows whose price equals zero (negative zero too); null, NaN and
    negative prices stay."""
    return df.where(~F.col(price).eqNullSafe(F.lit(0.0)))


def null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Number of nulls per column (NaN counts as null) in one pass.

    Columns: column_name, null_count.
    """
    columns = list(columns or df.columns)
    aggs = []
    for c in columns:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            col = nan_to_null(col)
        aggs.append(F.count_if(col.isNull()).alias(c))
    wide = df.agg(*aggs)
    return wide.unpivot([], columns, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint"))


def table_profile(df: DataFrame) -> DataFrame:
    """Each column's SQL type, its non-null count (NaN counts as null) and the row count.

    Columns: column_name, data_type, non_null_count, row_count.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            col = nan_to_null(col)
        aggs.append(F.count(col).alias(c))
    wide = df.agg(*aggs)
    types = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(df.schema[c].dataType.simpleString()))])
    return (wide.unpivot(["_rows"], df.columns, "column_name", "non_null_count")
            .select("column_name", types[F.col("column_name")].alias("data_type"),
                    F.col("non_null_count").cast("bigint"), F.col("_rows").cast("bigint").alias("row_count")))


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows with every column sorted ascending, nulls first.

    A repeatable preview: the same table always gives the same rows.  Runs as
    a distributed top-n, never a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
