"""Interquartile-range fences: bounds, row filters and value masks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.quantiles import FENCE_FACTOR, approx_fences, fence_values

BOUNDS_SCHEMA = "column_name string, q1 double, q3 double, lower_bound double, upper_bound double"


def iqr_bounds(df: DataFrame, columns: Sequence[str] = ("quantity", "unit_price"),
               factor: float = FENCE_FACTOR) -> DataFrame:
    """Exact quartiles and fences of each column over its non-null values.

    Columns: column_name, q1, q3, lower_bound, upper_bound.
    """
    rows = []
    for c in columns:
        f = fence_values(df, c, factor)
        rows.append((c, f["q1"], f["q3"], f["lower_bound"], f["upper_bound"]))
    return df.sparkSession.createDataFrame(rows, BOUNDS_SCHEMA)


def approx_iqr_bounds(df: DataFrame, columns: Sequence[str] = ("quantity", "unit_price"),
                      accuracy: int = 10_000, factor: float = FENCE_FACTOR) -> DataFrame:
    """Fences from approximate quartiles, rank error at most 1/accuracy; one pass."""
    parts = [approx_fences(df, c, accuracy=accuracy, factor=factor).select(F.lit(c).alias("column_name"), "*")
             for c in columns]
    return reduce(DataFrame.unionByName, parts)


def iqr_filter(df: DataFrame, column: str, factor: float = FENCE_FACTOR) -> DataFrame:
    """Keep rows whose ``column`` lies within its fences, bounds included.

    The fences are computed first and enter the plan as literals, so the
    filter reaches the Parquet scan.  A null value drops the row.  Not
    idempotent: the survivors have fences of their own.
    """
    return df.where(fence_predicate(df, column, factor))


def fence_predicate(df: DataFrame, column: str, factor: float = FENCE_FACTOR):
    """True for rows whose ``column`` lies within its fences over ``df``."""
    f = fence_values(df, column, factor)
    return bounds_predicate(df, column, f["lower_bound"], f["upper_bound"])


def bounds_predicate(df: DataFrame, column: str, lower: float | None, upper: float | None):
    """True for rows with lower <= ``column`` <= upper; no bounds keep nothing."""
    if lower is None or upper is None:
        return F.lit(False)
    if isinstance(df.schema[column].dataType, T.IntegralType):
        # Whole-number bounds in the column's own type keep the filter
        # pushable into the Parquet scan.
        low, high = -(2 ** 63), 2 ** 63 - 1
        lo = min(max(math.ceil(lower), low), high)
        hi = min(max(math.floor(upper), low), high)
        kind = df.schema[column].dataType
        return F.col(column).between(F.lit(lo).cast(kind), F.lit(hi).cast(kind))
    return F.col(column).between(F.lit(lower), F.lit(upper))


def iqr_filter_chain(df: DataFrame, columns: Sequence[str] = ("quantity", "unit_price"),
                     factor: float = FENCE_FACTOR) -> DataFrame:
    """Apply ``iqr_filter`` for each column in turn, each on the survivors."""
    for c in columns:
        df = iqr_filter(df, c, factor)
    return df


def iqr_mask(df: DataFrame, columns: Sequence[str], factor: float = FENCE_FACTOR) -> DataFrame:
    """Set values outside their column's fences to null and keep every row.

    Each column's fences come from all rows, independently of the others.
    """
    kept = {c: fence_predicate(df, c, factor) for c in columns}
    return df.withColumns({c: F.when(kept[c], F.col(c)) for c in columns})
