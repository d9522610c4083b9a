"""Exact and approximate quantiles, interquartile fences and box statistics.

Exact quantiles interpolate linearly: the quantile of level p sits at 0-based
position (n - 1) * p of the n sorted values.  They are computed without ever
holding a whole group's values in one buffer:

1. Count each distinct value per group (a map-side combined aggregate, so a
   hot value or a hot group is pre-aggregated before the shuffle).
2. Cut each group's distinct values into buckets at approximate split points
   (``percentile_approx``) and count the rows per bucket; a running sum over
   these few bucket counts gives each bucket's first rank.
3. Only the buckets that hold a wanted rank are sorted, each in its own task,
   to read off the exact values at the wanted ranks.

The split points only decide how the work is divided, never the answer, so
the result is exact whatever the approximation error.

Two ways in: ``exact_quantile_values`` for one column of a whole table (three
small jobs, numbers back) and ``quantiles_from_counts``, the same selection as a
single plan for any number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.values import nan_to_null
from tillroll.session import shared_dir

QUARTILES = (0.25, 0.75)
FENCE_FACTOR = 1.5

_V, _C, _N, _B = "_value", "_count", "_n", "_bucket"


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (), lines: str | None = None) -> DataFrame:
    """Distinct non-null values of ``value`` per group, with their row counts.

    A row counts once, or as often as its column ``lines`` says.

    NaN counts as missing, and rows with a null group key are left out.
    Columns: the group keys, ``_value`` (double) and ``_count``.
    """
    by = list(by)
    vals = df.select(*[F.col(c) for c in by], nan_to_null(F.col(value).cast("double")).alias(_V),
                     (F.col(lines) if lines else F.lit(1)).alias(_C))
    keep = F.col(_V).isNotNull()
    for c in by:
        keep = keep & F.col(c).isNotNull()
    return vals.where(keep).groupBy(*by, _V).agg(F.sum(_C).alias(_C))


def _attach(df: DataFrame, small: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    """Join a per-group table onto ``df`` by the group keys.

    The join strategy is left to AQE, which broadcasts the per-group table
    when its measured size is small and shuffles both sides otherwise.
    """
    return df.join(small, by, how)


def quantiles_from_counts(counts: DataFrame, probs: Sequence[float], names: Sequence[str],
                          by: Sequence[str] = (), split_points: int = 64,
                          accuracy: int = 10_000) -> DataFrame:
    """Exact linear-interpolation quantiles per group from a ``value_counts`` table, as one plan.

    Returns one row per group: the group keys, ``n`` (the number of values)
    and one column per name in ``names``.  Needs group keys; a whole table
    goes through ``exact_quantile_values``.
    """
    by = list(by)
    if not by:
        raise ValueError("quantiles_from_counts needs group keys")
    fracs = [(i + 1) / (split_points + 1) for i in range(split_points)]
    groups = counts.groupBy(*by).agg(
        F.sum(_C).alias(_N),
        F.percentile_approx(_V, fracs, accuracy).alias("_splits"),
    )
    bucketed = (
        _attach(counts, groups.select(*by, "_splits"), by)
        .withColumn(_B, F.size(F.filter("_splits", lambda s: s <= F.col(_V))))
        .drop("_splits")
    )

    # Rank range [start, end) of every bucket within its group.
    by_bucket = bucketed.groupBy(*by, _B).agg(F.sum(_C).alias("_bucket_rows"))
    order = Window.partitionBy(*by).orderBy(_B)
    by_bucket = (
        by_bucket.withColumn("_end", F.sum("_bucket_rows").over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_start", F.col("_end") - F.col("_bucket_rows"))
    )

    # The 0-based ranks each quantile needs: the floor and ceiling of (n-1)p.
    def position(p: float) -> Column:
        return (F.col(_N) - F.lit(1)) * F.lit(float(p))

    ranks = []
    for p in probs:
        ranks += [F.floor(position(p)), F.ceil(position(p))]
    wanted = (
        _attach(by_bucket, groups.select(*by, _N), by)
        .select(*by, _B, "_start", "_end", F.explode(F.array_distinct(F.array(*ranks))).alias("_rank"))
        .where((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end")))
        .select(*by, _B, "_start", "_rank")
    )

    # Sort only the wanted buckets and read the values at the wanted ranks.
    # ``wanted`` holds at most two rows per quantile and group.
    keys = [*by, _B]
    wanted_buckets = wanted.select(*keys).distinct()
    inside = bucketed.join(wanted_buckets, keys, "left_semi")
    inside = inside.withColumn("_cum", F.sum(_C).over(
        Window.partitionBy(*keys).orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    picked = (
        inside.join(wanted, keys)
        .where((F.col("_start") + F.col("_cum") - F.col(_C) <= F.col("_rank"))
               & (F.col("_rank") < F.col("_start") + F.col("_cum")))
        .groupBy(*by)
        .agg(F.map_from_entries(F.collect_list(F.struct("_rank", _V))).alias("_at"))
    )

    out = groups.select(*by, _N).join(picked, by, "left")
    cols = [*[F.col(c) for c in by], F.col(_N).cast("bigint").alias("n")]
    for p, name in zip(probs, names):
        pos = position(p)
        lo = F.col("_at")[F.floor(pos)]
        hi = F.col("_at")[F.ceil(pos)]
        cols.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return out.select(*cols)


def exact_quantile_values(df: DataFrame, value: str, probs: Sequence[float], split_points: int = 64,
                          accuracy: int = 10_000) -> tuple[int, list[float | None]]:
    """Exact quantiles of one column over a whole table, as driver-side numbers.

    Three small jobs, each one scan with at most one shuffle, and each
    returning a bounded result: the approximate split points, the row count
    of every bucket between them, and the exact values at the wanted ranks,
    found by sorting only the buckets that hold them.  Returns the number of
    values and one quantile per level (None when there are no values).
    """
    v = nan_to_null(F.col(value).cast("double"))
    vals = df.select(v.alias(_V)).where(F.col(_V).isNotNull())
    fracs = [(i + 1) / (split_points + 1) for i in range(split_points)]
    n, splits = vals.agg(F.count(F.lit(1)), F.percentile_approx(_V, fracs, accuracy)).first()
    if not n:
        return 0, [None for _ in probs]
    splits = sorted(set(splits))
    split_array = F.array(*[F.lit(float(s)) for s in splits])
    bucket = F.size(F.filter(split_array, lambda s: s <= F.col(_V)))

    sizes = dict(vals.groupBy(bucket.alias(_B)).count().collect())
    starts, total = {}, 0
    for b in sorted(sizes):
        starts[b] = total
        total += sizes[b]

    positions = [(n - 1) * float(p) for p in probs]
    ranks = sorted({int(math.floor(x)) for x in positions} | {int(math.ceil(x)) for x in positions})
    rank_bucket = {}
    for r in ranks:
        rank_bucket[r] = max(b for b in starts if starts[b] <= r)
    targets = sorted(set(rank_bucket.values()))

    # Only values inside the target buckets are read, counted and sorted.
    bounds = [None, *splits, None]
    inside = F.lit(False)
    for b in targets:
        lo, hi = bounds[b], bounds[b + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(_V) >= F.lit(float(lo)))
        if hi is not None:
            cond = cond & (F.col(_V) < F.lit(float(hi)))
        inside = inside | cond
    start_of = F.create_map(*[x for b in targets for x in (F.lit(b), F.lit(starts[b]))])
    wanted = F.array(*[F.lit(r) for r in ranks])
    counted = vals.where(inside).withColumn(_B, bucket).groupBy(_B, _V).agg(F.count(F.lit(1)).alias(_C))
    cum = F.sum(_C).over(Window.partitionBy(_B).orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = counted.withColumn("_last", start_of[F.col(_B)] + cum).withColumn("_first", F.col("_last") - F.col(_C))
    hits = counted.where(F.exists(wanted, lambda r: (r >= F.col("_first")) & (r < F.col("_last"))))
    at = {}
    for row in hits.select(_V, "_first", "_last").collect():
        for r in ranks:
            if row["_first"] <= r < row["_last"]:
                at[r] = row[_V]
    out = []
    for x in positions:
        lo, hi = at[int(math.floor(x))], at[int(math.ceil(x))]
        out.append(lo + (x - math.floor(x)) * (hi - lo))
    return int(n), out


def fence_values(df: DataFrame, value: str, factor: float = FENCE_FACTOR) -> dict[str, float | None]:
    """Exact quartiles and fences of one column over a whole table, as numbers."""
    _, (q1, q3) = exact_quantile_values(df, value, QUARTILES)
    if q1 is None:
        return {"q1": None, "q3": None, "lower_bound": None, "upper_bound": None}
    spread = q3 - q1
    return {"q1": q1, "q3": q3, "lower_bound": q1 - factor * spread, "upper_bound": q3 + factor * spread}


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = (), **kwargs) -> DataFrame:
    """Exact quantiles of ``value`` per group (one row without groups).

    Columns: the group keys, n, and one column per name.
    """
    by = list(by)
    if not by:
        n, values = exact_quantile_values(df, value, probs, **kwargs)
        schema = T.StructType([T.StructField("n", T.LongType()),
                               *[T.StructField(nm, T.DoubleType()) for nm in names]])
        return df.sparkSession.createDataFrame([(n, *values)], schema)
    return quantiles_from_counts(value_counts(df, value, by), probs, names, by, **kwargs)


def fence_columns(q1: Column, q3: Column, factor: float = FENCE_FACTOR) -> list[Column]:
    """Lower and upper interquartile fences from the quartiles."""
    spread = q3 - q1
    return [(q1 - F.lit(factor) * spread).alias("lower_bound"), (q3 + F.lit(factor) * spread).alias("upper_bound")]


def approx_fences(df: DataFrame, value: str, by: Sequence[str] = (), accuracy: int = 10_000,
                  factor: float = FENCE_FACTOR) -> DataFrame:
    """Fences from approximate quartiles (rank error at most 1/accuracy).

    One aggregate pass with a mergeable sketch per task, for inputs where an
    exact answer is not needed.
    """
    by = list(by)
    v = nan_to_null(F.col(value).cast("double"))
    q = (df.select(*by, v.alias(_V)).groupBy(*by)
         .agg(F.percentile_approx(_V, list(QUARTILES), accuracy).alias("_q")))
    q = q.select(*by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    return q.select(*by, "q1", "q3", *fence_columns(F.col("q1"), F.col("q3"), factor))


def box_stats(df: DataFrame, value: str, by: Sequence[str], factor: float = FENCE_FACTOR,
              lines: str | None = None) -> DataFrame:
    """Box-plot statistics of ``value`` per group (group keys required).

    ``lines`` may name a column that says for how many rows each row stands.

    Columns: keys, n, mean, q1, median, q3, whisker_low, whisker_high,
    n_outliers.  whisker_low is the smaller of q1 and the least value at or
    above the lower fence; whisker_high the larger of q3 and the greatest value
    at or below the upper fence.
    """
    by = _keys(by)
    counts = value_counts_table(df, value, by, lines)
    q = quantiles_from_counts(counts, (0.25, 0.5, 0.75), ["q1", "median", "q3"], by)
    q = q.select("*", *fence_columns(F.col("q1"), F.col("q3"), factor))
    v, c = F.col(_V), F.col(_C)
    inside = v.between(F.col("lower_bound"), F.col("upper_bound"))
    spread = (
        _attach(counts, q.select(*by, "lower_bound", "upper_bound"), by)
        .groupBy(*by)
        .agg(
            (F.sum(v * c) / F.sum(c)).alias("mean"),
            F.min(F.when(v >= F.col("lower_bound"), v)).alias("_low"),
            F.max(F.when(v <= F.col("upper_bound"), v)).alias("_high"),
            F.sum(F.when(~inside, c).otherwise(F.lit(0))).cast("bigint").alias("n_outliers"),
        )
    )
    return q.join(spread, by).select(
        *by, "n", "mean", "q1", "median", "q3",
        F.least(F.col("q1"), F.col("_low")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_high")).alias("whisker_high"),
        "n_outliers",
    )


def box_outliers(df: DataFrame, value: str, by: Sequence[str], factor: float = FENCE_FACTOR,
                 value_name: str | None = None) -> DataFrame:
    """Distinct values beyond each group's fences with the number of rows at each.

    Columns: keys, the value (named ``value_name`` or ``value``), n_lines.
    """
    by = _keys(by)
    counts = value_counts_table(df, value, by)
    fences = iqr_fences_from_counts(counts, by, factor)
    v = F.col(_V)
    return (
        _attach(counts, fences, by)
        .where(~v.between(F.col("lower_bound"), F.col("upper_bound")))
        .select(*by, v.alias(value_name or value), F.col(_C).cast("bigint").alias("n_lines"))
    )


def iqr_fences_from_counts(counts: DataFrame, by: Sequence[str], factor: float = FENCE_FACTOR) -> DataFrame:
    """Fences per group from a ``value_counts`` table: keys, lower_bound, upper_bound."""
    by = _keys(by)
    q = quantiles_from_counts(counts, QUARTILES, ["q1", "q3"], by)
    return q.select(*by, *fence_columns(F.col("q1"), F.col("q3"), factor))


def _keys(by: Sequence[str]) -> list[str]:
    by = list(by)
    if not by:
        raise ValueError("group keys are required; whole-table statistics use exact_quantile_values")
    return by


def value_counts_table(df: DataFrame, value: str, by: Sequence[str], lines: str | None = None) -> DataFrame:
    """``value_counts`` checkpointed to the shared folder, since the grouped
    quantile jobs each read it."""
    shared_dir(df.sparkSession)
    return value_counts(df, value, by, lines).checkpoint(eager=True)
