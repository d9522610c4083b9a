"""Value tiers: naming clusters, attaching tiers to lines, tier profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.quantiles import box_outliers, box_stats
from tillroll.functions.values import round_half_even
from tillroll.schema import (
    BRONZE,
    FEATURE_COLUMNS,
    GOLD,
    HOME_REGION,
    SILVER,
    TIER_BY_CLUSTER_ID,
    TIERS,
)


def nearest_centroid(features: Sequence[Column], centroids: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Id of the nearest centroid by Euclidean distance; the lowest id wins a tie.

    ``centroids`` is a short list of (id, centre); the expression compares a
    row with every centre in place, without a join or a shuffle.
    """
    candidates = []
    for cid, centre in centroids:
        d2 = None
        for f, c in zip(features, centre):
            term = (f - F.lit(float(c))) * (f - F.lit(float(c)))
            d2 = term if d2 is None else d2 + term
        candidates.append(F.struct(d2.alias("d2"), F.lit(int(cid)).alias("id")))
    return F.array_min(F.array(*candidates))["id"]


def assign_nearest(points: DataFrame, centroids: Sequence[tuple[int, Sequence[float]]],
                   features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Add cluster_id: the nearest of the given centroids."""
    cols = [F.col(f).cast("double") for f in features]
    return points.withColumn("cluster_id", nearest_centroid(cols, centroids).cast("int"))


def stored_centroids(centroid_table: DataFrame, model: str,
                     features: Sequence[str] = FEATURE_COLUMNS) -> list[tuple[int, list[float]]]:
    """The centres of one stored model, read to the driver (a model has k rows)."""
    rows = (centroid_table.where(F.col("model_name") == model)
            .select("cluster_id", *features).distinct().orderBy("cluster_id").collect())
    if not rows:
        raise ValueError(f"no stored centroids for model {model!r}")
    return [(r["cluster_id"], [r[f] for f in features]) for r in rows]


def name_tiers(df: DataFrame, names: Mapping[int, str] = TIER_BY_CLUSTER_ID,
               id_col: str = "cluster_id") -> DataFrame:
    """Add cluster: the tier name of each id, null for ids without a name."""
    lookup = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(int(k)), F.lit(v))])
    return df.withColumn("cluster", lookup[F.col(id_col)])


def rank_tier_names(centres: Sequence[tuple[int, float, float]]) -> dict[int, str]:
    """Tier names by customer value: (id, mean monetary, mean recency) per cluster.

    Clusters rank by monetary descending, then recency ascending, then id.
    The first is gold, the last bronze, the rest silver; a lone cluster is
    silver.
    """
    ranked = sorted(centres, key=lambda c: (-c[1], c[2], c[0]))
    if len(ranked) == 1:
        return {ranked[0][0]: SILVER}
    names = {cid: SILVER for cid, _, _ in ranked}
    names[ranked[0][0]] = GOLD
    names[ranked[-1][0]] = BRONZE
    return names


def attach_segments(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """All of each labelled customer's lines, with the customer's features and tier.

    An inner many-to-one join on customer_id, so it never adds lines.
    Spark broadcasts the customers when their measured size allows; beyond that
    both sides shuffle on customer_id and AQE splits the partition of a
    customer with very many lines.
    """
    side = customers.select("customer_id", *FEATURE_COLUMNS, "cluster")
    return lines.join(side, "customer_id", "inner").select(*lines.columns, *FEATURE_COLUMNS, "cluster")


def filter_named_tiers(df: DataFrame, tiers: Sequence[str] = (GOLD, BRONZE, SILVER)) -> DataFrame:
    """Keep lines whose cluster is one of the named tiers."""
    return df.where(F.col("cluster").isin(list(tiers)))


def _features_long(df: DataFrame, features: Sequence[str]) -> DataFrame:
    wide = df.select("cluster", *[F.col(f).cast("double").alias(f) for f in features])
    return wide.unpivot(["cluster"], list(features), "metric", "value")


def tier_distribution(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Box statistics of each feature per tier, one value per line."""
    return box_stats(_features_long(df, features), "value", ["cluster", "metric"])


def tier_feature_outliers(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Feature values beyond each tier's fences: cluster, metric, value, n_lines."""
    return box_outliers(_features_long(df, features), "value", ["cluster", "metric"], value_name="value")


def tier_share(df: DataFrame) -> DataFrame:
    """Lines per tier and their percentage of all lines, most first."""
    counts = df.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (counts.withColumn("pct", round_half_even(F.lit(100.0) * F.col("count") / total, 2))
            .orderBy(F.desc("count"), "cluster"))


def region_tier_crosstab(df: DataFrame, exclude: Sequence[str] = (HOME_REGION,),
                         tiers: Sequence[str] = TIERS) -> DataFrame:
    """Lines per region and tier, zero-filled, without the excluded regions.

    The tier list is fixed, so the pivot needs no extra pass to find it.
    """
    rows = df.where(F.col("region").isNotNull() & ~F.col("region").isin(list(exclude)))
    wide = rows.groupBy("region").pivot("cluster", list(tiers)).agg(F.count(F.lit(1))).fillna(0, list(tiers))
    total = None
    for t in tiers:
        total = F.col(t) if total is None else total + F.col(t)
    return wide.select("region", *[F.col(t).cast("bigint") for t in tiers], total.cast("bigint").alias("total"))


def top_regions(crosstab: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` regions with the most lines; ties by region."""
    return crosstab.orderBy(F.desc("total"), "region").limit(n)


def bottom_regions(crosstab: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` regions with the fewest lines; ties by region."""
    return crosstab.orderBy("total", "region").limit(n)


def tier_means(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Mean of each feature per tier over lines, rounded to two decimals, halves to even."""
    return (df.where(F.col("cluster").isNotNull()).groupBy("cluster")
            .agg(*[round_half_even(F.avg(f), 2).alias(f) for f in features])
            .orderBy("cluster"))


def segment_dashboard(df: DataFrame) -> DataFrame:
    """Lines, distinct customers and revenue by region, tier and month, with every subtotal.

    Columns: region, cluster, year, month, a flag for each of the three
    dimensions that is true where the row sums over it (all_regions,
    all_clusters, all_months), lines, customers, revenue.  A missing region or
    date is a value of its own, with the flag false.

    Lines are added up per customer first, so the eight groupings repeat a
    customer's totals, not their lines.
    """
    period = F.trunc("invoice_date", "month").alias("period")
    totals = (df.groupBy("region", "cluster", period, "customer_id")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_cost").alias("revenue")))
    cube = totals.cube("region", "cluster", "period").agg(
        *[(F.grouping(c) == 1).alias(flag)
          for c, flag in (("region", "all_regions"), ("cluster", "all_clusters"), ("period", "all_months"))],
        F.sum("lines").alias("lines"), F.count_distinct("customer_id").alias("customers"),
        F.round(F.coalesce(F.sum("revenue"), F.lit(0.0)), 2).alias("revenue"))
    return cube.select("region", "cluster", F.year("period").alias("year"), F.month("period").alias("month"),
                       "all_regions", "all_clusters", "all_months", "lines", "customers", "revenue")
