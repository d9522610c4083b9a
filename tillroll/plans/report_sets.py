"""Report sets: several reports over one input, stacked in one table.

The input is a written table (prepared or segmented lines), so each member
report scans only the columns it needs; nothing is cached, which would pin the
whole table in executor memory.

Each member report is melted to (report, key, metric, value): key joins the
report's key columns as text with '|', and every other column becomes a
metric with its value as a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import reports, tiers
from tillroll.schema import RETURN, SALE
from tillroll.store import keep


def stack(members: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Melt and union (report name, frame, key columns) into one long table."""
    out = None
    for name, df, keys in members:
        metrics = [c for c in df.columns if c not in keys]
        key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        wide = df.select(key.alias("key"), *[F.col(m).cast("double").alias(m) for m in metrics])
        long = wide.unpivot(["key"], metrics, "metric", "value").select(
            F.lit(name).alias("report"), "key", "metric", "value")
        out = long if out is None else out.unionByName(long)
    return out


# What the sales reports group by; each report reads the totals of one of these.
_REPORT_KEYS = [["month"], ["unit_price"], ["region", "transaction_type"], ["description", "returned"],
                ["region", "unit_price"]]


def sales_report(prepared: DataFrame) -> DataFrame:
    """The seven sales reports over the prepared lines, from one read of them.

    One aggregate adds up the lines for all reports.  Its result, at most one
    row per month, price, region or description, is written, and the reports
    read it in place of the lines.
    """
    columns = list(dict.fromkeys(c for keys in _REPORT_KEYS for c in keys))
    totals = keep(prepared.withColumn("returned", F.col("quantity") < 0).groupingSets(_REPORT_KEYS, *columns).agg(
        F.grouping_id().alias("summed"), F.sum("total_cost").alias("total_cost"),
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")))

    def by(*keys: str) -> DataFrame:
        summed = sum(1 << at for at, column in enumerate(reversed(columns)) if column not in keys)
        return totals.where(F.col("summed") == summed)

    region_types, descriptions = by("region", "transaction_type"), by("description", "returned")
    return stack([
        ("monthly_revenue", reports.monthly_revenue(by("month")), ["month"]),
        ("price_volume", reports.price_volume(by("unit_price")), ["unit_price"]),
        ("region_return_counts", reports.region_type_counts(region_types, RETURN, "lines"), ["region"]),
        ("region_sale_counts", reports.region_type_counts(region_types, SALE, "lines"), ["region"]),
        ("top_products", reports.top_products(descriptions), ["description"]),
        ("top_returned_products", reports.top_returned_products(descriptions), ["description"]),
        ("region_price_distribution", reports.region_price_distribution(by("region", "unit_price"), "lines"),
         ["region"]),
    ])


def tier_report(segmented: DataFrame) -> DataFrame:
    """The six tier profiles over segmented lines."""
    lines = segmented
    crosstab = tiers.region_tier_crosstab(lines)
    return stack([
        ("tier_distribution", tiers.tier_distribution(lines), ["cluster", "metric"]),
        ("tier_share", tiers.tier_share(lines), ["cluster"]),
        ("region_tier_crosstab", crosstab, ["region"]),
        ("top_regions_by_tier", tiers.top_regions(crosstab), ["region"]),
        ("bottom_regions_by_tier", tiers.bottom_regions(crosstab), ["region"]),
        ("tier_means", tiers.tier_means(lines), ["cluster"]),
    ])
