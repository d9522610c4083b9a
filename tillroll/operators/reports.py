"""Sales reports over prepared lines: revenue, volumes, regions, products, prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.quantiles import box_outliers, box_stats
from tillroll.schema import RETURN, SALE


def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def revenue_by(df: DataFrame, keys: Sequence[str] = ("month",), amount: str = "total_cost") -> DataFrame:
    """Sum of line amounts per group, every transaction type included.

    Lines with a null key are left out; a group of only null amounts sums to
    0.  Sorted ascending by the sum, then by key.
    """
    keys = list(keys)
    out = _non_null(df, keys).groupBy(*keys).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias(amount))
    return out.orderBy(amount, *keys)


def monthly_revenue(df: DataFrame) -> DataFrame:
    """Revenue per calendar month with all years pooled: month, total_cost."""
    return revenue_by(df, ["month"])


def monthly_revenue_by_year(df: DataFrame) -> DataFrame:
    """Revenue per year and month: year, month, total_cost."""
    return revenue_by(df, ["year", "month"]).orderBy("year", "month")


def region_monthly_revenue(df: DataFrame) -> DataFrame:
    """Revenue and line count per region, year and month: region, year, month, total_cost, lines."""
    keys = ["region", "year", "month"]
    return (_non_null(df, keys).groupBy(*keys)
            .agg(F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_cost"),
                 F.count(F.lit(1)).alias("lines"))
            .orderBy(*keys))


def price_volume(df: DataFrame) -> DataFrame:
    """Net quantity per exact unit price, ascending by price: unit_price, quantity."""
    return (_non_null(df, ["unit_price"]).groupBy("unit_price")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))
            .orderBy("unit_price"))


def region_type_counts(df: DataFrame, label: str, lines: str | None = None) -> DataFrame:
    """Number of lines of one transaction type per region, most first: region, count.

    ``lines`` may name a column that says for how many lines each row stands.
    """
    return (_non_null(df.where(F.col("transaction_type") == label), ["region"])
            .groupBy("region").agg(F.sum(lines or F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "region"))


def region_return_counts(df: DataFrame) -> DataFrame:
    return region_type_counts(df, RETURN)


def region_sale_counts(df: DataFrame) -> DataFrame:
    return region_type_counts(df, SALE)


def top_products(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` descriptions with the largest net quantity; ties by description.

    Returns and non-product lines count, so returns reduce a product's total.
    """
    return (_non_null(df, ["description"]).groupBy("description")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))
            .orderBy(F.desc("quantity"), "description").limit(n))


def top_returned_products(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` descriptions with the most negative summed quantity over
    negative lines of any type; ties by description."""
    return (_non_null(df.where(F.col("quantity") < 0), ["description"]).groupBy("description")
            .agg(F.sum("quantity").cast("bigint").alias("quantity"))
            .orderBy("quantity", "description").limit(n))


def region_price_distribution(df: DataFrame, lines: str | None = None) -> DataFrame:
    """Box statistics and mean of unit price per region."""
    return box_stats(df, "unit_price", ["region"], lines=lines)


def region_price_outliers(df: DataFrame) -> DataFrame:
    """Unit prices beyond each region's fences: region, unit_price, n_lines."""
    return box_outliers(df, "unit_price", ["region"], value_name="unit_price")


def approx_region_price_distribution(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and mean with approximate quartiles of unit price per region, in one pass."""
    price = F.nanvl(F.col("unit_price"), F.lit(None).cast("double"))
    q = F.percentile_approx(price, [0.25, 0.5, 0.75], accuracy)
    return (_non_null(df, ["region"]).where(price.isNotNull()).groupBy("region")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(price).alias("mean"), q.alias("_q"))
            .select("region", "n", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))
