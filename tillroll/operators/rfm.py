"""Recency, frequency and monetary (RFM) features of buying customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.quantiles import FENCE_FACTOR, iqr_fences_from_counts, value_counts_table
from tillroll.operators.fences import iqr_bounds, iqr_mask
from tillroll.schema import FEATURE_COLUMNS, SALE


def sales(lines: DataFrame, label: str = SALE) -> DataFrame:
    """Lines of one transaction type (sales by default) with a customer."""
    return lines.where((F.col("transaction_type") == label) & F.col("customer_id").isNotNull())


def complete_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods between two zone-less times, whatever the session's time zone."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def rfm_table(lines: DataFrame, label: str = SALE) -> DataFrame:
    """One row per buying customer: recency, frequency and monetary value.

    * recency: complete 24-hour periods from the customer's latest sale to the
      latest sale of anyone (null if none of the customer's sales is dated);
    * frequency: the customer's sale lines with an invoice number (lines, not
      invoices);
    * monetary: the customer's gross sales; returns are not subtracted.

    One aggregate over the sales computes all three (a map-side combined
    aggregate, so a customer with a large share of the lines is
    pre-aggregated in every task).  The anchor time is a scalar, found first
    by one small aggregate over the sale times, and enters the plan as a
    literal.
    """
    s = sales(lines, label)
    # Carried as text so no time zone touches the zone-less time.
    anchor = s.agg(F.max("invoice_date").cast("string")).first()[0]
    per = s.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"),
        F.count("invoice_no").alias("frequency"),
        F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("monetary"),
    )
    return per.select(
        "customer_id",
        complete_days(F.col("_last"), F.lit(anchor).cast("timestamp_ntz")).alias("recency"),
        F.col("frequency").cast("bigint"),
        "monetary",
    )


def rfm_fences(rfm: DataFrame, features: Sequence[str] = FEATURE_COLUMNS,
               factor: float = FENCE_FACTOR) -> DataFrame:
    """Exact quartiles and fences of each feature over all customers, independently."""
    return iqr_bounds(rfm, features, factor)


def rfm_mask(rfm: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, factor: float = FENCE_FACTOR) -> DataFrame:
    """Blank each feature value outside its own fences; every customer stays."""
    return iqr_mask(rfm, features, factor)


def rfm_inliers(rfm: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, factor: float = FENCE_FACTOR) -> DataFrame:
    """Customers whose features all lie within their independent fences."""
    return rfm_mask(rfm, features, factor).dropna(subset=list(features))


def rfm_by_period(lines: DataFrame, period: Sequence[str] = ("year", "quarter"), label: str = SALE) -> DataFrame:
    """RFM per period and buying customer, each period on its own sales.

    The anchor of a period is its latest sale; recency counts complete days
    from the customer's latest sale in the period to it.  Periods are
    calendar years and quarters of the invoice time by default.
    """
    period = list(period)
    s = sales(lines, label).where(F.col("invoice_date").isNotNull()).withColumns({
        "year": F.year("invoice_date"), "quarter": F.quarter("invoice_date")})
    per = s.groupBy(*period, "customer_id").agg(
        F.max("invoice_date").alias("_last"),
        F.count("invoice_no").alias("frequency"),
        F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("monetary"),
    )
    # One row per period: small, and left to AQE to broadcast.
    anchors = per.groupBy(*period).agg(F.max("_last").alias("_anchor"))
    return per.join(anchors, period).select(
        *period, "customer_id",
        complete_days(F.col("_last"), F.col("_anchor")).alias("recency"),
        F.col("frequency").cast("bigint"), "monetary")


def inliers_by_period(features: DataFrame, period: Sequence[str] = ("year", "quarter"),
                      columns: Sequence[str] = FEATURE_COLUMNS, factor: float = FENCE_FACTOR) -> DataFrame:
    """Rows whose features all lie within their period's own fences, one fence per
    period and feature, each over all of that period's customers."""
    period = list(period)
    out = features
    for c in columns:
        fences = iqr_fences_from_counts(value_counts_table(features, c, period), period, factor)
        out = out.join(fences.withColumnsRenamed({"lower_bound": f"_lo_{c}", "upper_bound": f"_hi_{c}"}), period)
        out = out.where(F.col(c).between(F.col(f"_lo_{c}"), F.col(f"_hi_{c}"))).drop(f"_lo_{c}", f"_hi_{c}")
    return out
