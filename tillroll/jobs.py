"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds one Parquet table per name (``invoice_lines.parquet``,
``feed_text.parquet``, ``feed_files.parquet``, ``segment_centroids.parquet``).
Jobs that keep a table write it under the session's shared folder
(``spark.checkpoint.dir``), one for each folder of tables, so the prepared lines
are built once and every report reads them from there.  When the input changes,
the next run replaces them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_date
from tillroll.functions.values import line_total, nan_to_null, transaction_type
from tillroll.operators import (
    bundles, cleaning, clustering, fences, pricing, products, purchases, reach, reports, repurchase, revenue_days, rfm,
    tiers)
from tillroll.plans import preparation, report_sets, segmentation, upload_ingest
from tillroll.schema import FEATURE_COLUMNS, INVOICE_COLUMNS, NULL_TOKENS, PREPARED_COLUMNS, SILVER
from tillroll.session import input_fingerprint, location_key
from tillroll.sources import csv_files, uploads
from tillroll.sources.tables import invoice_lines, read_table, select_typed, spread, table_location
from tillroll.store import keep, materialize, table_path, write_table


def fingerprint(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """Digest of the named tables' files, which tells whether a kept table is up to date."""
    return input_fingerprint(spark, *[table_location(tables_dir, n) for n in names])


def _place(spark: SparkSession, tables_dir: str, *name: str) -> str:
    """Where a job keeps a table for this folder of tables."""
    return table_path(spark, "tables", location_key(tables_dir.rstrip("/")), *name)


def _kept(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame],
          inputs: tuple[str, ...] = ("invoice_lines",)) -> DataFrame:
    """The table kept as ``name``, built anew when ``inputs`` have changed."""
    return materialize(spark, _place(spark, tables_dir, name), fingerprint(spark, tables_dir, *inputs), build)


def raw_invoice_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight invoice columns of the landed lines, as stored (dates as text)."""
    return select_typed(invoice_lines(spark, tables_dir), INVOICE_COLUMNS)


# ---------------------------------------------------------------- preparation

def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines with amount, parsed time, month and year; nothing removed.

    A plain projection of the raw lines, so that filters on it reach the scan.
    """
    return preparation.ingest(invoice_lines(spark, tables_dir))


def _pre_fence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated lines the fences run on, kept as a table."""
    return _kept(spark, tables_dir, "pre_fence", lambda: preparation.pre_fence(spread(invoice_lines(spark, tables_dir))))


def prepared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared lines, built once per input and kept as a table.

    The deduplicated lines the fences run on are written first, so the two
    fences (each reads its input twice) restart from that table, not from the
    raw lines.
    """
    return _kept(spark, tables_dir, "prepared", lambda: preparation.within_fences(
        _pre_fence_table(spark, tables_dir), preparation_fences(spark, tables_dir)))


FENCE_SCHEMA = "column_name string, lower_bound double, upper_bound double"


def preparation_fences(spark: SparkSession, tables_dir: str) -> list[tuple[str, float | None, float | None]]:
    """The quantity and unit price fences preparation applies, kept as a small table.

    Recorded once per input, so the prepared lines and the rejects use the
    very same bounds, and the bounds can be inspected later.
    """
    table = _kept(spark, tables_dir, "fences", lambda: spark.createDataFrame(
        preparation.chained_fences(_pre_fence_table(spark, tables_dir)), FENCE_SCHEMA))
    found = {r["column_name"]: (r["lower_bound"], r["upper_bound"]) for r in table.collect()}
    return [(c, *found[c]) for c in preparation.FENCED_COLUMNS]


def preparation_fences_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quantity and unit price bounds the prepared lines were cut with."""
    bounds = preparation_fences(spark, tables_dir)
    return spark.createDataFrame(bounds, FENCE_SCHEMA)


def prepare_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and classify the raw lines and write them as the prepared table."""
    return prepared_lines(spark, tables_dir)


def resolve_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines after deduplication, the critical-null drop and the 'unknown' fill."""
    lines, _ = preparation.resolve_nulls(ingest_transactions(spark, tables_dir))
    return lines


def resolve_nulls_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side table of the null step: nulls of description and customer_id."""
    _, counts = preparation.resolve_nulls(ingest_transactions(spark, tables_dir))
    return counts


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved lines after zero prices, repeats and both fences are removed."""
    fenced = preparation.apply_fences(_pre_fence_table(spark, tables_dir), preparation_fences(spark, tables_dir))
    return fenced.select(*[c for c in PREPARED_COLUMNS if c != "transaction_type"])


def cleaning_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every removed line with the stage that removed it."""
    return preparation.rejects_of_lines(ingest_transactions(spark, tables_dir), _pre_fence_table(spark, tables_dir),
                                        bounds=preparation_fences(spark, tables_dir))


def cleaning_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed lines per preparation stage and reason, with their share of the raw lines."""
    return preparation.reject_counts(cleaning_rejects(spark, tables_dir), ingest_transactions(spark, tables_dir))


def stage_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows after each preparation stage, counted from a written snapshot per stage.

    The prepared lines are already kept as a table and serve as their stage's
    snapshot; the stages before them are written here.
    """
    snapshots = [
        ("ingested", _kept(spark, tables_dir, "ingested", lambda: ingest_transactions(spark, tables_dir))),
        ("nulls_resolved", _kept(spark, tables_dir, "nulls_resolved", lambda: resolve_nulls(spark, tables_dir))),
        ("cleaned", _kept(spark, tables_dir, "cleaned", lambda: clean_transactions(spark, tables_dir))),
        ("prepared", prepared_lines(spark, tables_dir)),
    ]
    counts = None
    for stage, snap in snapshots:
        one = snap.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# ---------------------------------------------------------- single operators

def line_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice columns plus each line's signed amount."""
    df = raw_invoice_columns(spark, tables_dir)
    return df.withColumn("total_cost", line_total(F.col("quantity"), nan_to_null(F.col("unit_price"))))


def parse_invoice_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct invoice time text with the time it names."""
    texts = raw_invoice_columns(spark, tables_dir).select("invoice_date").where(
        F.col("invoice_date").isNotNull()).distinct()
    return texts.select("invoice_date", parse_invoice_date(F.col("invoice_date")).alias("invoice_time"))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct invoice time text with its month and year."""
    parsed = parse_invoice_date_job(spark, tables_dir)
    return parsed.select("invoice_date", F.month("invoice_time").alias("month"),
                         F.year("invoice_time").alias("year"))


def fill_unknown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice columns with missing description and customer as 'unknown'."""
    return cleaning.fill_unknown(raw_invoice_columns(spark, tables_dir))


def classify_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice columns plus transaction_type."""
    df = raw_invoice_columns(spark, tables_dir)
    return df.withColumn("transaction_type", transaction_type(F.col("stock_code"), F.col("quantity")))


def drop_critical_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested lines that have quantity, unit price, customer and amount; repeats stay."""
    return cleaning.drop_critical_nulls(ingest_transactions(spark, tables_dir))


def drop_zero_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested lines without a zero unit price; null, NaN and negative prices stay."""
    return cleaning.drop_zero_price(ingest_transactions(spark, tables_dir))


def dedup_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct ingested line."""
    return preparation.distinct_lines(ingest_transactions(spark, tables_dir))


def null_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per invoice column of the raw lines."""
    return cleaning.null_counts(raw_invoice_columns(spark, tables_dir), INVOICE_COLUMNS)


def table_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw column's type and non-null count, with the row count."""
    return cleaning.table_profile(invoice_lines(spark, tables_dir))


def preview_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable ten-row preview of the raw lines, every column sorted ascending."""
    return cleaning.preview_rows(invoice_lines(spark, tables_dir), 10)


def iqr_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact fences of quantity and unit price over all raw lines."""
    return fences.iqr_bounds(raw_invoice_columns(spark, tables_dir))


def approx_iqr_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences of quantity and unit price from approximate quartiles, in one pass."""
    return fences.approx_iqr_bounds(raw_invoice_columns(spark, tables_dir))


def iqr_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested lines whose quantity lies within its interquartile fences."""
    return fences.iqr_filter(ingest_transactions(spark, tables_dir), "quantity")


def iqr_filter_chain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested lines within the quantity fence, then within the price fence of the survivors."""
    return fences.iqr_filter_chain(ingest_transactions(spark, tables_dir), ("quantity", "unit_price"))


# -------------------------------------------------------------------- reports

def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per calendar month after cleaning, years pooled."""
    return reports.monthly_revenue(prepared_lines(spark, tables_dir))


def region_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines per region, year and month after cleaning."""
    return reports.region_monthly_revenue(prepared_lines(spark, tables_dir))


def monthly_revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per year and month after cleaning."""
    return reports.monthly_revenue_by_year(prepared_lines(spark, tables_dir))


def price_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net quantity sold at each exact unit price."""
    return reports.price_volume(prepared_lines(spark, tables_dir))


def region_return_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines per region."""
    return reports.region_return_counts(prepared_lines(spark, tables_dir))


def region_sale_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines per region (lines, not money)."""
    return reports.region_sale_counts(prepared_lines(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten descriptions with the largest net quantity."""
    return reports.top_products(prepared_lines(spark, tables_dir))


def top_returned_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten descriptions with the largest returned quantity."""
    return reports.top_returned_products(prepared_lines(spark, tables_dir))


def region_price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics and mean of unit price per region."""
    return reports.region_price_distribution(prepared_lines(spark, tables_dir))


def region_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit prices beyond each region's fences, with their line counts."""
    return reports.region_price_outliers(prepared_lines(spark, tables_dir))


def approx_region_price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and mean, approximate quartiles of unit price per region."""
    return reports.approx_region_price_distribution(prepared_lines(spark, tables_dir))


# ---------------------------------------------------------- customers and products

def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in each later month, and for how much."""
    return purchases.cohort_retention(prepared_lines(spark, tables_dir))


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each returned line with the customer's latest earlier purchase of the product."""
    return purchases.match_returns(prepared_lines(spark, tables_dir))


def product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean name per product code, from all raw lines."""
    return products.product_catalogue(invoice_lines(spark, tables_dir))


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products most often sold with each product, kept as a table."""
    return _kept(spark, tables_dir, "similar_products", lambda: products.similar_products(prepared_lines(spark, tables_dir)))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten products per customer of the middle tier, like those they buy but new to them."""
    customers = label_customers_stored_model(spark, tables_dir).where(F.col("cluster") == SILVER)
    return products.recommend_products(prepared_lines(spark, tables_dir), customers,
                                       similar_products(spark, tables_dir))


def forecast_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's expected units next month, and a test of the forecast on the last complete month."""
    return products.forecast_demand(prepared_lines(spark, tables_dir))


def price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's list prices over time, kept as a table."""
    return _kept(spark, tables_dir, "price_periods", lambda: pricing.price_periods(prepared_lines(spark, tables_dir)))


def off_list_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines at another price than the product's list price at the time."""
    return pricing.off_list_sales(prepared_lines(spark, tables_dir), price_periods(spark, tables_dir))


def regional_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's prices against those of the home region, for the same products."""
    return pricing.regional_price_index(prepared_lines(spark, tables_dir))


def customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers of the last week, month and quarter for every day, from a kept table of buying days."""
    return reach.customer_reach(_kept(spark, tables_dir, "buying_days",
                                      lambda: reach.buying_days(prepared_lines(spark, tables_dir))))


def product_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more products that are often bought together."""
    return bundles.product_bundles(prepared_lines(spark, tables_dir))


def unusual_revenue_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's daily revenue with its normal range, and the days outside it."""
    return revenue_days.unusual_revenue_days(prepared_lines(spark, tables_dir))


def repurchase_chance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's chance of buying again within 90 days, with a test of the forecast on the last 90."""
    return repurchase.repurchase_chance(prepared_lines(spark, tables_dir))


# ------------------------------------------------------------ customer features

def rfm_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, kept as a table."""
    return _kept(spark, tables_dir, "rfm", lambda: rfm.rfm_table(prepared_lines(spark, tables_dir)))


def rfm_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each buying customer's last sale to the latest sale overall."""
    return rfm_table(spark, tables_dir).select("customer_id", "recency")


def rfm_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines per buying customer."""
    return rfm_table(spark, tables_dir).select("customer_id", "frequency")


def rfm_monetary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross sales per buying customer."""
    return rfm_table(spark, tables_dir).select("customer_id", "monetary")


def rfm_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact fences of each feature, each over all buying customers."""
    return rfm.rfm_fences(rfm_table(spark, tables_dir))


def approx_rfm_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences of each feature from approximate quartiles, one pass per feature."""
    return fences.approx_iqr_bounds(rfm_table(spark, tables_dir), FEATURE_COLUMNS)


def iqr_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer features with values outside their fences blanked."""
    return rfm.rfm_mask(rfm_table(spark, tables_dir))


def rfm_inliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with every feature within its fences, kept as a table."""
    return _kept(spark, tables_dir, "inliers", lambda: rfm.rfm_inliers(rfm_table(spark, tables_dir)))


# ----------------------------------------------------------------- stored model

def _stored(spark: SparkSession, tables_dir: str, model: str):
    """Centres of one stored model from the segment_centroids table."""
    return tiers.stored_centroids(read_table(spark, tables_dir, "segment_centroids"), model)


def assign_nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inlier customer with the nearest centre of the stored three-cluster model."""
    return tiers.assign_nearest(rfm_inliers(spark, tables_dir), _stored(spark, tables_dir, "rfm_k3"))


def name_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers labelled by the stored ten-cluster model, ids named with the fixed map."""
    assigned = tiers.assign_nearest(rfm_inliers(spark, tables_dir), _stored(spark, tables_dir, "rfm_k10"))
    return tiers.name_tiers(assigned).select("customer_id", "cluster_id", "cluster")


def label_customers_stored_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inlier customers with a tier from the stored three-cluster model, kept as a table."""
    return _kept(spark, tables_dir, "labelled_customers",
                 lambda: tiers.name_tiers(assign_nearest_centroid(spark, tables_dir)),
                 ("invoice_lines", "segment_centroids"))


def attach_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared lines of inlier customers with features and ten-cluster tier."""
    customers = rfm_inliers(spark, tables_dir).join(name_tiers(spark, tables_dir), "customer_id")
    return tiers.attach_segments(prepared_lines(spark, tables_dir), customers)


def filter_named_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segmented lines (ten-cluster labels) of the named tiers only."""
    return tiers.filter_named_tiers(attach_segments(spark, tables_dir))


def customer_tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's tier from the stored three-cluster model, quarter by quarter.

    RFM is computed per calendar quarter from that quarter's sales, fenced per
    quarter and feature, and labelled with the nearest stored centre.
    """
    features = rfm.rfm_by_period(prepared_lines(spark, tables_dir))
    # Kept, because the fences of every feature read them.
    inliers = rfm.inliers_by_period(keep(features))
    labelled = tiers.name_tiers(tiers.assign_nearest(inliers, _stored(spark, tables_dir, "rfm_k3")))
    return labelled.select("year", "quarter", "customer_id", *FEATURE_COLUMNS, "cluster_id", "cluster")


def tier_lines_stored_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segmented lines from the stored three-cluster model, kept as a table."""
    return _kept(spark, tables_dir, "segmented_lines", lambda: tiers.attach_segments(
        prepared_lines(spark, tables_dir), label_customers_stored_model(spark, tables_dir)),
        ("invoice_lines", "segment_centroids"))


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of each feature per tier, over segmented lines."""
    return tiers.tier_distribution(tier_lines_stored_model(spark, tables_dir))


def tier_feature_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature values beyond each tier's fences, with their line counts."""
    return tiers.tier_feature_outliers(tier_lines_stored_model(spark, tables_dir))


def tier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segmented lines per tier and their percentage."""
    return tiers.tier_share(tier_lines_stored_model(spark, tables_dir))


def region_tier_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segmented lines per region and tier, without the home region."""
    return tiers.region_tier_crosstab(tier_lines_stored_model(spark, tables_dir))


def top_regions_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten regions with the most segmented lines, split by tier."""
    return tiers.top_regions(region_tier_crosstab(spark, tables_dir))


def bottom_regions_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten regions with the fewest segmented lines, split by tier."""
    return tiers.bottom_regions(region_tier_crosstab(spark, tables_dir))


def segment_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, customers and revenue by region, tier and month, with every subtotal."""
    return tiers.segment_dashboard(tier_lines_stored_model(spark, tables_dir))


def tier_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean features per tier over segmented lines, to two decimals."""
    return tiers.tier_means(tier_lines_stored_model(spark, tables_dir))


# ------------------------------------------------------------------- k-means

SWEEP_KS = range(1, 11)
SWEEP_STARTS = 10
SWEEP_SEED = 0


def kmeans_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best k-means fit for k = 1..10 over the inlier customers, kept as a table.

    One row per k and cluster: the centre, the cluster's size and the fit's
    cost (wcss).  Every later clustering job reads this table.
    """

    def build() -> DataFrame:
        sweep = clustering.kmeans_sweep(rfm_inliers(spark, tables_dir), SWEEP_KS, SWEEP_STARTS, SWEEP_SEED)
        rows = []
        for k, fit in sorted(sweep.best.items()):
            for cid, centre in enumerate(fit.centres):
                rows.append((k, cid, *[float(v) for v in centre], int(fit.sizes[cid]), float(fit.wcss),
                             sweep.n_points, fit.converged))
        return spark.createDataFrame(rows, MODEL_SCHEMA)

    return _kept(spark, tables_dir, "kmeans_models", build)


MODEL_SCHEMA = ("k int, cluster_id int, recency double, frequency double, monetary double, size bigint, "
                "wcss double, n_customers bigint, converged boolean")


def wcss_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the best fit for each k."""
    return kmeans_models(spark, tables_dir).select("k", "wcss").distinct().orderBy("k")


def _elbow_rows(spark: SparkSession, tables_dir: str):
    """The cost curve with distances from its chord and the elbow flag."""
    curve = [(r["k"], r["wcss"]) for r in wcss_curve(spark, tables_dir).collect()]
    return clustering.elbow(curve)


def elbow_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost curve with each point's distance from its chord, and the elbow."""
    return spark.createDataFrame(_elbow_rows(spark, tables_dir),
                                 "k int, wcss double, distance double, is_elbow boolean")


def _chosen_k(spark: SparkSession, tables_dir: str) -> int:
    """The elbow's k."""
    return next(k for k, _, _, e in _elbow_rows(spark, tables_dir) if e)


def _centres(spark: SparkSession, tables_dir: str, k: int) -> list[tuple[int, list[float]]]:
    """Centres of the best fit at k."""
    rows = kmeans_models(spark, tables_dir).where(F.col("k") == k).orderBy("cluster_id").collect()
    return [(r["cluster_id"], [r[f] for f in FEATURE_COLUMNS]) for r in rows]


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-cluster fit: k, number of customers and its cost."""
    k = 3
    models = kmeans_models(spark, tables_dir)
    available = models.agg(F.max("k")).first()[0]
    return (models.where(F.col("k") == min(k, available))
            .select(F.lit(k).cast("int").alias("k"), "n_customers", "wcss").distinct())


def cluster_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inlier customer with its cluster at the elbow's k."""
    k = _chosen_k(spark, tables_dir)
    return tiers.assign_nearest(rfm_inliers(spark, tables_dir), _centres(spark, tables_dir, k))


def cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean features and size of each cluster at the elbow's k."""
    return (cluster_customers(spark, tables_dir).groupBy("cluster_id")
            .agg(*[F.avg(f).alias(f) for f in FEATURE_COLUMNS], F.count(F.lit(1)).alias("size"))
            .orderBy("cluster_id"))


def segment_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers at the elbow's k, with tiers ranked by cluster value.

    Also writes the segmented lines and the cost curve with the chosen k.
    """
    labelled = write_table(segmentation.label_by_value(cluster_customers(spark, tables_dir)),
                           _place(spark, tables_dir, "segments", "customers"))
    write_table(elbow_k(spark, tables_dir), _place(spark, tables_dir, "segments", "cost_curve"))
    write_table(tiers.attach_segments(prepared_lines(spark, tables_dir), labelled),
                _place(spark, tables_dir, "segments", "lines"), compression="zstd")
    return labelled


def segment_customers_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels from the ten-cluster fit, ids 0, 1, 2 named with the fixed map; others dropped."""
    k = kmeans_models(spark, tables_dir).agg(F.max("k")).first()[0]
    assigned = tiers.assign_nearest(rfm_inliers(spark, tables_dir), _centres(spark, tables_dir, k))
    return tiers.filter_named_tiers(tiers.name_tiers(assigned))


# ------------------------------------------------------------------ report sets

def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven sales reports stacked as (report, key, metric, value)."""
    return report_sets.sales_report(prepared_lines(spark, tables_dir))


def tier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six tier profiles stacked as (report, key, metric, value)."""
    return report_sets.tier_report(tier_lines_stored_model(spark, tables_dir))


# ---------------------------------------------------------------------- uploads

def _uploads(spark: SparkSession, tables_dir: str):
    """Run the incremental upload ingest; return typed and quarantined lines."""
    key = location_key(table_location(tables_dir, "feed_text"))
    return upload_ingest.ingest_uploads(spark, spread(read_table(spark, tables_dir, "feed_text")),
                                        read_table(spark, tables_dir, "feed_files"),
                                        table_path(spark, "uploads", key))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header name of every uploaded file, raw and snake-cased."""
    return uploads.header_names(read_table(spark, tables_dir, "feed_text"),
                                read_table(spark, tables_dir, "feed_files"))


def ingest_feed_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice lines from the uploaded files, ingested incrementally."""
    lines, _ = _uploads(spark, tables_dir)
    return lines


def quarantine_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload lines and files that ingestion rejects, with the reason."""
    _, quarantine = _uploads(spark, tables_dir)
    return quarantine


def upload_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: lines ingested, quarantined and skipped as empty."""
    lines, quarantine = _uploads(spark, tables_dir)
    return uploads.upload_summary(read_table(spark, tables_dir, "feed_text"),
                                  read_table(spark, tables_dir, "feed_files"), lines, quarantine)


def feed_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against arrived rows for every delivered file."""
    return uploads.reconcile_files(read_table(spark, tables_dir, "feed_files"),
                                   invoice_lines(spark, tables_dir),
                                   read_table(spark, tables_dir, "feed_text"))


# -------------------------------------------------------------------------- CSV

def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared lines as a CSV folder and read them back."""
    path = _place(spark, tables_dir, "csv", "prepared")
    csv_files.write_csv(prepared_lines(spark, tables_dir), path)
    return csv_files.read_prepared_csv(spark, path)


def prepare_csv_export(spark: SparkSession, export: str, results: str, sep: str = ",",
                       results_sep: str = ",") -> None:
    """Prepare a raw invoice CSV export and write the lines as CSV to the folder ``results``.

    Header names may vary in case and order; a missing column fails the job.
    Earlier output in ``results`` is replaced and stays there after the session.
    """
    raw = csv_files.scan_raw_csv(spark, export, sep, encoding="UTF-8", null_tokens=NULL_TOKENS)
    csv_files.write_csv(preparation.prepare(raw), results, sep=results_sep)
