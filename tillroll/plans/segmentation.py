"""Customer segmentation: RFM features, a k-means sweep, the elbow, value tiers.

``segment`` runs the whole pipeline on prepared lines and returns its
tables; ``label_by_value`` is the tier-naming step on its own, for labels
that come from elsewhere (a stored model, another fit).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import clustering, rfm, tiers

CURVE_SCHEMA = "k int, wcss double, distance double, is_elbow boolean"


@dataclass
class Segmentation:
    """The tables of one segmentation run."""

    k: int
    curve: DataFrame
    customers: DataFrame
    lines: DataFrame


def label_by_value(customers: DataFrame) -> DataFrame:
    """Add cluster, the tier of each customer's cluster_id, ranked by cluster value.

    Clusters rank by mean monetary (highest first), then mean recency
    (lowest first), then id: the first is gold, the last bronze, the rest
    silver.  Only one row per cluster reaches the driver.
    """
    means = customers.groupBy("cluster_id").agg(F.avg("monetary").alias("m"), F.avg("recency").alias("r"))
    names = tiers.rank_tier_names([(r["cluster_id"], r["m"], r["r"]) for r in means.collect()])
    return tiers.name_tiers(customers, names)


def segment(prepared: DataFrame, ks: Sequence[int] = range(1, 11), n_init: int = 10, seed: int = 0) -> Segmentation:
    """Segment the buying customers of prepared lines into value tiers.

    RFM per customer, customers outside any feature's fences left out, a
    k-means sweep over ``ks`` with ``n_init`` starts each, k chosen by the
    elbow, each customer labelled with its cluster and tier, and the tiers
    attached to all of their prepared lines.
    """
    spark = prepared.sparkSession
    inliers = rfm.rfm_inliers(rfm.rfm_table(prepared))
    sweep = clustering.kmeans_sweep(inliers, ks, n_init, seed)
    rows = clustering.elbow(sweep.curve())
    k = next(kk for kk, _, _, is_elbow in rows if is_elbow)
    customers = label_by_value(tiers.assign_nearest(inliers, clustering.centres_as_list(sweep.best[k])))
    return Segmentation(k=k, curve=spark.createDataFrame(rows, CURVE_SCHEMA), customers=customers,
                        lines=tiers.attach_segments(prepared, customers))
