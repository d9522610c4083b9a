"""How many different customers bought within any span of days, per region and overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.rfm import sales

SPANS = (7, 30, 90)


def buying_days(lines: DataFrame) -> DataFrame:
    """The days on which each customer bought, per region: the summary that answers every span of days."""
    return (sales(lines).where("invoice_date IS NOT NULL")
            .select("region", "customer_id", F.to_date("invoice_date").alias("day")).distinct())


def customer_reach(days: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Distinct customers in the ``spans`` days that end with each day, per region; a null region stands for all.

    A customer counts from a day they bought until the span has passed or they
    buy again, so a distinct count is a running sum of arrivals and departures.
    """
    last = days.agg(F.max("day")).first()[0]
    overall = days.select(F.lit(None).cast("string").alias("region"), F.lit(True).alias("overall"), "customer_id", "day").distinct()
    each = days.where("region IS NOT NULL").select("region", F.lit(False).alias("overall"), "customer_id", "day")
    following = F.lead("day").over(Window.partitionBy("region", "overall", "customer_id").orderBy("day"))
    changes = F.array(F.struct("day", *(F.lit(1).alias(f"c{n}") for n in spans)), *(
        F.struct(F.least(F.date_add("day", n), "following").alias("day"), *(F.lit(-int(m == n)).alias(f"c{m}") for m in spans))
        for n in spans))
    moves = (each.unionByName(overall).withColumn("following", following)
             .select("region", "overall", F.inline(changes)).groupBy("region", "overall", "day")
             .agg(*(F.sum(f"c{n}").alias(f"c{n}") for n in spans)))
    # Every region has a row for each day between the first and the last of all sales.
    first = days.agg(F.min("day")).first()[0]
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    dense = moves.select("region", "overall").distinct().select(
        "region", "overall", calendar.alias("day"), *(F.lit(0).cast("bigint").alias(f"c{n}") for n in spans))
    so_far = Window.partitionBy("region", "overall").orderBy("day")
    return (moves.unionByName(dense).groupBy("region", "overall", "day").agg(*(F.sum(f"c{n}").alias(f"c{n}") for n in spans))
            .select("region", "day", *(F.sum(f"c{n}").over(so_far).alias(f"customers_{n}") for n in spans))
            .where(F.col("day") <= F.lit(last)))
