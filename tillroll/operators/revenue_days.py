"""Days on which a region's revenue is out of line with its own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_DAYS = 56
# How far beyond the extremes of the history revenue may lie, as a share of their distance from what is expected.
MARGIN = 0.35


def unusual_revenue_days(lines: DataFrame) -> DataFrame:
    """Each region's revenue per day with what was to be expected from the 56 days before, and its normal range.

    Expected is the mean of the same weekday in these eight weeks, drawn half way
    to the mean of all their days.  The range reaches somewhat beyond the lowest and
    highest day of that time, but never above ten times the median day.
    """
    dated = lines.where("region IS NOT NULL AND invoice_date IS NOT NULL")
    daily = dated.groupBy("region", F.to_date("invoice_date").alias("day")).agg(F.sum("total_cost").alias("revenue"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    dense = daily.select("region").distinct().select("region", calendar.alias("day"), F.lit(0.0).alias("revenue"))
    days = daily.unionByName(dense).groupBy("region", "day").agg(F.round(F.sum("revenue"), 2).alias("revenue"))

    in_turn = Window.partitionBy("region").orderBy("day")
    before = in_turn.rowsBetween(-HISTORY_DAYS, -1)
    same_weekday = Window.partitionBy("region", F.weekday("day")).orderBy("day").rowsBetween(-HISTORY_DAYS // 7, -1)
    known = (days.withColumn("weekday_mean", F.avg("revenue").over(same_weekday))
             .withColumns({"n": F.count("revenue").over(before), "mean": F.avg("revenue").over(before),
                           "least": F.min("revenue").over(before), "most": F.max("revenue").over(before),
                           "history": F.collect_list("revenue").over(before)}))
    ordered, half = F.array_sort("history"), HISTORY_DAYS // 2
    median = (F.get(ordered, F.lit(half - 1)) + F.get(ordered, F.lit(half))) / 2
    limit = F.when(median > 0, 10 * median).otherwise(F.lit(float("inf")))
    expected = F.least((F.col("weekday_mean") + F.col("mean")) / 2, limit)
    complete = F.col("n") == HISTORY_DAYS
    reach = lambda extreme: F.col(extreme) + MARGIN * (F.col(extreme) - F.col("expected"))
    ranges = {"lower": F.least("expected", reach("least")), "upper": F.least("limit", F.greatest("expected", reach("most")))}
    return (known.withColumn("limit", limit).withColumn("expected", F.when(complete, expected))
            .withColumns({name: F.when(complete, bound) for name, bound in ranges.items()})
            .select("region", "day", "revenue", "expected", "lower", "upper",
                    F.coalesce(~F.col("revenue").between(F.col("lower"), F.col("upper")), F.lit(False)).alias("unusual")))
