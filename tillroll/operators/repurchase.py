"""Each customer's chance of buying again soon, from when and how often they bought.

A logistic model learns from what customers did in earlier spans of 90 days: it sees
each customer as they stood at the start of a span, and whether they bought in it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rfm import complete_days, sales
from tillroll.store import keep

SPAN_DAYS = 90
# How many past spans a model learns from.
PAST_SPANS = 3

SIGNS = ["recency", "tenure", "rate", "last_span", "last_two_spans"]


def _standing(ages: Column, back: int) -> Column:
    """How a customer stood ``back`` days before the end, and whether they bought in the span after it.

    ``ages`` are the days before the end on which they bought.  Null if they had not bought yet.
    """
    past = F.filter(ages, lambda age: age >= back)
    within = lambda days: F.size(F.filter(past, lambda age: age < back + days))
    tenure = F.array_max(past) - back
    signs = [F.log1p(F.array_min(past) - back), F.log1p(tenure), F.log((F.size(past) + 1) / (tenure + SPAN_DAYS)),
             F.log1p(within(SPAN_DAYS)), F.log1p(within(2 * SPAN_DAYS))]
    bought = F.exists(ages, lambda age: (age < back) & (age >= back - SPAN_DAYS))
    return F.when(F.size(past) > 0, F.struct(
        *(sign.cast("double").alias(name) for name, sign in zip(SIGNS, signs)), bought.alias("bought")))


def _learn(standings: DataFrame, spans: range) -> dict[str, float]:
    """Weights of the signs, and ``base``, that make what happened in these spans most likely."""
    seen = standings.select(F.explode(F.array(*(f"before_{n}" for n in spans))).alias("seen")).where("seen IS NOT NULL")
    # One buyer and one other without any signs: a short history then gives cautious chances, and none gives even ones.
    blank = standings.sparkSession.createDataFrame(
        [(*[0.0] * len(SIGNS), bought) for bought in (0.0, 1.0)], [*SIGNS, "label"])
    rows = seen.select(*(f"seen.{name}" for name in SIGNS), F.col("seen.bought").cast("double").alias("label"))
    points = VectorAssembler(inputCols=SIGNS, outputCol="features").transform(rows.unionByName(blank))
    model = LogisticRegression(regParam=1e-4).fit(points)
    return {"base": model.intercept, **dict(zip(SIGNS, model.coefficients.toArray().tolist()))}


def _chance(standing: str, weights: dict[str, float]) -> Column:
    total = F.lit(weights["base"])
    for name in SIGNS:
        total = total + weights[name] * F.col(f"{standing}.{name}")
    return 1 / (1 + F.exp(-total))


def repurchase_chance(lines: DataFrame) -> DataFrame:
    """One row per buying customer: their chance of buying in the 90 days after the latest sale.

    ``test_chance`` is the same forecast made 90 days earlier, only from sales up to
    then (null for newer customers), and ``bought`` whether they did buy since.
    Sales without a date are left out.
    """
    dated = sales(lines).where("invoice_date IS NOT NULL")
    # Carried as text so no time zone touches the zone-less time.
    end = F.lit(dated.agg(F.max("invoice_date").cast("string")).first()[0]).cast("timestamp_ntz")
    # At most one entry a day and customer, however many lines they have.
    ages = dated.groupBy("customer_id").agg(F.collect_set(complete_days(F.col("invoice_date"), end)).alias("ages"))
    standings = keep(ages.select("customer_id", *(
        _standing(F.col("ages"), n * SPAN_DAYS).alias(f"before_{n}") for n in range(PAST_SPANS + 2)),
        F.exists("ages", lambda age: age < SPAN_DAYS).alias("bought")))
    now, test = (_learn(standings, range(first, first + PAST_SPANS)) for first in (1, 2))
    return standings.select("customer_id", _chance("before_0", now).alias("chance"),
                            _chance("before_1", test).alias("test_chance"), "bought")
