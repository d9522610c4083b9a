"""Products: clean names, what is bought together, recommendations, demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schema import SALE

# The characters with Unicode's White_Space property, as a regular expression.
WHITE_SPACE = r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def clean_text(text: Column) -> Column:
    """Upper-case text without outer white space and with single spaces inside."""
    return F.upper(F.trim(F.regexp_replace(text, WHITE_SPACE, " ")))


def product_catalogue(lines: DataFrame) -> DataFrame:
    """One clean name per product code: product_code, name, n_lines, n_spellings.

    The name is the cleaned description that most lines carry, the lowest on a
    tie, null if no line has one.  Lines are counted per text as typed first,
    so each distinct text is cleaned once and a frequent product arrives at
    every later step as a few counts.
    """
    typed = lines.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))
    name = clean_text(F.col("description"))
    cleaned = typed.select(clean_text(F.col("stock_code")).alias("product_code"),
                           F.when(name != "", name).alias("name"), "description", "n").where("product_code != ''")
    spelled = cleaned.groupBy("product_code", "name", "description").agg(F.sum("n").alias("n"))
    named = spelled.groupBy("product_code", "name").agg(
        F.sum("n").alias("n"), F.count("description").alias("spellings"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("rank"), F.col("name"))))
    return named.groupBy("product_code").agg(
        best["name"].alias("name"), F.sum("n").alias("n_lines"), F.sum("spellings").alias("n_spellings"))


def _top(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each key, with their rank from 1."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def similar_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products most often sold on the same invoices as each product.

    Columns: stock_code, rank, similar_code, n_both, similarity (invoices with
    both products over invoices with either).  Ties: more shared invoices
    first, then the lower code.

    Each task adds up the product pairs of its invoices before they are
    shuffled, so at most one row per pair of products and task moves.  An
    invoice counts a product once, which bounds its pairs by the catalogue.
    """
    sold = lines.where((F.col("transaction_type") == SALE) & F.col("invoice_no").isNotNull()
                       & F.col("stock_code").isNotNull())
    held = sold.select("invoice_no", "stock_code").distinct()
    invoices = held.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))
    one, other = held.withColumnRenamed("stock_code", "a"), held.withColumnRenamed("stock_code", "b")
    pairs = (one.join(other, "invoice_no").where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both")))
    either = F.col("n_a") + F.col("n_b") - F.col("n_both")
    scored = (pairs.join(invoices.select(F.col("stock_code").alias("a"), F.col("n").alias("n_a")), "a")
              .join(invoices.select(F.col("stock_code").alias("b"), F.col("n").alias("n_b")), "b")
              .select("a", "b", "n_both", (F.col("n_both") / either).alias("similarity")))
    ways = F.array(F.struct(F.col("a").alias("stock_code"), F.col("b").alias("similar_code")),
                   F.struct(F.col("b").alias("stock_code"), F.col("a").alias("similar_code")))
    listed = scored.select(F.inline(ways), "n_both", "similarity")
    return _top(listed, "stock_code", [F.desc("similarity"), F.desc("n_both"), F.asc("similar_code")], n).select(
        "stock_code", "rank", "similar_code", "n_both", "similarity")


def recommend_products(lines: DataFrame, customers: DataFrame, similar: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` products per customer that are like those they bought, but new to them.

    ``similar`` is a table of ``similar_products``.  Columns: customer_id, rank,
    stock_code, score (the highest similarity to a bought product) and
    because_of (that product, the lowest code on a tie).
    """
    bought = (lines.where((F.col("transaction_type") == SALE) & F.col("stock_code").isNotNull())
              .join(customers.select("customer_id"), "customer_id", "left_semi")
              .select("customer_id", "stock_code").distinct())
    offers = (bought.join(similar.select("stock_code", "similar_code", "similarity"), "stock_code")
              .groupBy("customer_id", F.col("similar_code").alias("offer"))
              .agg(F.min(F.struct((-F.col("similarity")).alias("rank"), "stock_code")).alias("best")))
    fresh = offers.join(bought.withColumnRenamed("stock_code", "offer"), ["customer_id", "offer"], "left_anti")
    scored = fresh.select("customer_id", F.col("offer").alias("stock_code"), (-F.col("best.rank")).alias("score"),
                          F.col("best.stock_code").alias("because_of"))
    return _top(scored, "customer_id", [F.desc("score"), F.asc("stock_code")], n).select(
        "customer_id", "rank", "stock_code", "score", "because_of")


def _recent_mean(history: Column, months: int) -> Column:
    recent = F.slice(F.reverse(history), 1, months)
    return F.aggregate(recent, F.lit(0.0), lambda total, v: total + v) / F.size(recent)


def _recent_median(history: Column, months: int) -> Column:
    recent = F.array_sort(F.slice(F.reverse(history), 1, months))
    size = F.size(recent)
    low, high = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
    return (F.get(recent, low) + F.get(recent, high)) / 2


def forecast_rules(history: Column) -> list[Column]:
    """Forecasts of the next month from a product's months so far, the simplest first."""
    return [_recent_mean(history, 1), *[_recent_mean(history, m) for m in (2, 3, 6, 12)],
            *[_recent_median(history, m) for m in (3, 5, 12)]]


# Months on which the forecast rules compete.
TRIAL_MONTHS = 6


def forecast_demand(lines: DataFrame) -> DataFrame:
    """Each product's expected units in the month after the last complete one.

    The month of the latest sale counts as incomplete.  Columns: stock_code,
    last_month, last_units, test_forecast (for last_month, from earlier months
    only; null if there are none) and forecast (for the month after).

    A product's months are an array, and every rule of ``forecast_rules`` is an
    expression over it.  The rule with the least absolute error over all
    products in the latest months known at the time makes the forecast; one
    aggregate finds the errors of all rules.
    """
    dated = lines.where((F.col("transaction_type") == SALE) & F.col("stock_code").isNotNull()
                        & F.col("invoice_date").isNotNull())
    number = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    start, end = dated.agg(F.min(number), F.max(number)).first()
    start, months = start or 0, (end or 0) - (start or 0)
    monthly = (dated.where(number < start + months)
               .groupBy("stock_code", (number - start).alias("at")).agg(F.sum("quantity").alias("units")))
    by_month = F.map_from_entries(F.collect_list(F.struct("at", "units")))
    filled = F.transform(F.sequence(F.lit(0), F.lit(max(months - 1, 0))),
                         lambda at: F.coalesce(F.col("by_month")[at], F.lit(0)).cast("double"))
    products = (monthly.groupBy("stock_code").agg(by_month.alias("by_month"))
                .select("stock_code", filled.alias("units")))

    def rules(known: int) -> list[Column]:
        return forecast_rules(F.slice("units", 1, known))

    trials = range(max(1, months - 1 - TRIAL_MONTHS), months)
    errors = {}
    if trials:
        sums = products.agg(*[F.sum(F.abs(rule - F.get("units", F.lit(t)))).alias(f"e{t}_{i}")
                              for t in trials for i, rule in enumerate(rules(t))]).first()
        errors = {t: [sums[f"e{t}_{i}"] or 0.0 for i in range(len(rules(t)))] for t in trials}

    def best(known: int) -> Column:
        past = [errors[t] for t in trials if t < known][-TRIAL_MONTHS:]
        totals = [sum(column) for column in zip(*past)] or [0.0]
        return rules(known)[totals.index(min(totals))]

    last = start + months - 1
    test = best(months - 1) if months > 1 else F.lit(None).cast("double")
    return products.select(
        "stock_code", F.make_date(F.lit(last // 12), F.lit(last % 12 + 1), F.lit(1)).alias("last_month"),
        F.get("units", F.lit(max(months - 1, 0))).cast("bigint").alias("last_units"),
        test.alias("test_forecast"), best(max(months, 1)).alias("forecast"))
