"""List prices and what was charged instead, over time and between regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.rfm import sales
from tillroll.schema import HOME_REGION


def price_periods(lines: DataFrame) -> DataFrame:
    """Each product's list prices in turn: stock_code, list_price, first_month, last_month.

    A month's list price is the one that most of the product's sale lines carry,
    the highest of equally frequent ones.  Months in a row with the same list
    price form one period, and months without sales do not break it.
    """
    dated = sales(lines).where("stock_code IS NOT NULL AND invoice_date IS NOT NULL")
    monthly = (dated.groupBy("stock_code", F.trunc("invoice_date", "month").alias("month"), "unit_price").count()
               .groupBy("stock_code", "month").agg(F.max(F.struct("count", "unit_price"))["unit_price"].alias("list_price")))
    in_turn = Window.partitionBy("stock_code").orderBy("month")
    changed = ~F.col("list_price").eqNullSafe(F.lag("list_price").over(in_turn))
    return (monthly.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(in_turn))
            .groupBy("stock_code", "period").agg(F.first("list_price").alias("list_price"),
                                                 F.min("month").alias("first_month"), F.max("month").alias("last_month"))
            .select("stock_code", "list_price", "first_month", "last_month"))


def off_list_sales(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Sale lines at another price than the list price of their month, with the list price and the difference.

    Periods are spread over their months, so that lines find theirs by equal
    keys: no line is compared with a period that does not hold it.
    """
    months = periods.select("stock_code", "list_price", F.col("first_month").alias("listed_since"), F.explode(
        F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    dated = (sales(lines).where("stock_code IS NOT NULL AND invoice_date IS NOT NULL")
             .withColumn("month", F.trunc("invoice_date", "month")))
    return (dated.join(months, ["stock_code", "month"]).where("unit_price != list_price")
            .select("invoice_no", "stock_code", "customer_id", "region", "invoice_date", "quantity", "unit_price",
                    "list_price", "listed_since",
                    (F.col("quantity") * (F.col("unit_price") - F.col("list_price"))).alias("difference")))


def regional_price_index(lines: DataFrame, home: str = HOME_REGION) -> DataFrame:
    """What each other region pays for the home region's products, against home prices.

    Lines are first added up by region and product, so the join holds one row
    for each of these.  ``coverage`` is the share of the region's revenue that
    comes from products also sold at home.
    """
    sold = (sales(lines).where("unit_price > 0 AND stock_code IS NOT NULL AND region IS NOT NULL")
            .groupBy("region", "stock_code").agg(F.sum("total_cost").alias("revenue"), F.sum("quantity").alias("units")))
    at_home = sold.where(F.col("region") == home).select("stock_code", (F.col("revenue") / F.col("units")).alias("home_price"))
    compared = F.col("home_price").isNotNull()
    return (sold.where(F.col("region") != home).join(at_home, "stock_code", "left").groupBy("region")
            .agg(F.count("home_price").alias("n_products"), F.sum(F.when(compared, F.col("revenue"))).alias("revenue"),
                 F.sum(F.col("units") * F.col("home_price")).alias("home_value"), F.sum("revenue").alias("whole"))
            .where("n_products > 0")
            .select("region", "n_products", "revenue", "home_value", (F.col("revenue") / F.col("home_value")).alias("price_index"),
                    (F.col("revenue") / F.col("whole")).alias("coverage")))
