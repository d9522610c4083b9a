"""What customers do after a purchase: buy again, or send goods back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.rfm import complete_days, sales
from tillroll.schema import RETURN, SALE


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again in each later month.

    One row per cohort and month since, up to the month of the latest sale,
    months without sales included: cohort_month, months_since, cohort_size,
    active_customers, retention, revenue.

    The sales are first added up per customer and month, so everything after
    that holds a customer's months, not lines; the last step holds one row per
    cohort with a map over its months.
    """
    dated = sales(lines).where(F.col("invoice_date").isNotNull())
    latest = dated.agg(F.trunc(F.max("invoice_date"), "month").cast("string")).first()[0]
    monthly = (dated.groupBy("customer_id", F.trunc("invoice_date", "month").alias("sale_month"))
               .agg(F.sum("total_cost").alias("revenue")))
    first = F.min("sale_month").over(Window.partitionBy("customer_id"))
    cells = (monthly.withColumn("cohort_month", first)
             .groupBy("cohort_month", F.months_between("sale_month", "cohort_month").cast("int").alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    cohorts = cells.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(
        F.struct("months_since", F.struct("active", "revenue")))).alias("by_month"))
    span = F.months_between(F.lit(latest).cast("date"), F.col("cohort_month")).cast("int")
    size, cell = F.col("by_month")[F.lit(0)]["active"], F.col("by_month")[F.col("months_since")]
    active = F.coalesce(cell["active"], F.lit(0))
    return (cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), span)))
            .select("cohort_month", "months_since", size.alias("cohort_size"), active.alias("active_customers"),
                    (active / size).alias("retention"),
                    F.round(F.coalesce(cell["revenue"], F.lit(0.0)), 2).alias("revenue")))


def match_returns(lines: DataFrame) -> DataFrame:
    """Each return line with the customer's latest purchase of the product up to then.

    Columns: the return's invoice_no, customer_id, stock_code, description,
    quantity and returned_at; sold_at, sold_quantity (units of all sale lines
    of that time) and kept_days (complete 24-hour periods).  The last three are
    null for a return without an earlier purchase, a product code or a date.

    Lines are first reduced to one row per customer, product and time, on which
    a running window carries the latest purchase forward; the return lines then
    look up their row.  A customer with very many lines adds no more than one
    row per minute to a window.
    """
    keys = ["customer_id", "stock_code", "invoice_date"]
    sold, returned = F.col("transaction_type") == SALE, F.col("transaction_type") == RETURN
    times = (lines.where((sold | returned) & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull())
             .groupBy(*keys)
             .agg(F.sum(F.when(sold, F.col("quantity"))).alias("units"), F.max(returned).alias("has_return")))
    so_far = (Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    purchase = F.when(F.col("units").isNotNull(), F.struct("invoice_date", "units"))
    found = (times.withColumn("purchase", F.last(purchase, ignorenulls=True).over(so_far))
             .where("has_return").select(*keys, "purchase"))
    return lines.where(returned).join(found, keys, "left").select(
        "invoice_no", "customer_id", "stock_code", "description", "quantity",
        F.col("invoice_date").alias("returned_at"),
        F.col("purchase.invoice_date").alias("sold_at"),
        F.col("purchase.units").alias("sold_quantity"),
        complete_days(F.col("purchase.invoice_date"), F.col("invoice_date")).alias("kept_days"))
