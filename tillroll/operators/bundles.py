"""Sets of products that are bought together."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rfm import sales
from tillroll.store import keep

MIN_INVOICES, INVOICES_PER_BUNDLE = 10, 1000


def _linked_products(baskets: DataFrame, often: DataFrame, needed: int, partners: int) -> DataFrame:
    """Each basket's products that form frequent pairs with at least ``partners`` others in it.

    A product of a frequent set has a frequent pair with every other product of
    the set, so no basket loses a part of one.  ``often`` lists the frequent
    products.  A basket has few pairs on average and a frequent pair takes a
    fixed share of the baskets, so frequent products and pairs stay few
    however many baskets there are, and are sent to every task.
    """
    items = (baskets.select("invoice_no", F.explode("items").alias("product")).join(F.broadcast(often), "product", "left_semi")
             .groupBy("invoice_no").agg(F.array_sort(F.collect_list("product")).alias("items")))
    firsts = items.select("invoice_no", "items", F.posexplode("items").alias("at", "a"))
    pairs = firsts.select("invoice_no", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    frequent = keep(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed).select("a", "b"))
    linked = pairs.join(F.broadcast(frequent), ["a", "b"]).select("invoice_no", F.explode(F.array("a", "b")).alias("product"))
    return (linked.groupBy("invoice_no", "product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= partners)
            .groupBy("invoice_no").agg(F.collect_list("product").alias("items")).where(F.size("items") > partners))


def product_bundles(lines: DataFrame, smallest: int = 3) -> DataFrame:
    """Sets of ``smallest`` or more products that at least ten invoices, and one in a thousand, hold in full.

    Frequent sets are grown from pattern trees, one for each group of products,
    so no invoice's subsets are ever listed.  The trees hold only products that
    can be in such a set, which the frequent pairs tell.  ``lift`` compares a
    set's share of all invoices with what its products' own shares would give by chance.
    """
    baskets = (sales(lines).where("invoice_no IS NOT NULL AND stock_code IS NOT NULL")
               .groupBy("invoice_no").agg(F.collect_set("stock_code").alias("items")).persist(StorageLevel.MEMORY_AND_DISK))
    schema = "products array<string>, n_products int, n_invoices bigint, share double, lift double"
    try:
        total = baskets.count()
        needed = max(MIN_INVOICES, -(-total // INVOICES_PER_BUNDLE))
        single = keep(baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") >= needed).select("product", (F.col("n") / total).alias("own")))
        held = keep(_linked_products(baskets, single, needed, smallest - 1) if smallest > 1 else baskets)
    finally:
        baskets.unpersist()
    left = held.count()
    if left < needed:
        return lines.sparkSession.createDataFrame([], schema)
    # Half an invoice less than the bound, since the share is turned into a count again by rounding up.
    found = FPGrowth(minSupport=(needed - 0.5) / left).fit(held).freqItemsets
    sets = found.where(F.size("items") >= smallest).select(F.array_sort("items").alias("products"), "freq")
    return (sets.select("products", "freq", F.explode("products").alias("product")).join(single, "product")
            .groupBy("products", "freq").agg(F.product("own").alias("by_chance"))
            .select("products", F.size("products").alias("n_products"), F.col("freq").alias("n_invoices"),
                    (F.col("freq") / total).alias("share"), (F.col("freq") / total / F.col("by_chance")).alias("lift")))
