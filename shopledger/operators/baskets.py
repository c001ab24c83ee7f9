"""Products bought in the same order, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.ranking import top_k_per_group
from shopledger.sources.workspace import materialise


def basket_counts(lines: DataFrame) -> DataFrame:
    """In how many orders each pair of products occurs: ``a``, ``b`` (``a`` below ``b``), ``orders``.

    Rows with a null ``a`` count the orders that hold ``b``, and the one with two nulls
    counts all orders, so one pass over the baskets gives every count. A basket's pairs
    are added up per task before they are shuffled, by both products: a product on very
    many orders is spread over its companions.
    """
    baskets = (
        lines.where("quantity >= 1 and product_id is not null")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("items"))
        .select(F.concat(F.array(F.lit(None).cast("long")), "items").alias("items"))
    )
    firsts = baskets.select("items", F.posexplode("items").alias("at", "a"))
    # A product meets those behind it; the null in front also meets itself.
    start = F.when(F.col("at") == 0, 1).otherwise(F.col("at") + 2)
    rest = F.slice("items", start, F.greatest(F.size("items") - start + 1, F.lit(0)))
    return firsts.select("a", F.explode(rest).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))


def bought_together(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that share the most orders with each product.

    Ties go to the companion on fewer orders, then to the smaller id. ``confidence`` is
    the share of the product's orders that also hold the companion; ``lift`` compares it
    with the companion's share of all orders and is the same in both directions.
    """
    counts = materialise(basket_counts(lines))
    baskets = counts.where("a is null and b is null").first()
    single = counts.where("a is null and b is not null")
    pairs = counts.where("a is not null").select(F.col("a").alias("product_id"), F.col("b").alias("companion_id"), F.col("orders").alias("shared_orders"))
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "shared_orders"))
    known = both.join(single.select(F.col("b").alias("companion_id"), F.col("orders").alias("companion_orders")), "companion_id")
    best = top_k_per_group(known, k, ["product_id"], [F.desc("shared_orders"), F.asc("companion_orders"), F.asc("companion_id")])
    shared = F.col("shared_orders").cast("double")
    return best.join(single.select(F.col("b").alias("product_id"), F.col("orders").alias("product_orders")), "product_id").select(
        "product_id",
        "rank",
        "companion_id",
        "shared_orders",
        (shared / F.col("product_orders")).alias("confidence"),
        (shared * F.lit(baskets["orders"] if baskets else 0) / (F.col("product_orders") * F.col("companion_orders")).cast("double")).alias("lift"),
    )
