"""What sells together: product pairs within baskets, and chains within seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import money_sum
from cartwise.operators.seasons import lookback_window


def basket_products(lines: DataFrame) -> DataFrame:
    """Each product once per transaction it was bought in; returned goods don't count."""
    return lines.where("quantity > 0 and product is not null").select("transaction", "product").distinct()


def products_bought_together(products: DataFrame, baskets_per_pair: int = 1000) -> DataFrame:
    """Pairs of products found in at least one of ``baskets_per_pair`` baskets, with support and lift.

    ``products`` is the result of ``basket_products``; it is read several times,
    so pass a stored table. A pair can't be more frequent than its products.
    Rare ones are therefore dropped before baskets are joined with themselves,
    which leaves at most ``baskets_per_pair`` times the mean basket size of
    products, however many there are and however large one basket is.
    """
    total = products.select(F.count_distinct("transaction")).scalar()
    counts = products.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.where(F.col("n") * baskets_per_pair >= total)
    kept = products.join(frequent, "product")
    a = kept.select("transaction", F.col("product").alias("product_a"), F.col("n").alias("n_a"))
    b = kept.select("transaction", F.col("product").alias("product_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, "transaction").where("product_a < product_b")
    both = pairs.groupBy("product_a", "product_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_both"))
    n_both = F.col("n_both").cast("double")
    return both.where(F.col("n_both") * baskets_per_pair >= total).select(
        "product_a", "product_b", "n_both", "n_a", "n_b",
        (n_both / total).alias("support"), (n_both * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def chain_share_by_season(lines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Each chain's share of spend and of customers in every season's lookback.

    A customer of several chains counts at each, but once among the season's
    customers: only the row of their first chain is marked.
    """
    named = lines.where("customer is not null and chain is not null")
    spent = lookback_window(named, seasons).groupBy("season", "customer", "chain").agg(money_sum("billing").alias("billing"))
    place = F.row_number().over(Window.partitionBy("season", "customer").orderBy("chain"))
    chains = spent.withColumn("new", (place == 1).cast("int")).groupBy("season", "chain").agg(
        F.sum("billing").alias("billing"), F.count(F.lit(1)).alias("n_customers"), F.sum("new").alias("new")
    )
    season = Window.partitionBy("season")
    return chains.select(
        "season", "chain", F.col("billing").cast("double").alias("billing"),
        F.try_divide(F.col("billing").cast("double"), F.sum("billing").over(season).cast("double")).alias("billing_share"),
        "n_customers", (F.col("n_customers") / F.sum("new").over(season)).alias("customer_share"),
    )
