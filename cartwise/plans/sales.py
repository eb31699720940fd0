"""Jobs over the purchase lines: baskets, revenue, profiles and data checks.

Each job takes a Spark session and the folder that holds the tables, reads
what it needs with declared schemas, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import days_between, money_sum, purchase_date
from cartwise.operators import affinity as A
from cartwise.operators import baskets as B
from cartwise.operators import cadence as C
from cartwise.operators import features as FT
from cartwise.operators import profiling as P
from cartwise.operators import retention as R
from cartwise.sources import sinks
from cartwise.sources.tables import read_lines

HOT_CUSTOMER_EXAMPLE = "_zuYe"


def basket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets with their day, line count and total spend."""
    return B.basket_totals(read_lines(spark, tables_dir)).select(
        "customer", "transaction", "timestamp", "date", "billing", "n_lines"
    )


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per calendar month."""
    return P.monthly_revenue(read_lines(spark, tables_dir))


def monthly_revenue_by_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, purchases and lines per chain and month."""
    return P.monthly_revenue_by_chain(read_lines(spark, tables_dir))


def basket_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every basket with days since the customer's first and previous basket."""
    return B.basket_gaps(read_lines(spark, tables_dir))


def customer_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer span, basket count, mean basket value and mean gap."""
    return B.customer_averages(read_lines(spark, tables_dir))


def last_n_baskets(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each customer's five most recent baskets with spend and gap."""
    return B.last_n_baskets(read_lines(spark, tables_dir), n)


def gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive baskets in 10-day bins from 0 to 890."""
    gaps = B.basket_gaps(read_lines(spark, tables_dir)).where(F.col("date_diff").isNotNull())
    h = P.histogram(gaps, "date_diff", 0, 890, 10)
    return h.select(F.col("bin_start").cast("int"), F.col("bin_end").cast("int"), "n")


def first_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain of each customer's earliest purchase."""
    return FT.first_chain(read_lines(spark, tables_dir))


def first_chain_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first chain as 0/1 columns, one per chain."""
    return FT.first_chain_one_hot(read_lines(spark, tables_dir))


def customer_purchase_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer: span, baskets, transactions, spend, mean gap,
    recency and first chain, from two partial aggregations."""
    rows = B.customer_lines(read_lines(spark, tables_dir))
    first = F.when(F.col("chain").isNotNull(), F.struct("timestamp", "transaction", "chain"))
    per_basket = rows.groupBy("customer", "transaction", "timestamp").agg(
        money_sum("billing").alias("_billing"), F.min(first).alias("_first")
    )
    per_txn = per_basket.groupBy("customer", "transaction").agg(
        F.count(F.lit(1)).alias("_baskets"),
        F.sum("_billing").alias("_billing"),
        F.min(purchase_date("timestamp")).alias("_min"),
        F.max(purchase_date("timestamp")).alias("_max"),
        F.min("_first").alias("_first"),
    )
    per = per_txn.groupBy("customer").agg(
        F.min("_min").alias("first_date"),
        F.max("_max").alias("last_date"),
        F.sum("_baskets").alias("n_baskets"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("_billing").alias("total_billing"),
        F.min("_first").alias("_first"),
    )
    latest = rows.select(F.max(purchase_date("timestamp"))).scalar()
    return per.select(
        "customer",
        "first_date",
        "last_date",
        F.col("n_baskets").cast("bigint"),
        F.col("n_transactions").cast("bigint"),
        F.col("total_billing").cast("double"),
        (F.col("total_billing") / F.col("n_baskets")).alias("avg_billing"),
        F.try_divide(days_between("last_date", "first_date").cast("double"), F.col("n_baskets") - 1).alias("avg_gap"),
        days_between(latest, "last_date").alias("recency"),
        F.col("_first.chain").alias("first_chain"),
    )


def purchase_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct purchase days per customer with the day's basket count."""
    return B.purchase_days(read_lines(spark, tables_dir))


def purchase_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon customers buy again: quantiles of days between purchase days."""
    return C.gap_quantiles(B.purchase_days(read_lines(spark, tables_dir)))


def complete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with no missing value."""
    return B.complete_lines(read_lines(spark, tables_dir))


def lookup_transaction(spark: SparkSession, tables_dir: str, transaction: int | None = None) -> DataFrame:
    """All lines of one transaction, by default the latest one."""
    return B.lookup_transaction(read_lines(spark, tables_dir), transaction)


def customer_history(spark: SparkSession, tables_dir: str, customer: str = HOT_CUSTOMER_EXAMPLE) -> DataFrame:
    """One customer's baskets in time order."""
    return B.customer_history(read_lines(spark, tables_dir), customer)


def transaction_consistency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose lines disagree on customer, chain, shop, seller or time."""
    return P.transaction_consistency_report(read_lines(spark, tables_dir))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of the lines table with exact distinct transactions and customers."""
    return P.dataset_summary(read_lines(spark, tables_dir))


def approx_dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of the lines table with sketched distinct counts."""
    return P.approx_dataset_summary(read_lines(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per customer, chain, shop, seller and product value."""
    return P.value_counts(read_lines(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The most frequently bought products by line count."""
    return P.top_values(read_lines(spark, tables_dir), "product", n)


def approx_shop_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct customers per shop and month."""
    return P.approx_shop_monthly_customers(read_lines(spark, tables_dir))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new customers that buys again in every later month."""
    return R.monthly_cohort_retention(read_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in at least one of a thousand baskets, with support and lift."""
    products = sinks.write_table(A.basket_products(read_lines(spark, tables_dir)), sinks.fresh_output_dir(spark, "basket_products"))
    return A.products_bought_together(products)
