"""Estimates stay within the errors that users are promised, against exact results."""

from pyspark.sql import functions as F

from cartwise.functions.columns import month_start, purchase_date
from cartwise.operators.segments import all_time_rfm
from cartwise.plans import sales, seasonal
from cartwise.sources.tables import read_lines


def test_table_shape_within_two_percent(spark, sf001):
    exact, estimate = (job(spark, sf001).first() for job in (sales.dataset_summary, sales.approx_dataset_summary))
    assert estimate.n_rows == exact.n_rows and estimate.n_cols == 10
    assert abs(estimate.n_transactions - exact.n_transactions) <= 0.02 * exact.n_transactions
    assert abs(estimate.n_customers - exact.n_customers) <= 0.02 * exact.n_customers


def test_quartiles_are_values_of_nearly_the_right_rank(spark, sf001):
    customers = all_time_rfm(read_lines(spark, sf001)).collect()
    for row in seasonal.approx_rfm_quantiles(spark, sf001).collect():
        values = [float(c[row.metric]) for c in customers]
        assert row.n == len(values)
        for share, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            below, upto = sum(v < got for v in values), sum(v <= got for v in values)
            slack = 0.01 * len(values) + 1
            assert got in values and below - slack <= share * len(values) <= upto + slack


def test_top_products_hold_all_frequent_ones(spark, sf001):
    exact = {
        r["product"]: r["count"]
        for r in read_lines(spark, sf001).where("product is not null").groupBy("product").count().collect()
    }
    got = {r["product"]: r.n for r in sales.approx_top_products(spark, sf001).collect()}
    total, hundredth = sum(exact.values()), sorted(exact.values(), reverse=True)[99]
    assert len(got) == 100 and all(abs(n - exact[product]) <= 0.001 * total for product, n in got.items())
    assert {product for product, n in exact.items() if n > hundredth + 0.002 * total} <= set(got)


def test_monthly_shop_customers_within_five_percent(spark, sf001):
    lines = read_lines(spark, sf001).where("customer is not null and shop is not null and timestamp is not null")
    groups = lines.groupBy("shop", month_start(purchase_date("timestamp")).alias("month"))
    exact = {(r.shop, r.month): r.n for r in groups.agg(F.count_distinct("customer").alias("n")).collect()}
    got = {(r.shop, r.month): r.n_customers for r in sales.approx_shop_monthly_customers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - n) <= (2 if n < 40 else 0.05 * n) for key, n in exact.items())
