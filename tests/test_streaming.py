"""The resumable line store against batch results on small made-up arrivals."""

import datetime as dt
import os
import re
from dataclasses import replace

from pyspark.sql import functions as F

from cartwise.operators.baskets import basket_totals
from cartwise.operators.forecast import baseline_forecast
from cartwise.plans.ingest import ingest_lines
from cartwise.sources.tables import LINE_SCHEMA, UPLOAD_SCHEMA
from cartwise.streaming import views as V
from cartwise.streaming.linestore import (
    LineStore,
    distinct_lines,
    line_mark,
    read_line_stream,
    repeated_marks,
    start_line_load,
    unseen_lines,
)
from cartwise.streaming.uploads import UploadChecks, read_upload_stream, start_upload_checks
from compare import assert_same_rows

T = dt.datetime


def _line(txn, cust, ts, product, billing, loaded, chain="ch01", seller="s1"):
    return (txn, cust, chain, "sh01", seller, ts, product, 1.0, billing, loaded)


# Made up for the test: repeats, a late re-delivery, nulls and an anonymous line.
WAVES = [
    [
        _line(1, "a", T(2018, 5, 2, 9), "p1", 2.0, T(2018, 5, 3)),
        _line(1, "a", T(2018, 5, 2, 9), "p2", 3.0, T(2018, 5, 3)),
        _line(1, "a", T(2018, 5, 2, 9), "p2", 3.0, T(2018, 5, 3)),
        _line(2, "b", T(2018, 5, 4, 9), "p1", None, T(2018, 5, 5), chain=None),
        _line(3, None, T(2018, 5, 4, 9), "p3", 4.0, T(2018, 5, 5)),
    ],
    [
        _line(1, "a", T(2018, 5, 2, 9), "p1", 2.0, T(2018, 6, 1)),
        _line(2, "b", T(2018, 5, 4, 9), "p1", None, T(2018, 6, 1), chain=None),
        _line(4, "a", T(2018, 5, 20, 9), "p1", 5.0, T(2018, 6, 1)),
        _line(5, "b", None, "p9", 1.0, T(2018, 6, 1)),
    ],
    [
        _line(6, "a", T(2018, 2, 1, 9), "p7", 8.0, T(2018, 6, 9)),
        _line(7, "c", T(2018, 10, 30, 9), "p7", 8.0, T(2018, 6, 9)),
    ],
]


def _run(spark, scratch, views):
    landing = os.path.join(scratch, "landing")
    store = LineStore(spark, os.path.join(scratch, "store"))
    for i, wave in enumerate(WAVES):
        spark.createDataFrame(wave, LINE_SCHEMA).write.parquet(os.path.join(landing, f"chunk={i:05d}"))
        q = start_line_load(read_line_stream(spark, os.path.join(landing, "*")), store, os.path.join(scratch, "ck"), views)
        q.awaitTermination()
    return store


def _all(spark):
    return spark.createDataFrame([r for w in WAVES for r in w], LINE_SCHEMA)


def test_store_keeps_each_line_once_with_earliest_load(spark, scratch):
    store = _run(spark, scratch, [])
    assert_same_rows(store.clean_lines().collect(), ingest_lines(_all(spark), os.path.join(scratch, "batch")).collect())
    assert store.lines().count() == 8
    assert store.quarantine().where(F.col("reason").contains("missing billing")).count() == 2


def test_views_match_batch_over_distinct_lines(spark, scratch):
    fview = V.forecast_view()
    store = _run(spark, scratch, [V.BASKET_TOTALS, V.MONTHLY_REVENUE, fview])
    distinct = distinct_lines(_all(spark))
    assert_same_rows(V.basket_totals_table(store).collect(), basket_totals(distinct).collect())
    assert_same_rows(V.forecast_table(store, fview).collect(), baseline_forecast(distinct).collect())
    months = {r.month: (r.billing, r.n_lines) for r in V.monthly_revenue_table(store).collect()}
    assert months == {dt.date(2018, 5, 1): (14.0, 5), dt.date(2018, 2, 1): (8.0, 1), dt.date(2018, 10, 1): (8.0, 1)}


def test_restart_replays_nothing(spark, scratch):
    store = _run(spark, scratch, [V.BASKET_TOTALS])
    landing = os.path.join(scratch, "landing")
    q = start_line_load(read_line_stream(spark, os.path.join(landing, "*")), store, os.path.join(scratch, "ck"), [V.BASKET_TOTALS])
    q.awaitTermination()
    assert store.lines().count() == 8
    assert store.stored_lines().count() == 8


def test_delivery_of_many_files_is_one_batch(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), LineStore(spark, os.path.join(scratch, "store"))
    for i, wave in enumerate(WAVES[:2]):
        rows = spark.createDataFrame(wave, LINE_SCHEMA).repartition(3)
        rows.write.option("maxRecordsPerFile", 1).parquet(os.path.join(landing, f"chunk={i:05d}"))
        start_line_load(read_line_stream(spark, os.path.join(landing, "*")), store, os.path.join(scratch, "ck")).awaitTermination()
    assert {r.batch_id for r in store.stored_lines().select("batch_id").distinct().collect()} == {0, 1}
    assert store.lines().count() == 6


def test_customer_and_shop_views_by_hand(spark, scratch):
    store = _run(spark, scratch, [V.CUSTOMER_STATE, V.DAILY_SHOP_REVENUE])
    assert {tuple(r) for r in V.customer_rfm_table(store).collect()} == {
        ("a", dt.date(2018, 5, 20), 3, 18.0, 163),
        ("b", dt.date(2018, 5, 4), 1, 0.0, 179),
        ("c", dt.date(2018, 10, 30), 1, 8.0, 0),
    }
    assert {tuple(r) for r in V.daily_shop_revenue_table(store).collect()} == {
        ("sh01", dt.date(2018, 5, 2), 5.0, 1, 2),
        ("sh01", dt.date(2018, 5, 4), 4.0, 2, 2),
        ("sh01", dt.date(2018, 5, 20), 5.0, 1, 1),
        ("sh01", dt.date(2018, 2, 1), 8.0, 1, 1),
        ("sh01", dt.date(2018, 10, 30), 8.0, 1, 1),
    }


def test_batch_reads_only_its_own_months(spark, scratch):
    store = _run(spark, scratch, [])
    batch = spark.createDataFrame([_line(8, "a", T(2018, 2, 3, 9), "p1", 1.0, T(2018, 6, 10))], LINE_SCHEMA)
    read = {r.f for r in store.earlier_lines(batch, 99).select(F.input_file_name().alias("f")).distinct().collect()}
    assert len(read) == 1 and all("month=201802" in f for f in read)


def test_only_checkouts_that_go_on_are_read_in_full(spark, scratch):
    store = LineStore(spark, scratch)
    # Made up for the test: one checkout goes on in the next batch, and so does one without an id.
    first = [
        _line(1, "a", T(2018, 5, 2, 9), "p1", 2.0, T(2018, 5, 9)),
        _line(2, "b", T(2018, 5, 3, 9), "p1", 2.0, T(2018, 5, 9)),
        _line(None, "c", T(2018, 5, 4, 9), "p1", 2.0, T(2018, 5, 9)),
        _line(1, "a", T(2018, 4, 2, 9), "p1", 2.0, T(2018, 5, 9)),
    ]
    again = [
        _line(1, "a", T(2018, 5, 2, 9), "p2", 3.0, T(2018, 6, 9)),
        _line(3, "a", T(2018, 4, 2, 9), "p2", 3.0, T(2018, 6, 9)),
        _line(None, "c", T(2018, 5, 4, 9), "p1", 2.0, T(2018, 6, 9)),
    ]
    store.merge_batch(spark.createDataFrame(first, LINE_SCHEMA), 0, [])
    batch = spark.createDataFrame(again, LINE_SCHEMA)
    resumed = store.resumed_lines(batch, store.earlier_lines(batch, 1), 1)
    assert_same_rows(resumed.drop("mark").collect(), [first[0], first[2]])
    assert re.search(r"month#\d+ = 201805", resumed._jdf.queryExecution().optimizedPlan().toString())
    store.merge_batch(batch, 1, [])
    assert_same_rows(store.lines().collect(), first + again[:2])


def test_views_get_earlier_lines_of_the_same_checkouts_only(spark, scratch):
    store, seen = LineStore(spark, scratch), []

    def summarise(new, earlier):
        seen.append([r.product for r in earlier.collect()])
        return V.MONTHLY_REVENUE.summarise(new, earlier)

    # Made up for the test: checkout 1 goes on in the second batch, checkout 2 doesn't.
    for wave in ([(1, "p1"), (2, "p2")], [(1, "p3"), (3, "p4")]):
        lines = [_line(txn, "a", T(2018, 5, txn, 9), product, 1.0, T(2018, 6, 1)) for txn, product in wave]
        store.merge_batch(spark.createDataFrame(lines, LINE_SCHEMA), len(seen), [replace(V.MONTHLY_REVENUE, summarise=summarise)])
    assert seen == [[], ["p1"]]


def test_batch_is_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            read.add(1)
            yield row

    batch = spark.createDataFrame(spark.sparkContext.parallelize(WAVES[0], 2).mapPartitions(count), LINE_SCHEMA)
    LineStore(spark, scratch).merge_batch(batch, 0, [V.BASKET_TOTALS])
    assert read.value == len(WAVES[0])


def test_only_repeated_lines_are_compared_in_full(spark, scratch):
    store = _run(spark, scratch, [])
    marks = spark.read.parquet(os.path.join(store.root, "repeated")).groupBy("batch_id").count()
    assert {tuple(r) for r in marks.collect()} == {(0, 1), (1, 2)}


def test_lines_that_share_a_mark_are_kept_apart(spark):
    # Made up for the test: every mark is given as repeated, as if other lines had the same.
    new = [_line(1, "a", T(2018, 5, 2, 9), p, 2.0, T(2018, 5, day)) for p, day in [("p1", 3), ("p1", 4), ("p2", 3), ("p3", 5)]]
    old = [_line(1, "a", T(2018, 5, 2, 9), p, 2.0, T(2018, 5, 4)) for p in ("p2", "p3", "p4")]
    batch, stored = spark.createDataFrame(new, LINE_SCHEMA), spark.createDataFrame(old, LINE_SCHEMA)
    marks = batch.unionByName(stored).select(line_mark().alias("mark")).distinct()
    for repeated in (marks, repeated_marks(batch, stored)):
        rows = unseen_lines(batch, stored, repeated).select("product", "loaded_at", "reloaded").collect()
        assert {tuple(r) for r in rows} == {("p1", T(2018, 5, 3), False), ("p2", T(2018, 5, 3), True)} and len(rows) == 2


def test_replayed_batch_changes_nothing(spark, scratch):
    views = [V.BASKET_TOTALS, V.CUSTOMER_STATE, V.forecast_view()]
    store = LineStore(spark, scratch)
    for i, wave in enumerate(WAVES):
        store.merge_batch(spark.createDataFrame(wave, LINE_SCHEMA), i, views)
    before = [store.lines().collect(), *[store.view(v).collect() for v in views]]
    store.merge_batch(spark.createDataFrame(WAVES[-1], LINE_SCHEMA), len(WAVES) - 1, views)
    for old, new in zip(before, [store.lines().collect(), *[store.view(v).collect() for v in views]]):
        assert_same_rows(new, old)


def test_copy_with_earlier_load_time_counts_once(spark, scratch):
    view = V.forecast_view()
    store = LineStore(spark, scratch)
    for i, day in enumerate([9, 3, 5]):
        line = _line(1, "a", T(2018, 5, 2, 9), "p1", 2.0, T(2018, 5, day))
        more = _line(1, "a", T(2018, 5, 2, 9), f"q{i}", 1.0, T(2018, 5, day))
        store.merge_batch(spark.createDataFrame([line, more], LINE_SCHEMA), i, [V.MONTHLY_REVENUE, view])
    assert [tuple(r) for r in V.monthly_revenue_table(store).collect()] == [(dt.date(2018, 5, 1), 5.0, 4)]
    assert [tuple(r) for r in V.forecast_table(store, view).collect()] == [("a", dt.date(2018, 11, 2), 5.0)]
    assert store.clean_lines().where("product = 'p1'").first().loaded_at == T(2018, 5, 3)


def test_only_months_with_late_copies_are_grouped_again(spark, scratch):
    store = LineStore(spark, scratch)
    # Made up for the test: an equal copy, one that differs by the sign of zero and one without a chain come again.
    first = [_line(1, "a", T(2018, 5, 2, 9), "p1", 0.0, T(2018, 5, 9)), _line(2, "b", T(2018, 6, 2, 9), "p1", 2.0, T(2018, 6, 9), chain=None)]
    again = [_line(1, "a", T(2018, 5, 2, 9), "p1", -0.0, T(2018, 6, 10)), _line(2, "b", T(2018, 6, 2, 9), "p1", 2.0, T(2018, 6, 10), chain=None)]
    for i, wave in enumerate([first, again]):
        store.merge_batch(spark.createDataFrame(wave, LINE_SCHEMA), i, [])
    assert "Aggregate" not in store.clean_lines()._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(store.clean_lines().collect(), first)
    early = _line(2, "b", T(2018, 6, 2, 9), "p1", 2.0, T(2018, 6, 3), chain=None)
    store.merge_batch(spark.createDataFrame([early], LINE_SCHEMA), 2, [])
    assert_same_rows(store.clean_lines().collect(), [first[0], early])
    assert_same_rows(store.lines().collect(), [first[0], early])


def test_split_upload_is_reported_once_complete(spark, scratch):
    checks = UploadChecks(spark, scratch, min_rows=2)
    # Made up for the test: upload 1 arrives in two parts, then upload 2 begins.
    parts = [[(1, 1, 1)], [(1, 1, 2)], [(2, 2, 1)]]
    seen = []
    for i, part in enumerate(parts):
        rows = [(u, "linear", T(2018, 11, day), n, f"c{n}", "2018-11-05", "1.0") for u, day, n in part]
        checks.merge_batch(spark.createDataFrame(rows, UPLOAD_SCHEMA), i)
        seen.append({r.upload_id: r.observed for r in checks.report().where("check = 'min_rows'").collect()})
    assert seen == [{}, {}, {1: 2}]
    assert checks.report(ended=True).select("upload_id").distinct().count() == 2


def test_upload_delivered_in_many_files_is_checked_once(spark, scratch):
    landing, checks = os.path.join(scratch, "landing"), UploadChecks(spark, os.path.join(scratch, "store"), min_rows=3)
    # Made up for the test.
    rows = [(1, "linear", T(2018, 11, 1), n, f"c{n}", "2018-11-05", "1.0") for n in range(4)]
    spark.createDataFrame(rows, UPLOAD_SCHEMA).write.option("maxRecordsPerFile", 1).parquet(os.path.join(landing, "chunk=00000"))
    start_upload_checks(read_upload_stream(spark, os.path.join(landing, "*")), checks, os.path.join(scratch, "ck")).awaitTermination()
    assert spark.read.parquet(checks.report_dir).select("batch_id").distinct().count() == 1
    assert {r.observed for r in checks.report(ended=True).where("check = 'min_rows'").collect()} == {4}


def test_overdue_customers_are_reported_and_withdrawn(spark, scratch):
    view, store = V.overdue_view(), LineStore(spark, scratch)
    # Made up for the test. Each batch: customer, purchase time.
    batches = [
        [("a", T(2018, 1, 1, 9)), ("b", T(2018, 3, 6, 9)), ("b", None), (None, T(2018, 12, 1, 9)), ("a", T(2000, 1, 1, 9))],
        [("b", T(2018, 3, 7, 9))],  # a has now been away for 65 days
        [("a", T(2018, 2, 1, 9))],  # a late line: they were there in between
        [("a", T(2018, 6, 1, 9)), ("a", T(2018, 6, 1, 9))],
        [("a", T(2017, 6, 1, 9)), ("b", T(2018, 5, 30, 9))],
    ]
    seen = []
    for i, batch in enumerate(batches):
        lines = [_line(10 * i + n, who, when, "p1", 1.0, T(2018, 12, 2)) for n, (who, when) in enumerate(batch)]
        store.merge_batch(spark.createDataFrame(lines, LINE_SCHEMA), i, [view])
        seen.append({tuple(r) for r in V.overdue_table(store, view).collect()})
    day = dt.date
    away = ("a", day(2018, 2, 1), day(2018, 4, 7), day(2018, 6, 1))
    assert seen[:3] == [set(), {("a", day(2018, 1, 1), day(2018, 3, 7), None)}, set()]
    assert seen[3] == {away, ("b", day(2018, 3, 7), day(2018, 5, 11), None)}
    assert seen[4] == {away, ("a", day(2017, 6, 1), day(2017, 8, 5), day(2018, 1, 1)), ("b", day(2018, 3, 7), day(2018, 5, 11), day(2018, 5, 30))}
