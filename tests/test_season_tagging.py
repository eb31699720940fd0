"""Lines are tagged with every season that holds their day."""

import datetime as dt

from cartwise.operators import seasons as S


def test_overlapping_seasons_and_edges(spark):
    lines = spark.createDataFrame(
        [
            (1, "a", dt.datetime(2020, 1, 1, 0, 0)),  # start of season 1
            (2, "a", dt.datetime(2020, 3, 1, 12, 0)),  # in both seasons
            (3, "a", dt.datetime(2020, 4, 1, 0, 0)),  # end of season 1 (excluded), inside season 2
            (4, "a", None),  # no time: in no season
        ],
        "transaction bigint, customer string, timestamp timestamp_ntz",
    )
    seasons = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), dt.date(2020, 4, 1)), (2, dt.date(2020, 2, 1), dt.date(2020, 5, 1))],
        "season int, lookback_start date, cutoff date",
    )
    got = sorted((r.transaction, r.season) for r in S.lookback_window(lines, seasons).collect())
    assert got == [(1, 1), (2, 1), (2, 2), (3, 2)]
