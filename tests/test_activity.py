"""Estimates, forecasts and challenge files on the given tables, by what must hold for them."""

import datetime as dt
import os

import numpy as np

from cartwise.operators.activity import shopping_trips

COLUMNS = "transaction long, customer string, shop string, timestamp timestamp_ntz, billing double, loaded_at timestamp_ntz"


def test_trips_pass_midnight_and_end_after_more_than_an_hour(spark):
    def at(day, hour, minute, second=0):
        return dt.datetime(2018, 3, day, hour, minute, second)

    times = [at(1, 22, 30), at(1, 23, 30), at(2, 0, 10), at(2, 1, 10), at(2, 2, 10, 1), at(5, 9, 0)]
    rows = [(i, "ab1", f"sh{i % 2}", t, 1.0, t) for i, t in enumerate(times)] + [(0, "ab1", "sh0", times[0], 1.0, times[5]), (9, None, "sh1", times[0], 1.0, None)]
    trips = shopping_trips(spark.createDataFrame(rows, COLUMNS)).orderBy("trip_start").collect()
    assert [tuple(row) for row in trips] == [("ab1", times[0], times[3], 4, 2, 4.0), ("ab1", times[4], times[4], 1, 1, 1.0), ("ab1", times[5], times[5], 1, 1, 1.0)]
