"""Score profiles, label moves, JSON export and the next-day models."""

import json
import os

import pytest

from cartwise.operators.segments import score_profile, segment_transitions
from cartwise.plans import models, scoring


def test_score_profile_means(spark):
    rows = [(0, 10, 2, 5.0), (0, 20, 4, 7.0), (3, 1, 1, None)]
    scored = spark.createDataFrame(rows, "overall int, recency int, frequency int, billing double")
    got = {tuple(r) for r in score_profile(scored).collect()}
    assert got == {(0, 2, 15.0, 3.0, 6.0), (3, 1, 1.0, 1.0, None)}


def test_label_moves_between_neighbouring_seasons(spark):
    rows = [("a", 2016, 0), ("a", 2017, 1), ("a", 2018, 1), ("b", 2016, 0), ("b", 2017, 1), ("c", 2016, 2), ("c", 2018, 0)]
    seg = spark.createDataFrame(rows, "customer string, season int, recency_label int")
    got = {tuple(r) for r in segment_transitions(seg, [2016, 2017, 2018], ["recency"]).collect()}
    assert got == {("recency", 2016, 2017, 0, 1, 2), ("recency", 2017, 2018, 1, 1, 1)}


def test_exported_records_keep_nulls(spark, sf0001, scratch):
    out = os.path.join(scratch, "export")
    records = scoring.export_forecasts_json(spark, sf0001, out).collect()
    parsed = {(r.upload_id, r.line_no): (r.customer, r.date, r.billing) for r in scoring.parse_forecast_uploads(spark, sf0001).collect()}
    assert len(records) == len(parsed)
    for r in records:
        customer, day, billing = parsed[r.upload_id, r.line_no]
        want = {"customer": customer, "date": day and f"{day}T00:00:00.000", "billing": billing}
        assert json.loads(r.json) == want
    uploads = {upload for upload, _ in parsed}
    assert {name for name in os.listdir(out) if name.startswith("upload_id=")} == {f"upload_id={u}" for u in uploads}
    assert spark.read.text(out).count() == len(parsed)


@pytest.mark.parametrize("job", [models.linear_next_day_model, models.forest_next_day_model])
def test_model_reports_its_share_of_exact_days(job, spark, sf001):
    rows = job(spark, sf001).collect()
    hits = sum(r.predicted_day == r.label for r in rows)
    assert rows and all(r.n_test == len(rows) for r in rows)
    assert all(r.accuracy == pytest.approx(hits / len(rows)) for r in rows)
