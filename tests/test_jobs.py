"""End-to-end jobs: training run, serving and forecast documents."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from aircast import config
from aircast.operators import forecast as fc


def test_documents_hold_dates_predictions_slices_and_alerts(spark):
    f = spark.createDataFrame([(1, h, dt.date(2027, 1, 1 + h), v) for h, v in
                               [(0, 90.0), (1, 120.0), (2, 99.0), (3, 210.0)]],
                              "station_id long, horizon int, date date, aqi double")
    docs = fc.documents(f, fc.alerts(f), F.lit("m")).collect()
    assert len(docs) == 1
    d = json.loads(json.dumps(docs[0].document.asDict(recursive=True), default=str))
    assert d["predictions"] == [90.0, 120.0, 99.0, 210.0]
    assert d["forecast_predictions"] == [120.0, 99.0, 210.0]
    assert d["current_level"] == "Moderate"
    assert [a["day"] for a in d["alerts"]] == ["Tomorrow", "Day 3"]
    assert [a["level"] for a in d["alerts"]] == ["Unhealthy for Sensitive Groups", "Hazardous"]
