"""Nearest stations against all distances; estimates worked out by hand."""

import datetime as dt
import math
import random

import pytest

from aircast.operators import neighbours

STATION = "station_id long, latitude double, longitude double"


def distance(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a[1], a[2], b[1], b[2]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_stations_match_all_distances(spark):
    rng = random.Random(5)
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    spots += [(52.5 + rng.gauss(0, 0.05), 13.4 + rng.gauss(0, 0.05)) for _ in range(80)]
    spots += [(0.0, 179.99), (0.0, -179.99), (90.0, 0.0), (-90.0, 7.0)] + [(10.0, 20.0)] * 8
    rows = [(i, *spot) for i, spot in enumerate(spots)]
    found = neighbours.nearest_stations(spark.createDataFrame(rows + [(900, None, 1.0), (901, 1.0, None)], STATION)).collect()
    want = {a[0]: sorted((round(distance(a, b), 6), b[0]) for b in rows if b is not a)[:5] for a in rows}
    got = {}
    for r in found:
        got.setdefault(r.station_id, []).append((round(r.km, 6), r.neighbour_id))
    assert {k: sorted(v) for k, v in got.items()} == want


@pytest.mark.parametrize("stations,links", [(0, 0), (1, 0), (2, 2), (6, 30)])
def test_few_stations_are_all_neighbours(spark, stations, links):
    rows = [(i, 10.0 * i, -20.0 * i) for i in range(stations)]
    assert neighbours.nearest_stations(spark.createDataFrame(rows, STATION)).count() == links


def test_estimate_weighs_neighbours_by_distance_and_rests_on_readings_only(spark):
    def at(hour, minute=0):
        return dt.datetime(2027, 1, 1, hour, minute, tzinfo=dt.timezone.utc)

    stations = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 1.0), (4, None, None)], STATION)
    clean = spark.createDataFrame([
        (1, at(0), 10.0, None), (1, at(5), 10.0, None), (1, at(1), None, None),
        (2, at(0), 40.0, None), (2, at(1), 50.0, None), (2, at(1, 30), 70.0, None), (2, at(4), 80.0, None),
        (3, at(1), 100.0, None), (3, at(2), 30.0, None),
        (4, at(0), 1.0, None), (4, at(3), 1.0, None),
    ], "station_id long, timestamp timestamp, us_aqi double, pm2_5 double")
    rows = neighbours.neighbour_gap_fill(clean, stations).collect()
    got = {(r.station_id, r.timestamp.hour): (r.aqi, r.neighbours, r.nearest_km) for r in rows}
    far = 6371.0 * math.radians(1)
    assert set(got) == {(1, 1), (1, 2), (1, 4), (2, 2)}
    assert got[1, 1] == pytest.approx(((60 + 100 / far) / (1 + 1 / far), 2, 0.0))
    assert got[1, 2] == pytest.approx((30.0, 1, far))
    assert got[1, 4] == pytest.approx((80.0, 1, 0.0))
    assert got[2, 2] == pytest.approx((30.0, 1, far))
