"""Distance join and station estimates compared with plain Python over all pairs."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from aerograph.operators.proximity import pairs_within
from aerograph.plans.estimates import nearby_station_estimates, nearby_station_estimates_job, station_days
from tests.helpers import station, topic_rows


def km(a, b):
    (p1, l1), (p2, l2) = ([math.radians(x) for x in place] for place in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def scattered(rng, n):
    """Places around both poles, on both sides of the date line and anywhere else."""
    spots = [(89.9, 10), (-89.95, 170), (0.1, 179.9), (-0.2, -179.95), (51, 7), (90, 0), (-90, 3), (60, 180), (60, -180)]
    near = [(max(-90, min(90, lat + rng.uniform(-.4, .4))), (lon + rng.uniform(-.5, .5) + 180) % 360 - 180)
            for lat, lon in rng.choices(spots, k=n)]
    return spots + near + [(None, 1.0), (91.0, 1.0), (2.0, 200.0)]


@pytest.mark.parametrize("radius", [5.0, 50.0, 400.0])
def test_all_pairs_in_range(spark, radius):
    rng = random.Random(6)
    points, centres = scattered(rng, 150), scattered(rng, 100)
    frames = [spark.createDataFrame([(i, *map(float_or_none, p)) for i, p in enumerate(side)],
                                    f"{name} long, latitude double, longitude double")
              for name, side in (("a", points), ("b", centres))]
    got = {(r.a, r.b): r.distance_km for r in pairs_within(*frames, radius).collect()}
    valid = lambda p: None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180
    want = {(i, j): km(p, q) for i, p in enumerate(points) for j, q in enumerate(centres) if valid(p) and valid(q) and km(p, q) <= radius}
    assert got.keys() == want.keys() and len(want) > 20
    assert all(math.isclose(got[k], want[k], abs_tol=1e-6) for k in want)


def float_or_none(x):
    return None if x is None else float(x)


def test_a_reading_time_counts_once_with_its_latest_value(spark):
    day = "2026-03-04T{}:00:00.000Z"
    messages = topic_rows(spark, [
        station("A", "DE", "s1", [(day.format("10"), "no2", 8.0), (day.format("11"), "no2", 2.0), (day.format("12"), "no2", -999)]),
        station("A", "DE", "s1", [("2026-03-04 10:00:00", "no2", 4.0), ("soon", "no2", 100.0)]),
        station("A", "DE", None, [(day.format("10"), "no2", 50.0)]), None, "{broken"])
    assert [(r.location, str(r.reading_day), r.value) for r in station_days(messages).collect()] == [("s1", "2026-03-04", 3.0)]


def test_estimates_equal_weighted_means(spark):
    rng = random.Random(9)
    places = [(f"s{i}", *map(float_or_none, p)) for i, p in enumerate(scattered(rng, 60))]
    cities = [(i, f"city {i % 7}", *map(float_or_none, p)) for i, p in enumerate(scattered(rng, 40))]
    cities.append((len(cities), *cities[0][1:]))
    days = [(p[0], parameter, day, rng.uniform(0, 90)) for p in places for parameter in ("no2", "o3") for day in ("2026-03-01", "2026-03-02")
            if rng.random() < .7]
    got = nearby_station_estimates(
        spark.createDataFrame(days, "location string, parameter string, reading_day string, value double"),
        spark.createDataFrame(places, "location string, latitude double, longitude double"),
        spark.createDataFrame(cities, "line_no long, name string, latitude double, longitude double")).collect()
    want, at = defaultdict(list), {name: (lat, lon) for name, lat, lon in places}
    for line, name, *city in cities:
        for location, parameter, day, value in days:
            pair = (*at[location], *city)
            if None not in pair and abs(pair[0]) <= 90 >= abs(pair[2]) and abs(pair[1]) <= 180 >= abs(pair[3]):
                d = km(pair[:2], pair[2:])
                if d <= 50:
                    want[line, name, parameter, day].append((value, 1 / max(d, 1) ** 2, d))
    assert len(got) == len(want) > 50
    for r in got:
        found = want[r.line_no, r.name, r.parameter, r.reading_day]
        estimate = sum(v * w for v, w, _ in found) / sum(w for _, w, _ in found)
        assert math.isclose(r.estimate, estimate, rel_tol=1e-9) and r.n_stations == len(found)
        assert math.isclose(r.nearest_km, min(d for *_, d in found), abs_tol=1e-6)


def test_job_on_odd_tables(spark, odd):
    rows = nearby_station_estimates_job(spark, odd)
    assert rows.columns == ["line_no", "name", "parameter", "reading_day", "estimate", "n_stations", "nearest_km"]
    assert rows.where("estimate < 0 or n_stations < 1 or nearest_km > 50 or estimate is null").count() == 0
