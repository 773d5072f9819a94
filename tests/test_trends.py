"""Trends and people's days above the guidelines, compared with plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from statistics import median

import pytest

from aerograph.plans import trends

DAY = date(2026, 1, 1)
DAILY = "iso2 string, city string, parameter string, reading_day date, mean_value double"


def test_trends_equal_all_pairs(spark):
    rng, series = random.Random(4), {}
    for i in range(25):
        days = sorted(rng.sample(range(80), rng.choice([9, 10, 11, 40])))
        series[f"c{i}"] = [(d, round(20.0 + rng.choice([-.3, 0, .2]) * d + rng.choice([0, 0, 5, 90]), 1)) for d in days]
    series |= {"flat": [(d, 3.0) for d in range(12)], "sinking": [(d, 40.0 - d) for d in range(0, 36, 3)]}
    rows = [("DE", city, "no2", DAY + timedelta(d), v) for city, days in series.items() for d, v in days]
    rng.shuffle(rows)
    got = {r.city: r for r in trends.pollution_trends(spark.createDataFrame(rows, DAILY)).collect()}
    assert got.keys() == {c for c, days in series.items() if len(days) >= 10}
    for city, r in got.items():
        days, n = series[city], len(series[city])
        pairs = list(combinations(days, 2))
        s = sum((b[1] > a[1]) - (b[1] < a[1]) for a, b in pairs)
        counts = [[v for _, v in days].count(x) for x in {v for _, v in days}]
        variance = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in counts)) / 18
        z = 0 if s == 0 else (s - math.copysign(1, s)) / math.sqrt(variance)
        assert r.n_days == n and math.isclose(r.z, z, abs_tol=1e-9)
        assert math.isclose(r.slope_per_year, 365.25 * median((b[1] - a[1]) / (b[0] - a[0]) for a, b in pairs), abs_tol=1e-9)
        assert r.trend == ("rising" if z > 1.96 else "falling" if z < -1.96 else "none")
    assert {r.trend for r in got.values()} == {"rising", "falling", "none"} and got["flat"].z == 0


def test_people_count_as_of_each_day(spark):
    rng = random.Random(8)
    cities = [(seq, datetime(2026, 1, 1) + timedelta(hours=rng.randrange(20 * 24)), f"c{rng.randrange(6)}", "DE",
               rng.choice([None, 0.0, 100.0, 250.0, 900.0])) for seq in range(40)]
    daily = [("DE", f"c{c}", p, DAY + timedelta(d), rng.choice([10.0, 15.0, 30.0]))
             for c in range(7) for p in ("pm25", "no2", "o3") for d in range(0, 45, 3)]
    got = trends.population_above_guidelines(
        spark.createDataFrame(daily, DAILY),
        spark.createDataFrame(cities, "seq long, arrival_ts timestamp, city string, iso2 string, population double")).collect()
    want = defaultdict(lambda: [0.0, 0.0])
    for _, city, parameter, day, value in daily:
        told = sorted((at, seq, people) for seq, at, name, _, people in cities if name == city and people)
        before = [t for t in told if t[0].date() <= day]
        if told and parameter != "o3":
            people = (before[-1] if before else told[0])[2]
            total = want[parameter, day.replace(day=1)]
            total[0] += people
            total[1] += people * (value > {"pm25": 15, "no2": 25}[parameter])
    assert {(r.parameter, r.month_start): [r.person_days, r.person_days_above] for r in got} == want and len(want) == 4
    assert all(r.iso2 == "DE" and math.isclose(r.share_above, r.person_days_above / r.person_days) for r in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_on_tables(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    assert trends.city_pollution_trends_job(spark, tables_dir).where("n_days < 10 OR z IS NULL OR slope_per_year IS NULL").count() == 0
    shares = trends.population_above_guidelines_job(spark, tables_dir)
    assert shares.columns == ["iso2", "parameter", "month_start", "person_days", "person_days_above", "share_above"]
    assert shares.where("NOT share_above BETWEEN 0 AND 1 OR person_days <= 0").count() == 0 and (folder == "odd" or shares.count())
