"""Forecasts: their error against the last value's, and what they may depend on."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from aerograph.plans import readings
from aerograph.plans.forecasts import city_pollution_forecast_job, daily_forecasts

DAILY = "city string, parameter string, reading_day date, mean_value double"
START = date(2026, 3, 1)


def made_up_series(rng, kind):
    """Series with gaps: noise around a level, or a walk in which only the last value helps."""
    rows = []
    for city in range(25):
        level = rng.uniform(5, 60)
        for day in range(60):
            level = max(0, level + rng.gauss(0, 4)) if kind == "walk" else level
            if rng.random() < .8:
                rows.append((f"c{city}", kind, START + timedelta(day), max(0.0, level + (rng.gauss(0, 6) if kind == "noise" else 0))))
    return rows + [("new", kind, START + timedelta(59), 7.0)]


def keyed(rows):
    return {(r.city, r.parameter, r.reading_day): (r.predicted, r.baseline, r.actual) for r in rows}


def errors(rows):
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for r in rows:
        if r.actual is not None:
            one = sums[r.parameter]
            one[0], one[1], one[2] = one[0] + 1, one[1] + abs(r.predicted - r.actual), one[2] + abs(r.baseline - r.actual)
    return sums


def test_rows_and_errors(spark):
    rng = random.Random(1)
    rows = made_up_series(rng, "noise") + made_up_series(rng, "walk")
    got = daily_forecasts(spark.createDataFrame(rows, DAILY)).collect()
    values, want = {(c, p, d): v for c, p, d, v in rows}, {}
    last = max(d for *_, d, _ in rows)
    for city, parameter in {key[:2] for key in values}:
        for day in (last + timedelta(i) for i in range(-13, 2)):
            earlier = [d for c, p, d in values if (c, p) == (city, parameter) and d < day]
            if earlier and ((city, parameter, day) in values or day > last):
                want[city, parameter, day] = (values[city, parameter, max(earlier)], values.get((city, parameter, day)))
    assert {key: value[1:] for key, value in keyed(got).items()} == want and len(got) == len(want)
    assert all(math.isfinite(r.predicted) and r.predicted >= 0 for r in got)
    found = errors(got)
    assert found["noise"][1] < .9 * found["noise"][2] and found["walk"][1] <= found["walk"][2]


def test_later_rows_change_no_forecast(spark):
    rows = made_up_series(random.Random(2), "noise")
    last = max(d for *_, d, _ in rows)
    cut = last - timedelta(5)
    before = keyed(daily_forecasts(spark.createDataFrame(rows, DAILY)).collect())
    changed = [(c, p, d, v if d < cut else 1000 - v) for c, p, d, v in rows]
    after = keyed(daily_forecasts(spark.createDataFrame(changed, DAILY)).collect())
    assert before.keys() == after.keys()
    same = [key for key in before if key[2] <= cut]
    assert same and all(before[key][0] == pytest.approx(after[key][0], rel=1e-12) for key in same)
    assert any(before[key][0] != after[key][0] for key in before if key[2] > cut)


def test_no_rows(spark):
    assert daily_forecasts(spark.createDataFrame([], DAILY)).count() == 0


def test_no_worse_than_the_last_value_for_any_pollutant(spark, sf001):
    rows = city_pollution_forecast_job(spark, sf001).collect()
    series = readings.daily_city_averages_job(spark, sf001).where("unit = 'µg/m³'").select("city", "parameter").distinct().count()
    assert sum(r.actual is None for r in rows) == series
    found = errors(rows)
    assert max(n for n, *_ in found.values()) >= 50
    assert all(mine <= last for n, mine, last in found.values() if n >= 50)
