"""The site plan compared with picking the best site again and again."""

from __future__ import annotations

import math
import random

import pytest

from aerograph.plans.sites import site_plan, station_site_plan_job
from tests.test_estimates import km, scattered


def picked_one_by_one(cities, stations, n_sites):
    """``(line_no, gain, share)`` of each site."""
    total = sum(people for _, people, _ in cities)
    left = {line: people for line, people, at in cities if all(km(at, s) > 50 for s in stations)}
    reach = {line: {other for other, _, spot in cities if km(at, spot) <= 50} for line, _, at in cities}
    while left and n_sites:
        gain, line = max((sum(left.get(c, 0) for c in near), -site) for site, near in reach.items())
        for city in reach[-line]:
            left.pop(city, None)
        n_sites -= 1
        yield -line, gain, 1 - sum(left.values()) / total


@pytest.mark.parametrize("n_sites", [7, 500])
def test_plan_equals_picking_one_by_one(spark, n_sites):
    rng = random.Random(5)
    spots = [(float(lat), float(lon)) for lat, lon in scattered(rng, 160)[:-3]]
    cities = [(i, rng.choice([1, 2, 2, 3, 10]), spot) for i, spot in enumerate(spots)]  # many equal gains
    stations = [cities[3][2], cities[20][2], cities[40][2]]
    rows = [(i, str(i), "n", "DE", people, *at) for i, people, at in cities] + [(900, "x", "n", "DE", 0, 1.0, 1.0), (901, "y", "n", "DE", 9, None, 1.0)]
    got = site_plan(spark.createDataFrame(rows, "line_no long, id string, name string, iso2 string, population int, latitude double, longitude double"),
                    spark.createDataFrame(stations, "latitude double, longitude double"), n_sites).orderBy("site_no").collect()
    want = list(picked_one_by_one(cities, stations, n_sites))
    assert [(r.line_no, r.people_gained) for r in got] == [(line, gain) for line, gain, _ in want] and len(want) >= 7
    assert all(math.isclose(r.covered_share, share, rel_tol=1e-9) for r, (*_, share) in zip(got, want))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_on_tables(spark, folder, request):
    rows = station_site_plan_job(spark, request.getfixturevalue(folder)).orderBy("site_no").collect()
    assert [r.site_no for r in rows] == list(range(1, len(rows) + 1)) and 0 < len(rows) <= 100
    assert all(a.people_gained >= b.people_gained > 0 and a.covered_share < b.covered_share <= 1 for a, b in zip(rows, rows[1:]))
