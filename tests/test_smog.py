"""Smog events compared with a search over all pairs of station-days."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from aerograph.operators.components import connected_components
from aerograph.plans.smog import event_report, smog_events, smog_events_job
from tests.test_estimates import km, scattered

DAY = date(2026, 1, 1)


def groups(items, linked):
    """Sets of items that hang together."""
    rest, found = set(items), []
    while rest:
        group = queue = [rest.pop()]
        for item in queue:
            near = {other for other in rest if linked(item, other)}
            rest -= near
            group.extend(near)
        found.append(frozenset(group))
    return set(found)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 2000), 300)
    links = list(zip(chain, chain[1:])) + [(5, n) for n in range(10, 200)] + [(7, 7), (3, 5), (3, 5)]
    links += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)]
    around = {}
    for a, b in links:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    want = {n: min(group) for group in groups(around, lambda a, b: b in around[a]) for n in group}
    rng.shuffle(links)
    assert {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == want


def test_events_equal_all_pairs(spark):
    rng = random.Random(2)
    spots = [(float(lat), float(lon)) for lat, lon in scattered(rng, 60)[:-3]]
    at = {f"s{i:02}": spot for i, spot in enumerate(spots)}
    days = {(s, DAY + timedelta(rng.randrange(60))): rng.uniform(16, 90) for s in at for _ in range(4)}
    people = {s: (f"city {i % 9}", i % 9 * 100) for i, s in enumerate(at) if i % 4}
    members = smog_events(
        spark.createDataFrame([(*k, v) for k, v in days.items()] + [("nowhere", DAY, 20.0)], "location string, reading_day date, value double"),
        spark.createDataFrame([(s, *spot) for s, spot in at.items()], "location string, latitude double, longitude double"))
    got = event_report(members, spark.createDataFrame([(s, *p) for s, p in people.items()], "location string, city_id string, population int"))
    want = set()
    for event in groups(days, lambda a, b: abs((a[1] - b[1]).days) <= 1 and (a[0] == b[0] or km(at[a[0]], at[b[0]]) <= 100)):
        first, names = min((day, s) for s, day in event), {s for s, _ in event}
        want.add((*first, max(day for _, day in event), len(names), len(event), max(days[k] for k in event),
                  sum(n for _, n in {people[s] for s in names if s in people})))
    assert {tuple(r) for r in got.collect()} == want and 10 < len(want) < len(days)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_on_tables(spark, folder, request):
    rows = smog_events_job(spark, request.getfixturevalue(folder)).collect()
    assert len({(r.first_day, r.location) for r in rows}) == len(rows)
    assert all(r.first_day <= r.last_day and r.n_stations <= r.n_station_days and r.peak_value > 15 and r.population >= 0 for r in rows)
