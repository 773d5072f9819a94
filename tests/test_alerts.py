"""Pollution alerts compared with a reading-by-reading account, in one batch and in many."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from aerograph.sinks.graph import GraphStore
from aerograph.sources.topics import folder_stream
from aerograph.streaming.alerts import ALERT_LIMITS, pollution_alerts_job, published_alerts, start_pollution_alerts
from tests.helpers import T0, station, topic_rows

DAY = timedelta(hours=24)


def told(messages):
    """Alerts of ``(arrival, location, readings)`` messages, one reading after the other."""
    sent, state, newest = [], {}, max(arrival for arrival, *_ in messages)

    def expire(key, now):
        reading, value, arrival, is_open = state[key]
        if is_open and now > arrival + DAY:
            sent.append((*key, "expired", reading, value, arrival + DAY))
            state[key] = (reading, value, arrival, False)

    for arrival, location, readings in messages:
        for reading, parameter, value in readings:
            key = (location, parameter)
            if location is None or parameter not in ALERT_LIMITS or value < 0 or reading > arrival:
                continue
            if key in state and reading <= state[key][0]:
                continue
            if key in state:
                expire(key, arrival)
            was_open, above = key in state and state[key][3], value > ALERT_LIMITS[parameter]
            if above != was_open:
                sent.append((*key, "raised" if above else "cleared", reading, value, arrival))
            state[key] = (reading, value, arrival, above)
    for key in state:
        expire(key, newest)
    return sorted(sent)


def made_up_messages(rng, n):
    for i in range(n):
        arrival = T0 + timedelta(minutes=97 * i)
        readings = [(arrival - timedelta(hours=rng.choice([-1, 0, 1, 2, 2, 9])), rng.choice(["no2", "o3", "co"]),
                     rng.choice([-999.0, 10.0, 60.0, 61.0, 150.0])) for _ in range(rng.randrange(3))]
        yield arrival, rng.choice(["a", "b", "c", "d", "e", None]), readings


@pytest.mark.parametrize("parts", [1, 6])
def test_alerts_do_not_depend_on_batches(spark, tmp_path, parts):
    messages = list(made_up_messages(random.Random(3), 240))
    rows = topic_rows(spark, [station("A", "DE", location, [(at.isoformat(), p, v) for at, p, v in readings])
                              for _, location, readings in messages], minutes_apart=97)
    store = GraphStore(spark, f"{tmp_path}/store")
    for part in range(parts):  # the job is stopped and started again after each part
        first, end = part * 240 // parts, (part + 1) * 240 // parts
        rows.where(f"seq >= {first} AND seq < {end}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        query = start_pollution_alerts(folder_stream(spark, f"{tmp_path}/topic"), store, f"{tmp_path}/checkpoint", {"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None
    got = sorted((r.location, r.parameter, r.kind, *map(str, (r.reading_ts, r.value, r.sent_at))) for r in published_alerts(store).collect())
    want = sorted((a, b, kind, str(at.replace(tzinfo=None)), str(v), str(sent.replace(tzinfo=None))) for a, b, kind, at, v, sent in told(messages))
    assert got == want and {kind for _, _, kind, *_ in want} == {"raised", "cleared", "expired"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_alternates(spark, folder, request):
    rows = sorted(pollution_alerts_job(spark, request.getfixturevalue(folder)).collect(), key=lambda r: (r.location, r.parameter, r.sent_at, r.kind == "raised"))
    for before, after in zip([None, *rows], rows):
        same = before is not None and (before.location, before.parameter) == (after.location, after.parameter)
        assert (after.kind == "raised") == (not same or before.kind != "raised")
    assert rows or folder == "odd"
