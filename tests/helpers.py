"""Builders for small made-up topic and table rows used by the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from aerograph.schemas import TOPIC_RECORD

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def topic_rows(spark, payloads, start_seq: int = 0, minutes_apart: int = 1):
    """A topic frame from payloads (dicts are JSON-encoded, str/bytes/None kept)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, (dict, list)):
            p = json.dumps(p, ensure_ascii=False)
        value = p.encode("utf-8") if isinstance(p, str) else p
        seq = start_seq + i
        rows.append((seq, 0, seq, T0 + timedelta(minutes=minutes_apart * seq), value))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def station(city, country, location, readings=(), lat=1.0, lon=2.0):
    return {"location": location, "city": city, "country": country,
            "coordinates": {"latitude": lat, "longitude": lon},
            "measurements": [{"parameter": p, "value": v, "lastUpdated": t, "unit": "µg/m³"} for t, p, v in readings]}


def city(name, iso2, country="Land", population=1000, lat=1.0, lon=2.0, ident="1"):
    return {"name": name, "asciiName": name, "latitude": lat, "longitude": lon, "country": country,
            "iso2": iso2, "iso3": iso2 + "X", "adminName": "Region", "capital": "", "population": population,
            "id": ident}
