"""Queries compared with plain-Python versions written from their definitions,
on the landed sf0.01 and odd tables."""

from __future__ import annotations

import json
import math
import os
import re
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest

from aerograph.plans import gazetteer as gazetteer_jobs
from aerograph.streaming import jobs as stream_jobs

TABLE_SETS = ["sf0.01", "odd"]


def table(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def split_line(line):
    """Split on ';' outside double quotes, unquoting fields."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def to_float32(text):
    return struct.unpack("f", struct.pack("f", float(text)))[0]


def type_line(fields):
    if len(fields) != 11:
        return None, "field_count"
    clean = [f.replace('"', "") for f in fields]
    decimal = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    if not decimal.match(clean[2].strip()):
        return None, "latitude"
    if not decimal.match(clean[3].strip()):
        return None, "longitude"
    pop = clean[9]
    if pop == "":
        population = None
    elif re.match(r"^[+-]?\d+$", pop) and -2**31 <= int(pop) < 2**31:
        population = int(pop)
    else:
        return None, "population"
    row = dict(zip(["name", "asciiName", "latitude", "longitude", "country", "iso2", "iso3", "adminName",
                    "capital", "population", "id"], clean))
    row["latitude"], row["longitude"], row["population"] = to_float32(clean[2].strip()), to_float32(clean[3].strip()), population
    return row, None


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_gazetteer_against_python(spark, tables):
    d = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    lines = [r for r in table(d, "gazetteer_lines") if r["line_no"] > 1]
    want_typed, want_rejects, want_fields = {}, {}, {}
    for r in lines:
        fields = split_line(r["line"])
        want_fields[r["line_no"]] = (len(fields), tuple((fields + [None] * 11)[:11]))
        row, reason = type_line(fields)
        if reason:
            want_rejects[r["line_no"]] = reason
        else:
            want_typed[r["line_no"]] = row
    got_fields = {r.line_no: (r.n_fields, tuple(r[f"f{i}"] for i in range(11)))
                  for r in gazetteer_jobs.gazetteer_csv_scan_job(spark, d).collect()}
    assert got_fields == want_fields
    got_rejects = {r.line_no: r.reason for r in gazetteer_jobs.gazetteer_rejects_job(spark, d).collect()}
    assert got_rejects == want_rejects
    got_typed = {r.line_no: r.asDict() for r in gazetteer_jobs.typed_gazetteer_job(spark, d).collect()}
    assert set(got_typed) == set(want_typed)
    for line_no, row in want_typed.items():
        got = dict(got_typed[line_no])
        got.pop("line_no")
        assert got == row, line_no
    for r in gazetteer_jobs.city_message_json_job(spark, d).collect():
        msg = json.loads(r.value)
        row = want_typed[r.line_no]
        assert list(msg) == list(row)
        assert msg["name"] == row["name"] and msg["population"] == row["population"]
        assert to_float32(msg["latitude"]) == row["latitude"]


def json_kind(value):
    if value is None or len(value) == 0:
        return None, None
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return None, None
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    kind = kinds.get(type(doc), "number")
    return kind, (sorted(set(doc)) if isinstance(doc, dict) else None)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_topic_json_kinds_against_python(spark, tables):
    d = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    want = {r["seq"]: json_kind(r["value"]) for r in table(d, "station_messages")}
    got = {r.seq: (r.kind, list(r.top_keys) if r.top_keys is not None else None)
           for r in stream_jobs.topic_json_stream_job(spark, d).collect()}
    assert got == want


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(1.0, a)))


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_approximate_queries_within_bounds(spark, tables):
    from aerograph.plans import graph, readings
    from aerograph.operators import stations
    from aerograph.sources import tables as landed
    d = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    nodes = graph.measurement_nodes_job(spark, d).collect()
    groups = {}
    for r in nodes:
        if r.value is not None and r.parameter is not None and r.unit is not None and r.value >= 0:
            groups.setdefault((r.parameter, r.unit), []).append(r.value)
    got = {(r.parameter, r.unit): r for r in readings.approx_reading_quantiles_job(spark, d).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1e-9, (key, q)

    places = stations.station_places(landed.station_messages(spark, d)).collect()
    exact = {}
    for r in places:
        if r.city is not None and r.location is not None:
            exact.setdefault(r.city, set()).add(r.location)
    est = {r.city: r.n_stations for r in readings.approx_distinct_stations_job(spark, d).collect()}
    assert set(est) == set(exact)
    within = sum(abs(est[c] - len(s)) <= math.ceil(0.05 * len(s)) for c, s in exact.items())
    assert within >= 0.95 * len(exact)


def batch_rule(reply):
    """Batch city rule written directly from its definition."""
    status, body = reply["status"], reply["body"]
    if status is None:
        return None, "transport"
    if status != 200:
        return "---", None
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return None, "unparsable"
    if "address" in doc and not isinstance(doc["address"], dict):
        return None, "unparsable"
    address = doc.get("address", {})
    if isinstance(address.get("city"), str) and address["city"] != "":
        return address["city"], None
    if "town" in address:
        town = address["town"]
        return (town if town is None or isinstance(town, str) else json.dumps(town)), None
    return "---", None


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_name_collisions_against_python(spark, tables):
    d = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    names = {}
    for r in table(d, "gazetteer_lines"):
        if r["line_no"] > 1:
            row, _ = type_line(split_line(r["line"]))
            if row:
                names.setdefault(row["name"], []).append(row["iso2"])
    want = {n: (sorted(set(c)), len(c)) for n, c in names.items() if len(set(c)) >= 2}
    got = {r.name: (list(r.iso2_codes), r.n_lines) for r in gazetteer_jobs.city_name_collisions_job(spark, d).collect()}
    assert got == want


def landed_topics(spark, d):
    from aerograph.sources import tables as landed
    return landed.station_messages(spark, d), landed.city_messages(spark, d)
