"""Station message parsing, flattening and exploding on hand-written payloads."""

from __future__ import annotations

from aerograph.operators import stations
from tests.helpers import topic_rows

# Payloads made up for the test, including deliberately broken JSON.
PAYLOADS = [
    '{"city":"A","measurements":[{"parameter":"p","value":3,"x":1}]}',
    '{"city":"A","measurements":[]}',
    '{"city":"A"}',
    '{"city":"A","measurements":[null]}',
    '{"city":"A","measurements":[{"parameter":"p","value":"3.5"}]}',
    '{"city":7,"coordinates":{"latitude":"x","longitude":2},"country":"IT"}',
    '{"City":"A"}',
    '{oops',
    '[{"city":"A"}]',
    "",
    None,
]


def test_parse_and_explode(spark):
    msgs = topic_rows(spark, PAYLOADS)
    parsed = {r.seq: r for r in stations.parsed_station_table(msgs).collect()}
    assert len(parsed) == len(PAYLOADS)
    assert parsed[5].city == "7" and parsed[5].coordinates.latitude is None
    assert parsed[5].coordinates.longitude == 2.0
    for seq in (6, 7, 8, 9, 10):
        assert parsed[seq].city is None
    exploded = stations.explode_measurements(msgs).collect()
    per_seq = {}
    for r in exploded:
        per_seq.setdefault(r.seq, []).append(r)
    assert {k: len(v) for k, v in per_seq.items()} == {0: 1, 3: 1, 4: 1}
    assert per_seq[0][0].value == 3.0
    assert per_seq[3][0].parameter is None and per_seq[3][0].value is None
    assert per_seq[4][0].parameter == "p" and per_seq[4][0].value is None


def test_rejects_reasons(spark):
    msgs = topic_rows(spark, PAYLOADS)
    reasons = {r.seq: r.reason for r in stations.station_message_rejects(msgs).collect()}
    assert reasons == {6: "no_city", 7: "malformed", 8: "malformed", 9: "empty", 10: "empty"}


def test_truncated_payloads_give_only_nulls(spark):
    # Made-up messages: whole, cut inside a member that is not read, cut at the end, wrong member type.
    whole = '{"city": "A", "country": "BB", "location": "x", "measurements": [{"parameter": "o3", "sourceName": "n"}]}'
    texts = [whole, whole[:whole.index('"n"') + 2], whole[:-1], whole.replace('"BB"', '{"a": 1}'), "", None]
    rows = [(i, None, None if t is None else bytearray(t, "utf-8")) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "seq long, arrival_ts timestamp, value binary")
    got = {r.seq: (r.city, r.location, r.measurements is not None) for r in stations.parse_station_messages(messages).collect()}
    assert got == {0: ("A", "x", True), 3: ("A", "x", True), **{i: (None, None, False) for i in (1, 2, 4, 5)}}
