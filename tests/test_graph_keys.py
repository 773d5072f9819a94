"""Node keys, edges and the flagship path on a hand-built collision case."""

from __future__ import annotations

from aerograph.plans import graph
from tests.helpers import city, station, topic_rows

T1, T2 = "2026-03-01T10:00:00Z", "2026-03-01T11:00:00Z"


def messages(spark):
    """Made-up station and city messages where names collide across countries."""
    sm = topic_rows(spark, [
        station("Rome", "IT", "R1", [(T1, "pm25", 10.0), (T1, "no2", 20.0)]),
        station("Rome", "IT", "R2", [(T1, "pm25", 12.0)]),
        station("Paris", "FR", "P1", [(T1, "pm25", 30.0)]),
        station("Paris", "US", "P2", [(T2, "pm25", 5.0)]),
        station("Nowhere", "IT", "N1"),
        station(None, "IT", "X1", [(T1, "o3", 1.0)]),
    ])
    cm = topic_rows(spark, [city("Rome", "IT"), city("Paris", "FR"), city("Paris", "US"), city("Oslo", "NO")])
    return sm, cm


def test_store_keys(spark):
    sm, cm = messages(spark)
    g = graph.build_graph(sm, cm)
    counts = [g.aq_nodes.count(), g.measurement_nodes.count(), g.city_nodes.count(),
              g.is_measurement_of.count(), g.represents.count(), graph.city_measurements_from(g).count()]
    assert counts == [3, 4, 3, 4, 2, 4]
    rome_pm25 = g.measurement_nodes.where("city = 'Rome' AND parameter = 'pm25'").first()
    assert rome_pm25.value == 12.0
    flagship = {(r.city, r.parameter, r.lastUpdated): r for r in graph.city_measurements_from(g).collect()}
    # The last Paris message came from the US, so the French reading lands under Paris, US.
    assert flagship[("Paris", "pm25", T1)].value == 30.0


def test_qualified_keys(spark):
    sm, cm = messages(spark)
    g = graph.build_qualified_graph(sm, cm)
    counts = [g.aq_nodes.count(), g.measurement_nodes.count(), g.city_nodes.count(),
              g.is_measurement_of.count(), g.represents.count(),
              graph.qualified_city_measurements_from(g).count()]
    assert counts == [4, 5, 4, 5, 3, 5]


def test_redelivery_changes_nothing(spark):
    sm, cm = messages(spark)
    doubled = sm.unionByName(sm.selectExpr("seq + 100 AS seq", "topic_partition", "topic_offset",
                                           "arrival_ts", "value"))
    a = graph.build_graph(sm, cm).measurement_nodes
    b = graph.build_graph(doubled, cm).measurement_nodes
    assert sorted(a.collect()) == sorted(b.collect())
