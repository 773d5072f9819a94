"""The property graph as DataFrames.

``Measurement -IS_MEASUREMENT_OF-> AQCityInfo -REPRESENTS-> City``: three
node tables and two edge tables built from the station and city topics.  The
flagship path (each reading with its city's country and population) follows
both edge types.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions.joins import stored_side
from aerograph.operators import cities, edges, stations, vertices
from aerograph.sources import tables
from aerograph.sql import GRAPH, QUALIFIED_GRAPH, with_ctes


class Graph:
    """Node tables with their edges, derived on first use.

    Station-info and city nodes hold one row per place name.  Where one of
    them meets the (large) measurement nodes it is materialised and
    broadcast if its stored size is small, so the measurements are
    joined where they were aggregated, without a second shuffle by city.
    """

    def __init__(self, aq_nodes: DataFrame, measurement_nodes: DataFrame, city_nodes: DataFrame,
                 is_measurement_of: DataFrame | None = None, represents: DataFrame | None = None):
        self.aq_nodes = aq_nodes
        self.measurement_nodes = measurement_nodes
        self.city_nodes = city_nodes
        if is_measurement_of is not None:
            self.__dict__["is_measurement_of"] = is_measurement_of
        if represents is not None:
            self.__dict__["represents"] = represents

    @cached_property
    def is_measurement_of(self) -> DataFrame:
        """Measurement -> station-info edges."""
        return edges.is_measurement_of_edges(self.measurement_nodes,
                                             stored_side(self.aq_nodes.select("city")))

    @cached_property
    def represents(self) -> DataFrame:
        """Station-info -> city edges."""
        return edges.represents_edges(self.aq_nodes, self.city_nodes)


def city_node_input(city_msgs: DataFrame) -> DataFrame:
    """City-node property rows of the city topic, one per message."""
    return cities.city_info(cities.parse_city_messages(city_msgs))


def aq_city_nodes(station_msgs: DataFrame, mode: str = "upsert") -> DataFrame:
    """Station-info nodes (one per city name) of the station topic."""
    return vertices.vertices(stations.station_info(station_msgs), vertices.AQ_CITY, mode)


def measurement_nodes(station_msgs: DataFrame, mode: str = "upsert") -> DataFrame:
    """Measurement nodes (one per pollutant, city and reading time)."""
    return vertices.vertices(stations.explode_readings(station_msgs), vertices.MEASUREMENT, mode)


def city_nodes(city_msgs: DataFrame, mode: str = "upsert") -> DataFrame:
    """City nodes (one per name) of the city topic."""
    return vertices.vertices(city_node_input(city_msgs), vertices.CITY, mode)


def build_graph(station_msgs: DataFrame, city_msgs: DataFrame) -> Graph:
    """Nodes and edges under the graph store's keys, latest message winning."""
    return Graph(aq_city_nodes(station_msgs), measurement_nodes(station_msgs), city_nodes(city_msgs))


def linked_cities(represents: DataFrame, city_nodes_df: DataFrame) -> DataFrame:
    """Cities reachable from a station-info node: one row per linked name."""
    return (represents.select(F.col("src_city").alias("city"), "dst_city")
            .join(city_nodes_df.select(F.col("city").alias("dst_city"), "country", "population"),
                  "dst_city")
            .select("city", "country", "population"))


def city_measurements_from(graph: Graph) -> DataFrame:
    """Flagship path: measurement -> station-info -> city.

    A measurement has at most one IS_MEASUREMENT_OF edge (one station-info
    node per city) and a station-info node at most one REPRESENTS edge (one
    city node per name), so the path is one equi-join of the measurement
    nodes with the small table of linked cities.
    """
    linked = stored_side(linked_cities(graph.represents, graph.city_nodes))
    return (graph.measurement_nodes.join(linked, "city", "inner")
            .select("city", "country", "population", "parameter", "lastUpdated", "value", "unit"))


def city_measurements_of(station_msgs: DataFrame, city_msgs: DataFrame) -> DataFrame:
    """Flagship path straight from the two topics."""
    return city_measurements_from(build_graph(station_msgs, city_msgs))


# ---------------------------------------------------------------- qualified keys

class QualifiedGraph(Graph):
    """Nodes keyed by country as well, so same-named places stay apart."""

    @cached_property
    def is_measurement_of(self) -> DataFrame:
        """Qualified measurement -> station-info edges."""
        return edges.qualified_is_measurement_of_edges(
            self.measurement_nodes, stored_side(self.aq_nodes.select("country", "city")))

    @cached_property
    def represents(self) -> DataFrame:
        """Qualified station-info -> city edges."""
        return edges.qualified_represents_edges(self.aq_nodes, self.city_nodes)


def build_qualified_graph(station_msgs: DataFrame, city_msgs: DataFrame) -> QualifiedGraph:
    """Nodes and edges under qualified keys, latest message winning."""
    return QualifiedGraph(
        vertices.vertices(stations.station_info(station_msgs), vertices.QUALIFIED_AQ_CITY),
        vertices.vertices(stations.explode_readings(station_msgs), vertices.QUALIFIED_MEASUREMENT),
        vertices.vertices(city_node_input(city_msgs), vertices.QUALIFIED_CITY))


def qualified_city_measurements_from(graph: QualifiedGraph) -> DataFrame:
    """Each station reading with the right city's country and population."""
    linked = stored_side(
        graph.represents.join(graph.city_nodes.select(F.col("iso2").alias("country"), "city",
                                                      F.col("country").alias("country_name"), "population"),
                              ["country", "city"]))
    return (graph.measurement_nodes.join(linked, ["country", "city"], "inner")
            .select(F.col("country").alias("iso2"), "city", "country_name", "population", "location",
                    "parameter", "lastUpdated", "value", "unit"))


# ---------------------------------------------------------------- jobs over landed tables

def _topics(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.station_messages(spark, tables_dir), tables.city_messages(spark, tables_dir)


def aq_city_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One station-info node per city name, the latest message winning."""
    return aq_city_nodes(tables.station_messages(spark, tables_dir))


def measurement_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One measurement node per pollutant, city and reading time."""
    return measurement_nodes(tables.station_messages(spark, tables_dir))


def city_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One city node per name from the city topic."""
    return city_nodes(tables.city_messages(spark, tables_dir))


def is_measurement_of_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement -> station-info edges on equal city."""
    msgs = tables.station_messages(spark, tables_dir)
    return edges.is_measurement_of_edges(measurement_nodes(msgs), stored_side(aq_city_nodes(msgs)))


def represents_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-info -> city edges on equal name and country code."""
    station_msgs, city_msgs = _topics(spark, tables_dir)
    return edges.represents_edges(aq_city_nodes(station_msgs), city_nodes(city_msgs))


def city_measurements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: each reading with its city, country and population."""
    return city_measurements_of(*_topics(spark, tables_dir))


def qualified_aq_city_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-info nodes keyed by (country, city)."""
    return build_qualified_graph(*_topics(spark, tables_dir)).aq_nodes


def qualified_measurement_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement nodes keyed by (country, city, location, parameter, lastUpdated)."""
    return build_qualified_graph(*_topics(spark, tables_dir)).measurement_nodes


def qualified_city_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City nodes keyed by (iso2, name)."""
    return build_qualified_graph(*_topics(spark, tables_dir)).city_nodes


def qualified_is_measurement_of_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualified measurement -> station-info edges."""
    return build_qualified_graph(*_topics(spark, tables_dir)).is_measurement_of


def qualified_represents_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualified station-info -> city edges."""
    return build_qualified_graph(*_topics(spark, tables_dir)).represents


def qualified_city_measurements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship path under qualified keys."""
    return qualified_city_measurements_from(build_qualified_graph(*_topics(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)


AQ_CITY_NODES_SQL = with_ctes(GRAPH, "SELECT city, country, location FROM aq_nodes")
MEASUREMENT_NODES_SQL = with_ctes(GRAPH, "SELECT city, lastUpdated, parameter, value, unit FROM measurement_nodes")
CITY_NODES_SQL = with_ctes(GRAPH, "SELECT city, country, population, latitude, longitude, iso2 FROM city_nodes")
IS_MEASUREMENT_OF_EDGES_SQL = with_ctes(GRAPH, """
SELECT m.parameter, m.city, m.lastUpdated, a.city AS dst_city
FROM measurement_nodes m JOIN aq_nodes a ON m.city = a.city""")
REPRESENTS_EDGES_SQL = with_ctes(GRAPH, "SELECT src_city, dst_city, iso2 FROM represents")
CITY_MEASUREMENTS_SQL = with_ctes(GRAPH, "SELECT * FROM city_measurements")


QUALIFIED_AQ_CITY_NODES_SQL = with_ctes(QUALIFIED_GRAPH, "SELECT country, city, location FROM q_aq")
QUALIFIED_MEASUREMENT_NODES_SQL = with_ctes(QUALIFIED_GRAPH, "SELECT * FROM q_meas")
QUALIFIED_CITY_NODES_SQL = with_ctes(QUALIFIED_GRAPH, "SELECT * FROM q_city")
QUALIFIED_IS_MEASUREMENT_OF_EDGES_SQL = with_ctes(QUALIFIED_GRAPH, "SELECT * FROM q_is_measurement_of")
QUALIFIED_REPRESENTS_EDGES_SQL = with_ctes(QUALIFIED_GRAPH, "SELECT * FROM q_represents")
QUALIFIED_CITY_MEASUREMENTS_SQL = with_ctes(QUALIFIED_GRAPH, "SELECT * FROM q_city_measurements")
