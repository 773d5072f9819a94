"""Reference SQL (DuckDB) stating what queries return, used by the tests.

Each query's SQL reads the landed tables registered as views under their
table names.  Shared parsing steps are CTE fragments composed here; the
queries themselves live beside their Spark code.
"""

from __future__ import annotations


def _text(doc: str, path: str) -> str:
    """JSON member as text the way the station/city schema reads it:
    strings unquoted, other values as their JSON text, null as NULL."""
    return (f"CASE json_type({doc}, '{path}') WHEN 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
            f"WHEN 'NULL' THEN NULL ELSE json_extract({doc}, '{path}')::VARCHAR END")


def _number(doc: str, path: str, sql_type: str = "DOUBLE") -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN json_extract({doc}, '{path}')::{sql_type} END")


# Station messages parsed: one row per message, NULL fields when the payload
# is not a JSON object.
STATION_ROWS = f"""
station_valid AS (
  SELECT seq, arrival_ts, CASE WHEN json_valid(txt) THEN txt END AS v
  FROM (SELECT seq, arrival_ts, decode(value) AS txt FROM station_messages)
),
station_doc AS (
  SELECT seq, arrival_ts, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS t,
         coalesce(json_type(v) = 'OBJECT', false) AS ok
  FROM station_valid
),
station_rows AS (
  SELECT seq, arrival_ts,
    CASE WHEN ok THEN {_text('t', '$.city')} END AS city,
    CASE WHEN ok THEN {_text('t', '$.country')} END AS country,
    CASE WHEN ok THEN {_text('t', '$.location')} END AS location,
    CASE WHEN ok AND json_type(t, '$.coordinates') = 'OBJECT' THEN {_number('t', '$.coordinates.latitude')} END AS latitude,
    CASE WHEN ok AND json_type(t, '$.coordinates') = 'OBJECT' THEN {_number('t', '$.coordinates.longitude')} END AS longitude,
    CASE WHEN ok AND json_type(t, '$.measurements') = 'ARRAY' THEN json_extract(t, '$.measurements') END AS ms
  FROM station_doc
)"""

# One row per reading element, with its message's place and order.
READING_ROWS = STATION_ROWS + f""",
reading_elems AS (
  SELECT s.seq, s.arrival_ts, s.city, s.country, s.location, i.pos::INTEGER AS pos,
         json_extract(s.ms, '$[' || i.pos || ']') AS e
  FROM station_rows s, LATERAL (SELECT unnest(range(json_array_length(s.ms)::BIGINT)) AS pos) i
  WHERE s.ms IS NOT NULL
),
reading_rows AS (
  SELECT seq, arrival_ts, city, country, location, pos,
    CASE WHEN json_type(e) = 'OBJECT' THEN {_text('e', '$.lastUpdated')} END AS lastUpdated,
    CASE WHEN json_type(e) = 'OBJECT' THEN {_text('e', '$.parameter')} END AS parameter,
    CASE WHEN json_type(e) = 'OBJECT' THEN {_number('e', '$.value')} END AS value,
    CASE WHEN json_type(e) = 'OBJECT' THEN {_text('e', '$.unit')} END AS unit
  FROM reading_elems
)"""

CITY_ROWS = f"""
city_valid AS (
  SELECT seq, arrival_ts, CASE WHEN json_valid(txt) THEN txt END AS v
  FROM (SELECT seq, arrival_ts, decode(value) AS txt FROM city_messages)
),
city_doc AS (
  SELECT seq, arrival_ts, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS t,
         coalesce(json_type(v) = 'OBJECT', false) AS ok
  FROM city_valid
),
city_rows AS (
  SELECT seq, arrival_ts,
    CASE WHEN ok THEN {_text('t', '$.name')} END AS city,
    CASE WHEN ok THEN {_text('t', '$.country')} END AS country,
    CASE WHEN ok THEN {_number('t', '$.population')} END AS population,
    CASE WHEN ok THEN {_number('t', '$.latitude', 'FLOAT')} END AS latitude,
    CASE WHEN ok THEN {_number('t', '$.longitude', 'FLOAT')} END AS longitude,
    CASE WHEN ok THEN {_text('t', '$.iso2')} END AS iso2,
    CASE WHEN ok THEN {_text('t', '$.id')} END AS id
  FROM city_doc
)"""

# The graph under the store's keys, latest message winning.
GRAPH = READING_ROWS + "," + CITY_ROWS + """,
aq_nodes AS (
  SELECT city, country, location FROM station_rows WHERE city IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY arrival_ts DESC, seq DESC) = 1
),
measurement_nodes AS (
  SELECT city, lastUpdated, parameter, value, unit FROM reading_rows
  WHERE city IS NOT NULL AND parameter IS NOT NULL AND lastUpdated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY parameter, city, lastUpdated ORDER BY arrival_ts DESC, seq DESC, pos DESC) = 1
),
city_nodes AS (
  SELECT city, country, population, latitude, longitude, iso2 FROM city_rows WHERE city IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY arrival_ts DESC, seq DESC) = 1
),
represents AS (
  SELECT a.city AS src_city, c.city AS dst_city, c.iso2 FROM aq_nodes a JOIN city_nodes c
  ON a.city = c.city AND a.country = c.iso2
),
city_measurements AS (
  SELECT c.city, c.country, c.population, m.parameter, m.lastUpdated, m.value, m.unit
  FROM measurement_nodes m JOIN represents r ON m.city = r.src_city JOIN city_nodes c ON c.city = r.dst_city
)"""

# Readings kept by the pollution summaries.
USABLE = """
usable AS (
  SELECT * FROM city_measurements
  WHERE value IS NOT NULL AND parameter IS NOT NULL AND unit IS NOT NULL AND value >= 0
)"""


def with_ctes(ctes: str, body: str) -> str:
    """Prefix a query with the given CTE fragments."""
    return f"WITH {ctes.strip()}\n{body.strip()}"


# Qualified keys: country (iso2) is part of every node key.
QUALIFIED_GRAPH = READING_ROWS + "," + CITY_ROWS + """,
q_aq AS (
  SELECT country, city, location FROM station_rows WHERE country IS NOT NULL AND city IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY arrival_ts DESC, seq DESC) = 1
),
q_meas AS (
  SELECT country, city, location, parameter, lastUpdated, value, unit FROM reading_rows
  WHERE country IS NOT NULL AND city IS NOT NULL AND location IS NOT NULL AND parameter IS NOT NULL
    AND lastUpdated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country, city, location, parameter, lastUpdated
                             ORDER BY arrival_ts DESC, seq DESC, pos DESC) = 1
),
q_city AS (
  SELECT iso2, city, country, population, latitude, longitude FROM city_rows
  WHERE iso2 IS NOT NULL AND city IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY iso2, city ORDER BY arrival_ts DESC, seq DESC) = 1
),
q_is_measurement_of AS (
  SELECT m.country, m.city, m.location, m.parameter, m.lastUpdated
  FROM q_meas m JOIN q_aq a ON m.country = a.country AND m.city = a.city
),
q_represents AS (
  SELECT a.country, a.city FROM q_aq a JOIN q_city c ON a.country = c.iso2 AND a.city = c.city
),
q_city_measurements AS (
  SELECT m.country AS iso2, m.city, c.country AS country_name, c.population, m.location, m.parameter,
         m.lastUpdated, m.value, m.unit
  FROM q_meas m JOIN q_represents r ON m.country = r.country AND m.city = r.city
  JOIN q_city c ON c.iso2 = r.country AND c.city = r.city
)"""

# The instant a lastUpdated text names (NULL for other spellings).
READING_INSTANT = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:?\\d{{2}})') "
    "THEN TRY_CAST({c} AS TIMESTAMPTZ) "
    "WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN TRY_CAST({c} || '+00:00' AS TIMESTAMPTZ) END")

# Geocoder replies with both city-choice rules applied.
_ADDR_TEXT = _text("addr", "$.town")
GEOCODER_RULES = f"""
reply_valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS v FROM geocoder_replies
),
reply_doc AS (
  SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS body_obj,
         CASE WHEN json_type(v) = 'OBJECT' THEN json_type(v, '$.address') END AS addr_type
  FROM reply_valid
),
reply_addr AS (
  SELECT *, CASE WHEN addr_type = 'OBJECT' THEN json_extract(v, '$.address') END AS addr FROM reply_doc
),
city_from_response AS (
  SELECT request_id, requested_at, latitude, longitude, status,
    CASE WHEN status IS NULL THEN NULL
         WHEN status <> 200 THEN '---'
         WHEN NOT body_obj OR (addr_type IS NOT NULL AND addr_type <> 'OBJECT') THEN NULL
         WHEN json_type(addr, '$.city') = 'VARCHAR' AND json_extract_string(addr, '$.city') <> ''
           THEN json_extract_string(addr, '$.city')
         WHEN json_type(addr, '$.town') IS NOT NULL THEN {_ADDR_TEXT}
         ELSE '---' END AS batch_city,
    CASE WHEN status IS NULL THEN 'transport'
         WHEN status <> 200 THEN NULL
         WHEN NOT body_obj OR (addr_type IS NOT NULL AND addr_type <> 'OBJECT') THEN 'unparsable' END AS batch_error,
    CASE WHEN status IS NULL OR content_type IS NULL THEN NULL
         WHEN NOT starts_with(regexp_replace(content_type, '^\\s+|\\s+$', '', 'g'), 'application/json') THEN '---'
         WHEN addr_type IS DISTINCT FROM 'OBJECT' THEN NULL
         WHEN json_type(addr, '$.city') IS NOT NULL THEN {_text("addr", "$.city")}
         WHEN json_type(addr, '$.town') IS NOT NULL THEN {_ADDR_TEXT}
         ELSE '---' END AS stream_city
  FROM reply_addr
),
reply_cache AS (
  SELECT r.latitude, r.longitude, r.request_id, r.status, r.batch_city, r.batch_error, n.n_requests
  FROM (SELECT * FROM city_from_response WHERE status IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY latitude, longitude
                                   ORDER BY (status = 200) DESC, requested_at DESC, request_id DESC) = 1) r
  JOIN (SELECT latitude, longitude, count(*) AS n_requests FROM geocoder_replies GROUP BY latitude, longitude) n
  ON r.latitude = n.latitude AND r.longitude = n.longitude
)"""
