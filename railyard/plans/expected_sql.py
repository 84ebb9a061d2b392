"""Plain SQL statements of what several jobs return, over the same input tables.

Each constant is a self-contained query for a SQL engine that has the input tables
as views under their own names (it is written in DuckDB's dialect). The tests run
these next to the Spark jobs and compare results; the Spark jobs do not use them.
"""

from __future__ import annotations

# The wide datamart rebuilt from the fact and the four dimensions.
DATAMART_CTE = """
WITH ranked_fact AS (
  SELECT *, row_number() OVER (
      PARTITION BY shipment_date, wagon_number, container_number, document_number, volume, tariff
      ORDER BY load_dttm DESC NULLS LAST, shipment_id ASC) AS rn
  FROM shipment_fact),
datamart AS (
  SELECT f.shipment_id AS id, f.shipment_date, f.wagon_number, f.container_number, f.document_number,
         f.shipment_category, f.cargo_class, f.estimated_arrival_date, f.arrival_date, f.release_date,
         f.transport_type, f.wagon_km, f.volume, f.tariff, f.load_dttm,
         s.departure_station_sng_code, s.departure_railway, s.departure_country, s.departure_station_sng,
         s.departure_region, s.departure_station_rus, s.departure_station_rus_code, s.sender, s.sender_okpo, s.payer,
         w.wagon_type_group, w.wagon_type, w.wagon_owner, w.renter, w.operator,
         c.destination_country, c.destination_region, c.destination_railway, c.destination_station_rus,
         c.destination_station_rus_code, c.destination_station_sng, c.destination_station_sng_code,
         c.receiver, c.receiver_okpo, g.cargo_code, g.cargo_name
  FROM ranked_fact f
  LEFT JOIN sender_dim s ON s.sender_id = f.sender_id
  LEFT JOIN wagon_dim w ON w.wagon_id = f.wagon_id
  LEFT JOIN consignee_dim c ON c.consignee_id = f.consignee_id
  LEFT JOIN cargo_dim g ON g.cargo_id = f.cargo_id
  WHERE f.rn = 1)
"""

STAR_JOIN_REBUILD_SQL = DATAMART_CTE + "SELECT * FROM datamart"

MONTHLY_TRAFFIC_SQL = DATAMART_CTE + """
SELECT CAST(date_trunc('month', shipment_date) AS DATE) AS month, count(*) AS shipments,
       CAST(sum(volume) AS DECIMAL(20,2)) AS volume, CAST(sum(tariff) AS BIGINT) AS tariff,
       CAST(sum(wagon_km) AS BIGINT) AS wagon_km
FROM datamart GROUP BY 1
"""

CARGO_BREAKDOWN_SQL = DATAMART_CTE + """
SELECT CAST(CASE grouping(wagon_type, cargo_class) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       wagon_type, cargo_class, count(*) AS shipments, CAST(sum(volume) AS DECIMAL(20,2)) AS volume
FROM datamart GROUP BY ROLLUP (wagon_type, cargo_class)
"""


def _top_countries(column: str) -> str:
    return DATAMART_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY volume DESC NULLS LAST, {column}) AS INTEGER) AS rank, {column},
       volume, shipments, tariff
FROM (SELECT {column}, CAST(sum(volume) AS DECIMAL(20,2)) AS volume, count(*) AS shipments,
             CAST(sum(tariff) AS BIGINT) AS tariff
      FROM datamart WHERE {column} IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""


TOP_SENDING_COUNTRIES_SQL = _top_countries("departure_country")
TOP_RECEIVING_COUNTRIES_SQL = _top_countries("destination_country")

FILTERED_MONTHLY_TRAFFIC_SQL = DATAMART_CTE + """
SELECT CAST(date_trunc('month', shipment_date) AS DATE) AS month, destination_country, count(*) AS shipments,
       CAST(sum(volume) AS DECIMAL(20,2)) AS volume, CAST(sum(tariff) AS BIGINT) AS tariff,
       CAST(sum(wagon_km) AS BIGINT) AS wagon_km
FROM datamart
WHERE shipment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND cargo_class IN (1, 2)
  AND departure_country = 'РОССИЯ'
GROUP BY 1, 2
"""

ORIGIN_DRILL_DOWN_SQL = DATAMART_CTE + """
SELECT CAST(CASE grouping(departure_region, departure_station_rus) WHEN 0 THEN 2 ELSE 1 END AS INTEGER) AS level,
       departure_region, departure_station_rus, count(*) AS shipments,
       CAST(sum(volume) AS DECIMAL(20,2)) AS volume, count(DISTINCT wagon_number) AS wagons
FROM datamart WHERE departure_country = 'КАЗАХСТАН'
GROUP BY GROUPING SETS ((departure_region), (departure_region, departure_station_rus))
"""

COUNTRY_FLOW_MATRIX_SQL = DATAMART_CTE + """
SELECT CAST(year(shipment_date) AS INTEGER) AS year, departure_country, destination_country, count(*) AS shipments,
       CAST(sum(volume) AS DECIMAL(20,2)) AS volume
FROM datamart GROUP BY 1, 2, 3
"""

STATION_CORRIDOR_VOLUME_SQL = DATAMART_CTE + """
SELECT CAST(row_number() OVER (ORDER BY volume DESC, departure_station_rus_code, destination_station_rus_code)
            AS INTEGER) AS rank, *
FROM (SELECT departure_station_rus_code, destination_station_rus_code,
             CAST(coalesce(sum(volume), 0) AS DECIMAL(20,2)) AS volume, count(*) AS shipments,
             count(DISTINCT wagon_number) AS wagons
      FROM datamart
      WHERE departure_station_rus_code IS NOT NULL AND destination_station_rus_code IS NOT NULL
      GROUP BY 1, 2)
QUALIFY rank <= 20
"""

TRANSIT_TIME_STATS_SQL = DATAMART_CTE + """
SELECT departure_country, destination_country, count(*) AS shipments, avg(t) AS mean_days,
       CAST(quantile_disc(t, 0.5) AS INTEGER) AS median_days, CAST(max(t) AS INTEGER) AS max_days
FROM (SELECT *, arrival_date - shipment_date AS t FROM datamart
      WHERE shipment_date IS NOT NULL AND arrival_date IS NOT NULL)
GROUP BY 1, 2
"""

LATE_ARRIVAL_RATE_SQL = DATAMART_CTE + """
SELECT operator, CAST(date_trunc('month', shipment_date) AS DATE) AS month, count(*) AS arrivals,
       count(*) FILTER (WHERE arrival_date > estimated_arrival_date) AS late,
       count(*) FILTER (WHERE arrival_date > estimated_arrival_date) / count(*) AS late_share
FROM datamart WHERE estimated_arrival_date IS NOT NULL AND arrival_date IS NOT NULL
GROUP BY 1, 2
"""

RELEASE_DELAY_BY_STATION_SQL = DATAMART_CTE + """
SELECT destination_station_rus_code, count(*) AS shipments, avg(d) AS mean_delay,
       CAST(max(d) AS INTEGER) AS max_delay, count(*) FILTER (WHERE d > 3) AS over_3
FROM (SELECT *, release_date - arrival_date AS d FROM datamart
      WHERE arrival_date IS NOT NULL AND release_date IS NOT NULL AND destination_station_rus_code IS NOT NULL)
GROUP BY 1
"""

WAGON_TURNAROUND_SQL = """
WITH d AS (SELECT DISTINCT wagon_number, shipment_date FROM shipment_fact
           WHERE wagon_number IS NOT NULL AND shipment_date IS NOT NULL),
g AS (SELECT wagon_number, shipment_date,
             shipment_date - lag(shipment_date) OVER (PARTITION BY wagon_number ORDER BY shipment_date) AS gap FROM d),
per AS (SELECT wagon_number, count(*) AS loading_days, avg(gap) AS mean_gap, CAST(max(gap) AS INTEGER) AS max_gap,
               min(shipment_date) AS first_date, max(shipment_date) AS last_date FROM g GROUP BY 1),
n AS (SELECT wagon_number, count(*) AS shipments FROM shipment_fact WHERE wagon_number IS NOT NULL GROUP BY 1)
SELECT n.wagon_number, n.shipments, coalesce(per.loading_days, 0) AS loading_days, per.mean_gap, per.max_gap,
       per.first_date, per.last_date
FROM n LEFT JOIN per USING (wagon_number)
"""

MONTH_OVER_MONTH_GROWTH_SQL = DATAMART_CTE + """
, m AS (SELECT departure_country, CAST(date_trunc('month', shipment_date) AS DATE) AS month,
               CAST(coalesce(sum(volume), 0) AS DECIMAL(20,2)) AS volume
        FROM datamart WHERE departure_country IS NOT NULL AND shipment_date IS NOT NULL GROUP BY 1, 2)
SELECT a.departure_country, a.month, a.volume, b.volume AS prev_volume,
       CASE WHEN b.volume <> 0 THEN CAST(a.volume AS DOUBLE) / CAST(b.volume AS DOUBLE) - 1 END AS growth
FROM m a LEFT JOIN m b ON a.departure_country = b.departure_country AND b.month = a.month - INTERVAL 1 MONTH
"""

TARIFF_PER_WAGON_KM_SQL = DATAMART_CTE + """
SELECT cargo_class, transport_type, count(*) AS shipments, CAST(sum(tariff) AS BIGINT) AS tariff,
       CAST(sum(wagon_km) AS BIGINT) AS wagon_km, sum(tariff) / sum(wagon_km) AS tariff_per_km
FROM datamart WHERE tariff IS NOT NULL AND wagon_km > 0 GROUP BY 1, 2
"""

TRANSPORT_TYPE_SHARE_SQL = DATAMART_CTE + """
SELECT month, transport_type, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY month) <> 0
            THEN CAST(volume AS DOUBLE) / CAST(sum(volume) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM (SELECT CAST(date_trunc('month', shipment_date) AS DATE) AS month, transport_type,
             CAST(coalesce(sum(volume), 0) AS DECIMAL(20,2)) AS volume
      FROM datamart WHERE shipment_date IS NOT NULL GROUP BY 1, 2)
"""

TOP_CARGO_PER_REGION_SQL = DATAMART_CTE + """
SELECT departure_region, CAST(rank AS INTEGER) AS rank, cargo_code, volume, shipments
FROM (SELECT *, row_number() OVER (PARTITION BY departure_region ORDER BY volume DESC, cargo_code) AS rank
      FROM (SELECT departure_region, cargo_code, CAST(coalesce(sum(volume), 0) AS DECIMAL(20,2)) AS volume,
                   count(*) AS shipments
            FROM datamart WHERE departure_region IS NOT NULL AND cargo_code IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

OPERATOR_MARKET_SHARE_SQL = DATAMART_CTE + """
SELECT year, operator, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY year) <> 0
            THEN CAST(volume AS DOUBLE) / CAST(sum(volume) OVER (PARTITION BY year) AS DOUBLE) END AS share,
       CAST(row_number() OVER (PARTITION BY year ORDER BY volume DESC, operator ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT CAST(year(shipment_date) AS INTEGER) AS year, operator,
             CAST(coalesce(sum(volume), 0) AS DECIMAL(20,2)) AS volume
      FROM datamart WHERE shipment_date IS NOT NULL GROUP BY 1, 2)
"""

SENDER_RUNNING_VOLUME_SQL = """
SELECT sender_id, month, volume, shipments,
       CAST(sum(volume) OVER (PARTITION BY sender_id, year(month) ORDER BY month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS ytd_volume
FROM (SELECT sender_id, CAST(date_trunc('month', shipment_date) AS DATE) AS month,
             CAST(coalesce(sum(volume), 0) AS DECIMAL(20,2)) AS volume, count(*) AS shipments
      FROM shipment_fact WHERE sender_id IS NOT NULL AND shipment_date IS NOT NULL GROUP BY 1, 2)
"""

OWNER_FLEET_USAGE_SQL = DATAMART_CTE + """
SELECT *, CASE WHEN wagons > 0 THEN wagon_km / wagons END AS km_per_wagon
FROM (SELECT CAST(year(shipment_date) AS INTEGER) AS year, wagon_owner, count(*) AS shipments,
             count(DISTINCT wagon_number) AS wagons, CAST(sum(wagon_km) AS BIGINT) AS wagon_km
      FROM datamart WHERE shipment_date IS NOT NULL GROUP BY 1, 2)
"""

CHECK_FACT_REFERENCES_SQL = """
SELECT shipment_id, 'cargo_id' AS column_name, cargo_id AS missing_id FROM shipment_fact
WHERE cargo_id IS NOT NULL AND cargo_id NOT IN (SELECT cargo_id FROM cargo_dim)
UNION ALL
SELECT shipment_id, 'sender_id', sender_id FROM shipment_fact
WHERE sender_id IS NOT NULL AND sender_id NOT IN (SELECT sender_id FROM sender_dim)
UNION ALL
SELECT shipment_id, 'wagon_id', wagon_id FROM shipment_fact
WHERE wagon_id IS NOT NULL AND wagon_id NOT IN (SELECT wagon_id FROM wagon_dim)
UNION ALL
SELECT shipment_id, 'consignee_id', consignee_id FROM shipment_fact
WHERE consignee_id IS NOT NULL AND consignee_id NOT IN (SELECT consignee_id FROM consignee_dim)
"""

LOADABLE_FILES_SQL = """
SELECT file_id, path, file_name, suffix, size_bytes,
       row_number() OVER (ORDER BY dropped_at, path) AS load_rank
FROM freight_files
WHERE path = '/data/incoming/' || file_name AND suffix IN ('.xlsb', '.xlsx', '.xls', '.csv')
"""

SKIP_DECISIONS_SQL = """
SELECT file_id, file_name,
       CASE WHEN content_digest IN (SELECT message_id FROM seen_files) THEN 'skip_seen'
            WHEN row_number() OVER (PARTITION BY content_digest ORDER BY dropped_at, path) > 1 THEN 'skip_copy'
            ELSE 'load' END AS action
FROM freight_files
WHERE path = '/data/incoming/' || file_name AND suffix IN ('.xlsb', '.xlsx', '.xls', '.csv')
"""

WAGONS_EN_ROUTE_SQL = DATAMART_CTE + """
SELECT d.day, count(DISTINCT CASE WHEN arrival_date > d.day THEN wagon_number END) AS wagons,
       CAST(coalesce(sum(CASE WHEN arrival_date > d.day THEN volume END), 0) AS DECIMAL(20,2)) AS volume,
       count(*) FILTER (arrival_date IS NULL) AS open_shipments
FROM (SELECT CAST(unnest(generate_series(min(shipment_date), max(shipment_date), INTERVAL 1 DAY)) AS DATE) AS day FROM datamart) d
JOIN datamart ON shipment_date <= d.day
GROUP BY d.day
"""

OVERLAPPING_WAGON_TRIPS_SQL = """
SELECT f.shipment_id, f.wagon_number, f.shipment_date, f.arrival_date,
       min(n.shipment_date) AS next_loading, count(DISTINCT n.shipment_date) AS loadings
FROM (SELECT *, row_number() OVER () AS line FROM shipment_fact) f
JOIN shipment_fact n ON n.wagon_number = f.wagon_number
 AND n.shipment_date > f.shipment_date AND n.shipment_date < f.arrival_date
GROUP BY f.line, f.shipment_id, f.wagon_number, f.shipment_date, f.arrival_date
"""

EMPTY_WAGON_RUNS_SQL = DATAMART_CTE + """,
trips AS (
  SELECT DISTINCT wagon_number, shipment_date, departure_station_rus_code AS start, destination_station_rus_code AS goal
  FROM datamart WHERE wagon_number IS NOT NULL AND shipment_date IS NOT NULL)
SELECT from_station, to_station, count(*) AS runs, count(DISTINCT wagon_number) AS wagons
FROM (SELECT wagon_number, start AS to_station, lag(goal) OVER (
        PARTITION BY wagon_number ORDER BY shipment_date, start NULLS LAST, goal NULLS LAST) AS from_station FROM trips)
WHERE from_station <> to_station GROUP BY 1, 2
"""


def _surviving_ids(table: str, id_col: str, key: str) -> str:
    """Each dimension id next to the id of the row that stays for its key."""
    return f"""
SELECT {id_col} AS old, first_value({id_col}) OVER (
    PARTITION BY {key} ORDER BY load_dttm DESC NULLS LAST, {id_col}) AS kept FROM {table}"""


REPAIRED_FACT_SQL = f"""
WITH w AS ({_surviving_ids("wagon_dim", "wagon_id", "wagon_type, wagon_owner, renter, operator")}),
s AS ({_surviving_ids("sender_dim", "sender_id", "departure_country, sender, sender_okpo, payer, departure_station_rus, departure_station_sng")}),
c AS ({_surviving_ids("consignee_dim", "consignee_id", "destination_country, receiver, receiver_okpo, destination_station_rus, destination_station_sng")}),
g AS ({_surviving_ids("cargo_dim", "cargo_id", "cargo_code, CASE WHEN cargo_code IS NULL THEN cargo_id END")})
SELECT shipment_id, shipment_date, wagon_number, container_number, document_number, shipment_category, cargo_class,
       estimated_arrival_date, arrival_date, release_date, transport_type, coalesce(g.kept, cargo_id) AS cargo_id,
       coalesce(s.kept, sender_id) AS sender_id, coalesce(w.kept, wagon_id) AS wagon_id,
       coalesce(c.kept, consignee_id) AS consignee_id, wagon_km, volume, tariff, load_dttm, source_file_name
FROM shipment_fact LEFT JOIN g ON g.old = cargo_id LEFT JOIN s ON s.old = sender_id
LEFT JOIN w ON w.old = wagon_id LEFT JOIN c ON c.old = consignee_id
QUALIFY row_number() OVER (PARTITION BY shipment_date, wagon_number, container_number, document_number, volume, tariff
                           ORDER BY load_dttm DESC NULLS LAST, shipment_id) = 1
"""

EXPECTED = {
    "wagons_en_route": WAGONS_EN_ROUTE_SQL,
    "overlapping_wagon_trips": OVERLAPPING_WAGON_TRIPS_SQL,
    "empty_wagon_runs": EMPTY_WAGON_RUNS_SQL,
    "star_join_rebuild": STAR_JOIN_REBUILD_SQL,
    "traffic_over_time": MONTHLY_TRAFFIC_SQL,
    "cargo_breakdown": CARGO_BREAKDOWN_SQL,
    "top_sending_countries": TOP_SENDING_COUNTRIES_SQL,
    "top_receiving_countries": TOP_RECEIVING_COUNTRIES_SQL,
    "filtered_report": FILTERED_MONTHLY_TRAFFIC_SQL,
    "drill_down": ORIGIN_DRILL_DOWN_SQL,
    "country_flow_matrix": COUNTRY_FLOW_MATRIX_SQL,
    "station_corridor_volume": STATION_CORRIDOR_VOLUME_SQL,
    "transit_time_stats": TRANSIT_TIME_STATS_SQL,
    "late_arrival_rate": LATE_ARRIVAL_RATE_SQL,
    "release_delay_by_station": RELEASE_DELAY_BY_STATION_SQL,
    "wagon_turnaround": WAGON_TURNAROUND_SQL,
    "month_over_month_growth": MONTH_OVER_MONTH_GROWTH_SQL,
    "tariff_per_wagon_km": TARIFF_PER_WAGON_KM_SQL,
    "transport_type_share": TRANSPORT_TYPE_SHARE_SQL,
    "top_cargo_per_region": TOP_CARGO_PER_REGION_SQL,
    "operator_market_share": OPERATOR_MARKET_SHARE_SQL,
    "sender_running_volume": SENDER_RUNNING_VOLUME_SQL,
    "owner_fleet_usage": OWNER_FLEET_USAGE_SQL,
    "check_fact_references": CHECK_FACT_REFERENCES_SQL,
    "discover_drop_files": LOADABLE_FILES_SQL,
    "skip_processed_files": SKIP_DECISIONS_SQL,
}
