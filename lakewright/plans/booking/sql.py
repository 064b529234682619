"""DuckDB reference queries that tests compare the booking jobs against. They are not optimized for scale."""

CURATED_CTES = """
requests AS (
    SELECT * FROM booking_requests
    WHERE id_request IS NOT NULL AND request_date IS NOT NULL AND length(pos) <= 6 AND seats >= 0),
movements AS (
    SELECT * FROM booking_movements
    WHERE id_request IS NOT NULL AND id_request_movement IS NOT NULL AND movement_date IS NOT NULL),
ports AS (
    SELECT * FROM airports
    WHERE iata IS NOT NULL AND icao IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL)
"""

EXPORTED_RECORDS = r"""
export_lines AS (
    SELECT file_name, feed, unnest(list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '')[2:]) AS line
    FROM inbox_files WHERE feed IN ('booking_request', 'booking_movement', 'airport')),
exported AS (
    SELECT file_name, feed, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"\\]|\\.)*"')
                       THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE f END) AS f
    FROM export_lines)
"""

# Accepted string formats per SQL type. A matching value must also be valid and in range to be cast.
TYPE_PATTERNS = {
    "BIGINT": "[+-]?[0-9]+",
    "INTEGER": "[+-]?[0-9]+",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "TIMESTAMP": "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "BOOLEAN": "(?i)true|false",
}


def cast_field_sql(expr: str, sql_type: str) -> str:
    """Return SQL that casts a raw CSV field to ``sql_type``, yielding NULL if it is empty or invalid."""
    if sql_type == "VARCHAR":
        return f"nullif({expr}, '')"
    return f"CASE WHEN regexp_full_match({expr}, '{TYPE_PATTERNS[sql_type]}') THEN try_cast({expr} AS {sql_type}) END"


GROUP_BOOKINGS = f"""
WITH {CURATED_CTES}
SELECT id_request, office_type, o.iata AS iata_code_origin, d.iata AS iata_code_destination,
       o.name AS airport_name_origin, d.name AS airport_name_destination, seats, booking, request_status,
       request_date, id_request_movement, movement_date, movement, comments, movement_error_flag
FROM requests JOIN movements USING (id_request)
JOIN ports o ON o.iata = airport_origin JOIN ports d ON d.iata = airport_destination
"""

GROUP_BOOKINGS_BY_LOAD = f"""
SELECT *, CASE WHEN request_date < '2024-10-01' AND movement_date < '2024-10-01' THEN 1 ELSE 2 END AS load_no
FROM ({GROUP_BOOKINGS})
"""

CURRENT_REQUESTS = f"""
WITH {CURATED_CTES}
SELECT * FROM requests
QUALIFY row_number() OVER (
    PARTITION BY id_request
    ORDER BY sent_date DESC NULLS LAST, pos DESC, office_type DESC NULLS LAST, airport_origin DESC NULLS LAST,
             airport_destination DESC NULLS LAST, flight_date DESC NULLS LAST, seats DESC, booking DESC NULLS LAST,
             request_status DESC NULLS LAST, request_date DESC) = 1
"""

REJECTED_REQUESTS = """
SELECT * EXCLUDE (broken), broken[1] AS failed_rule, len(broken)::INTEGER AS rules_failed
FROM (
    SELECT *, list_filter([
        CASE WHEN id_request IS NULL THEN 'id_request_required' END,
        CASE WHEN request_date IS NULL THEN 'request_date_required' END,
        CASE WHEN pos IS NULL OR length(pos) > 6 THEN 'pos_length' END,
        CASE WHEN seats IS NULL OR seats < 0 THEN 'seats_not_negative' END], lambda r: r IS NOT NULL) AS broken
    FROM booking_requests)
WHERE len(broken) > 0
"""

EXPORT_DAMAGE = f"""
WITH {EXPORTED_RECORDS},
declared AS (
    SELECT rtrim(table_name, 's') AS feed, column_name, ordinal_position AS field_no, data_type
    FROM information_schema.columns WHERE table_name IN ('booking_requests', 'booking_movements', 'airports')),
fields AS (
    SELECT file_name, column_name, feed, f, f[field_no] AS text, max(field_no) OVER (PARTITION BY feed) AS width,
           CASE data_type {" ".join(f"WHEN '{dtype}' THEN {cast_field_sql('text', dtype)} IS NOT NULL" for dtype in TYPE_PATTERNS)}
                ELSE true END AS converts
    FROM inbox_files JOIN declared USING (feed) LEFT JOIN exported USING (file_name, feed))
SELECT file_name, column_name, feed,
       count(*) FILTER (f IS NOT NULL AND text IS NULL) AS missing, count(*) FILTER (text = '') AS empty,
       count(*) FILTER (text <> '' AND NOT converts) AS unreadable,
       count(*) FILTER (text <> '' AND converts) AS readable,
       count(*) FILTER (len(f) > width) AS long_records
FROM fields GROUP BY ALL
"""

RULE_LOSSES = """
WITH results AS (
    SELECT 'request' AS dataset, [id_request IS NOT NULL, request_date IS NOT NULL,
           coalesce(length(pos) <= 6, false), coalesce(seats >= 0, false)] AS passed FROM booking_requests
    UNION ALL SELECT 'movement', [id_request IS NOT NULL, id_request_movement IS NOT NULL, movement_date IS NOT NULL]
    FROM booking_movements
    UNION ALL SELECT 'airport', [iata IS NOT NULL, icao IS NOT NULL, name IS NOT NULL, country IS NOT NULL]
    FROM airports),
rules AS (
    SELECT dataset, generate_subscripts(names, 1)::INTEGER AS rule_no, unnest(names) AS column_name
    FROM (VALUES ('request', ['id_request', 'request_date', 'pos', 'seats']),
                 ('movement', ['id_request', 'id_request_movement', 'movement_date']),
                 ('airport', ['iata', 'icao', 'name', 'country'])) t(dataset, names))
SELECT dataset, rule_no, column_name, count(passed) AS rows_total,
       count(*) FILTER (NOT passed[rule_no]) AS rows_failing,
       count(*) FILTER (list_position(passed, false) = rule_no) AS rows_failing_first,
       count(*) FILTER (NOT list_contains(passed[:rule_no], false)) AS rows_remaining
FROM rules LEFT JOIN results USING (dataset) GROUP BY ALL
"""

JOIN_LOSSES = f"""
WITH {CURATED_CTES},
trips AS (SELECT id_request, airport_origin, airport_destination, count(*) AS request_rows FROM requests GROUP BY ALL),
counted AS (
    SELECT *, (SELECT count(*) FROM movements m WHERE m.id_request = t.id_request) AS movements,
           (SELECT count(*) FROM ports WHERE iata = airport_origin) AS origin_matches,
           (SELECT count(*) FROM ports WHERE iata = airport_destination) AS destination_matches
    FROM trips t)
SELECT *, request_rows * movements * origin_matches * destination_matches AS output_rows,
       CASE WHEN movements = 0 THEN 'no_movement' WHEN origin_matches = 0 THEN 'unknown_origin'
            WHEN destination_matches = 0 THEN 'unknown_destination' WHEN request_rows > 1 THEN 'repeated_request'
            WHEN origin_matches > 1 OR destination_matches > 1 THEN 'repeated_airport' END AS finding
FROM counted WHERE finding IS NOT NULL
"""

ORPHAN_MOVEMENTS = f"""
WITH {CURATED_CTES}
SELECT id_request,
       CASE WHEN id_request IN (SELECT id_request FROM booking_requests) THEN 'request_rejected'
            ELSE 'request_missing' END AS cause,
       count(*) AS movements, count(*) FILTER (movement_error_flag) AS errors,
       min(movement_date) AS first_movement, max(movement_date) AS last_movement
FROM movements WHERE id_request NOT IN (SELECT id_request FROM requests) GROUP BY id_request
"""

DUPLICATE_KEYS = """
WITH keyed AS (
    SELECT 'request' AS dataset, id_request::VARCHAR AS key_value, to_json(t)::VARCHAR AS whole FROM booking_requests t
    UNION ALL SELECT 'movement', id_request_movement::VARCHAR, to_json(t)::VARCHAR FROM booking_movements t
    UNION ALL SELECT 'airport', iata, to_json(t)::VARCHAR FROM airports t)
SELECT dataset, key_value, count(*) AS row_count, count(DISTINCT whole) AS versions, versions > 1 AS conflicting
FROM keyed WHERE key_value IS NOT NULL GROUP BY dataset, key_value HAVING count(*) > 1
"""

ROUTE_DEMAND = f"""
WITH {CURATED_CTES},
per_request AS (
    SELECT date_trunc('month', flight_date)::DATE AS flight_month, airport_origin, airport_destination, id_request,
           max(seats) AS asked, max(seats) FILTER (request_status = 'CONFIRMED') AS confirmed
    FROM requests WHERE flight_date IS NOT NULL AND airport_origin IS NOT NULL AND airport_destination IS NOT NULL
    GROUP BY ALL)
SELECT flight_month, airport_origin, airport_destination, count(*) AS requests, sum(asked)::BIGINT AS seats_requested,
       count(confirmed) AS confirmed_requests, coalesce(sum(confirmed), 0)::BIGINT AS seats_confirmed,
       count(confirmed) / count(*) AS confirmation_rate
FROM per_request GROUP BY ALL
"""

COUNTRY_FLOWS = f"""
WITH {CURATED_CTES},
per_request AS (
    SELECT o.country AS origin_country, d.country AS destination_country, id_request, max(seats) AS asked
    FROM requests JOIN ports o ON o.iata = airport_origin JOIN ports d ON d.iata = airport_destination GROUP BY ALL)
SELECT origin_country, destination_country, count(*) AS requests, sum(asked)::BIGINT AS seats,
       sum(asked) / nullif(sum(sum(asked)) OVER (PARTITION BY origin_country), 0) AS share_of_origin
FROM per_request GROUP BY origin_country, destination_country
"""

MOVEMENT_TRANSITIONS = f"""
WITH {CURATED_CTES},
steps AS (
    SELECT DISTINCT id_request, movement_date, id_request_movement, movement FROM movements WHERE movement IS NOT NULL),
moves AS (
    SELECT id_request, lag(movement) OVER w AS from_movement, movement AS to_movement,
           date_diff('microsecond', lag(movement_date) OVER w, movement_date) / 1e6 AS seconds
    FROM steps WINDOW w AS (PARTITION BY id_request ORDER BY movement_date, id_request_movement, movement))
SELECT from_movement, to_movement, count(*) AS transitions, count(DISTINCT id_request) AS requests,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_movement) AS share
FROM moves WHERE from_movement IS NOT NULL GROUP BY from_movement, to_movement
"""

ERROR_BURSTS = f"""
WITH {CURATED_CTES},
steps AS (
    SELECT id_request, movement_date, id_request_movement, coalesce(bool_or(movement_error_flag), false) AS failed
    FROM movements GROUP BY ALL),
runs AS (
    SELECT *, count(*) FILTER (NOT failed) OVER w AS run, lead(movement_date) OVER w AS next_date,
           row_number() OVER w AS n
    FROM steps WINDOW w AS (PARTITION BY id_request ORDER BY movement_date, id_request_movement))
SELECT id_request, min(movement_date) AS started_at, first(id_request_movement ORDER BY n) AS first_movement_id,
       max(movement_date) AS ended_at, count(*) AS failures, last(next_date ORDER BY n) AS recovered_at
FROM runs WHERE failed GROUP BY id_request, run HAVING count(*) >= 3
"""

RESPONSE_TIMES = f"""
WITH {CURATED_CTES},
waits AS (
    SELECT *, date_diff('microsecond', request_date, (
        SELECT min(movement_date) FROM movements m
        WHERE m.id_request = c.id_request AND movement = 'QUOTED' AND movement_date >= request_date)) / 1e6 AS wait
    FROM (SELECT DISTINCT id_request, office_type, request_date FROM requests) c)
SELECT date_trunc('month', request_date)::DATE AS request_month, office_type, count(*) AS cases, count(wait) AS quoted,
       count(*) FILTER (wait <= 86400) AS quoted_within_day,
       quantile_cont(wait, 0.5) AS median_seconds, quantile_cont(wait, 0.9) AS p90_seconds
FROM waits GROUP BY ALL
"""

DAILY_BACKLOG = f"""
WITH {CURATED_CTES},
openings AS (
    SELECT id_request, min(request_date) AS opened_at, min(office_type) AS office_type FROM requests GROUP BY ALL),
changes AS (
    SELECT office_type, opened_at::DATE AS backlog_date, 1 AS change FROM openings
    UNION ALL
    SELECT office_type, min(movement_date)::DATE, -1 FROM openings JOIN movements USING (id_request)
    WHERE movement IN ('CONFIRMED', 'REJECTED', 'CANCELLED', 'EXPIRED') AND movement_date >= opened_at
    GROUP BY id_request, office_type)
SELECT office_type, backlog_date, count(*) FILTER (change > 0) AS opened, count(*) FILTER (change < 0) AS closed,
       (sum(sum(change)) OVER (PARTITION BY office_type ORDER BY backlog_date))::BIGINT AS open_at_end
FROM changes GROUP BY office_type, backlog_date
"""

LINKED_REQUESTS = f"""
WITH RECURSIVE {CURATED_CTES},
links AS (SELECT DISTINCT id_request, booking FROM requests WHERE booking <> ''),
reach(id_request, other) AS (
    SELECT id_request, id_request FROM requests
    UNION
    SELECT r.id_request, b.id_request FROM reach r JOIN links a ON a.id_request = r.other JOIN links b USING (booking))
SELECT r.id_request, min(other) AS party_id, count(DISTINCT other) AS party_requests,
       count(DISTINCT booking) AS party_bookings
FROM reach r LEFT JOIN links l ON l.id_request = r.other GROUP BY ALL
"""

FEWEST_LEGS = f"""
WITH RECURSIVE {CURATED_CTES},
routes AS (
    SELECT DISTINCT airport_origin AS a, airport_destination AS b FROM requests
    WHERE request_status = 'CONFIRMED' AND airport_origin <> airport_destination
      AND airport_origin IN (SELECT iata FROM ports) AND airport_destination IN (SELECT iata FROM ports)),
chains(origin, destination, legs, first_stop) USING KEY (origin, destination) AS (
    SELECT a, b, 1, b FROM routes
    UNION ALL
    SELECT c.origin, b, min(c.legs) + 1, min(c.first_stop) FROM chains c JOIN routes ON a = c.destination
    ANTI JOIN recurring.chains known ON known.origin = c.origin AND known.destination = b
    WHERE b <> c.origin GROUP BY c.origin, b)
SELECT * FROM chains
"""

RECONCILIATION = f"""
WITH {CURATED_CTES},
functional AS ({GROUP_BOOKINGS}),
marks AS (
    SELECT movement_date, CASE
        WHEN id_request IS NULL OR id_request_movement IS NULL OR movement_date IS NULL THEN 'rejected'
        WHEN id_request NOT IN (SELECT id_request FROM requests) THEN 'without_request'
        WHEN id_request NOT IN (SELECT id_request FROM functional) THEN 'without_airport' ELSE 'kept' END AS mark
    FROM booking_movements
    UNION ALL SELECT movement_date, 'written' FROM functional)
SELECT date_trunc('month', movement_date)::DATE AS movement_month, count(*) FILTER (mark <> 'written') AS landed,
       count(*) FILTER (mark = 'rejected') AS rejected, count(*) FILTER (mark = 'without_request') AS without_request,
       count(*) FILTER (mark = 'without_airport') AS without_airport,
       count(*) FILTER (mark = 'written') - count(*) FILTER (mark = 'kept') AS extra_copies,
       count(*) FILTER (mark = 'written') AS written, true AS balanced
FROM marks GROUP BY movement_month
"""

CURATED_AIRPORT_FILE = """
SELECT *, 1::BIGINT AS data_files FROM airports WHERE iata NOTNULL AND icao NOTNULL AND name NOTNULL AND country NOTNULL
"""
