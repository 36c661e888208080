"""Reference SQL (DuckDB dialect) of the call-feature jobs, used by the tests.

The tables are views named ``support_calls`` and ``hotels``.  DuckDB reads a
wall clock in a repeated hour as the later instant, so Amsterdam texts take
the earlier of the instants of ``w`` and ``w - 1 hour`` (+1 hour); Amsterdam
shifts by exactly one hour, which makes that the earlier reading.
"""

# Current record per call: the latest ingested_at (ties are identical rows).
CURRENT_CALLS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY ingested_at DESC) AS rn
  FROM support_calls
) WHERE rn = 1
"""

_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _wall(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), {_SHAPE}) "
        f"THEN try_strptime(trim({col}), '%Y-%m-%d %H:%M:%S') END"
    )


def _ams(w: str) -> str:
    return (
        f"CAST(least(epoch(timezone('Europe/Amsterdam', {w})), "
        f"epoch(timezone('Europe/Amsterdam', {w} - INTERVAL 1 HOUR)) + 3600) AS BIGINT)"
    )


# Parsed current records with epochs, validity and the known-at-call-start events.
PARSED_CALLS_SQL = f"""
WITH cur AS ({CURRENT_CALLS_SQL}),
w AS (
  SELECT cur.*,
    {_wall('call_start_time')} AS w_start,
    {_wall('reservation_created')} AS w_created,
    {_wall('reservation_cancelled')} AS w_cancelled,
    {_wall('ticket_created')} AS w_ticket,
    {_wall('checkin')} AS w_checkin,
    coalesce(trim(timezone_hotel) IN (SELECT name FROM pg_timezone_names()), false) AS zone_ok
  FROM cur
),
e AS (
  SELECT w.*,
    (call_start_time IS NOT NULL AND w_start IS NULL)
    OR (reservation_created IS NOT NULL AND w_created IS NULL)
    OR (reservation_cancelled IS NOT NULL AND w_cancelled IS NULL)
    OR (ticket_created IS NOT NULL AND w_ticket IS NULL)
    OR (checkin IS NOT NULL AND w_checkin IS NULL)
    OR NOT zone_ok AS is_bad,
    {_ams('w_start')} AS start_s,
    {_ams('w_created')} AS created_s,
    {_ams('w_cancelled')} AS cancelled_s,
    {_ams('w_ticket')} AS ticket_s,
    CASE WHEN zone_ok THEN CAST(epoch(timezone(trim(timezone_hotel), w_checkin)) AS BIGINT) END AS checkin_s
  FROM w
)
SELECT e.*,
  CASE WHEN cancelled_s <= start_s THEN cancelled_s END AS cancelled_known_s,
  CASE WHEN ticket_s <= start_s THEN ticket_s END AS ticket_known_s
FROM e
"""

BUILD_CALL_FEATURES_SQL = f"""
WITH p AS ({PARSED_CALLS_SQL})
SELECT call_id, core_topic, cancel_start, status_request_start,
  CAST(cancelled_known_s IS NOT NULL AS INTEGER) AS is_cancelled,
  call_source,
  strftime(w_start, '%a') AS call_start_day,
  start_s - created_s AS age_of_reservation,
  checkin_s - start_s AS distance_to_checkin
FROM p WHERE NOT is_bad
"""

BUILD_CALL_FEATURES_REFERENCE_SQL = f"""
WITH p AS ({PARSED_CALLS_SQL})
SELECT call_id, core_topic, cancel_start, status_request_start,
  CAST(cancelled_known_s IS NOT NULL AS INTEGER) AS is_cancelled,
  call_source,
  strftime(w_start, '%a') AS call_start_day,
  start_s - created_s AS age_of_reservation,
  checkin_s - start_s AS distance_to_checkin,
  CAST(core_topic = 1 AND ticket_known_s IS NOT NULL AS INTEGER) AS core_ticket_already_open
FROM p WHERE NOT is_bad
"""

PARSE_CALL_INSTANTS_SQL = f"""
WITH p AS ({PARSED_CALLS_SQL})
SELECT call_id, start_s AS call_start_epoch, created_s AS reservation_created_epoch,
  cancelled_s AS reservation_cancelled_epoch, ticket_s AS ticket_created_epoch,
  checkin_s AS checkin_epoch
FROM p WHERE NOT is_bad
"""

RELATIVE_CALL_TIMES_SQL = f"""
WITH p AS ({PARSED_CALLS_SQL})
SELECT call_id,
  start_s - ticket_known_s AS age_of_ticket,
  start_s - cancelled_known_s AS time_since_reservation_was_cancelled,
  start_s - created_s AS age_of_reservation,
  checkin_s - start_s AS distance_to_checkin
FROM p WHERE NOT is_bad
"""

POINT_IN_TIME_FLAGS_SQL = f"""
WITH p AS ({PARSED_CALLS_SQL})
SELECT call_id,
  CAST(cancelled_known_s IS NOT NULL AS INTEGER) AS is_cancelled,
  CAST(ticket_known_s IS NOT NULL AS INTEGER) AS ticket_open,
  CAST(core_topic = 1 AND ticket_known_s IS NOT NULL AS INTEGER) AS core_ticket_already_open
FROM p WHERE NOT is_bad
"""

QUARANTINE_BAD_CALLS_SQL = f"""
WITH p AS ({PARSED_CALLS_SQL})
SELECT call_id, ingested_at,
  list_filter([
    CASE WHEN call_start_time IS NOT NULL AND w_start IS NULL THEN 'call_start_time' END,
    CASE WHEN reservation_created IS NOT NULL AND w_created IS NULL THEN 'reservation_created' END,
    CASE WHEN reservation_cancelled IS NOT NULL AND w_cancelled IS NULL THEN 'reservation_cancelled' END,
    CASE WHEN ticket_created IS NOT NULL AND w_ticket IS NULL THEN 'ticket_created' END,
    CASE WHEN checkin IS NOT NULL AND w_checkin IS NULL THEN 'checkin' END,
    CASE WHEN NOT zone_ok THEN 'timezone_hotel' END
  ], lambda x: x IS NOT NULL) AS bad_columns
FROM p WHERE is_bad
"""

CURRENT_CALL_VERSIONS_SQL = CURRENT_CALLS_SQL

LOAD_SUPPORT_CALLS_SQL = "SELECT * FROM support_calls"

DROP_OUTCOME_COLUMNS_SQL = (
    "SELECT * EXCLUDE (touches_to_resolve, cancel_complete, status_request_complete) FROM support_calls"
)

LOCALIZE_CHECKINS_SQL = f"""
WITH r AS (SELECT DISTINCT call_id, ingested_at, checkin, timezone_hotel FROM support_calls),
w AS (
  SELECT call_id, ingested_at, {_wall('checkin')} AS w_checkin,
    coalesce(trim(timezone_hotel) IN (SELECT name FROM pg_timezone_names()), false) AS zone_ok,
    timezone_hotel
  FROM r
)
SELECT call_id, ingested_at,
  CASE WHEN zone_ok THEN CAST(epoch(timezone(trim(timezone_hotel), w_checkin)) AS BIGINT) END AS checkin_epoch
FROM w
"""

LABEL_CORRECTIONS_SQL = """
WITH r AS (SELECT DISTINCT call_id, ingested_at, core_topic FROM support_calls),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) AS up,
    row_number() OVER (PARTITION BY call_id ORDER BY ingested_at DESC) AS down
  FROM r
),
f AS (
  SELECT a.call_id, a.core_topic AS first_core_topic, b.core_topic AS current_core_topic,
    a.ingested_at AS first_ingested_at, b.ingested_at AS current_ingested_at
  FROM o a JOIN o b ON a.call_id = b.call_id AND a.up = 1 AND b.down = 1
)
SELECT * FROM f
WHERE first_ingested_at < current_ingested_at
  AND first_core_topic IS DISTINCT FROM current_core_topic
"""

HOTEL_ZONE_CHECK_SQL = f"""
WITH cur AS ({CURRENT_CALLS_SQL})
SELECT c.call_id, c.hotel_id, c.timezone_hotel AS call_zone, h.timezone_hotel AS hotel_zone,
  CASE WHEN c.timezone_hotel IS NULL OR trim(c.timezone_hotel) = '' THEN 'missing'
       WHEN h.hotel_id IS NULL THEN 'unknown_hotel'
       ELSE 'mismatch' END AS issue
FROM cur c LEFT JOIN hotels h ON c.hotel_id = h.hotel_id
WHERE c.timezone_hotel IS NULL OR trim(c.timezone_hotel) = '' OR h.hotel_id IS NULL
   OR trim(c.timezone_hotel) <> h.timezone_hotel
"""

WEEKDAY_LABEL_RATES_SQL = f"""
WITH f AS ({BUILD_CALL_FEATURES_SQL})
SELECT call_start_day,
  CAST(list_position(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'], call_start_day) AS INTEGER) AS day_order,
  count(*) AS calls,
  CAST(sum(CASE WHEN core_topic = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
  sum(CASE WHEN core_topic = 1 THEN 1 ELSE 0 END) / count(*) AS positive_rate
FROM f WHERE core_topic IS NOT NULL GROUP BY call_start_day
"""

HOTEL_CORE_TOPIC_RATES_SQL = f"""
WITH h AS (
  SELECT hotel_id, count(*) AS calls, count(core_topic) AS labelled,
    count(*) FILTER (WHERE core_topic = 1) AS positives
  FROM ({CURRENT_CALLS_SQL}) GROUP BY hotel_id
)
SELECT hotel_id,
  CAST(row_number() OVER (ORDER BY calls DESC, hotel_id) = 1 AS INTEGER) AS busiest,
  calls, labelled, positives,
  positives / nullif(labelled, 0) AS core_topic_rate,
  (sum(positives) OVER () - positives) / nullif(sum(labelled) OVER () - labelled, 0) AS rest_core_topic_rate
FROM h
"""
