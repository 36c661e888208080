"""Reference SQL (DuckDB dialect) of the call histories, used by the tests.

It pairs each call with every record version that held when the call started.
"""

from pitwise.plans.call_features_sql import PARSED_CALLS_SQL, _ams, _wall

_VERSIONS_AND_CALLS = f"""
WITH asked AS (SELECT call_id, reservation_id, hotel_id, start_s FROM ({PARSED_CALLS_SQL}) WHERE NOT is_bad),
records AS (SELECT DISTINCT call_id, ingested_at, reservation_id, hotel_id, core_topic, call_start_time FROM support_calls),
versions AS (
  SELECT * EXCLUDE (w), {_ams('w')} AS version_start_s FROM (
    SELECT *, {_wall('call_start_time')} AS w, epoch_us(ingested_at) / 1e6 AS since,
      lead(epoch_us(ingested_at) / 1e6) OVER (PARTITION BY call_id ORDER BY ingested_at) AS until
    FROM records)
)
"""
_HELD = "v.call_id <> a.call_id AND v.since <= a.start_s AND (v.until IS NULL OR v.until > a.start_s)"

PRIOR_CALL_FEATURES_SQL = f"""
{_VERSIONS_AND_CALLS}
SELECT a.call_id, count(v.call_id) AS prior_calls, count(*) FILTER (v.core_topic = 1) AS prior_core_topics,
  any_value(a.start_s) - max(v.version_start_s) FILTER (v.version_start_s <= a.start_s) AS seconds_since_previous_call
FROM asked a LEFT JOIN versions v ON v.reservation_id = a.reservation_id AND {_HELD}
GROUP BY a.call_id
"""

HOTEL_HISTORY_FEATURES_SQL = f"""
{_VERSIONS_AND_CALLS},
own AS (
  SELECT a.call_id, a.start_s, count(v.call_id) AS calls, count(v.core_topic) AS labelled, count(*) FILTER (v.core_topic = 1) AS core_topics
  FROM asked a LEFT JOIN versions v ON v.hotel_id = a.hotel_id AND {_HELD}
  GROUP BY ALL
),
overall AS (
  SELECT a.call_id, avg(CAST(v.core_topic = 1 AS INTEGER)) AS rate
  FROM own a JOIN versions v ON a.labelled = 0 AND {_HELD}
  GROUP BY a.call_id
)
SELECT call_id, calls AS hotel_calls, labelled AS hotel_labelled, core_topics AS hotel_core_topics,
  CASE WHEN labelled > 0 THEN core_topics / labelled ELSE rate END AS hotel_core_topic_rate
FROM own LEFT JOIN overall USING (call_id)
"""
