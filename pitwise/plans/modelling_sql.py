"""Reference SQL (DuckDB dialect) of the split, sampling and level jobs, used by the tests."""

from pitwise.plans.call_features_sql import BUILD_CALL_FEATURES_SQL

# Model rows: complete, labelled feature rows, in the seeded hash order.
_ORDERED_MODEL_ROWS = f"""
m AS (
  SELECT * FROM ({BUILD_CALL_FEATURES_SQL})
  WHERE core_topic IS NOT NULL AND cancel_start IS NOT NULL AND status_request_start IS NOT NULL
    AND call_source IS NOT NULL AND is_cancelled IS NOT NULL AND call_start_day IS NOT NULL
    AND age_of_reservation IS NOT NULL AND distance_to_checkin IS NOT NULL
),
o AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(call_id AS VARCHAR)), call_id) AS r, count(*) OVER () AS n FROM m),
c AS (SELECT *, CAST(round_even(0.6 * n, 0) AS BIGINT) AS n_train FROM o),
s AS (
  SELECT *, CASE WHEN r <= n_train THEN 'train'
                 WHEN r <= n_train + CAST(round_even(0.75 * (n - n_train), 0) AS BIGINT) THEN 'test'
                 ELSE 'validate' END AS split
  FROM c
)
"""

SPLIT_MODEL_ROWS_SQL = f"WITH {_ORDERED_MODEL_ROWS} SELECT call_id, split FROM s"

SPLIT_SUMMARY_SQL = f"""
WITH {_ORDERED_MODEL_ROWS}
SELECT split, count(*) AS rows, count(*) FILTER (WHERE core_topic = 1) AS positives FROM s GROUP BY split
"""

SAMPLE_CALLS_FRACTION_SQL = f"""
WITH f AS ({BUILD_CALL_FEATURES_SQL}),
o AS (SELECT call_id, row_number() OVER (ORDER BY md5('42:' || CAST(call_id AS VARCHAR)), call_id) AS r,
      count(*) OVER () AS n FROM f)
SELECT call_id FROM o WHERE r <= CAST(round_even(0.6 * n, 0) AS BIGINT)
"""

_LONG_LEVELS = """
lv AS (
  SELECT 'cancel_start' AS predictor, CAST(cancel_start AS VARCHAR) AS level, cancel_start AS i, NULL AS t, * FROM s
  UNION ALL SELECT 'status_request_start', CAST(status_request_start AS VARCHAR), status_request_start, NULL, * FROM s
  UNION ALL SELECT 'call_source', call_source, NULL, call_source, * FROM s
  UNION ALL SELECT 'is_cancelled', CAST(is_cancelled AS VARCHAR), is_cancelled, NULL, * FROM s
  UNION ALL SELECT 'call_start_day', call_start_day,
    list_position(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'], call_start_day), NULL, * FROM s
)
"""

CATEGORY_LEVELS_SQL = f"""
WITH {_ORDERED_MODEL_ROWS}, {_LONG_LEVELS},
d AS (SELECT DISTINCT predictor, level, i, t FROM lv)
SELECT predictor,
  CAST(row_number() OVER (PARTITION BY predictor ORDER BY i, t) - 1 AS INTEGER) AS position, level
FROM d
"""

LEVEL_LABEL_RATES_SQL = f"""
WITH {_ORDERED_MODEL_ROWS}, {_LONG_LEVELS}
SELECT predictor, level, count(*) AS rows, count(*) FILTER (WHERE core_topic = 1) AS positives,
  count(*) FILTER (WHERE core_topic = 1) / count(*) AS rate
FROM lv WHERE split = 'train' GROUP BY predictor, level
"""

WHOLE_RESERVATION_SPLIT_SQL = f"""
WITH {_ORDERED_MODEL_ROWS},
g AS (
  SELECT s.call_id, c.reservation_id, s.n, s.n_train, CAST(round_even(0.75 * (s.n - s.n_train), 0) AS BIGINT) AS n_test,
    '42:' || coalesce('r' || CAST(c.reservation_id AS VARCHAR), 'c' || CAST(s.call_id AS VARCHAR)) AS grp
  FROM s JOIN (SELECT call_id, arg_max(struct_pack(r := reservation_id), ingested_at).r AS reservation_id FROM support_calls GROUP BY call_id) c USING (call_id)
),
b AS (SELECT grp, sum(count(*)) OVER (ORDER BY md5(grp)) - count(*) AS before FROM g GROUP BY grp)
SELECT call_id, reservation_id,
  CASE WHEN before < n_train THEN 'train' WHEN before < n_train + n_test THEN 'test' ELSE 'validate' END AS split
FROM g JOIN b USING (grp)
"""
