"""Reference SQL (DuckDB dialect) of the logged-score jobs, used by the tests.

The tables are views named ``model_scores`` and ``support_calls``.
"""

from pitwise.plans.call_features_sql import CURRENT_CALLS_SQL

# Distinct logged rows with NaN made null, and each call's current attributes.
_BASE = f"""
logged AS (
  SELECT DISTINCT ON (call_id, model_name, model_version)
    call_id, model_name, model_version,
    CASE WHEN isnan(score) THEN NULL ELSE score END AS score, scored_at
  FROM model_scores
),
cur AS ({CURRENT_CALLS_SQL}),
labels AS (SELECT call_id, core_topic AS label, call_source, call_start_time FROM cur),
ls AS (
  SELECT l.call_id, l.model_name, l.model_version, l.score, c.label, c.call_source
  FROM logged l JOIN labels c USING (call_id)
  WHERE l.score IS NOT NULL AND c.label IS NOT NULL
)
"""

CLEAN_MODEL_SCORES_SQL = f"WITH {_BASE} SELECT call_id, model_name, model_version, score, scored_at FROM logged"

LOGGED_THRESHOLD_FLAGS_SQL = f"""
WITH {_BASE}
SELECT call_id, model_name, model_version, CAST(score > 0.6 AS INTEGER) AS flag FROM logged
"""

LOGGED_SCORES_WITH_LABELS_SQL = f"""
WITH {_BASE},
per AS (
  SELECT call_id,
    max(CASE WHEN model_name = 'logistic' AND model_version = 'v1' THEN score END) AS glm,
    max(CASE WHEN model_name = 'forest' AND model_version = 'v1' THEN score END) AS rf,
    max(CASE WHEN model_name = 'logistic' AND model_version = 'v1' THEN 1 END) AS has_glm,
    max(CASE WHEN model_name = 'forest' AND model_version = 'v1' THEN 1 END) AS has_rf
  FROM logged GROUP BY call_id
)
SELECT p.call_id, c.label AS actual_results,
  CAST(glm > 0.6 AS INTEGER) AS glm_predictions,
  CAST(rf > 0.5 AS INTEGER) AS rf_predictions
FROM per p JOIN labels c USING (call_id)
WHERE c.label IS NOT NULL AND (has_glm IS NOT NULL OR has_rf IS NOT NULL)
"""

LOGGED_MODEL_COMPARISON_SQL = f"""
WITH a AS ({LOGGED_SCORES_WITH_LABELS_SQL})
SELECT actual_results, count(*) AS n,
  CAST(sum(glm_predictions) AS BIGINT) AS glm_predictions,
  CAST(sum(rf_predictions) AS BIGINT) AS rf_predictions
FROM a WHERE glm_predictions IS NOT NULL AND rf_predictions IS NOT NULL
GROUP BY actual_results
"""

_PER_SCORE = """
per AS (
  SELECT model_name, model_version, score,
    sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
    sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
  FROM ls GROUP BY model_name, model_version, score
),
tot AS (
  SELECT model_name, model_version, sum(pos) AS P, sum(neg) AS N
  FROM per GROUP BY model_name, model_version HAVING sum(pos) > 0 AND sum(neg) > 0
),
cum AS (
  SELECT model_name, model_version, score, pos, neg,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
  FROM per
  WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

LOGGED_CUTOFF_COUNTS_SQL = f"""
WITH {_BASE}, {_PER_SCORE}
SELECT c.model_name, c.model_version, c.score AS cutoff,
  CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CAST(N - fp AS BIGINT) AS tn, CAST(P - tp AS BIGINT) AS fn
FROM cum c JOIN tot USING (model_name, model_version)
UNION ALL
SELECT model_name, model_version, CAST('inf' AS DOUBLE), 0, 0, CAST(N AS BIGINT), CAST(P AS BIGINT) FROM tot
"""

LOGGED_ROC_CURVE_SQL = f"""
WITH k AS ({LOGGED_CUTOFF_COUNTS_SQL})
SELECT *, tp / (tp + fn) AS tpr, fp / (fp + tn) AS fpr FROM k
"""

LOGGED_AUC_SQL = f"""
WITH {_BASE}, {_PER_SCORE}
SELECT c.model_name, c.model_version, CAST(any_value(P) AS BIGINT) AS positives, CAST(any_value(N) AS BIGINT) AS negatives,
  sum(pos * (2 * (N - fp) + neg)) / (2.0 * any_value(P) * any_value(N)) AS auc
FROM cum c JOIN tot USING (model_name, model_version)
GROUP BY c.model_name, c.model_version
"""

LOGGED_ROC_AT_CUTOFFS_SQL = f"""
WITH {_BASE},
tot AS (
  SELECT model_name, model_version,
    sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS P, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS N
  FROM ls GROUP BY model_name, model_version
  HAVING sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) > 0 AND sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) > 0
),
cuts AS (SELECT k / 10.0 AS cutoff FROM range(0, 11) t(k)),
k AS (
  SELECT t.model_name, t.model_version, c.cutoff,
    (SELECT count(*) FROM ls WHERE ls.model_name = t.model_name AND ls.model_version = t.model_version
       AND ls.label = 1 AND ls.score >= c.cutoff) AS tp,
    (SELECT count(*) FROM ls WHERE ls.model_name = t.model_name AND ls.model_version = t.model_version
       AND ls.label = 0 AND ls.score >= c.cutoff) AS fp,
    P, N
  FROM tot t, cuts c
)
SELECT model_name, model_version, cutoff, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CAST(N - fp AS BIGINT) AS tn, CAST(P - tp AS BIGINT) AS fn,
  tp / P AS tpr, fp / N AS fpr, tp / P - fp / N AS tpr_minus_fpr
FROM k
"""

LOGGED_BEST_CUTOFF_SQL = f"""
WITH r AS ({LOGGED_ROC_CURVE_SQL}),
o AS (
  SELECT *, tpr - fpr AS d,
    row_number() OVER (PARTITION BY model_name, model_version
      ORDER BY CAST(tp AS HUGEINT) * (fp + tn) - CAST(fp AS HUGEINT) * (tp + fn) DESC, cutoff DESC) AS rn
  FROM r WHERE cutoff <> CAST('inf' AS DOUBLE)
)
SELECT model_name, model_version, cutoff, tpr, fpr, d AS tpr_minus_fpr FROM o WHERE rn = 1
"""

FOREST_CUTOFF_RULE_SQL = f"""
WITH {_BASE}
SELECT call_id, model_version, CAST(score > 0.3 AS INTEGER) AS predicted
FROM logged WHERE model_name = 'forest' AND score IS NOT NULL
"""

UNSCORED_CALLS_SQL = """
SELECT DISTINCT call_id FROM support_calls
WHERE call_id NOT IN (
  SELECT call_id FROM model_scores
  WHERE model_name = 'logistic' AND model_version = 'v1' AND score IS NOT NULL AND NOT isnan(score)
)
"""

LOGGED_VERSION_COMPARISON_SQL = f"""
WITH {_BASE},
per AS (
  SELECT call_id,
    max(CASE WHEN model_name = 'logistic' AND model_version = 'v1' THEN score END) AS a,
    max(CASE WHEN model_name = 'logistic' AND model_version = 'v2' THEN score END) AS b
  FROM logged GROUP BY call_id
),
f AS (
  SELECT c.label AS actual_results, CAST(a > 0.6 AS INTEGER) AS v1, CAST(b > 0.6 AS INTEGER) AS v2
  FROM per JOIN labels c USING (call_id)
  WHERE a IS NOT NULL AND b IS NOT NULL AND c.label IS NOT NULL
)
SELECT actual_results, count(*) AS n, CAST(sum(v1) AS BIGINT) AS v1_predictions,
  CAST(sum(v2) AS BIGINT) AS v2_predictions, CAST(sum(v1 * v2) AS BIGINT) AS both_predictions
FROM f GROUP BY actual_results
"""

LOGGED_CONFUSION_BY_CHANNEL_SQL = f"""
WITH {_BASE}
SELECT call_source, model_name, model_version,
  count(*) FILTER (WHERE score > 0.6 AND label = 1) AS tp,
  count(*) FILTER (WHERE score > 0.6 AND label = 0) AS fp,
  count(*) FILTER (WHERE score <= 0.6 AND label = 0) AS tn,
  count(*) FILTER (WHERE score <= 0.6 AND label = 1) AS fn
FROM ls GROUP BY call_source, model_name, model_version
"""

_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

LOGGED_DAILY_FLAG_RATES_SQL = f"""
WITH {_BASE},
d AS (
  SELECT call_id, label,
    CAST(CASE WHEN regexp_full_match(trim(call_start_time), {_SHAPE})
      THEN try_strptime(trim(call_start_time), '%Y-%m-%d %H:%M:%S') END AS DATE) AS call_date
  FROM labels
)
SELECT call_date, model_name, model_version,
  count(*) AS scored,
  count(*) FILTER (WHERE score > 0.6) AS flagged,
  count(label) AS labelled,
  count(*) FILTER (WHERE label = 1) AS positives,
  count(*) FILTER (WHERE score > 0.6 AND label = 1) AS true_flags
FROM logged l JOIN d USING (call_id)
WHERE l.score IS NOT NULL AND d.call_date IS NOT NULL
GROUP BY call_date, model_name, model_version
"""

LOGGED_SCORE_DRIFT_SQL = f"""
WITH {_BASE},
d AS (
  SELECT call_id,
    CAST(CASE WHEN regexp_full_match(trim(call_start_time), {_SHAPE})
      THEN try_strptime(trim(call_start_time), '%Y-%m-%d %H:%M:%S') END AS DATE) AS call_date
  FROM labels
)
SELECT model_name, model_version, CAST(date_trunc('week', call_date) AS DATE) AS week_start,
  count(*) AS scored,
  quantile_disc(score, 0.05) AS p05, quantile_disc(score, 0.25) AS p25, quantile_disc(score, 0.5) AS p50,
  quantile_disc(score, 0.75) AS p75, quantile_disc(score, 0.95) AS p95,
  count(*) FILTER (WHERE score > 0.6) / count(*) AS flag_rate
FROM logged l JOIN d USING (call_id)
WHERE l.score IS NOT NULL AND d.call_date IS NOT NULL
GROUP BY ALL
"""

_PAIR = "name_a, version_a, name_b, version_b"

LOGGED_AUC_DIFFERENCES_SQL = f"""
WITH {_BASE},
pairs AS (
  SELECT a.model_name AS name_a, a.model_version AS version_a, b.model_name AS name_b, b.model_version AS version_b,
    a.label, a.score AS score_a, b.score AS score_b
  FROM ls a JOIN ls b ON a.call_id = b.call_id AND (a.model_name, a.model_version) < (b.model_name, b.model_version)
),
ranked AS (
  SELECT *, count(*) FILTER (label = 1) OVER (PARTITION BY {_PAIR}) AS pos, count(*) FILTER (label = 0) OVER (PARTITION BY {_PAIR}) AS neg,
    count(*) FILTER (label = 0) OVER (PARTITION BY {_PAIR} ORDER BY score_a) - count(*) FILTER (label = 0) OVER (PARTITION BY {_PAIR}, score_a) / 2 AS neg_below_a,
    count(*) FILTER (label = 0) OVER (PARTITION BY {_PAIR} ORDER BY score_b) - count(*) FILTER (label = 0) OVER (PARTITION BY {_PAIR}, score_b) / 2 AS neg_below_b,
    count(*) FILTER (label = 1) OVER (PARTITION BY {_PAIR} ORDER BY score_a DESC) - count(*) FILTER (label = 1) OVER (PARTITION BY {_PAIR}, score_a) / 2 AS pos_above_a,
    count(*) FILTER (label = 1) OVER (PARTITION BY {_PAIR} ORDER BY score_b DESC) - count(*) FILTER (label = 1) OVER (PARTITION BY {_PAIR}, score_b) / 2 AS pos_above_b
  FROM pairs
),
placed AS (
  SELECT *, CASE WHEN label = 1 THEN neg_below_a / neg ELSE pos_above_a / pos END AS pa,
    CASE WHEN label = 1 THEN neg_below_b / neg ELSE pos_above_b / pos END AS pb
  FROM ranked WHERE pos > 0 AND neg > 0
),
summed AS (
  SELECT name_a, version_a, name_b, version_b, any_value(pos) AS positives, any_value(neg) AS negatives,
    avg(pa) FILTER (label = 1) AS auc_a, avg(pb) FILTER (label = 1) AS auc_b,
    sqrt(var_samp(pa - pb) FILTER (label = 1) / any_value(pos) + var_samp(pa - pb) FILTER (label = 0) / any_value(neg)) AS standard_error
  FROM placed GROUP BY ALL
)
SELECT name_a, version_a, name_b, version_b, positives, negatives, auc_a, auc_b, auc_a - auc_b AS difference, standard_error,
  auc_a - auc_b - 1.959964 * standard_error AS low, auc_a - auc_b + 1.959964 * standard_error AS high
FROM summed
"""

SCORE_OUTCOMES_SQL = f"""
WITH {_BASE},
counted AS (
  SELECT l.call_id, l.model_name, l.model_version, max(c.ingested_at) AS record_landed_at, arg_max(struct_pack(t := c.core_topic), c.ingested_at).t AS core_topic
  FROM logged l JOIN support_calls c ON c.call_id = l.call_id AND abs(epoch_us(c.ingested_at) - epoch_us(l.scored_at)) <= 30 * 86400000000
  GROUP BY ALL
)
SELECT l.call_id, l.model_name, l.model_version, l.score, c.core_topic, c.record_landed_at
FROM logged l LEFT JOIN counted c USING (call_id, model_name, model_version)
"""
