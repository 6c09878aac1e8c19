"""DuckDB SQL stating what the prediction-table jobs return."""

from __future__ import annotations

from lapselab.plans.labels_sql import label_base

DEDUPE = """
deduped AS (
  SELECT event_date, scored_at, customer_id, policy_id, model_version, target, score, copies FROM (
    SELECT *, count(*) OVER (PARTITION BY event_date, customer_id, policy_id, target) AS copies,
      row_number() OVER (PARTITION BY event_date, customer_id, policy_id, target ORDER BY scored_at DESC) AS rn
    FROM prior_scores) WHERE rn = 1
)"""

PREDICTION_DEDUPE = f"WITH {DEDUPE} SELECT * FROM deduped"

LATEST_SCORES = f"""WITH {DEDUPE}
SELECT customer_id, policy_id, target, event_date, scored_at, model_version, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, policy_id, target ORDER BY event_date DESC) AS rn FROM deduped
) WHERE rn = 1"""

MATCHES = f"""{label_base()},
labels AS (SELECT customer_id, policy_id, family, event_date AS label_date, churned FROM outcomes
           WHERE event_date < DATE '2021-06-01'),
{DEDUPE},
scores AS (SELECT *, upper(regexp_replace(target, '^churn_', '')) AS family FROM deduped WHERE score IS NOT NULL),
matched AS (
  SELECT s.target, s.event_date, s.customer_id, s.policy_id, s.score, l.churned AS label
  FROM scores s ASOF JOIN labels l
    ON s.customer_id = l.customer_id AND s.policy_id = l.policy_id AND s.family = l.family
   AND s.event_date <= l.label_date
)"""

PREDICTION_BACKTEST_AUC = f"""WITH {MATCHES},
ranked AS (
  SELECT *, avg(rn) OVER (PARTITION BY target, event_date, score) AS midrank FROM (
    SELECT *, row_number() OVER (PARTITION BY target, event_date ORDER BY score) AS rn FROM matched)
)
SELECT target, event_date, count(*) AS rows, CAST(sum(label) AS BIGINT) AS churned,
  CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
    (sum(CASE WHEN label = 1 THEN midrank ELSE 0 END) - sum(label) * (sum(label) + 1) / 2) / (sum(label) * sum(1 - label))
  END AS auc
FROM ranked GROUP BY target, event_date"""

THRESHOLD_CONFUSION = f"""WITH {MATCHES}
SELECT target, event_date,
  count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
  count(*) FILTER (WHERE NOT score > 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE NOT score > 0.5 AND label = 1) AS fn
FROM matched GROUP BY target, event_date"""

SCORE_LIFT_DECILES = f"""WITH {MATCHES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target, event_date
           ORDER BY score DESC, policy_id ASC NULLS LAST, customer_id ASC NULLS LAST) AS r,
    count(*) OVER (PARTITION BY target, event_date) AS n,
    sum(label) OVER (PARTITION BY target, event_date) AS gc
  FROM matched
)
SELECT target, event_date, CAST(1 + floor(10 * (r - 1) / n) AS INTEGER) AS decile, count(*) AS rows,
  CAST(sum(label) AS BIGINT) AS churned, sum(label) / count(*) AS churn_rate,
  CASE WHEN any_value(gc) > 0 THEN (sum(label) / count(*)) / (any_value(gc) / any_value(n)) END AS lift
FROM ranked GROUP BY 1, 2, 3"""

CALIBRATION_TABLE = f"""WITH {MATCHES}
SELECT target, CAST(least(floor(score * 10), 9) AS INTEGER) AS band, count(*) AS rows,
  avg(score) AS mean_score, avg(label) AS churn_rate
FROM matched GROUP BY 1, 2"""

SCORE_DRIFT = f"""WITH {DEDUPE},
s AS (SELECT target, event_date, score, CAST(least(floor(score * 10), 9) AS INTEGER) AS band FROM deduped WHERE score IS NOT NULL),
months AS (
  SELECT target, event_date, count(*) AS rows, avg(score) AS mean_score, avg(CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END) AS share_above_cutoff
  FROM s GROUP BY 1, 2
),
prev AS (SELECT *, lag(event_date) OVER (PARTITION BY target ORDER BY event_date) AS prev_date FROM months),
bands AS (SELECT p.target, p.event_date, p.rows, p.prev_date, b.band FROM prev p, range(0, 10) b(band)),
shares AS (
  SELECT b.target, b.event_date, b.prev_date, b.band,
    greatest(coalesce((SELECT count(*) FROM s WHERE s.target = b.target AND s.event_date = b.event_date AND s.band = b.band), 0) / b.rows, 0.0001) AS share
  FROM bands b
),
psi AS (
  SELECT a.target, a.event_date, sum((a.share - e.share) * ln(a.share / e.share)) AS psi
  FROM shares a JOIN shares e ON e.target = a.target AND e.event_date = a.prev_date AND e.band = a.band
  GROUP BY 1, 2
)
SELECT m.target, m.event_date, m.rows, m.mean_score, m.share_above_cutoff, psi.psi
FROM months m LEFT JOIN psi ON psi.target = m.target AND psi.event_date = m.event_date"""

PREDICTION_COMPLETENESS = f"""WITH {label_base()},
expected AS (SELECT DISTINCT customer_id, policy_id, 'churn_' || lower(family) AS target FROM calendar
             WHERE event_date >= DATE '2021-05-01'),
stored AS (SELECT DISTINCT customer_id, policy_id, target FROM prior_scores WHERE event_date = DATE '2021-05-01')
SELECT coalesce(x.customer_id, s.customer_id) AS customer_id, coalesce(x.policy_id, s.policy_id) AS policy_id,
  coalesce(x.target, s.target) AS target, CASE WHEN s.target IS NULL THEN 'missing' ELSE 'unexpected' END AS status
FROM expected x FULL OUTER JOIN stored s
  ON x.customer_id IS NOT DISTINCT FROM s.customer_id AND x.policy_id = s.policy_id AND x.target = s.target
WHERE x.target IS NULL OR s.target IS NULL"""

SAVE_PREDICTIONS = """
SELECT * FROM prior_scores WHERE event_date <> DATE '2021-03-01'
UNION ALL
SELECT DISTINCT DATE '2021-03-01', TIMESTAMP '2021-03-20 00:00:00', customer_id, policy_id, '0.3.0', target, 0.5
FROM prior_scores WHERE event_date = DATE '2021-02-01'"""

PREDICTION_VERSIONS = f"""WITH {DEDUPE},
runs AS (
  SELECT event_date AS run, row_number() OVER (ORDER BY event_date)::INTEGER AS version
  FROM (SELECT DISTINCT event_date FROM deduped)
),
months AS (
  SELECT event_date, count(*) AS rows, count(*) FILTER (score IS NOT NULL AND NOT isnan(score)) AS scored,
    max(scored_at) AS last_scored_at
  FROM deduped GROUP BY event_date
),
corrected AS (
  SELECT DATE '2021-03-01' AS event_date, count(*) AS rows, count(*) AS scored, TIMESTAMP '2021-03-20 00:00:00' AS last_scored_at
  FROM (SELECT DISTINCT customer_id, policy_id, target FROM prior_scores WHERE event_date = DATE '2021-02-01')
  HAVING count(*) > 0
),
newest AS (SELECT coalesce(max(version), 0) + 1 AS version FROM runs)
SELECT version, m.*, false AS current FROM runs JOIN months m ON m.event_date <= run
UNION ALL
SELECT version, h.*, true FROM newest,
  (SELECT * FROM months WHERE event_date <> DATE '2021-03-01' UNION ALL SELECT * FROM corrected) h"""
