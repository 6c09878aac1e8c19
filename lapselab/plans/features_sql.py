"""DuckDB SQL stating what the feature jobs return, using ASOF LEFT JOIN."""

from __future__ import annotations

from lapselab.plans.labels_sql import label_base
from lapselab.sources.schemas import PERSON_FEATURES, POLICY_FEATURES

_PERSON_COLS = ", ".join(PERSON_FEATURES)
_POLICY_COLS = ", ".join(POLICY_FEATURES)


def feature_base() -> str:
    """CTEs on top of the label CTEs: resolved views and both as-of matches of the labels."""
    return f"""{label_base()},
labels AS (SELECT event_date, customer_id, policy_id, family, churned FROM outcomes WHERE event_date < DATE '2021-05-01'),
person_view AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, feature_date ORDER BY ingested_at DESC) AS rn
    FROM person_features WHERE customer_id IS NOT NULL) WHERE rn = 1
),
policy_view AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id, customer_id, feature_date ORDER BY computed_at DESC) AS rn
    FROM policy_features WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL) WHERE rn = 1
),
person_match AS (
  SELECT l.*, p.feature_date AS person_feature_date, {", ".join("p." + c for c in PERSON_FEATURES)}
  FROM labels l ASOF LEFT JOIN person_view p
    ON l.customer_id = p.customer_id AND l.event_date >= p.feature_date
),
policy_match AS (
  SELECT l.*, q.feature_date AS policy_feature_date, {", ".join("q." + c for c in POLICY_FEATURES)}
  FROM labels l ASOF LEFT JOIN policy_view q
    ON l.customer_id = q.customer_id AND l.policy_id = q.policy_id AND l.event_date >= q.feature_date
)"""


FEATURE_VERSION_DEDUPE = f"""
WITH v AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id, feature_date) AS versions,
    row_number() OVER (PARTITION BY customer_id, feature_date ORDER BY ingested_at DESC) AS rn
  FROM person_features
)
SELECT customer_id, feature_date, ingested_at, versions, {_PERSON_COLS} FROM v WHERE rn = 1"""

POINT_IN_TIME_PERSON_FEATURES = f"""WITH {feature_base()}
SELECT event_date, customer_id, policy_id, family, person_feature_date, {_PERSON_COLS} FROM person_match"""

FEATURE_FRESHNESS = f"""WITH {feature_base()},
m AS (
  SELECT 'policy' AS view, family, event_date, policy_feature_date AS fd FROM policy_match
  UNION ALL SELECT 'person', family, event_date, person_feature_date FROM person_match
)
SELECT view, family, count(*) AS rows, count(fd) AS matched,
  avg(date_diff('day', fd, event_date)) AS mean_age_days,
  CAST(max(date_diff('day', fd, event_date)) AS INTEGER) AS max_age_days
FROM m GROUP BY 1, 2"""

FEATURE_COVERAGE = f"""WITH {feature_base()},
m AS (
  SELECT 'policy' AS view, event_date, policy_feature_date AS fd FROM policy_match
  UNION ALL SELECT 'person', event_date, person_feature_date FROM person_match
)
SELECT view, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS rows, count(fd) AS matched,
  count(fd) / count(*) AS coverage
FROM m GROUP BY 1, 2"""

CHURN_BY_SEGMENT = f"""WITH {feature_base()}
SELECT family, socioeconomic_level, zone_group, count(*) AS renewals,
  CAST(sum(churned) AS BIGINT) AS churned, sum(churned) / count(*) AS churn_rate
FROM person_match GROUP BY 1, 2, 3"""

CHURN_BY_CLAIM_BAND = f"""WITH {feature_base()},
b AS (
  SELECT family, churned,
    CASE WHEN amount_usd_billed IS NULL OR isnan(amount_usd_billed) THEN 'none'
         WHEN amount_usd_billed <= 0 THEN 'zero_or_less'
         WHEN amount_usd_billed < 100 THEN 'under_100'
         WHEN amount_usd_billed < 1000 THEN 'under_1000'
         ELSE 'over_1000' END AS band
  FROM policy_match
)
SELECT family, band, count(*) AS renewals, CAST(sum(churned) AS BIGINT) AS churned,
  sum(churned) / count(*) AS churn_rate
FROM b GROUP BY 1, 2"""

CLEAN_DISTRICT = """
SELECT district,
  trim(regexp_replace(translate(upper(district), 'ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ', 'AAAAEEEEIIIIOOOOUUUUN'), '[^A-Z0-9]+', ' ', 'g')) AS cleaned,
  count(*) AS rows
FROM person_features GROUP BY district"""
