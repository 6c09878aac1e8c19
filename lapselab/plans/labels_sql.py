"""DuckDB SQL stating what the label, quality and retention jobs return.

Written as plain joins and window functions over the raw tables (registered
under their names), a different shape from the Spark plans, and used by the
tests as an independent statement of each result.
"""

from __future__ import annotations


def label_base(snapshots: str = "policy_snapshots") -> str:
    """CTEs: eligible rows, anchors, renewal calendar and outcomes (no run-month cutoff)."""
    return f"""
eligible AS (
  SELECT s.period, s.customer_id, s.policy_id, s.start_date, s.product_code, p.family
  FROM {snapshots} s JOIN products p ON s.product_code = p.product_code
  WHERE p.family IS NOT NULL AND s.member_type = 'T'
),
first_months AS (SELECT customer_id, policy_id, min(period) AS period FROM eligible GROUP BY ALL),
anchors AS (
  SELECT e.customer_id, e.policy_id, min(e.start_date) AS anchor
  FROM eligible e JOIN first_months f
    ON e.policy_id = f.policy_id AND e.customer_id IS NOT DISTINCT FROM f.customer_id AND e.period = f.period
  GROUP BY ALL
),
held_months AS (
  SELECT DISTINCT e.period, e.customer_id, e.policy_id, e.family, a.anchor
  FROM eligible e JOIN anchors a ON e.policy_id = a.policy_id AND e.customer_id IS NOT DISTINCT FROM a.customer_id
),
in_force AS (
  SELECT customer_id, policy_id, family, period, anchor,
    ((year(period) - year(anchor)) * 12 + month(period) - month(anchor)) // 12 AS policy_year
  FROM held_months WHERE anchor IS NOT NULL AND period >= anchor
),
calendar AS (
  SELECT customer_id, policy_id, family, anchor, policy_year,
    CAST(anchor + to_months(CAST(12 * (policy_year + 1) AS INTEGER)) AS DATE) AS event_date,
    count(*) AS months_seen
  FROM in_force GROUP BY customer_id, policy_id, family, anchor, policy_year
),
checked AS (
  SELECT *, CAST(event_date + INTERVAL 1 MONTH AS DATE) AS check_date FROM calendar
),
held AS (SELECT DISTINCT customer_id, policy_id, family, period FROM held_months),
outcomes AS (
  SELECT c.*, CASE WHEN h.period IS NULL THEN 1 ELSE 0 END AS churned
  FROM checked c LEFT JOIN held h
    ON h.customer_id = c.customer_id AND h.policy_id = c.policy_id
   AND h.family = c.family AND h.period = c.check_date
)"""


def wide(value: str) -> str:
    return ",\n  ".join(
        f"CAST(CASE WHEN family = '{f}' THEN {value} END AS BIGINT) AS churn_{f.lower()}"
        for f in ("ESSENTIAL", "NETWORK", "FULLCARE", "PRIORITY")
    )


def _labels_at(month: str, snapshots: str = "policy_snapshots") -> str:
    return f"""WITH {label_base(snapshots)}
SELECT event_date, customer_id, policy_id, family,
  {wide('churned')}
FROM outcomes WHERE event_date < DATE '{month}'"""


AS_LOADED = "(SELECT * FROM policy_snapshots WHERE loaded_at < TIMESTAMP '2021-05-10 00:00:00')"

CHURN_LABELS = _labels_at("2021-05-01")

LABELS_AS_LOADED = _labels_at("2021-05-01", AS_LOADED)

ELIGIBLE_SNAPSHOTS = f"""WITH {label_base()}
SELECT period, customer_id, policy_id, start_date, product_code, family FROM eligible"""

POLICY_ANCHOR_DATES = f"""WITH {label_base()}
SELECT e.customer_id, e.policy_id, min(e.period) AS first_period, min(a.anchor) AS anchor_date,
  min(e.start_date) AS min_start_date
FROM eligible e JOIN anchors a ON a.customer_id IS NOT DISTINCT FROM e.customer_id AND a.policy_id = e.policy_id
GROUP BY e.customer_id, e.policy_id"""

POLICY_MONTHS = f"""WITH {label_base()}
SELECT period, customer_id, policy_id, family, anchor AS anchor_date FROM held_months"""

RENEWAL_CALENDAR = f"""WITH {label_base()}
SELECT customer_id, policy_id, family, event_date, check_date,
  CAST(policy_year AS INTEGER) AS policy_year, CAST(months_seen AS BIGINT) AS months_seen
FROM checked"""

RETAINED_RENEWALS = f"""WITH {label_base()}
SELECT customer_id, policy_id, family, event_date, check_date FROM outcomes WHERE churned = 0"""

SCORING_COHORT = f"""WITH {label_base()}
SELECT DISTINCT DATE '2021-06-01' AS event_date, TIMESTAMP '2021-06-05 03:00:00' AS scored_at,
  customer_id, policy_id, family,
  {wide('1')}
FROM calendar WHERE event_date >= DATE '2021-06-01'"""

_SPLIT = """CAST(('0x' || substr(md5(strftime(event_date, '%Y-%m-%d') || '|' || customer_id || '|' || policy_id), 1, 15))::BIGINT % 10 AS INTEGER)"""

HASH_SPLIT = f"""WITH {label_base()},
labelled AS (SELECT *, {_SPLIT} AS bucket FROM outcomes WHERE event_date < DATE '2021-05-01')
SELECT event_date, customer_id, policy_id, family, bucket,
  CASE WHEN bucket = 9 THEN 'TEST' WHEN bucket = 8 THEN 'VALIDATE' ELSE 'TRAIN' END AS split
FROM labelled"""

GROUPED_SPLIT = f"""WITH RECURSIVE {label_base()},
labelled AS (SELECT event_date, customer_id, policy_id, family FROM outcomes WHERE event_date < DATE '2021-05-01'),
owners AS (SELECT DISTINCT policy_id, customer_id FROM labelled WHERE customer_id IS NOT NULL),
reached(policy_id, other) AS (
  SELECT DISTINCT policy_id, policy_id FROM labelled
  UNION
  SELECT r.policy_id, b.policy_id FROM reached r JOIN owners a ON a.policy_id = r.other JOIN owners b ON b.customer_id = a.customer_id),
group_names AS (SELECT policy_id, min(other) AS group_id FROM reached GROUP BY policy_id),
group_buckets AS (SELECT *, ('0x' || substr(md5(group_id), 1, 15))::BIGINT % 10 AS bucket FROM group_names)
SELECT event_date, customer_id, policy_id, family, group_id,
  CASE WHEN bucket = 9 THEN 'TEST' WHEN bucket = 8 THEN 'VALIDATE' ELSE 'TRAIN' END AS split
FROM labelled JOIN group_buckets USING (policy_id)"""

SPLIT_COUNTS = f"""WITH {label_base()},
labelled AS (SELECT *, {_SPLIT} AS bucket FROM outcomes WHERE event_date < DATE '2021-05-01')
SELECT 'churn_' || lower(family) AS target,
  CASE WHEN bucket = 9 THEN 'TEST' WHEN bucket = 8 THEN 'VALIDATE' ELSE 'TRAIN' END AS split,
  count(*) AS rows, CAST(sum(churned) AS BIGINT) AS churned, sum(churned) / count(*) AS churn_rate
FROM labelled GROUP BY 1, 2"""

LABEL_REVISIONS = f"""WITH {label_base(AS_LOADED)},
a AS (SELECT event_date, customer_id, policy_id, family, churned FROM outcomes WHERE event_date < DATE '2021-05-01'),
b AS (SELECT * FROM ({CHURN_LABELS}) x)
SELECT coalesce(a.event_date, b.event_date) AS event_date, coalesce(a.customer_id, b.customer_id) AS customer_id,
  coalesce(a.policy_id, b.policy_id) AS policy_id, coalesce(a.family, b.family) AS family,
  CAST(a.churned AS BIGINT) AS label_then,
  CAST(coalesce(b.churn_essential, b.churn_network, b.churn_fullcare, b.churn_priority) AS BIGINT) AS label_now
FROM a FULL OUTER JOIN b
  ON a.event_date = b.event_date AND a.customer_id IS NOT DISTINCT FROM b.customer_id
 AND a.policy_id = b.policy_id AND a.family = b.family
WHERE a.churned IS DISTINCT FROM coalesce(b.churn_essential, b.churn_network, b.churn_fullcare, b.churn_priority)"""

_LABELS_0501 = f"""WITH {label_base()},
labels AS (SELECT * FROM outcomes WHERE event_date < DATE '2021-05-01')"""

CHURN_RATE_BY_FAMILY_MONTH = f"""{_LABELS_0501}
SELECT family, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS renewals,
  CAST(sum(churned) AS BIGINT) AS churned, sum(churned) / count(*) AS churn_rate
FROM labels GROUP BY 1, 2"""

CHURN_BY_POLICY_YEAR = f"""{_LABELS_0501}
SELECT family, CAST(policy_year AS INTEGER) AS policy_year, count(*) AS renewals,
  CAST(sum(churned) AS BIGINT) AS churned, sum(churned) / count(*) AS churn_rate
FROM labels GROUP BY 1, 2"""

RETENTION_BY_START_COHORT = f"""{_LABELS_0501}
SELECT family, CAST(year(anchor) AS INTEGER) AS anchor_year, CAST(policy_year + 1 AS INTEGER) AS renewal_number,
  count(*) AS renewals, count(*) FILTER (WHERE churned = 0) AS retained,
  (count(*) FILTER (WHERE churned = 0)) / count(*) AS retention_rate
FROM labels GROUP BY 1, 2, 3"""

FAMILY_MIGRATIONS = f"""{_LABELS_0501}
SELECT l.family AS from_family, h.family AS to_family, count(*) AS moves
FROM labels l JOIN held h
  ON h.customer_id = l.customer_id AND h.policy_id = l.policy_id
 AND h.period = l.check_date AND h.family <> l.family
WHERE l.churned = 1
GROUP BY 1, 2"""

RENEWAL_STREAKS = f"""{_LABELS_0501},
firsts AS (
  SELECT customer_id, policy_id, family, min(event_date) FILTER (WHERE churned = 1) AS first_churn_date,
    count(*) AS renewals
  FROM labels GROUP BY customer_id, policy_id, family
)
SELECT f.customer_id, f.policy_id, f.family, f.renewals,
  (SELECT count(*) FROM labels l WHERE l.customer_id IS NOT DISTINCT FROM f.customer_id
     AND l.policy_id = f.policy_id AND l.family = f.family
     AND (f.first_churn_date IS NULL OR l.event_date < f.first_churn_date)) AS streak,
  f.first_churn_date IS NOT NULL AS ended, f.first_churn_date
FROM firsts f"""

COHORT_BACKFILL = f"""WITH {label_base()},
runs AS (SELECT CAST(r AS DATE) AS run_month FROM range(DATE '2020-12-01', DATE '2021-07-01', INTERVAL 1 MONTH) t(r)),
lasts AS (SELECT customer_id, policy_id, family, max(period) AS last_period FROM held_months GROUP BY ALL),
due AS (
  SELECT DISTINCT r.run_month, c.customer_id, c.policy_id, c.family
  FROM calendar c JOIN runs r ON c.event_date >= r.run_month
)
SELECT d.run_month, d.family, count(*) AS policies,
  count(*) FILTER (WHERE l.last_period < CAST(d.run_month - INTERVAL 1 MONTH AS DATE)) AS left_already
FROM due d JOIN lasts l
  ON l.customer_id IS NOT DISTINCT FROM d.customer_id AND l.policy_id = d.policy_id AND l.family = d.family
GROUP BY 1, 2"""

ACTIVE_POLICIES_BY_MONTH = f"""WITH {label_base()},
firsts AS (SELECT customer_id, policy_id, family, min(period) AS first_period FROM held_months GROUP BY ALL)
SELECT a.period, a.family, count(*) AS policies, count(DISTINCT a.customer_id) AS customers,
  count(*) FILTER (WHERE f.first_period = a.period) AS new_policies
FROM held_months a JOIN firsts f
  ON f.customer_id IS NOT DISTINCT FROM a.customer_id AND f.policy_id = a.policy_id AND f.family = a.family
GROUP BY 1, 2"""

MULTI_POLICY_CUSTOMERS = f"""WITH {label_base()}
SELECT customer_id, count(DISTINCT policy_id) AS policies, count(DISTINCT family) AS families,
  min(period) AS first_period, max(period) AS last_period
FROM eligible WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT policy_id) >= 2"""

SNAPSHOT_GAPS = f"""WITH {label_base()},
months AS (SELECT DISTINCT customer_id, policy_id, period FROM eligible),
steps AS (
  SELECT customer_id, policy_id, period,
    lag(period) OVER (PARTITION BY customer_id, policy_id ORDER BY period) AS prev
  FROM months
)
SELECT customer_id, policy_id, CAST(m AS DATE) AS missing_period,
  CAST((year(period) - year(prev)) * 12 + month(period) - month(prev) - 1 AS INTEGER) AS gap_months
FROM steps, range(prev + INTERVAL 1 MONTH, period, INTERVAL 1 MONTH) t(m)
WHERE prev IS NOT NULL AND (year(period) - year(prev)) * 12 + month(period) - month(prev) > 1"""

START_DATE_RESTATEMENTS = f"""WITH {label_base()}
SELECT e.customer_id, e.policy_id, count(DISTINCT e.start_date) AS start_dates,
  min(a.anchor) AS anchor_date, min(e.start_date) AS min_start_date, max(e.start_date) AS max_start_date,
  count(*) FILTER (WHERE e.start_date IS NULL) AS null_rows
FROM eligible e JOIN anchors a ON a.customer_id IS NOT DISTINCT FROM e.customer_id AND a.policy_id = e.policy_id
GROUP BY e.customer_id, e.policy_id HAVING count(DISTINCT e.start_date) >= 2"""

SNAPSHOT_QUALITY_REPORT = """
SELECT period, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM policy_snapshots d WHERE d.period = s.period)) AS repeats,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
  count(*) FILTER (WHERE start_date IS NULL) AS null_start,
  count(*) FILTER (WHERE member_type IS DISTINCT FROM 'T') AS not_holder,
  count(*) FILTER (WHERE p.product_code IS NULL) AS unknown_code,
  count(*) FILTER (WHERE p.product_code IS NOT NULL AND p.family IS NULL) AS other_line,
  count(*) FILTER (WHERE p.family IS NOT NULL AND member_type = 'T') AS eligible
FROM policy_snapshots s LEFT JOIN products p ON s.product_code = p.product_code
GROUP BY period"""

DUPLICATE_SNAPSHOTS = """
SELECT period, customer_id, policy_id, start_date, product_code, member_type,
  count(*) AS copies, count(DISTINCT loaded_at) AS loads,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM policy_snapshots
GROUP BY period, customer_id, policy_id, start_date, product_code, member_type
HAVING count(*) > 1"""

LATE_SNAPSHOT_ARRIVALS = """
WITH w AS (
  SELECT *, CAST(CAST(period + INTERVAL 1 MONTH AS DATE) + 14 AS TIMESTAMP) AS closes FROM policy_snapshots
)
SELECT period, count(*) AS rows, count(*) FILTER (WHERE loaded_at >= closes) AS late_rows,
  (count(*) FILTER (WHERE loaded_at >= closes)) / count(*) AS late_share,
  CAST(floor(max(epoch(loaded_at) - epoch(closes)) FILTER (WHERE loaded_at >= closes) / 86400) AS INTEGER) AS max_delay_days
FROM w GROUP BY period"""

PRODUCT_CODE_AUDIT = """
SELECT s.product_code, count(*) AS rows,
  coalesce(bool_or(p.product_code IS NOT NULL), false) AS in_catalog,
  any_value(p.family) AS family,
  coalesce(bool_or(t.product_code IS NOT NULL), false) AS trimmed_in_catalog
FROM policy_snapshots s
LEFT JOIN products p ON s.product_code = p.product_code
LEFT JOIN products t ON trim(s.product_code) = t.product_code
GROUP BY s.product_code"""

REQUEST_RETRIES = """
SELECT request_id, count(*) AS messages, min(received_at) AS first_received,
  max(received_at) AS last_received, count(DISTINCT payload) = 1 AS same_payload
FROM scoring_requests GROUP BY request_id HAVING count(*) >= 2"""

IN_FORCE_MONTHS = f"""WITH {label_base()}
SELECT period, customer_id, policy_id, family, anchor AS anchor_date FROM held_months
WHERE anchor IS NOT NULL AND period >= anchor"""

POLICY_TENURE = f"""WITH {label_base()}
SELECT period, customer_id, policy_id, family, anchor AS anchor_date,
  CAST((year(period) - year(anchor)) * 12 + month(period) - month(anchor) AS INTEGER) AS months_in_force,
  CAST(((year(period) - year(anchor)) * 12 + month(period) - month(anchor)) // 12 AS INTEGER) AS policy_years
FROM held_months WHERE anchor IS NOT NULL AND period >= anchor"""

MATURED_RENEWALS = f"""WITH {label_base()}
SELECT customer_id, policy_id, family, event_date, check_date,
  CAST(policy_year AS INTEGER) AS policy_year, CAST(months_seen AS BIGINT) AS months_seen
FROM checked WHERE event_date < DATE '2021-05-01'"""

CHURN_FLAGS = f"""{_LABELS_0501}
SELECT event_date, customer_id, policy_id, family, CAST(churned AS BIGINT) AS churned FROM labels"""

PRODUCT_HISTORY = """WITH months AS (
  SELECT s.customer_id, s.policy_id, date_trunc('month', s.period)::DATE AS month, s.product_code, p.family,
    row_number() OVER (PARTITION BY s.customer_id, s.policy_id, date_trunc('month', s.period)
      ORDER BY s.loaded_at DESC, s.product_code) AS nth
  FROM policy_snapshots s JOIN products p USING (product_code) WHERE s.member_type = 'T'
),
held AS (
  SELECT *, lag(product_code) OVER (PARTITION BY customer_id, policy_id ORDER BY month) AS before FROM months WHERE nth = 1
),
starts AS (SELECT * FROM held WHERE before IS DISTINCT FROM product_code),
spans AS (
  SELECT *, lead(month) OVER (PARTITION BY customer_id, policy_id ORDER BY month) AS next_start FROM starts
)
SELECT s.customer_id, s.policy_id, s.month AS valid_from, max(h.month) AS valid_to, s.product_code, s.family,
  s.before AS previous_code, count(*) AS months_seen
FROM spans s JOIN held h ON h.policy_id = s.policy_id AND h.customer_id IS NOT DISTINCT FROM s.customer_id
  AND h.month >= s.month AND (s.next_start IS NULL OR h.month < s.next_start)
GROUP BY ALL"""
