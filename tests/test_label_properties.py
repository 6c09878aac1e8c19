"""Labels and cohorts against a plain-Python statement of the rules, on random small panels."""

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lapselab.operators import eligibility, renewals

D = dt.date
CATALOG = {"A1": "ESSENTIAL", "A2": "ESSENTIAL", "B1": "NETWORK", "C1": "PRIORITY"}
MONTHS = [D(2018 + m // 12, m % 12 + 1, 1) for m in range(40)]
STARTS = [D(2018, 1, 1), D(2018, 1, 15), D(2018, 3, 31), D(2019, 2, 1), D(2020, 2, 29), D(2016, 2, 29), None]


def add_months(d: D, n: int) -> D:
    y, m = divmod(d.month - 1 + n, 12)
    y, m = d.year + y, m + 1
    return D(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def brute(rows, run):
    elig = [r for r in rows if r[5] == "T" and r[4] in CATALOG]
    first = {}
    for p, c, pol, s, code, _ in elig:
        k = (c, pol)
        cand = (p, s is None, s)
        if k not in first or (cand[0], cand[1], cand[2] or D.min) < (first[k][0], first[k][1], first[k][2] or D.min):
            first[k] = cand
    held = {(c, pol, CATALOG[code], p) for p, c, pol, s, code, _ in elig}
    labels, due = set(), set()
    for p, c, pol, s, code, _ in elig:
        anchor = first[(c, pol)][2]
        if anchor is None or p < anchor:
            continue
        y = ((p.year - anchor.year) * 12 + p.month - anchor.month) // 12
        event = add_months(anchor, 12 * (y + 1))
        fam = CATALOG[code]
        kept = c is not None and (c, pol, fam, add_months(event, 1)) in held
        if event < run:
            labels.add((event, c, pol, fam, 0 if kept else 1))
        else:
            due.add((c, pol, fam))
    return labels, due


row = st.tuples(
    st.sampled_from(MONTHS),
    st.sampled_from(["C1", "C2", None]),
    st.sampled_from(["P1", "P2", "P3"]),
    st.sampled_from(STARTS),
    st.sampled_from(["A1", "A2", "B1", "C1", "XX", " A1", None]),
    st.sampled_from(["T", "T", "T", "D", "t", None]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=60))
def test_labels_and_cohort_match_the_rules(spark, rows):
    run = D(2020, 6, 1)
    snaps = spark.createDataFrame(
        [(*r, dt.datetime(2021, 1, 1)) for r in rows + rows[:5]],
        "period date, customer_id string, policy_id string, start_date date, product_code string, member_type string, loaded_at timestamp_ntz",
    )
    products = spark.createDataFrame(list(CATALOG.items()) + [("ZZ", None)], "product_code string, family string")
    hist = renewals.family_histories(renewals.policy_months(eligibility.eligible_snapshots(snaps, products)))
    got = {(r.event_date, r.customer_id, r.policy_id, r.family, r.churned) for r in renewals.labels_long(hist, run).collect()}
    cohort = {(r.customer_id, r.policy_id, r.family) for r in renewals.scoring_cohort(hist, run, dt.datetime(2020, 6, 2)).collect()}
    want_labels, want_due = brute(rows, run)
    assert got == want_labels
    assert cohort == want_due
