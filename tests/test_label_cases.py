"""Hand-worked renewal cases: each policy differs from a plain one in one respect."""

import datetime as dt

from lapselab.operators import eligibility, renewals

D = dt.date
RUN = D(2021, 5, 1)


def months(start: D, end: D):
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(D(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def base(policy, first=D(2019, 1, 1), last=D(2021, 4, 1), start=D(2019, 1, 1), code="A1", role="T", customer="C"):
    return [(p, customer, policy, start, code, role) for p in months(first, last)]


def cases():
    rows = []
    rows += base("G01")
    rows += base("G02", last=D(2019, 6, 1))
    rows += base("G03", last=D(2020, 1, 1))
    rows += base("G04", start=D(2019, 1, 15))
    rows += [r for r in base("G05") if r[0] != D(2020, 2, 1)]
    rows += [(p, c, pol, s, "B1" if p >= D(2020, 1, 1) else code, t) for p, c, pol, s, code, t in base("G06")]
    rows += [(p, c, pol, D(2020, 6, 1) if p >= D(2020, 1, 1) else s, "A2" if p >= D(2020, 1, 1) else code, t)
             for p, c, pol, s, code, t in base("G07")]
    rows += base("G08", role="D")
    rows += base("G09", code="XX")
    rows += base("G10", first=D(2020, 9, 1), last=D(2020, 10, 1), start=D(2020, 9, 1))
    rows += base("G11", first=D(2020, 5, 1), start=D(2020, 5, 1))
    rows += [(p, c, pol, None if p == D(2019, 1, 1) else s, code, t) for p, c, pol, s, code, t in base("G12")]
    rows += base("G13", first=D(2020, 4, 1), start=D(2020, 4, 1))
    rows += base("G14", first=D(2016, 3, 1), last=D(2016, 6, 1), start=D(2016, 2, 29))
    rows += base("G15", customer=None)
    return rows


def frames(spark, rows):
    snaps = spark.createDataFrame(
        [(*r, dt.datetime(2021, 5, 2)) for r in rows],
        "period date, customer_id string, policy_id string, start_date date, product_code string, member_type string, loaded_at timestamp_ntz",
    )
    products = spark.createDataFrame(
        [("A1", "ESSENTIAL"), ("A2", "ESSENTIAL"), ("B1", "NETWORK"), ("ZZ", None)], "product_code string, family string"
    )
    return snaps, products


def labels(spark, rows):
    snaps, products = frames(spark, rows)
    hist = renewals.family_histories(renewals.policy_months(eligibility.eligible_snapshots(snaps, products)))
    return hist, {(r.policy_id, r.family, r.event_date, r.churned) for r in renewals.labels_long(hist, RUN).collect()}


EXPECTED = {
    ("G01", "ESSENTIAL", D(2020, 1, 1), 0), ("G01", "ESSENTIAL", D(2021, 1, 1), 0),
    ("G02", "ESSENTIAL", D(2020, 1, 1), 1),
    ("G03", "ESSENTIAL", D(2020, 1, 1), 1), ("G03", "ESSENTIAL", D(2021, 1, 1), 1),
    ("G04", "ESSENTIAL", D(2020, 1, 15), 1), ("G04", "ESSENTIAL", D(2021, 1, 15), 1),
    ("G05", "ESSENTIAL", D(2020, 1, 1), 1), ("G05", "ESSENTIAL", D(2021, 1, 1), 0),
    ("G06", "ESSENTIAL", D(2020, 1, 1), 1), ("G06", "NETWORK", D(2021, 1, 1), 0),
    ("G07", "ESSENTIAL", D(2020, 1, 1), 0), ("G07", "ESSENTIAL", D(2021, 1, 1), 0),
    ("G13", "ESSENTIAL", D(2021, 4, 1), 1),
    ("G14", "ESSENTIAL", D(2017, 2, 28), 1),
    ("G15", "ESSENTIAL", D(2020, 1, 1), 1), ("G15", "ESSENTIAL", D(2021, 1, 1), 1),
}


def test_hand_worked_labels(spark):
    _, got = labels(spark, cases())
    assert got == EXPECTED


def test_hand_worked_cohort(spark):
    hist, _ = labels(spark, cases())
    cohort = renewals.scoring_cohort(hist, RUN, dt.datetime(2021, 5, 3))
    got = {(r.policy_id, r.churn_essential, r.churn_network) for r in cohort.collect()}
    assert got == {
        ("G01", 1, None), ("G04", 1, None), ("G05", 1, None), ("G06", None, 1), ("G07", 1, None),
        ("G10", 1, None), ("G11", 1, None), ("G13", 1, None), ("G15", 1, None),
    }


def test_duplicates_and_order_change_nothing(spark):
    rows = cases()
    _, once = labels(spark, rows)
    _, twice = labels(spark, list(reversed(rows + rows[::3])))
    assert once == twice


def test_retained_join_form_agrees(spark):
    snaps, products = frames(spark, cases())
    months_df = renewals.policy_months(eligibility.eligible_snapshots(snaps, products))
    cal = renewals.renewal_calendar(months_df)
    retained = {(r.policy_id, r.family, r.event_date) for r in renewals.retained_renewals(cal, months_df).collect()}
    hist = renewals.family_histories(months_df)
    kept = {(r.policy_id, r.family, r.event_date) for r in renewals.labels_long(hist, None).collect() if r.churned == 0}
    assert retained == kept


def test_histories_of_snapshots_equal_those_of_policy_months(spark):
    rows = cases() + [(None, "C", "G16", D(2020, 1, 1), "A1", "T"), *base("G17", start=None), *base("G01")]
    eligible = eligibility.eligible_snapshots(*frames(spark, rows))

    def found(histories):
        return {(r.customer_id, r.policy_id, r.family, r.anchor_date, r.last_period, *(tuple(sorted(a)) for a in (r.months, r.renewals)))
                for r in histories.collect()}

    direct = found(renewals.snapshot_histories(eligible))
    assert len(direct) > 12 and direct == found(renewals.family_histories(renewals.policy_months(eligible)))
