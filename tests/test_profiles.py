"""Profiles against brute-force statistics of small hand-made columns."""

import math

import pytest

from lapselab.operators import profiling


def _rows():
    # x: values with NULL and NaN; c: constant; e: all missing; s: strings with NULL.
    xs = [1.0, 2.0, 2.0, 0.0, 10.0, None, float("nan"), -3.0]
    return [(x, 5.0, None, s) for x, s in zip(xs, ["a", "b", "b", None, "c", "a", "b", "d"])]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(_rows(), "x double, c double, e double, s string")


def _brute(values):
    v = sorted(values)
    n = len(v)
    mean = sum(v) / n
    m2 = sum((a - mean) ** 2 for a in v) / n
    m3 = sum((a - mean) ** 3 for a in v) / n
    m4 = sum((a - mean) ** 4 for a in v) / n
    q = [v[max(0, math.ceil(p * n) - 1)] for p in (0.25, 0.5, 0.75)]
    sd = math.sqrt(sum((a - mean) ** 2 for a in v) / (n - 1))
    return dict(mean=mean, stddev=sd, skewness=m3 / m2 ** 1.5, kurtosis=m4 / m2 ** 2 - 3, p25=q[0], p50=q[1], p75=q[2])


def test_exact_profile(df):
    prof = {r.column: r for r in profiling.profile_columns(df, ["x", "c", "e"], ["s"]).collect()}
    x = prof["x"]
    assert (x.rows, x.missing, x.distinct, x.zeros, x.min, x.max) == (8, 2, 5, 1, -3.0, 10.0)
    for k, v in _brute([1.0, 2.0, 2.0, 0.0, 10.0, -3.0]).items():
        assert getattr(x, k) == pytest.approx(v), k
    c = prof["c"]
    assert (c.distinct, c.stddev, c.skewness, c.kurtosis) == (1, 0.0, None, None)
    e = prof["e"]
    assert (e.missing, e.distinct, e.min, e.p50) == (8, 0, None, None)
    s = prof["s"]
    assert (s.kind, s.rows, s.missing, s.distinct, s.mean) == ("string", 8, 1, 4, None)


def test_approx_profile_close(df):
    exact = {r.column: r for r in profiling.profile_columns(df, ["x"], ["s"]).collect()}
    approx = {r.column: r for r in profiling.profile_columns(df, ["x"], ["s"], exact=False).collect()}
    assert approx["x"].distinct == exact["x"].distinct
    assert approx["x"].p50 in {1.0, 2.0}


def test_distributions(df):
    rows = profiling.distributions(df, ["x", "c", "e"], ["s"]).collect()
    bins = {(r.column, r.position): r.rows for r in rows if r.item == "bin"}
    assert sum(v for (c, _), v in bins.items() if c == "x") == 6
    assert sorted(p for c, p in bins if c == "x") == list(range(10))
    assert bins[("x", 0)] == 1 and bins[("x", 9)] == 1 and bins[("x", 5)] == 0
    assert [k for k in bins if k[0] == "c"] == [("c", 0)]
    assert not [k for k in bins if k[0] == "e"]
    tops = sorted((r.position, r.value, r.rows) for r in rows if r.item == "top")
    assert tops == [(1, "b", 3), (2, "a", 2), (3, "c", 1), (4, "d", 1)]


def test_compare_and_psi(spark, df):
    other = spark.createDataFrame([(20.0, 5.0, None, "zz"), (None, 5.0, None, "a")], df.schema)
    shares = {(r.column, r.bucket): (r.train_share, r.test_share) for r in profiling.compare(df, other, ["x"], ["s"]).collect()}
    assert shares[("x", "bin_9")] == (pytest.approx(1 / 8), pytest.approx(1 / 2))
    assert shares[("x", "(missing)")] == (pytest.approx(2 / 8), pytest.approx(1 / 2))
    assert shares[("s", "(other)")][1] == pytest.approx(1 / 2)
    psi = {r.feature: r.psi for r in profiling.psi(df, df, ["x"], ["s"]).collect()}
    assert psi == {"x": pytest.approx(0.0), "s": pytest.approx(0.0)}


def test_associations(spark):
    rows = [(float(i), "a" if i < 5 else "b", 1 if i >= 5 else 0) for i in range(10)]
    df = spark.createDataFrame(rows, "x double, s string, target int")
    got = {r.feature: (r.measure, r.value) for r in profiling.associations(df, ["x"], ["s"], "target").collect()}
    assert got["s"] == ("correlation_ratio", pytest.approx(1.0))
    assert got["x"][0] == "pearson" and got["x"][1] == pytest.approx(0.8703882797784892)


def test_exact_quartiles_of_many_values(spark):
    rows = spark.range(10_001).selectExpr("cast(pmod(xxhash64(id), 5000) as double) x", "cast(id as double) y")
    prof = {r.column: r for r in profiling.profile_columns(rows, ["x", "y"], []).collect()}
    xs = [r.x for r in rows.collect()]
    want = _brute(xs)
    assert (prof["x"].p25, prof["x"].p50, prof["x"].p75) == (want["p25"], want["p50"], want["p75"])
    assert prof["x"].distinct == len(set(xs)) and (prof["y"].p25, prof["y"].distinct) == (2500.0, 10_001)
