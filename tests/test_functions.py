"""Small operator cases: calendar, split hash, cleaning, cutoff, AUC, as-of join."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapselab.functions import dates, split
from lapselab.functions.cleaning import clean_wide
from lapselab.functions.scores import threshold_label
from lapselab.functions.text import clean_text
from lapselab.operators.asof import asof_join
from lapselab.operators.metrics import grouped_auc

D = dt.date


def test_period_to_date():
    assert dates.period_to_date("202105") == D(2021, 5, 1)
    assert dates.period_to_date(D(2021, 5, 17)) == D(2021, 5, 1)
    assert dates.period_to_date("", today=D(2024, 3, 9)) == D(2024, 3, 1)
    assert dates.period_to_date(None, today=D(2024, 3, 9)) == D(2024, 3, 1)
    assert dates.period_to_date("None", today=D(2024, 3, 9)) == D(2024, 3, 1)
    with pytest.raises(ValueError):
        dates.period_to_date("202113")
    with pytest.raises(ValueError):
        dates.period_to_date("May 2021")


def test_tenure_and_renewal_dates(spark):
    df = spark.createDataFrame([(D(2020, 1, 15), D(2021, 1, 1)), (D(2020, 2, 29), D(2020, 3, 1))], "s date, p date")
    row = df.select(
        dates.months_crossed(F.col("s"), F.col("p")).alias("m"),
        dates.policy_year(F.col("s"), F.col("p")).alias("y"),
        dates.renewal_date(F.col("s"), dates.policy_year(F.col("s"), F.col("p"))).alias("e"),
    ).collect()
    assert (row[0].m, row[0].y) == (12, 1)
    assert row[1].e == D(2021, 2, 28)
    check = spark.range(1).select(dates.check_date(F.lit(D(2021, 2, 28))).alias("c")).first().c
    assert check == D(2021, 3, 28)


def test_hash_split_cases(spark):
    rows = [(D(2021, 1, 1), "C1", "P1"), (D(2021, 1, 1), "C1", "P6"), (D(2021, 1, 1), "C1", "P2"), (D(2021, 1, 1), None, "P2")]
    df = spark.createDataFrame(rows, "d date, c string, p string")
    key = split.split_key(F.col("d"), F.col("c"), F.col("p"))
    got = [r.s for r in df.select(split.split_name(split.hash_bucket(key)).alias("s")).collect()]
    assert got == ["TEST", "VALIDATE", "TRAIN", "TRAIN"]


def test_split_survives_repartitioning(spark):
    df = spark.range(2000).select(
        F.date_add(F.lit(D(2020, 1, 1)), (F.col("id") % 400).cast("int")).alias("d"),
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("c"),
        F.lit("P").alias("p"),
    )
    bucket = split.hash_bucket(split.split_key(F.col("d"), F.col("c"), F.col("p")))
    a = {(r.c, r.b) for r in df.select("c", bucket.alias("b")).collect()}
    b = {(r.c, r.b) for r in df.repartition(7).select("c", bucket.alias("b")).collect()}
    assert a == b
    shares = df.select(bucket.alias("b")).groupBy("b").count().collect()
    assert len(shares) == 10


def test_clean_text(spark):
    df = spark.createDataFrame([(" Jesús  María-Breña ",), (" Villa  Ñuño-Álamo ",), (None,), ("lima",)], "t string")
    got = [r.c for r in df.select(clean_text(F.col("t")).alias("c")).collect()]
    assert got == ["JESUS MARIA BRENA", "VILLA NUNO ALAMO", None, "LIMA"]
    again = df.select(clean_text(clean_text(F.col("t"))).alias("c")).collect()
    assert [r.c for r in again] == got


def test_cleaning_rules(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), None), ("Breña", 5.0, 2.0)], "district string, amount_claimed double, open_units double"
    )
    out = clean_wide(df).collect()
    assert (out[0].district, out[0].amount_claimed, out[0].open_units) == ("LIMA", 0.0, None)
    assert (out[1].district, out[1].amount_claimed, out[1].open_units) == ("BRENA", 5.0, 2.0)


def test_threshold_label(spark):
    df = spark.createDataFrame([(0.49,), (0.5,), (0.51,), (float("nan"),), (None,)], "s double")
    assert [r.p for r in df.select(threshold_label(F.col("s")).alias("p")).collect()] == [0, 0, 1, 0, 0]


def test_grouped_auc(spark):
    df = spark.createDataFrame(
        [("a", 0, 0.1), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 1, 0.9), ("b", 1, 0.3), ("b", 1, 0.7)], "g string, y int, s double"
    )
    got = {r.g: r.auc for r in grouped_auc(df, ["g"], "y", "s").collect()}
    assert got["a"] == pytest.approx(0.875)
    assert got["b"] is None


def test_grouped_auc_matches_pairwise_count(spark):
    """Brute force: share of (churned, retained) pairs ordered correctly, ties one half."""
    import random

    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(300)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame([("g", y, s) for y, s in rows], "g string, y int, s double")
    assert grouped_auc(df, ["g"], "y", "s").first().auc == pytest.approx(brute)


def test_asof_backward_keeps_null_row(spark):
    feats = spark.createDataFrame([("k", D(2020, 1, 1), 10.0), ("k", D(2020, 3, 1), None)], "key string, feature_date date, x double")
    events = spark.createDataFrame(
        [("k", D(2019, 12, 1)), ("k", D(2020, 1, 1)), ("k", D(2020, 2, 1)), ("k", D(2020, 3, 1)), (None, D(2020, 2, 1))],
        "key string, t date",
    )
    out = asof_join(events, feats, ["key"], "t", "feature_date", ["x"], "backward", "m")
    got = sorted(((r.key, r.t, r.m.x if r.m else None) for r in out.collect()), key=str)
    assert got == sorted([("k", D(2019, 12, 1), None), ("k", D(2020, 1, 1), 10.0), ("k", D(2020, 2, 1), 10.0),
                          ("k", D(2020, 3, 1), None), (None, D(2020, 2, 1), None)], key=str)
    assert out.count() == events.count()


def test_asof_forward(spark):
    facts = spark.createDataFrame([("k", D(2020, 6, 1), 1), ("k", D(2021, 6, 1), 0)], "key string, d date, y int")
    probes = spark.createDataFrame([("k", D(2020, 6, 1)), ("k", D(2020, 7, 1)), ("k", D(2021, 7, 1))], "key string, t date")
    out = asof_join(probes, facts, ["key"], "t", "d", ["y"], "forward", "m").collect()
    got = {r.t: (r.m.d if r.m else None) for r in out}
    assert got == {D(2020, 6, 1): D(2020, 6, 1), D(2020, 7, 1): D(2021, 6, 1), D(2021, 7, 1): None}
