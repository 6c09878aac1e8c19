"""Features that expire, profiles of arriving requests, digits of sent numbers, changed input files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lapselab.operators import features as feat
from lapselab.plans import features as jobs
from lapselab.session import files_fingerprint, new_workspace
from lapselab.sources.schemas import PERSON_FEATURE_TABLE, PERSON_FEATURES
from tests.helpers import assert_same_rows

D, T = dt.date, dt.datetime


def test_matches_expire_at_the_limit_and_no_older_row_steps_in(spark):
    rows = spark.createDataFrame([("a", D(2021, 3, 31)), ("b", D(2021, 3, 31)), ("c", D(2021, 3, 31))], "k string, event_date date")
    view = [("a", D(2021, 2, 28), 1), ("b", D(2021, 2, 27), 2), ("b", D(2020, 1, 1), 3), ("c", D(2021, 4, 1), 4)]
    view = spark.createDataFrame(view, "k string, feature_date date, x int")
    matched = feat.attach_as_of(rows, view, ["k"], "event_date", ["x"], "m")
    got = {r.k: (r.state, r.m and r.m.x) for r in feat.keep_fresh(matched, "m", "event_date", 1, "state").collect()}
    assert got == {"a": ("fresh", 1), "b": ("expired", None), "c": ("none", None)}
    got = {r.k: (r.state, r.m and r.m.x) for r in feat.keep_fresh(matched, "m", "event_date", None, "state").collect()}
    assert got == {"a": ("fresh", 1), "b": ("fresh", 2), "c": ("none", None)}


def unpacked(rows):
    return [(*r[:4], *sorted(r.num_features.items()), *sorted(r.str_features.items())) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_without_a_maximum_age_are_those_of_the_labels(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    whole = jobs.labelled_features(spark, root).select(*jobs.LABEL_KEYS, "num_features", "str_features").collect()
    ageless = jobs.expiring_features(spark, root, None, None)
    assert_same_rows(unpacked(ageless.select(*jobs.LABEL_KEYS, "num_features", "str_features").collect()), unpacked(whole))
    fresh = jobs.expiring_features(spark, root)
    assert fresh.count() == len(whole)
    expired = fresh.where((F.col("person_match") != "fresh") & F.exists(F.map_values("str_features"), lambda v: v.isNotNull()))
    assert expired.count() == 0


def test_profiles_fill_what_a_request_lacks(spark):
    name, number = [next(f.name for f in PERSON_FEATURE_TABLE if f.name in PERSON_FEATURES and f.dataType.typeName() == t) for t in ("string", "double")]

    def profile(customer, date, ingested, text, value):
        given = {"customer_id": customer, "feature_date": date, "ingested_at": ingested, name: text, number: value}
        return tuple(given.get(f.name) for f in PERSON_FEATURE_TABLE)

    profiles = [
        profile("a", D(2021, 1, 1), T(2021, 1, 5), "old", 1.0),
        profile("a", D(2021, 2, 1), T(2021, 2, 5), "new", 2.0),
        profile("a", D(2021, 2, 1), T(2021, 3, 5), "restated", None),
        profile("a", D(2020, 12, 1), T(2021, 3, 9), "late and older", 9.0),
        profile("b", D(2020, 3, 31), T(2020, 4, 1), "at the limit", 4.0),
    ]
    schema = f"i int, customer_id string, received_at timestamp_ntz, {', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in PERSON_FEATURE_TABLE if f.name in PERSON_FEATURES)}"

    def record(i, customer, received, **sent):
        return (i, customer, received, *[sent.get(f.name) for f in PERSON_FEATURE_TABLE if f.name in PERSON_FEATURES])

    records = [
        record(0, "a", T(2021, 2, 5)),
        record(1, "a", T(2021, 2, 4, 23), **{name: "sent"}),
        record(2, "a", T(2021, 3, 10)),
        record(3, "b", T(2021, 3, 31, 12)),
        record(4, "b", T(2021, 4, 1)),
        record(5, None, T(2021, 4, 1)),
        record(6, "A", T(2021, 4, 1)),
    ]
    found = feat.fill_from_profiles(spark.createDataFrame(records, schema), spark.createDataFrame(profiles, PERSON_FEATURE_TABLE))
    assert {r.i: (r.profile_date, r[name], r[number]) for r in found.collect()} == {
        0: (D(2021, 2, 1), "new", 2.0),
        1: (D(2021, 1, 1), "sent", 1.0),
        2: (D(2021, 2, 1), "restated", None),
        3: (D(2020, 3, 31), "at the limit", 4.0),
        4: (None, None, None),
        5: (None, None, None),
        6: (None, None, None),
    }


def test_one_rewritten_file_changes_the_fingerprint(spark):
    folder = new_workspace(spark, "fingerprint")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, p string")
    rows.write.partitionBy("p").parquet(folder)
    before = files_fingerprint(spark, [folder])
    assert files_fingerprint(spark, [folder]) == before
    rows.where("p = 'b'").drop("p").write.mode("overwrite").parquet(f"{folder}/p=b")
    assert files_fingerprint(spark, [folder]) != before
