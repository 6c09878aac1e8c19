"""Preprocessing fitted without a model, and feature lookups of the cohort."""

from lapselab.ml import training
from lapselab.plans import features, modeling


def test_preprocessing_covers_every_row_and_feature(spark, sf001):
    cleaned = modeling.fit_preprocessing(spark, sf001)
    vectors = modeling.assemble_features(spark, sf001)
    assert cleaned.count() == vectors.count() > 0
    assert len(cleaned.first().features) == 77 and vectors.first().features_vector.size == 77
    assert modeling.encode_categories(spark, sf001).count() > 0


def test_latest_lookup_keeps_the_cohort(spark, sf001):
    assert features.latest_features(spark, sf001).count() == features.scoring_features(spark, sf001).count()


def test_few_rows_reach_the_learner_in_one_part(spark, monkeypatch):
    rows = spark.range(100).repartition(20)
    assert training.learner_parts(rows) == 1
    assert training.learner_parts(rows.limit(0)) == 1
    monkeypatch.setattr(training, "ROWS_PER_PART", 1)
    assert training.learner_parts(rows) == min(100, spark.sparkContext.defaultParallelism)
