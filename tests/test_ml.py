"""The rider-type model: labels, split, training, scoring and reloading."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tripflow.operators import ml
from tripflow.plans import model


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_labels_by_descending_frequency(spark, folder):
    labels = model.rider_type_labels(spark, folder).orderBy("label").collect()
    assert [r.label for r in labels] == [float(i) for i in range(len(labels))]
    counts = [r.trips for r in labels]
    assert counts == sorted(counts, reverse=True)


def test_split_is_stable_and_near_its_share(spark, folder):
    split = model.train_test_split(spark, folder)
    again = model.train_test_split(spark, folder).repartition(3)
    assert split.exceptAll(again).count() == 0
    n = split.count()
    share = split.filter(F.col("split") == "test").count() / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)


@pytest.fixture(scope="module")
def trained(spark, folder):
    return model.rider_type_training(spark, folder).first()


def test_training_clears_the_floor(trained):
    n = trained.n_train + trained.n_test
    assert abs(trained.n_test / n - 0.2) <= 3 * math.sqrt(0.16 / n)
    if n >= 2000:
        assert trained.auc >= 0.70
        assert trained.auc_hard > 0.5


def test_scores_follow_the_probability(spark, folder, trained):
    scored = model.score_rides(spark, folder)
    assert scored.filter((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count() == 0
    assert scored.select("prediction").distinct().count() == 2
    unseen = scored.filter(~F.col("usertype").isin("Subscriber", "Customer") | F.col("usertype").isNull())
    assert unseen.filter(F.col("label") != 2.0).count() == 0


def test_prediction_counts_add_up(spark, folder, trained):
    counts = model.prediction_counts(spark, folder).collect()
    overall = [r for r in counts if r.overall]
    assert len(overall) == 1
    parts = [r for r in counts if not r.overall]
    assert sum(r.scored for r in parts) == overall[0].scored
    assert sum(r.correct for r in parts) == overall[0].correct


def test_reloaded_model_predicts_the_same(spark, folder):
    rows = model.rider_type_model_reload(spark, folder)
    assert rows.filter(~F.col("prediction_before").eqNullSafe(F.col("prediction_after"))).count() == 0
    assert rows.count() == model.rider_features(spark, folder).count()


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = ml.hash_split(df, ["k"]).collect()
    b = ml.hash_split(df.repartition(7), ["k"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
