"""Model-based jobs, checked on held-out data: jobs with an id divisible by 5."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from fleetlens.plans import models
from fleetlens.plans.workload import task_last_class_eviction
from fleetlens.schemas import TABLES
from fleetlens.sources.tables import read_table


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("seed", [7, 99])
def test_eviction_risk_ranks_held_out_tasks(spark, sf01, seed):
    te = read_table(spark, sf01, "task_events")
    me = read_table(spark, sf01, "machine_events")
    scored = models.eviction_risk_model(te, me, seed=seed)
    labels = task_last_class_eviction(te).select("job_id", "task_index", F.col("evicted").cast("double").alias("label"))
    joined = scored.join(labels, ["job_id", "task_index"])
    assert scored.filter(~models.is_held_out("job_id")).count() == 0
    assert joined.count() == scored.count()
    assert scored.filter((F.col("p_evicted") < 0) | (F.col("p_evicted") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_evicted", labelCol="label").evaluate(joined)
    assert auc >= 0.57


def test_eviction_features_use_only_first_schedule(spark):
    # Made-up task: scheduled first at priority 1 on machine 5, later re-scheduled at priority 9.
    te = spark.createDataFrame(
        [
            (10, None, 5, 0, 5, 1, "u", 0, 1, 0.5, 0.25, 0.0, 0),
            (20, None, 5, 0, 6, 1, "u", 2, 9, 0.9, 0.9, 0.9, 1),
            (30, None, 5, 0, 6, 2, "u", 2, 9, 0.9, 0.9, 0.9, 1),
        ],
        TABLES["task_events"],
    )
    me = spark.createDataFrame([(0, 5, 0, "p", 0.5, 0.75)], TABLES["machine_events"])
    row = models.eviction_features(te, me).first()
    assert (row.scheduling_class, row.priority, row.cpu_request, row.cpus, row.memory, row.label) == (
        0.0, 1.0, 0.5, 0.5, 0.75, 1.0,
    )


def test_job_outcome_forecast_is_a_distribution_over_endings(spark, sf01):
    je = read_table(spark, sf01, "job_events")
    te = read_table(spark, sf01, "task_events")
    f = models.job_outcome_forecast(je, te).cache()
    assert f.count() > 100
    assert f.filter(~models.is_held_out("job_id")).count() == 0
    total = F.col("p_finish") + F.col("p_fail") + F.col("p_kill") + F.col("p_evict")
    assert f.filter(F.abs(total - 1.0) > 1e-6).count() == 0
    acc = f.agg(F.avg((F.col("predicted_event") == F.col("actual_event")).cast("double"))).first()[0]
    majority = f.groupBy("actual_event").count().agg(F.max("count")).first()[0] / f.count()
    assert acc >= majority - 0.02


def test_usage_clusters_cover_every_profiled_task(spark, sf001):
    tu = read_table(spark, sf001, "task_usage")
    c = models.usage_profile_clusters(tu, k=4, seed=3).cache()
    tasks = tu.select("job_id", "task_index").distinct().count()
    assert c.count() == c.select("job_id", "task_index").distinct().count() == tasks
    assert c.select("cluster").distinct().count() == 4
    again = models.usage_profile_clusters(tu, k=4, seed=3)
    assert sorted(c.select("job_id", "task_index", "cluster").collect()) == sorted(
        again.select("job_id", "task_index", "cluster").collect()
    )
    feats = VectorAssembler(inputCols=models.PROFILE_FEATURES, outputCol="raw").transform(c.fillna(0.0))
    feats = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(feats).transform(feats)
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(feats)
    assert silhouette > 0.2
