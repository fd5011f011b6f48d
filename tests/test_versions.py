"""Stored versions and fitted stages, on small tables made up for the tests."""

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from panelcast.plans.network_inputs import CODES, input_pipeline
from panelcast.sources.tables import read_stored, session_setting


def matrix_rows(valid):
    base = [("train", 1.0, 3.0, None, [1, 0], 10.0, None, None), ("train", 5.0, -1.0, None, [1, 0], 20.0, 7.0, None), ("train", 1.0, -1.0, None, [0, 1], None, 7.0, None)]
    return base + [("valid", *v) for v in valid]


def test_stages_learn_from_training_rows_and_load_again(spark):
    schema = "split string, " + ", ".join(f"{c} double" for c in CODES) + ", onehot array<int>, a double, b double, c double"
    one = spark.createDataFrame(matrix_rows([(9.0, 3.0, 4.0, [0, 0], 40.0, -5.0, 2.0)]), schema)
    two = spark.createDataFrame(matrix_rows([(5.0, None, None, None, 15.0, None, None), (2.0, 8.0, 1.0, [1, 1], -1e9, 1e9, 0.0)]), schema)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stages"
    pipeline = input_pipeline(["a", "b", "c"])
    pipeline.fit(one).save(path)
    loaded = PipelineModel.load(path)
    # Entries: two positions, awards 1 and 5, transactions -1 and 3, no status, then a, b and c.
    want = [[1, 0, 1, 0, 0, 1, 0.0, 0, 0], [1, 0, 0, 1, 1, 0, 1.0, 0, 0], [0, 1, 1, 0, 1, 0, 0.0, 0, 0], [0, 0, 0, 0, 0, 1, 1.0, 0, 0]]
    assert [r.features for r in loaded.transform(one).collect()] == want
    assert [r.features for r in pipeline.fit(two).transform(one).collect()] == want


def test_many_folders_are_listed_by_few_tasks(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(60).select("id", F.col("id").alias("date")).coalesce(1).write.mode("overwrite").partitionBy("date").parquet(path)
    spark.sparkContext.setJobGroup("listing", "")
    with session_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "32"):
        assert read_stored(spark, path).count() == 60
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages if s) <= 8
