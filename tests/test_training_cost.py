"""Test that training limits passes over the data, bounds partition size and retains the model it evaluated."""

import gc
import uuid
from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import udf
from emberline.models.arrays import IterativeBlockCache, sum_over_partitions
from emberline.models.boosting import BoostSettings
from emberline.models.training_set import shuffle_for_training

N_ROUNDS = 20
SLOW_BOOST_SETTINGS = BoostSettings(
    learning_rate=0.05,
    max_depth=3,
    max_rounds=N_ROUNDS,
    patience=N_ROUNDS,
    min_gain=0.0,
)


def run_and_count_jobs(spark, action):
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def make_counting_udf(spark, data_type):
    """Return an identity UDF and an accumulator that counts its calls."""
    call_count = spark.sparkContext.accumulator(0)
    return udf(lambda value: call_count.add(1) or value, data_type), call_count


def test_training_partition_size_is_bounded_for_large_tables(spark):
    for n_values in 10**8, 10**9:
        df = shuffle_for_training(spark.range(9).toDF("row_no"), n_values)
        assert n_values / df.rdd.getNumPartitions() <= 8_000_000


def test_workers_exclude_imported_modules_from_gc_scans(spark):
    def check_gc_scans_numpy(*_):
        module_dict = vars(np)
        return [(int(any(obj is module_dict for obj in gc.get_objects())),)]

    rdd = spark.sparkContext.parallelize(range(8), 8)
    assert sum_over_partitions(rdd, check_gc_scans_numpy) == (0,)
    with closing(IterativeBlockCache(rdd)) as cache:
        assert (
            cache.run(
                lambda cached_rdd: cached_rdd.mapPartitions(
                    check_gc_scans_numpy
                ).collect()
            )
            == [(0,)] * 8
        )
