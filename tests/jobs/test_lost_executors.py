"""Tests that job results are unaffected by repeated executor loss."""

import threading
from contextlib import contextmanager

import pytest

from tallgrove.cli import find_jobs
from tests.support import assert_same_rows


@contextmanager
def losing_executors(spark, times):
    """Simulate executor loss by dropping all shuffle output and cached blocks once per second."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_executor_data():
        for _ in range(times):
            if stop_event.wait(1):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=drop_executor_data)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "hiring_forest_fit",
        "diabetes_permutation_box_stats",
        "chunk_mmr_search",
        "paper_index_refresh_stream",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, small_tables, name):
    job = find_jobs()[name]
    expected = job(spark, small_tables).toArrow()
    with losing_executors(spark, times=6):
        actual = job(spark, small_tables).toArrow()
    assert_same_rows(actual, expected)
