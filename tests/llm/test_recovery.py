"""Fault tolerance tests: results must not change when executors lose shuffle output mid-job."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from pedalcast.llm import queries
from tests.compare import collect_sorted

# Spark aborts a stage after four consecutive failed attempts.
NUM_SHUFFLE_LOSSES = 3


def lose_shuffle_output(spark: SparkSession) -> None:
    """Unregister all map output to simulate executor loss."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def losses(spark: SparkSession, seconds_apart: float) -> Iterator[None]:
    stop_event = threading.Event()

    def inject_shuffle_losses() -> None:
        for _ in range(NUM_SHUFFLE_LOSSES):
            if not stop_event.wait(seconds_apart):
                lose_shuffle_output(spark)

    thread = threading.Thread(target=inject_shuffle_losses)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_shuffle_loss_triggers_recomputation(spark):
    uuid_df = (
        spark.range(1)
        .selectExpr("reflect('java.util.UUID', 'randomUUID')")
        .repartition(2)
    )
    first_run_rows = uuid_df.collect()
    assert uuid_df.collect() == first_run_rows
    lose_shuffle_output(spark)
    assert uuid_df.collect() != first_run_rows


@pytest.mark.parametrize(
    ("job", "seconds_apart"),
    [
        (queries.stored_token_ids, 0.5),
        (queries.packed_pieces, 0.2),
        (queries.document_shards, 0.4),
        (queries.exact_top_scores, 0.3),
        (corpus_pipeline.run, 3),
    ],
)
def test_shuffle_loss_does_not_change_results(spark, small_data, job, seconds_apart):
    expected = collect_sorted(job(spark, small_data))
    with losses(spark, seconds_apart):
        result_df = job(spark, small_data)
        first_run_rows = result_df.collect()
    # Force the same plan to recompute its shuffles on the next collect.
    lose_shuffle_output(spark)
    assert sorted(first_run_rows) == sorted(result_df.collect()) == expected
