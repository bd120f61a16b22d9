"""Run streaming queries, either until all available data is processed or indefinitely."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pedalcast.sources.folders import join_path


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a streaming query.

    Without an ``interval`` (e.g. ``"5 minutes"``), the query processes available files and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run(writer: DataStreamWriter, output_dir: str, trigger: Pace) -> None:
    """Start a streaming query, checkpointing under ``output_dir``, and await termination."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger_options).start(
        checkpointLocation=join_path(output_dir, "progress")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    df: DataFrame,
    process_batch: Callable[[int, DataFrame], None],
    output_dir: str,
    trigger: Pace,
) -> None:
    """Call ``process_batch(batch_id, batch_df)`` per batch. A restart may replay the last batch."""
    writer = df.writeStream.outputMode("update")
    run(
        writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_id, batch_df)
        ),
        output_dir,
        trigger,
    )


def rebalance_batch(df: DataFrame) -> DataFrame:
    """Repartition a micro-batch across all cores if it would otherwise leave most of them idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.select().rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores)
    )
