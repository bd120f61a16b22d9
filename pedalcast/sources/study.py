"""Readers for the severity study's tables."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.sources import schemas
from pedalcast.sources.tables import read_table, stream_table

STUDY_TABLE = "study_accidents"
RUNS_TABLE = "experiment_runs"
BACKUPS_TABLE = "run_backups"
SCORES_TABLE = "model_scores"
DUEL_RUNS_TABLE = "duel_runs"


def read_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table used for model training: one row per accident."""
    return read_table(spark, data_dir, STUDY_TABLE)


def stream_study(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feature table as a stream."""
    return stream_table(
        spark, data_dir, STUDY_TABLE, schemas.FEATURE_SCHEMA, files_per_batch
    )


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run log: one row per experiment run."""
    return read_table(spark, data_dir, RUNS_TABLE)


def read_run_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the backup list of runs."""
    return read_table(spark, data_dir, BACKUPS_TABLE)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the final models' test-set scores: one row per experiment, model and accident."""
    return read_table(spark, data_dir, SCORES_TABLE)
