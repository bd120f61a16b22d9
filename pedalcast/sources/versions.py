"""Versioned writes that replace a dataset without deleting existing data.

Each write goes to a new ``version=N`` directory and is committed by creating a marker file.
Readers use the highest committed version, so an interrupted write leaves the previous version
intact and concurrent readers of that version are unaffected.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pedalcast.sources.folders import join_path, glob, parent, touch

FINISHED_MARKER = "_FINISHED"


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block succeeds."""
    existing_versions = map(folder_number, glob(spark, join_path(path, "version=*")))
    version_dir = join_path(path, f"version={max(existing_versions, default=0) + 1}")
    yield version_dir
    touch(spark, join_path(version_dir, FINISHED_MARKER))


def list_committed_versions(spark: SparkSession, path: str) -> list[str]:
    """List the committed version directories under a path or glob pattern, oldest first."""
    markers = glob(spark, join_path(path, "version=*", FINISHED_MARKER))
    return sorted(map(parent, markers), key=folder_number)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest committed version directory, or None if there is none."""
    version_dirs = list_committed_versions(spark, path)
    return version_dirs[-1] if version_dirs else None


def require_current_version(spark: SparkSession, path: str) -> str:
    """Return the latest committed version directory, or raise ``FileNotFoundError``."""
    version_dir = current_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"no write of {path} has run to its end")
    return version_dir


def folder_number(folder: str) -> int:
    """Parse the trailing number from a path such as ``.../version=12``."""
    return int(folder.rpartition("=")[2])
