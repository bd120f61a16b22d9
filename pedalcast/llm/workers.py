"""Set up a session's Python workers for the corpus operators."""

import io
import math
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import pedalcast
from pedalcast.sources.folders import join_path, new_temp_path, write_bytes

# Processing text takes many times its size in memory, so Spark's 64 MB default is too large.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20

_MIN_TASK_BYTES = 2**20

_ARCHIVE = "pedalcast-workers.zip"
_archive_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    package = Path(pedalcast.__file__).parent
    with _archive_lock:
        shipped = any(file.endswith(_ARCHIVE) for file in spark.sparkContext.listFiles)
        # If the package is not a directory, spark-submit has already distributed it as an archive.
        if package.is_dir() and not shipped:
            path = join_path(new_temp_path(spark, "library"), _ARCHIVE)
            write_bytes(spark, path, _zip_package(package))
            spark.sparkContext.addPyFile(path)


def task_count(spark: SparkSession, total_bytes: int | None, task_bytes: int) -> int:
    """Return the task count for a corpus. Small corpora get smaller tasks to use all cores."""
    total = total_bytes or 1
    min_tasks = min(spark.sparkContext.defaultParallelism, total // _MIN_TASK_BYTES)
    return max(math.ceil(total / task_bytes), min_tasks)


def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
