"""Hadoop file system utilities and the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
import uuid
from contextlib import closing
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def parent(path: str) -> str:
    """Return the parent directory of a path."""
    return path.rpartition("/")[0]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI as reported by Spark."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def as_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, percent-encoded URI that does not depend on Hadoop's defaults."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory and configure it for checkpointing.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or (
        checkpoint_dir and parent(checkpoint_dir)
    )
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="pedalcast-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        folder = Path(temp_dir).as_uri()
    # Spark stores checkpoints in a subdirectory of the configured directory.
    if not checkpoint_dir or as_uri(spark, parent(checkpoint_dir)) != as_uri(
        spark, folder
    ):
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a new path for the job in the shared directory."""
    return str(output) if output else new_temp_path(spark, job_name)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
