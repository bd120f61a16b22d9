"""Tests for table storage, the JDBC database and the shared directory."""

import logging
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from pedalcast.operators.sizing import materialize, spread
from pedalcast.sources import folders
from pedalcast.sources.jdbc import SETTINGS_PREFIX, Database
from pedalcast.sources.keyed_table import KeyedTable
from pedalcast.sources.tables import read_table, replace_table
from tests.compare import get_physical_plan, collect_sorted

JANUARY = date(2024, 1, 5)
MARCH = date(2024, 3, 5)
SCHEMA = {"name": "string", "day": "date", "value": "double"}


def fake_cluster_session(**settings):
    """Return a stub SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = SimpleNamespace(get=settings.get, getAll=settings)
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.fixture
def database(tmp_path) -> Database:
    return Database(f"jdbc:derby:memory:{tmp_path.name};create=true", connections=3)


@pytest.fixture
def frame(spark):
    schema = "name string, day date, value double, change string"
    return lambda *rows: spark.createDataFrame(
        [(*row, None)[:4] for row in rows], schema
    )


def test_failed_write_preserves_existing_table(spark, output):
    replace_table(spark.range(2), output, "numbers")
    failing_df = spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id")
    with pytest.raises(PySparkException):
        replace_table(failing_df, output, "numbers")
    assert collect_sorted(read_table(spark, output, "numbers")) == [(0,), (1,)]
    replace_table(spark.range(5, 6), output, "numbers")
    assert collect_sorted(read_table(spark, output, "numbers")) == [(5,)]


@pytest.mark.parametrize("snapshot_every", [2, 50])
def test_keyed_table_applies_upserts_and_deletes(spark, output, frame, snapshot_every):
    table = KeyedTable(spark, output, SCHEMA, ["name", "day"], "day", snapshot_every)
    assert collect_sorted(table.read()) == []
    table.merge(0, frame(("a", JANUARY, 1.0), ("b", MARCH, 2.0), (None, None, 3.0)))
    table.merge(1, frame(("a", JANUARY, 1.0, "deleted"), (None, None, 4.0)))
    assert collect_sorted(table.read()) == [(None, None, 4.0), ("b", MARCH, 2.0)]
    table.merge(5, frame(("a", JANUARY, 5.0), ("b", MARCH, 2.0, "deleted")))
    assert collect_sorted(table.read()) == [(None, None, 4.0), ("a", JANUARY, 5.0)]


def test_merge_is_idempotent_and_rejects_out_of_order_batches(spark, output, frame):
    table = KeyedTable(spark, output, SCHEMA, ["name"])
    table.merge(2, frame(("a", JANUARY, 1.0)))
    table.merge(2, frame(("a", JANUARY, 9.0)))
    with pytest.raises(ValueError, match="cannot follow"):
        table.merge(1, frame())
    assert collect_sorted(table.read()) == [("a", JANUARY, 1.0)]


def test_lookup_prunes_month_partitions(spark, output, frame):
    table = KeyedTable(spark, output, SCHEMA, ["name", "day"], "day")
    table.merge(0, frame(("a", JANUARY, 1.0), ("b", JANUARY, 2.0), ("a", MARCH, 3.0)))
    result_df = table.lookup(frame(("a", JANUARY, 0.0)).select("name", "day"))
    assert (
        "2024-01-01"
        in get_physical_plan(result_df)
        .partition("PartitionFilters")[2]
        .partition("\n")[0]
    )
    assert collect_sorted(result_df) == [("a", JANUARY, 1.0)]


def test_lookup_by_key_prunes_bucket_partitions(spark, output, frame):
    table = KeyedTable(spark, output, SCHEMA, ["name"])
    table.merge(0, frame(*[(str(i), JANUARY, 1.0) for i in range(20)]))
    result_df = table.lookup(frame(("7", JANUARY, 0.0)).select("name"))
    assert (
        "bucket"
        in get_physical_plan(result_df)
        .partition("PartitionFilters")[2]
        .partition("\n")[0]
    )
    assert collect_sorted(result_df, "name") == [("7",)]


def test_snapshot_rewrites_only_changed_partitions_and_preserves_deletes(
    spark, output, frame
):
    table = KeyedTable(spark, output, SCHEMA, ["name", "day"], "day", snapshot_every=2)
    table.merge(0, frame(("a", JANUARY, 1.0), ("b", MARCH, 2.0), ("c", None, 3.0)))
    table.merge(1, frame(("b", MARCH, 2.0, "deleted")))
    table.merge(2, frame(("c", None, 4.0)))
    table.merge(3, frame())
    partitions = sorted(
        path.name for path in Path(output).glob("snapshots/*/*/month=*")
    )
    assert partitions == ["month=2024-03-01", "month=__HIVE_DEFAULT_PARTITION__"]
    assert collect_sorted(table.read()) == [("a", JANUARY, 1.0), ("c", None, 4.0)]


def test_renew_merges_only_changed_rows(spark, output, frame):
    table = KeyedTable(spark, output, SCHEMA, ["name"])
    table.merge(
        0,
        frame(*[(name, JANUARY, 1.0) for name in ("same", "moved", "gone", "outside")]),
    )
    source_df = frame(
        ("same", JANUARY, 1 + 1e-12), ("moved", JANUARY, None), ("new", MARCH, 2.0)
    )
    scope_df = spark.createDataFrame(
        [("same",), ("moved",), ("gone",), ("new",)], "name string"
    )
    table.renew(1, scope_df, source_df.drop("change"))
    expected_changes = {"gone": "deleted", "moved": "updated", "new": "inserted"}
    assert dict(collect_sorted(table.changes(1), "name", "change")) == expected_changes
    assert collect_sorted(table.read(), "name") == [
        ("moved",),
        ("new",),
        ("outside",),
        ("same",),
    ]


def test_jdbc_replace_rewrites_table_when_task_retry_duplicates_rows(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, properties):
        monkeypatch.undo()
        for save_mode in (mode, "append"):
            original_jdbc(writer, url, table, save_mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database.replace("numbers", spark.range(2), key="id")
    assert collect_sorted(database.read(spark, "numbers")) == [(0,), (1,)]


def test_failed_jdbc_replace_preserves_existing_table(spark, database):
    database.replace("numbers", spark.range(2), key="id")
    failing_df = spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id")
    with pytest.raises(PySparkException):
        database.replace("numbers", failing_df, key="id")
    assert collect_sorted(database.read(spark, "numbers")) == [(0,), (1,)]
    index_query = "(SELECT conglomeratename FROM sys.sysconglomerates WHERE isindex) i"
    assert (
        sum(
            name.startswith("SHARD_")
            for (name,) in collect_sorted(database.read(spark, index_query))
        )
        == 1
    )


def test_small_binary_file_round_trip(spark, tmp_path):
    path = str(tmp_path / "a b" / "bytes")
    folders.write_bytes(spark, path, b"\x00\xff")
    assert folders.read_bytes(spark, path) == b"\x00\xff"
    assert folders.as_uri(spark, path).endswith("/a%20b/bytes")


def test_database_loads_from_spark_conf_and_hides_password_in_repr():
    # The URL and password are dummy test values.
    options = {
        "url": "jdbc:postgresql://db.invalid/x",
        "password": "made-up",
        "numPartitions": "2",
    }
    session = fake_cluster_session(
        **{SETTINGS_PREFIX + name: value for name, value in options.items()}
    )
    database = Database.from_settings(session)
    assert database == Database(options["url"], {"password": "made-up"}, connections=2)
    assert "made-up" not in repr(database)


@pytest.mark.parametrize("resource", [Database.from_settings, folders.shared_folder])
def test_cluster_does_not_fall_back_to_local_storage(resource):
    with pytest.raises(ValueError, match="all executors reach"):
        resource(fake_cluster_session())


def test_materialize_checkpoints_to_shared_directory(spark):
    pattern = folders.join_path(folders.shared_folder(spark), "*", "rdd-*")
    existing_checkpoints = set(folders.glob(spark, pattern))
    df = materialize(spark.range(3))
    assert set(folders.glob(spark, pattern)) - existing_checkpoints
    assert df.count() == 3


def test_spread_repartitions_only_large_scans_with_few_splits(spark, tmp_path):
    def write_and_read(name: str, num_rows: int, num_files: int):
        path = str(tmp_path / f"100% {name}")
        spark.range(num_rows, numPartitions=num_files).selectExpr(
            "xxhash64(id) AS id"
        ).write.parquet(path)
        return spark.read.parquet(path)

    tiny_df = write_and_read("tiny", 10, 1)
    single_file_df = write_and_read("lone", 10**5, 1)
    multi_file_df = write_and_read("divided", 10**5, 4)
    assert spread(tiny_df) is tiny_df
    assert spread(multi_file_df) is multi_file_df
    assert (
        spread(single_file_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
