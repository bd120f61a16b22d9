"""Test that task size stays bounded as weather data grows and only required rows are shuffled."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pedalcast.incremental import features
from pedalcast.operators.joins import apply_bloom_filter
from pedalcast.plans.weather import store_readings_by_day
from pedalcast.plans.weather_reports import conflicting_readings
from pedalcast.sources.keyed_table import KeyedTable
from pedalcast.streaming.accidents import stream_feature_table
from pedalcast.streaming.weather import stream_hourly_weather
from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted

NUM_STATIONS = 120


def max_rows_per_file(directory: str) -> int:
    """Return the largest row count of any Parquet file under the directory."""
    files = [path for path in Path(directory).rglob("*.parquet") if path.is_file()]
    return max(pq.read_metadata(file).num_rows for file in files)


def test_bloom_filter_applies_when_keys_exceed_broadcast_threshold(spark, no_broadcast):
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(3).selectExpr("int(nullif(id, 0)) AS key")
    assert collect_sorted(apply_bloom_filter(df, keys_df)) == [(None,), (1,), (2,)]


def test_large_lookup_filters_table_before_shuffle(spark, output, no_broadcast):
    table = KeyedTable(
        spark, output, {"key": "bigint", "value": "int"}, ["key"], buckets=2
    )
    keys_df = spark.range(50).selectExpr("nullif(id, 0) AS key")
    table.merge(0, keys_df.selectExpr("key", "0 AS value"))
    changes_df = keys_df.selectExpr(
        "key", "1 AS value", "IF(key = 2, 'deleted', NULL) AS change"
    )
    table.merge(1, changes_df.filter("key > 1"))
    result_df = table.lookup(keys_df.filter("key IS NULL OR key IN (1, 2, 40)"))
    assert "bit_or" in get_physical_plan(result_df)
    assert collect_sorted(result_df) == [(None, 0), (1, 0), (40, 1)]


def test_streaming_row_selection_and_weather_join_use_small_partitions(
    spark, small_data, output, no_broadcast, monkeypatch
):
    partition_counts = {}

    def track_partition_count(name: str) -> None:
        original_fn = getattr(features, name)

        def wrapper(*args):
            df = original_fn(*args)
            partition_counts[name] = df.rdd.getNumPartitions()
            return df

        monkeypatch.setattr(features, name, wrapper)

    track_partition_count("choose_rows")
    track_partition_count("match_weather")
    monkeypatch.setattr("pedalcast.operators.sizing.DAYS_PER_TASK", 25)
    features_df = stream_feature_table(spark, str(small_data), output)
    assert_matches_sql(features_df, "stream_feature_table", str(small_data))
    assert (
        partition_counts["choose_rows"] > 4 and partition_counts["match_weather"] > 12
    )
