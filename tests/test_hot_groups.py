"""Test that joins and rankings stay correct and evenly distributed under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pedalcast.operators import joins, ranking
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third with key 0, a third with a null key, the rest over many keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 100 + 1 END AS key"
    return spark.range(900).selectExpr("id", key_expr, "id % 7 AS amount")


@pytest.fixture
def lookup(spark):
    return spark.range(-5, 60).selectExpr("nullif(id, -1) AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, lookup, no_broadcast, how):
    joined_df = joins.join_lookup(rows, lookup, ["key"], spread_by=["id"], how=how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, rows.join(lookup, "key", how))


def test_small_lookup_is_broadcast(rows, lookup):
    joined_df = joins.join_lookup(rows, lookup, ["key"], spread_by=["id"])
    assert "SortMergeJoin" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, rows.join(lookup, "key", "left"))


def test_salting_splits_hot_keys_and_replicates_only_their_lookup_rows(rows, lookup):
    rows, replicated_df = joins.salted(rows, lookup, ["key"], ["id"], rows_per_salt=30)
    assert (
        rows.groupBy("key", joins.SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < 60
    )
    assert collect_sorted(replicated_df.groupBy("key").count().filter("count > 1")) == [
        (None, 10),
        (0, 10),
    ]


def test_keys_beyond_hot_key_limit_are_still_joined(
    rows, lookup, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", 1)
    joined_df = joins.join_salted(rows, lookup, ["key"], spread_by=["id"])
    assert_same_rows(joined_df, rows.join(lookup, "key", "left"))


def test_null_safe_join_matches_null_keys(rows, lookup):
    joined_df = joins.join_null_safe(rows.filter("id < 2"), lookup, ["key"])
    assert collect_sorted(joined_df, "id", "key", "value") == [
        (0, 0, 0),
        (1, None, -10),
    ]


def test_running_totals_match_window_sums(rows):
    window = Window.partitionBy("key")
    expected_df = rows.withColumns(
        {
            "amount_so_far": F.sum("amount").over(window.orderBy(F.desc("id"))),
            "amount_total": F.sum("amount").over(window),
        }
    )
    assert_same_rows(
        ranking.with_running_totals(rows, ["key"], [F.desc("id")], ["amount"]),
        expected_df,
    )


def test_row_numbers_are_consecutive_when_group_spans_all_partitions(spark):
    df = spark.range(500).withColumn("key", F.lit("all"))
    ranked_df = ranking.with_row_number(df, ["key"], ["id"])
    assert collect_sorted(ranked_df, "id", "place") == [(i, i + 1) for i in range(500)]
