"""Data skew tests: a heavily duplicated row or ID must not be concentrated in one task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pedalcast.llm import jaccard
from pedalcast.llm.packing import pack_documents
from pedalcast.llm.repeats import split_repeats
from pedalcast.llm.sharding import assign_shards
from pedalcast.llm.token_store import read_token_store, write_token_store
from pedalcast.llm.tokens import TokenEncoder
from tests.compare import get_physical_plan, collect_sorted
from tests.llm.corpus import (
    create_df,
    reference_token_ids,
    generate_text,
    tokenizer_path,
)

HOT_VALUES = (None, "x" * 49)
ROWS = [HOT_VALUES] * 1003 + [
    (number, generate_text(9, number)) for number in range(200)
]
TASK_BYTES = 8000


@pytest.fixture(scope="module")
def encoder(spark) -> TokenEncoder:
    return TokenEncoder.from_file(spark, tokenizer_path(), 1)


@pytest.mark.parametrize("shuffled", [False, True])
def test_splits_duplicates_into_runs_without_losing_rows(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    rows = [*ROWS, *[(-1, "light")] * 2, *[(-2, "y" * 5000)] * 2, (-3, "")]
    split_df, total_bytes = split_repeats(create_df(spark, rows), TASK_BYTES)
    run_sizes = Counter(collect_sorted(split_df, "doc_id", "text", "run"))
    assert Counter(row[:2] for row in run_sizes.elements()) == Counter(rows)
    assert total_bytes == sum(len(text) + 1 for _, text in rows)
    assert (
        sorted(count for row, count in run_sizes.items() if row[:2] == HOT_VALUES)
        == [3] + [20] * 50
    )
    assert run_sizes[-1, "light", 0] == 2 and run_sizes[-2, "y" * 5000, 1] == 1


def test_unskewed_input_is_not_shuffled(spark):
    split_df, _ = split_repeats(create_df(spark, ROWS[1000:]), TASK_BYTES)
    assert "Exchange" not in get_physical_plan(split_df)


def test_packing_spreads_duplicates_across_partitions(spark, encoder):
    packed_df = pack_documents(create_df(spark, ROWS), encoder, lane_bytes=TASK_BYTES)
    pieces_df = packed_df.withColumn("lane", F.spark_partition_id()).select(
        "lane", F.inline("pieces")
    )
    partition_counts = Counter(
        collect_sorted(pieces_df.filter("doc_id IS NULL"), "lane")
    )
    assert (
        partition_counts.total() == 1003 and max(partition_counts.values()) < 1003 / 3
    )


def test_token_store_spreads_duplicates_across_shards(spark, encoder, output):
    write_token_store(create_df(spark, ROWS), encoder, output, shard_bytes=TASK_BYTES)
    num_tokens = len(reference_token_ids(HOT_VALUES[1], 1))
    stored_df = read_token_store(spark, output, F.isnull("doc_id"))
    assert collect_sorted(stored_df, "start", "n_tokens") == [
        (n * num_tokens, num_tokens) for n in range(1003)
    ]
    index_df = spark.read.parquet(f"{output}/version=1/index.parquet")
    assert max(Counter(collect_sorted(index_df, "file")).values()) < 1003 / 3


def test_slot_assignment_spreads_duplicates_across_tasks(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    duplicates_df = spark.range(1200, numPartitions=12).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    spark.conf.set(conf_key, "false")
    try:
        assigned_df = assign_shards(duplicates_df, shards=2).withColumn(
            "task", F.spark_partition_id()
        )
        actual = collect_sorted(assigned_df, "shard", "slot", "task")
    finally:
        spark.conf.unset(conf_key)
    assert [row[:2] for row in actual] == [(0, slot) for slot in range(1200)]
    assert max(Counter(task for _, _, task in actual).values()) <= 600


def test_jaccard_join_deduplicates_hot_id_before_blocking(spark, monkeypatch):
    original_sets = jaccard._sets

    def build_sets_with_size_check(rows, wanted, n):
        if len(rows) > 2:
            raise ValueError("a block holds the crowd")
        return original_sets(rows, wanted, n)

    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(jaccard, "_sets", build_sets_with_size_check)
    text = generate_text(60, "crowd")
    rows = [(1, text), *[(2, f"{text} {i // 2}") for i in range(400)]]
    assert collect_sorted(jaccard.jaccard_join(create_df(spark, rows))) == [
        (1, 56, 1, 1),
        (2, 57, 1, 1),
    ]
