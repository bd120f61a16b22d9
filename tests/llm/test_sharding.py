"""Tests for shard assignment against item-by-item best-fit-decreasing bin packing."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast.llm.best_fit import OpenBinTree, best_fit_decreasing, find_min_capacity
from pedalcast.llm.queries import document_shards
from pedalcast.llm.sharding import assign_shards, write_shards
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_colliding_columns,
)

SIZES = st.lists(st.integers(1, 60), max_size=120)


def reference_bin_packing(sizes: list[int], capacity: int) -> list[int]:
    """Return each item's best-fit bin index, in decreasing order of item size."""
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        assignments.append(min(candidates)[1] if candidates else len(free_space))
        if not candidates:
            free_space.append(capacity)
        free_space[assignments[-1]] -= size
    return assignments


@settings(deadline=None)
@given(SIZES, st.integers(1, 100))
def test_batched_packing_matches_item_by_item_packing(sizes, capacity):
    runs = best_fit_decreasing(list(Counter(sizes).items()), capacity)
    assert [run.bin for run in runs for _ in range(run.items)] == reference_bin_packing(
        sizes, capacity
    )


@settings(deadline=None)
@given(SIZES, st.integers(1, 9))
def test_min_capacity_is_sufficient_and_tight(sizes, num_bins):
    capacity = find_min_capacity(list(Counter(sizes).items()), num_bins)
    assert len(set(reference_bin_packing(sizes, capacity))) <= num_bins
    assert (
        len(sizes) <= num_bins
        or len(set(reference_bin_packing(sizes, capacity - 1))) > num_bins
    )


def test_open_bin_tree_stays_balanced():
    tree = OpenBinTree()
    for free_space in range(3000):
        tree.add((free_space, 0))
    assert [tree.take_tightest(500) for _ in range(2000)] == [
        (n, 0) for n in range(500, 2500)
    ]
    assert tree.height <= 1.45 * math.log2(1000)
    assert tree.take_tightest(3000) is None


def test_sharding_colocates_duplicate_texts_and_matches_best_fit(
    spark, output, no_broadcast
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 17, n % 50) for n in range(90)),
        *["copied"] * 60,
    ]
    rows = [*enumerate(texts), (0, None), (None, generate_text(30_000, "long"))]
    assigned_df = assign_shards(
        with_colliding_columns(create_df(spark, rows)), capacity=300
    )
    actual = collect_sorted(assigned_df, "shard", "slot", "doc_id", "text", "size")
    assert Counter(row[2:] for row in actual) == Counter((*row, "mine") for row in rows)

    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for shard, slot, _, text, _ in actual:
        group_sizes[text or "", shard] += len((text or "").encode()) + 1
        slots_by_shard[shard].append(slot)
    assert len(group_sizes) == len({text or "" for _, text in rows})
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    sorted_sizes = sorted(group_sizes.values(), reverse=True)
    expected = Counter(zip(sorted_sizes, reference_bin_packing(sorted_sizes, 300)))
    assert (
        Counter((size, shard) for (_, shard), size in group_sizes.items()) == expected
    )

    shards_dir = Path(write_shards(assigned_df, output))
    for shard, slots in slots_by_shard.items():
        files = sorted(shards_dir.glob(f"shard={shard}/*.parquet"))
        assert [
            n for file in files for n in pq.read_table(file)["slot"].to_pylist()
        ] == slots


def test_empty_input_returns_no_rows_and_shard_count_or_capacity_is_required(spark):
    assert assign_shards(create_df(spark, []), shards=8).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_df(spark, []))


def test_job_produces_eight_balanced_shards(spark, medium_data):
    rows = document_shards(spark, medium_data).collect()
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    texts = pq.read_table(medium_data / "documents.parquet")["text"].to_pylist()
    assert sum(shard_sizes) == sum(len(text.encode()) + 1 for text in texts)
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(set(texts))
