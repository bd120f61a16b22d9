"""Tests for source mixing: targets match iterative allocation and copies follow sampling rates."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from pedalcast.llm.mixing import mix_sources, compute_sampling_rates
from pedalcast.llm.queries import mixed_sources
from tests.compare import collect_sorted
from tests.llm.corpus import (
    SOURCED_TEXT_SCHEMA,
    assert_native_plan,
    create_df,
    generate_text,
    with_colliding_columns,
)


def reference_budget_allocation(
    sizes: dict, budget: float = 1.5, max_repeats: float = 2
) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets = {}
    while weights:
        budget_per_weight = (
            budget * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > max_repeats * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = max_repeats * sizes[source]
            del weights[source]
    return targets


@pytest.mark.parametrize("budget", [1.5, 3])
def test_redistributes_excess_budget_until_no_target_exceeds_cap(spark, budget):
    rng = random.Random(4)
    sources = [None, "", "B", "a", "é", "￮", "\N{BICYCLE}", *map(str, range(40))]
    sizes = {
        source: rng.choice([0, 5, 5, 80, rng.randint(1, 900)]) for source in sources
    }
    sizes_df = create_df(
        spark, sizes.items(), {"source": "string", "source_size": "bigint"}
    )
    targets = dict(
        collect_sorted(
            compute_sampling_rates(sizes_df, (3, 1, 2), budget, 2), "source", "target"
        )
    )
    assert targets == pytest.approx(reference_budget_allocation(sizes, budget))


def test_copy_count_is_stochastically_rounded_sampling_rate(spark, no_broadcast):
    sources = ["large"] * 3000 + [None] * 500 + ["unnamed"] * 500
    documents_df = create_df(
        spark,
        [(n, "two words", source) for n, source in enumerate(sources)],
        SOURCED_TEXT_SCHEMA,
    )
    mix_options = {"weights": {"large": 3, None: 5}, "budget": 0.5}
    mixed_df = mix_sources(with_colliding_columns(documents_df), **mix_options)
    assert_native_plan(mixed_df)
    actual = collect_sorted(mixed_df, "doc_id", "copy", "rate", "draw")
    assert {row[2:] for row in actual} == {(0.25, "mine"), (2.5, "mine")}
    copy_counts = Counter((sources[doc_id], copy) for doc_id, copy, *_ in actual)
    expected = {("large", 0): 750, (None, 0): 500, (None, 1): 500, (None, 2): 250}
    assert (
        copy_counts == pytest.approx(expected, rel=0.12) and copy_counts[None, 1] == 500
    )
    repartitioned_mix_df = mix_sources(documents_df.repartition(5), **mix_options)
    assert collect_sorted(repartitioned_mix_df, "doc_id", "copy") == [
        row[:2] for row in actual
    ]


def test_upsamples_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        *[(3, "x\x0by z", "a")] * 2,
        (4, None, "void"),
    ]
    rows.append((None, generate_text(50_000, 1), "a"))
    mixed_df = mix_sources(
        create_df(spark, rows, SOURCED_TEXT_SCHEMA),
        [1],
        budget=9,
        most_repeats=2,
        keep_untaken=True,
    )
    expected = [
        (doc_id, copy, 50_004) for doc_id in (None, 1, 2, 3, 3) for copy in (0, 1)
    ]
    actual = collect_sorted(mixed_df, "doc_id", "copy", "source_size")
    assert Counter(actual) == Counter([*expected, (4, None, 0)])


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(create_df(spark, [], SOURCED_TEXT_SCHEMA), [1, 2]).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(create_df(spark, [], SOURCED_TEXT_SCHEMA), [1, -2])


def test_job_reports_duplicate_rows_separately(spark, tmp_path):
    rows = [
        *[(1, "a b", "small")] * 2,
        *[(None, "c d", "small")] * 2,
        (2, generate_text(99, 1), "wide"),
    ]
    create_df(spark, rows, SOURCED_TEXT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted(
        mixed_sources(spark, tmp_path).filter("source = 'small'"), "doc_id", "taken"
    )
    assert actual == [(None, 4), (None, 4), (1, 4), (1, 4)]


def test_job_reports_all_documents_and_meets_targets_within_tolerance(
    spark, medium_data
):
    documents = pq.read_table(medium_data / "documents.parquet").to_pylist()
    rows_by_source = defaultdict(list)
    for row in mixed_sources(spark, medium_data).collect():
        rows_by_source[row.source].append(row)
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split()) for row in documents
    }
    assert {
        row.doc_id: row.size for rows in rows_by_source.values() for row in rows
    } == word_counts
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_budget_allocation(source_sizes).items():
        rows = rows_by_source[source]
        assert (rows[0].source_size, rows[0].target) == pytest.approx(
            (source_sizes[source], target)
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        max_stddev = math.hypot(*(row.size for row in rows)) / 2
        assert abs(sum(row.taken for row in rows) - target) <= 3 * max_stddev
