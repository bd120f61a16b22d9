"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast.llm import jaccard, products, statements
from pedalcast.llm.components import find_connected_components
from pedalcast.llm.jaccard import drop_near_duplicates, jaccard_join
from pedalcast.llm.queries import near_duplicate_groups
from pedalcast.llm.shingles import overlap_counts
from tests.compare import assert_same_rows, run_sql, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_colliding_columns,
    words,
)


def brute_force_clusters(
    texts: dict[int, str | None], n: int, threshold: str
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        }

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    roots, degrees = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for (a, x), (b, y) in combinations(shingle_sets.items(), 2):
        if (
            x
            and y
            and len(x & y) >= Fraction(threshold) * (len(x) + len(y) - len(x & y))
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    )


def make_overlapping_texts() -> dict[int, str | None]:
    """Generate exact and near duplicates, chained overlaps, a shared passage and borderline pairs."""
    rng = random.Random(5)
    base_words = words(90, "crowd")
    chain_words = words(200, "chain")
    boundary_words = words(23, 1)
    long_doc_words = words(30000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  two",
        "one\ntwo",
        "one two one",
        "É a",
        "é a",
    ]
    texts += [generate_text(40, "copied")] * 30
    for variant in range(70):
        edit_positions = rng.sample(range(90), rng.choice([0, 1, 1, 2]))
        texts.append(
            " ".join(
                f"w{variant}" if i in edit_positions else w
                for i, w in enumerate(base_words)
            )
        )
    # Templated texts that match each other directly, only via the bare template, or not at all.
    for template, suffix_length in (("linked", 1), ("star", 10), ("apart", 10)):
        texts += [
            f"{generate_text(70, template)} {generate_text(suffix_length, (template, n // 2))}"
            for n in range(7)
        ]
    texts.append(generate_text(70, "star"))
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 5)]
    texts += [
        f"{generate_text(60, 'passage')} {generate_text(rng.randint(1, 25), n)}"
        for n in range(40)
    ]
    texts += [" ".join(boundary_words[:end]) for end in (23, 20, 17)]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[:26000]),
        " ".join(long_doc_words[:15000] + words(15000, 3)),
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(60)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def make_near_duplicates(
    count: int, num_edits: int, seed: str, length: int = 160
) -> list[str]:
    """Generate variants of one text, replacing `num_edits` words in each with a variant-specific token."""
    rng = random.Random(f"{seed}{num_edits}")
    base_words = words(length, seed)
    positions_by_variant = [rng.sample(range(length), num_edits) for _ in range(count)]
    return [
        " ".join(
            f"{num_edits}w{variant}" if i in edit_positions else w
            for i, w in enumerate(base_words)
        )
        for variant, edit_positions in enumerate(positions_by_variant)
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(products, "TILE_SHINGLES", 2000)
    monkeypatch.setattr(products, "TILE_ROWS", 20)


def test_join_matches_brute_force(spark):
    texts = make_overlapping_texts()
    result_df = jaccard_join(
        with_colliding_columns(create_df(spark, texts.items())), n=4, threshold=0.85
    )
    assert collect_sorted(result_df) == brute_force_clusters(texts, 4, "0.85")


def test_join_matches_brute_force_with_small_blocks_and_salting(
    spark, small_blocks, no_broadcast
):
    texts = make_overlapping_texts()
    assert collect_sorted(
        jaccard_join(create_df(spark, texts.items()))
    ) == brute_force_clusters(texts, 5, "0.8")


def test_pruning_intra_cluster_tiles_keeps_same_documents(spark, small_blocks):
    # Two dense clusters, borderline rows with few or no matches, and a group with no matches.
    variants = (
        make_near_duplicates(150, 1, "one")
        + make_near_duplicates(150, 2, "two")
        + make_near_duplicates(60, 4, "one")
    )
    variants += make_near_duplicates(40, 4, "two") + make_near_duplicates(
        120, 3, "loose", length=90
    )
    ids = random.Random(2).sample(range(1000, 3000), len(variants))
    texts = make_overlapping_texts() | dict(zip(ids, variants))
    expected = [
        (doc_id,)
        for doc_id, _, root, _ in brute_force_clusters(texts, 5, "0.8")
        if root == doc_id
    ]
    assert (
        collect_sorted(drop_near_duplicates(create_df(spark, texts.items())), "doc_id")
        == expected
    )


def test_deduplicates_large_cluster_with_linear_work(spark, small_blocks, monkeypatch):
    tile_counts = []
    original_multiply = products._multiply

    def multiply_spy(tiles_df, threshold):
        tile_counts.append(tiles_df.count())
        return original_multiply(tiles_df, threshold)

    monkeypatch.setattr(products, "_multiply", multiply_spy)
    deduplicated_df = drop_near_duplicates(
        create_df(spark, enumerate(make_near_duplicates(1200, 2, "crowd", length=200)))
    )
    assert collect_sorted(deduplicated_df, "doc_id") == [(0,)]
    # The rows span over 100 blocks, so comparing all block pairs would take over 5,000 tiles.
    assert sum(tile_counts) < 600


def test_job_matches_reference_sql(spark, small_data):
    expected = run_sql(small_data, statements.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(near_duplicate_groups(spark, small_data), expected)


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_ids(spark):
    text = generate_text(50, 1)
    other_text = generate_text(50, 2)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, other_text),
        (7, None),
        (8, None),
    ]
    documents_df = with_colliding_columns(
        create_df(spark, [*rows, (9, "a"), (9, "b"), (10, other_text)])
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(3, text), (7, None), (8, None), (9, "b"), (10, other_text)]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == expected
    assert set(collect_sorted(deduplicated_df, "row", "digest")) == {("mine", "mine")}


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_df(spark, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(create_df(spark, []), threshold=0)


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(1).sample(range(10, 50), 40)
    edges_df = create_df(
        spark, [*zip(nodes, nodes[1:]), (2, 1), (5, 5)], {"a": "bigint", "b": "bigint"}
    )
    assert collect_sorted(find_connected_components(edges_df)) == [
        (2, 1),
        *((node, 10) for node in range(11, 50)),
    ]


@settings(deadline=None, max_examples=25)
@given(
    st.integers(1, 40),
    st.integers(1, 40),
    st.sampled_from([3, 60, 6000]),
    st.integers(0, 99),
)
def test_overlap_counts_match_matrix_product(num_left, num_right, num_columns, seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((num_left + num_right, num_columns)) < rng.random(num_columns)
    shingle_hashes = rng.permutation(num_columns).astype(np.uint64) << 50
    shingle_sets = [np.sort(shingle_hashes[row]) for row in matrix]
    expected = matrix[:num_left].astype(float) @ matrix[num_left:].T
    assert np.array_equal(
        overlap_counts(shingle_sets[:num_left], shingle_sets[num_left:]), expected
    )
