"""Tests for per-host boilerplate removal. All hosts and pages are synthetic."""

import pytest

from pedalcast.llm import statements
from pedalcast.llm.boilerplate import drop_boilerplate
from pedalcast.llm.queries import documents_without_boilerplate
from tests.compare import assert_same_rows, run_sql, collect_sorted
from tests.llm.corpus import (
    SOURCED_TEXT_SCHEMA,
    assert_native_plan,
    create_df,
    with_colliding_columns,
)

LONG_TEXT = "\n".join(f"line {number}" for number in range(20_000))

# (URL, input text, expected text at ratio=0.5)
PAGES = [
    ("https://Shop.example/a", "Menu\nhalf\n\nfirst\n Menu\r", "half\n\nfirst"),
    ("http://shop.example:81/b?q", "Menu\nhalf\n\nsecond\n", "half\n\nsecond\n"),
    ("https://shop.example/c", "Menu", ""),
    ("https://shop.example/d", "\nthrice\nthrice\nthrice", "\nthrice\nthrice\nthrice"),
    ("https://lonely.example/", "Menu\nonly page", "Menu\nonly page"),
    ("archive", f"{LONG_TEXT}\nMenu", "Menu"),
    ("archive", f"own\n{LONG_TEXT}", "own"),
    ("archive", None, None),
    (None, "Footer\nmenu", "menu"),
    (None, "\tFooter", ""),
    (None, "", ""),
    ("", "Footer", "Footer"),
]


@pytest.mark.parametrize("salted", [False, True])
def test_drops_lines_above_ratio_per_host(spark, request, salted):
    if salted:
        request.getfixturevalue("no_broadcast")
    rows = [(doc_id, text, url) for doc_id, (url, text, _) in enumerate(PAGES)]
    cleaned_df = drop_boilerplate(
        with_colliding_columns(create_df(spark, rows, SOURCED_TEXT_SCHEMA)),
        ratio=0.5,
        fewest_pages=2,
    )
    actual = collect_sorted(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped", "host", "lines"
    )
    assert [row[1] for row in actual] == [
        expected_text for _, _, expected_text in PAGES
    ]
    assert actual[0][2:] == (5, 2, "mine", "mine") and actual[7][2:4] == (0, 0)
    assert_native_plan(cleaned_df)


def test_duplicate_rows_count_as_separate_pages(spark):
    rows = [(None, "again", "site")] * 5 + [(1, "four times", "site")] * 4
    cleaned_df = drop_boilerplate(create_df(spark, rows, SOURCED_TEXT_SCHEMA))
    assert (
        collect_sorted(cleaned_df, "doc_id", "text")
        == [(None, "")] * 5 + [(1, "four times")] * 4
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(create_df(spark, [], SOURCED_TEXT_SCHEMA)).isEmpty()


def test_job_matches_reference_sql(spark, medium_data):
    expected = run_sql(medium_data, statements.DOCUMENTS_WITHOUT_BOILERPLATE)
    assert any(expected["n_dropped"].to_pylist())
    assert_same_rows(documents_without_boilerplate(spark, medium_data), expected)
