"""Tests for language identification: held-out accuracy and mixtures of three synthetic languages."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from pedalcast.llm import language
from pedalcast.llm.language import (
    LanguageModel,
    estimate_proportions,
    fit_language_model,
    identify_languages,
)
from pedalcast.llm.queries import document_languages
from tests.compare import collect_sorted
from tests.llm.corpus import (
    TEXT_SCHEMA,
    create_df,
    generate_text,
    with_colliding_columns,
)

LABELLED_TEXT_SCHEMA = {**TEXT_SCHEMA, "lang": "string"}
ALPHABETS = {"aa": "abcdeio", "bb": "klmneiu", "cc": "αβγδεζη"}


def generate_multilingual_text(**counts: int) -> str:
    return "\n".join(
        generate_text(count, "unseen", ALPHABETS[lang])
        for lang, count in counts.items()
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (n, generate_text(900, n, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(4)
    ]
    unusable_rows = [
        (None, None, "dd"),
        (1, "1 2 3", "ee"),
        (2, generate_text(9, 0), None),
    ]
    return fit_language_model(
        with_colliding_columns(
            create_df(spark, rows + unusable_rows, LABELLED_TEXT_SCHEMA)
        )
    )


def test_predicts_language_of_held_out_documents(spark, medium_data):
    documents = pq.read_table(medium_data / "documents.parquet").to_pylist()
    predictions = {
        row.doc_id: row for row in document_languages(spark, medium_data).collect()
    }
    held_out = [
        row for row in documents if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert len(predictions) == len(documents) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, generate_text(20, n), "leak" if zlib.crc32(b"%d" % n) % 3 == 1 else "ok")
        for n in range(9)
    ]
    create_df(spark, rows, LABELLED_TEXT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted(
        document_languages(spark, tmp_path), "held_out", "lang_pred"
    )
    assert set(actual) == {(False, "ok"), (True, "ok")}


@pytest.mark.parametrize(
    "counts", [{"bb": 300}, {"aa": 210, "cc": 90}, {"cc": 150, "bb": 100, "aa": 50}]
)
def test_mixture_returns_languages_with_proportions(model, counts):
    proportions = dict(model.mixture(generate_multilingual_text(**counts), penalty=8))
    assert list(proportions) == list(counts)
    assert proportions == pytest.approx(
        {lang: count / 300 for lang, count in counts.items()}, abs=0.04
    )


def test_penalty_suppresses_language_of_single_foreign_word(model):
    text = generate_multilingual_text(aa=300) + " klmu"
    assert model.mixture(text, penalty=8) == [("aa", 1.0)]
    assert [lang for lang, _ in model.mixture(text, penalty=0)][:2] == ["aa", "bb"]


def test_unknown_script_does_not_count_toward_any_language(model):
    cyrillic_text = generate_text(200, "foreign", "абвгдежз")
    [(lang, proportion)] = model.mixture(cyrillic_text, penalty=8)
    assert lang in ALPHABETS and proportion == 0
    assert model.mixture(
        f"{generate_multilingual_text(bb=600)} {cyrillic_text}", penalty=8
    ) == [("bb", 1.0)]


def test_long_text_is_not_truncated(model, monkeypatch):
    monkeypatch.setattr(language, "WINDOW", 5000)
    proportions = dict(
        model.mixture(generate_multilingual_text(aa=8000, bb=12000), penalty=8)
    )
    assert proportions == pytest.approx({"bb": 0.6, "aa": 0.4}, abs=0.02)


def test_estimated_proportions_maximize_likelihood():
    probabilities = np.array([[0.7, 0.2, 0.1], [0.1, 0.3, 0.6]])
    counts = np.array([50.0, 25, 25])
    proportions, log_likelihood = estimate_proportions(
        probabilities, counts, np.ones(2)
    )
    grid = {
        p: np.log([p, 1 - p] @ probabilities) @ counts for p in np.linspace(0, 1, 1001)
    }
    assert proportions[0] == pytest.approx(max(grid, key=grid.get), abs=0.005)
    assert log_likelihood == pytest.approx(max(grid.values()), abs=0.001)


def test_returns_prediction_for_every_edge_case_row(spark, model):
    assert model.languages == list(ALPHABETS)
    rows = [(1, None), (2, ""), (3, "12 ?! ́"), *[(4, "ΑΒΓ δε")] * 2, (None, "klm")]
    predictions_df = identify_languages(
        with_colliding_columns(create_df(spark, rows)), model
    )
    assert collect_sorted(predictions_df, "doc_id", "lang_pred", "score", "row") == [
        (None, "bb", 1.0, "mine"),
        *[(doc_id, "und", 0.0, "mine") for doc_id in (1, 2, 3)],
        *[(4, "cc", 1.0, "mine")] * 2,
    ]
    assert identify_languages(create_df(spark, []), model).isEmpty()


def test_save_and_load_preserve_predictions(spark, model, output):
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, output)
    fit_language_model(create_df(spark, [], LABELLED_TEXT_SCHEMA)).save(spark, output)
    assert LanguageModel.load(spark, output).languages == []
    model.save(spark, output)
    text = generate_multilingual_text(aa=210, cc=90)
    assert LanguageModel.load(spark, output).mixture(text, 8) == model.mixture(text, 8)


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_df(spark, [(1, "same", "zz"), (2, "same", "yy")], LABELLED_TEXT_SCHEMA)
    )
    assert tied_model.mixture("same", penalty=8) == [("yy", 1.0)]


def test_empty_model_predicts_undetermined_language(spark):
    empty_model = fit_language_model(create_df(spark, [], LABELLED_TEXT_SCHEMA))
    predictions_df = identify_languages(create_df(spark, [(1, "words")]), empty_model)
    assert collect_sorted(predictions_df, "lang_pred", "languages") == [("und", [])]
