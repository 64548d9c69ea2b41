import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import jobs
from staycast.llm.language import (
    CrossParser,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from staycast.sources.tables import local_table, read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_rows,
)

GREEK_TRANSLATION = str.maketrans("bdfgklmnpsaeiou", "βδφγκλμνπσαειου")


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    n_phrases = 0
    while text:
        match_length = max(
            length for length in range(len(text) + 1) if text[:length] in reference
        )
        text, n_phrases = text[max(match_length, 1) :], n_phrases + 1
    return n_phrases


@settings(database=None, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_automaton_matches_naive_substring_search(reference, text):
    byte_column = np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    assert CrossParser.of(reference.encode()).count_phrases(
        byte_column
    ) == count_greedy_phrases(text.encode(), reference.encode())


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(seed, 200), "latin") for seed in range(5)] * 2 + [
        (generate_text(9, 300).translate(GREEK_TRANSLATION), "greek")
    ]
    rows += [("unlabelled words", None), (None, "silent"), ("123", "digits")]
    return fit_language_model(local_table(spark, rows, "text string, lang string"))


def test_training_ignores_rows_without_label_or_letters(model):
    assert list(model.parsers) == ["greek", "latin"]


def test_returns_prediction_for_every_edge_case_row(spark, model):
    result_df = identify_languages(
        documents(spark, EDGE_CASE_ROWS, clashing=True), model
    )
    predictions = collect_sorted_rows(result_df, "doc_id", "lang_pred", "score")
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ] == [(n, 0) for n in (1, 2, 3, 4, None)]
    assert {lang for doc_id, lang, _ in predictions if doc_id in (7, 8, 11)} == {
        "latin"
    }


def test_prediction_uses_full_text_not_just_prefix(model):
    text = (
        generate_text(1, 5_000)
        + " "
        + generate_text(2, 20_000).translate(GREEK_TRANSLATION).upper()
    )
    assert model.predict(pa.array([text])).field("lang_pred").to_pylist() == ["greek"]


def test_tie_resolves_to_first_language():
    tied_model = LanguageModel(dict.fromkeys("ab", CrossParser.of(b"the same text ")))
    [prediction] = tied_model.predict(pa.array(["same"])).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == ("a", 0.5)


def test_empty_tables(spark, model):
    untrained_model = fit_language_model(
        local_table(spark, [], "text string, lang string")
    )
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "words")]), untrained_model),
        "lang_pred",
    ) == [("und",)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    held_out_df = jobs.document_languages(spark, sample_dir).filter("held_out")
    joined_df = held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    count, accuracy = joined_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 200 < count < 300 and accuracy > 0.98
