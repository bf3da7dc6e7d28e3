import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from eralens.llm.corpus import read_corpus_table
from eralens.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from eralens.llm.queries import language_predictions
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows,
    plain,
    make_random_words,
    create_input_df,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages, two of which share the Latin script.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cy": "абвгдежз"}


def make_language_text(language, seed, num_words):
    return " ".join(make_random_words(seed, num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, make_language_text(language, 1, 3000), language) for language in ALPHABETS
    ]
    rows += [
        (2, None, "no_text"),
        (3, "123", "no_letters"),
        (4, "abc", None),
        (5, "abc", "und"),
    ]
    return fit_language_model(create_input_df(spark, rows, LABELLED_SCHEMA))


def test_trains_only_on_labelled_rows_with_letters(model):
    assert model.languages == sorted(ALPHABETS)


def test_labels_each_span_of_mixed_language_text(spark, model):
    segments = [
        make_language_text("aa", 2, 30) + " abcd",
        "ijkl " + make_language_text("bb", 3, 60),
        "где",
    ]
    text = "😀 " + ", ".join(segments)
    row = identify_languages(create_input_df(spark, [(1, text)]), model).first()
    assert [(lang, text[start:end]) for lang, start, end in row.spans] == list(
        zip(ALPHABETS, segments)
    )
    assert row.lang_pred == "bb" and 0.55 < row.score < 0.75


def test_long_text_is_not_truncated(spark, model):
    text = (
        make_language_text("aa", 4, 30_000)
        + " "
        + make_language_text("bb", 5, 40_000).upper()
    )
    assert (
        identify_languages(create_input_df(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = ١٥ ½"), (2, "́"), (3, "ελληνικά"), (4, "ª")]
    predictions = identify_languages(create_input_df(spark, rows), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (doc_id, text) in zip(predictions, rows):
        has_letter = any(character.isalpha() for character in text or "")
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert 0 <= row.score <= (has_letter and doc_id != 3)


def test_filter_drops_unidentified_rows_and_assigns_language(spark, model):
    text = make_language_text("cy", 6, 20)
    docs_df = create_input_df(
        spark,
        [(1, text, None), (2, None, "aa"), (3, "ελληνικά", "aa")],
        LABELLED_SCHEMA,
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text", "lang"), [(1, text, "cy")])


def test_filter_on_unlabelled_corpus_drops_only_rows_without_letters(spark):
    rows_with_letters = [(1, "some words", None), (None, "ελληνικά", None)]
    docs_df = create_input_df(
        spark,
        [*rows_with_letters, (2, None, None), (3, "12 + 3", None)],
        LABELLED_SCHEMA,
    )
    filtered_df = filter_by_language_score(docs_df, fit_language_model(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text", "lang"), rows_with_letters)


def test_empty_tables_and_tables_without_words(spark, model):
    assert identify_languages(create_input_df(spark, []), model).count() == 0
    untrained_model = fit_language_model(create_input_df(spark, [], LABELLED_SCHEMA))
    for text, language_model in (("words", untrained_model), (None, model)):
        predictions_df = identify_languages(
            create_input_df(spark, [(1, text)]), language_model
        )
        assert plain(predictions_df.collect()) == [(1, "und", 0.0, [])]


def test_held_out_accuracy(spark, sample_tables):
    labels_df = read_corpus_table(spark, sample_tables).select("doc_id", "lang")
    rows = (
        language_predictions(spark, sample_tables).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


@given(st.lists(st.integers(0, 5), max_size=5), st.integers(0, 6), st.integers(0, 1000))
def test_viterbi_path_score_matches_brute_force(lengths, penalty, seed):
    scores = (
        np.random.default_rng(seed)
        .integers(-9, 1, (3, sum(lengths)))
        .astype(np.float32)
    )
    labels = viterbi_decode(scores, np.array(lengths, np.int64), penalty)

    def score_path(path, start):
        emission_score = sum(
            scores[label, start + step] for step, label in enumerate(path)
        )
        return emission_score - penalty * np.count_nonzero(np.diff(path))

    for start, length in zip(np.cumsum([0, *lengths]), lengths):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=length)
        )
        assert score_path(labels[start : start + length], start) == best_score
