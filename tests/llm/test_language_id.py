"""Tests for language identification."""

import numpy as np
import pytest

from orderlens.llm import language_id, queries
from tests.llm import corpus


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 30 + ["bb"] * 5 + ["cc"] * 5
    texts = [corpus.prose(seed, lang=lang) for seed, lang in enumerate(langs)]
    docs = corpus.make_documents(
        spark, [*texts, None, "12", texts[0]], [*langs, "dd", "ee", None]
    )
    return language_id.fit_language_model(corpus.with_conflicting_columns(docs))


def identify_languages(spark, model, texts) -> list[tuple]:
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    return [
        row.language for row in language_id.identify_language(docs, model).collect()
    ]


def test_fit_normalizes_probabilities_and_ignores_rows_without_letters(model):
    assert model.languages == ("aa", "bb", "cc")
    np.testing.assert_allclose(np.exp(model.log_priors), [0.75, 0.125, 0.125])
    np.testing.assert_allclose(
        np.exp(model.log_likelihoods[:, model.seen]).sum(axis=1), 1, 1e-4
    )


def test_identifies_short_unseen_texts_case_insensitively(spark, model):
    langs = ["aa", "bb", "cc"] * 20
    texts = [
        corpus.prose(100 + seed, 4, lang).swapcase() for seed, lang in enumerate(langs)
    ]
    actual = identify_languages(spark, model, texts * 2)
    assert [lang for lang, _ in actual] == langs * 2
    assert actual[:60] == actual[60:] and all(0.5 < score <= 1 for _, score in actual)


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, (lang, score) in zip(
        corpus.EDGE_CASE_TEXTS, identify_languages(spark, model, corpus.EDGE_CASE_TEXTS)
    ):
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (lang != "und")


def test_uses_full_text_and_scores_unknown_script_low(spark, model):
    mixed_text = corpus.prose(0, 3000, "bb") + corpus.make_long_text()
    mixed, unknown = identify_languages(
        spark, model, [mixed_text, "これは日本語の文章です"]
    )
    assert mixed.lang == "aa" and unknown.score < 0.2


@pytest.mark.parametrize("grams", [1e7, 1e13])
def test_unknown_script_scores_low_when_all_hash_buckets_are_populated(model, grams):
    likelihoods = np.exp(model.log_likelihoods) * model.seen
    counts = grams * (0.98 * likelihoods + 0.02 / language_id.BUCKETS)
    large_model = language_id.LanguageModel.from_counts(
        model.languages, np.ones(3), counts, 0.1
    )
    texts = [
        corpus.prose(100),
        "これは日本語の文章です",
        "Αυτό είναι ένα ελληνικό κείμενο",
    ]
    known, *unknown = large_model.predict([*map(str.encode, texts)], np.ones(3, bool))[
        "score"
    ]
    assert large_model.seen[1:].all() and known > 0.9 and max(unknown) < 0.2


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = language_id.fit_language_model(
        corpus.make_documents(spark, ["same"] * 2, ["zz", "yy"])
    )
    assert identify_languages(spark, tied_model, ["same"]) == [("yy", 0.5)]


def test_handles_empty_tables(spark, model):
    untrained = language_id.fit_language_model(corpus.make_documents(spark, []))
    assert identify_languages(spark, untrained, ["words"]) == [("und", 0.0)]
    assert identify_languages(spark, model, []) == []


def test_held_out_accuracy_on_sample_corpus(spark, typical_market):
    docs = queries.read_corpus_table(spark, typical_market, "documents")
    held_out = queries.document_languages(spark, typical_market).filter("held_out")
    assert (
        held_out.join(docs, "doc_id")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
