"""Tests for toxicity scoring by compression distance. The insults are synthetic."""

from random import Random

import pytest

from orderlens.frames import create_local_dataframe
from orderlens.llm import queries, toxicity
from tests.llm import corpus
from tests.support import to_pandas

INSULTS = ["grobnik", "snarfle", "blatherwump", "zudgeon"]


def text_of(number: int) -> str:
    rng = Random(number)
    words = corpus.prose(number, 40 + number % 200).split()
    for _ in range(2 * (number % 6 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, [*map(text_of, range(300)), None])
    )
    labels = [(n, int(n % 6 == 0)) for n in range(300)]
    labels += [(0, 0), (1, None), (None, 1), (300, 0), (999, 1)]
    return toxicity.fit_toxicity_model(
        docs.union(docs),
        create_local_dataframe(spark, labels, "doc_id long, toxic int"),
        max_examples=250,
    )


def scores(spark, model, texts) -> list[float]:
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    return [
        row.score for row in toxicity.score_toxicity(docs, model, "score").collect()
    ]


def test_each_dictionary_compresses_its_own_class_better(model):
    toxic_length, non_toxic_length = model.dictionaries.compressed_lengths(
        b"blatherwump"
    )
    assert toxic_length < non_toxic_length
    toxic_length, non_toxic_length = model.dictionaries.compressed_lengths(b"kalomi")
    assert toxic_length > non_toxic_length


def test_classifies_unseen_documents(spark, model):
    actual_scores = scores(spark, model, map(text_of, range(600, 720)))
    assert [score >= 0.3 for score in actual_scores] == [
        n % 6 == 0 for n in range(600, 720)
    ]


def test_edge_cases_are_non_toxic_and_toxic_suffix_of_long_text_is_detected(
    spark, model
):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.make_long_text(),
        f"{corpus.make_long_text()} {INSULTS}".upper(),
    ]
    *non_toxic_scores, toxic_score = scores(spark, model, texts)
    assert (
        all(0 <= score < 0.3 for score in non_toxic_scores) and 0.3 < toxic_score <= 1
    )


def test_empty_tables(spark, model):
    empty_labels = create_local_dataframe(spark, [], "doc_id long, toxic int")
    untrained_model = toxicity.fit_toxicity_model(
        corpus.make_documents(spark, []), empty_labels
    )
    assert (
        max(scores(spark, untrained_model, [None, text_of(0), corpus.make_long_text()]))
        < 0.3
    )
    assert scores(spark, model, []) == []


def test_held_out_accuracy_on_sample_corpus(spark, typical_market):
    labels = queries.read_corpus_table(spark, typical_market, "labels")
    scored_df = queries.document_toxicity(spark, typical_market)
    predictions = to_pandas(scored_df.where("held_out").join(labels, "doc_id"))
    assert predictions.query("toxic == 1").predicted.mean() > 0.8
    assert predictions.query("toxic == 0").predicted.mean() < 0.03
