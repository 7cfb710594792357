"""Check text statistics and Kneser-Ney perplexity against reference code, using synthetic text."""

import math
import re
import string
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from orderlens.frames import create_local_dataframe
from orderlens.llm import kneser_ney, quality
from tests.llm import corpus
from tests.support import collect_by_key

NGRAM_ORDER = 4
TRAINING_TEXTS = [corpus.prose(seed, 60) for seed in range(8)] + ["", "é"]


def plain_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [*filter(word_pattern.search, (text or "").split("\n"))]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_ngrams(text: str | None) -> list[bytes]:
    padded = (
        kneser_ney.START * (NGRAM_ORDER - 1) + (text or "").encode() + kneser_ney.END
    )
    return [padded[i : i + NGRAM_ORDER] for i in range(len(padded) - NGRAM_ORDER + 1)]


def plain_log_perplexity(text: str | None) -> float:
    counts_by_order = [
        Counter(
            ngram
            for training_text in TRAINING_TEXTS
            for ngram in extract_ngrams(training_text)
        )
    ]
    while len(counts_by_order) < NGRAM_ORDER:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    probs = dict.fromkeys(extract_ngrams(text), 1 / 256)
    for order, counts in enumerate(counts_by_order, start=1):
        n, discounts, counts_by_context = (
            Counter(counts.values()),
            [0],
            defaultdict(list),
        )
        for c in (1, 2, 3):
            estimate = (
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c] if n[c] else 0
            )
            discounts.append(estimate if 0 < estimate < c else c / 2)
        for ngram, frequency in counts.items():
            counts_by_context[ngram[:-1]].append(frequency)
        for ngram, lower_order_prob in probs.items():
            if context_counts := counts_by_context[ngram[-order:-1]]:
                count = counts[ngram[-order:]]
                backoff_mass = sum(discounts[min(c, 3)] for c in context_counts)
                probs[ngram] = (
                    count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
                ) / sum(context_counts)
    return -np.mean([math.log(probs[ngram]) for ngram in extract_ngrams(text)])


@pytest.fixture(scope="module")
def model(spark):
    rows = [*((7, text) for text in TRAINING_TEXTS), (-8, "another model's text")]
    training_df = create_local_dataframe(
        spark, rows, "model long, text string"
    ).coalesce(2)
    return kneser_ney.fit_ngram_model(training_df, NGRAM_ORDER)


@pytest.mark.parametrize("max_broadcast_entries", [10**6, 300, 0])
def test_perplexity_matches_reference_formula(spark, model, max_broadcast_entries):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        TRAINING_TEXTS[0],
        corpus.prose(50),
        corpus.prose(51, lang="cc"),
    ]
    rows = [*((n, 7, text) for n, text in enumerate(texts)), (-1, 9, "no such model")]
    df = create_local_dataframe(
        spark, rows, "n long, model long, text string"
    ).coalesce(2)
    scored_df = kneser_ney.with_log_perplexity(df, model, max_broadcast_entries)
    expected = dict(enumerate(map(plain_log_perplexity, texts))) | {-1: math.log(256)}
    assert collect_by_key(scored_df, "n", "log_perplexity") == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize("copies", [0, 40])
def test_duplicate_rows_get_same_score_across_blocks(spark, model, monkeypatch, copies):
    monkeypatch.setattr(kneser_ney, "_BLOCK_GRAMS", 500)
    text = corpus.prose(52)
    df = create_local_dataframe(
        spark, [(7, text)] * copies, "model long, text string"
    ).coalesce(2)
    scored_df = kneser_ney.with_log_perplexity(df, model, max_broadcast_entries=300)
    expected = [plain_log_perplexity(text)] * copies
    assert [row.log_perplexity for row in scored_df.collect()] == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize("context", [b" ka", b"zka", b"???", kneser_ney.START * 3])
def test_next_byte_probabilities_sum_to_one(model, context):
    weights = kneser_ney.SortedWeights.of(model.entries.toArrow())
    ngrams = int.from_bytes(context, "big") * 256 + np.arange(256)
    assert kneser_ney.compute_probabilities(
        weights.look_up, 7, ngrams, NGRAM_ORDER
    ).sum() == pytest.approx(1)


def test_counts_and_verdicts_when_near_duplicates_dominate_a_language(spark):
    rng = Random(0)
    footer = " ".join("".join(rng.choices("bcfgjq", k=7)) for _ in range(40))
    clean_texts = [corpus.prose(seed, 20 + 9 * seed) for seed in range(60)] + [
        corpus.make_long_text()
    ]
    clean_texts += [f"{corpus.prose(99)} {'ka' * (n % 5)}" for n in range(150)]
    clean_texts += [f"{corpus.prose(seed, 900)}\n{footer}" for seed in range(100, 130)]
    low_quality_texts = [
        corpus.prose(1).replace(" ", "### "),
        corpus.prose(2).upper(),
        corpus.prose(3, lang="bb"),
        "".join(rng.choices(string.ascii_lowercase + "    ", k=700)),
        footer,
    ]
    other_lang_texts = [corpus.prose(seed, lang="cc") for seed in range(30)] + [
        corpus.prose(0, lang="bb")
    ]
    texts = [
        *clean_texts,
        *low_quality_texts,
        *corpus.EDGE_CASE_TEXTS,
        *other_lang_texts,
    ]
    langs = ["aa"] * (len(texts) - len(other_lang_texts)) + [None] * 30 + ["alone"]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts, langs))
    rows = sorted(
        quality.assess_quality(docs.union(docs.filter("doc_id = 0"))).collect()
    )

    assert rows.pop(0) == rows[0]
    assert [row[1:6] for row in rows] == [*map(plain_counts, texts)]
    assert [row.kept for row in rows] == [
        text in clean_texts + other_lang_texts for text in texts
    ]
    *noisy_rows, boilerplate_row = rows[len(clean_texts) :][: len(low_quality_texts)]
    assert all(
        row.perplexity > row.max_perplexity and not row.base_failed
        for row in noisy_rows
    )
    assert (
        boilerplate_row.perplexity < boilerplate_row.min_perplexity
        and not boilerplate_row.base_failed
    )
    assert rows[-1].max_perplexity is None


def test_base_rule_threshold_boundaries(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(map(str, range(count)))

    repeated_ngram = "a b c d e a b c d e "
    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        repeated_ngram + make_distinct_words(39),
        repeated_ngram + make_distinct_words(40),
    ]
    filtered_df = quality.drop_low_quality(
        corpus.make_documents(spark, texts, ids=[None, None, 1, 1])
    )
    assert sorted(row.text for row in filtered_df.collect()) == texts[1::2]
