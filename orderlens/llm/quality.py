"""Quality filtering based on text statistics and a per-language perplexity band."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import (
    compute_minhashes,
    lengths,
    mix64,
    segment_indices,
    hash_windows,
    hash_words,
)
from orderlens.llm.kneser_ney import (
    MAX_BROADCAST_ENTRIES,
    ORDER,
    fit_ngram_model,
    with_log_perplexity,
)
from orderlens.llm.runtime import unused_column_name
from orderlens.sources.scratch import materialize

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_CAPITALS = string.ascii_uppercase.encode()
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)
_METRICS_SCHEMA = ", ".join(
    [f"{name} long" for name in (*COUNTS, "n_bytes", "family", "trains", "model")]
    + ["base_failed boolean", "is_prose boolean"]
)

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_SIGMA_PER_MAD = 1.4826


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words fall in repeated 5-grams.

    The language models are trained on plain prose: every document that passes the base rules
    and has at most ``prose_symbols_per_word`` symbols and ``prose_capital_share`` capitals.

    The perplexity band spans ``lower_factor`` to ``upper_factor`` times the median perplexity of
    the language's prose, widened by ``deviations`` standard errors. The upper bound allows for
    a quotation in another language. The standard error shrinks with the square root of the text
    length, so short texts get a wider band.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    prose_symbols_per_word: float = 0.05
    prose_capital_share: float = 0.15
    lower_factor: float = 0.75
    upper_factor: float = 1.8
    deviations: float = 5.0
    order: int = ORDER
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Assess the quality of each (``doc_id``, ``text``, ``lang``) row. Triggers Spark jobs.

    Returns ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept``, the per-byte ``perplexity``,
    its band from ``min_perplexity`` to ``max_perplexity``, and a ``content_hash`` that
    distinguishes rows sharing an id. Noise and mislabelled text score above the band; templates
    and filler score below it.

    Scoring is out-of-fold. Each language's documents are split into two folds by MinHash, which
    exact duplicates and most near duplicates share, and each fold is scored by the model trained
    on the other. Each duplicate cluster (``family``) counts only once towards a band, so a large
    cluster cannot skew it.

    Null text is treated as empty and fails the base rules. A null ``lang`` is treated as a
    separate language. If a language has too little prose to fit a model and a band, the band is
    null and only the base rules apply. Band bounds are inclusive. Duplicate rows are preserved
    and get identical results.
    """

    def select_prose(
        texts: list[bytes], languages: np.ndarray
    ) -> tuple[list[bytes], np.ndarray]:
        metrics = _compute_text_metrics(rules, texts, languages)
        return [*compress(texts, metrics["is_prose"])], metrics["trains"][
            metrics["is_prose"]
        ]

    language_key = F.xxhash64(F.isnull("lang"), "lang").alias("model")
    df = docs.select("doc_id", "text", _content_hash(), language_key)
    model = fit_ngram_model(df, rules.order, select_prose)
    limit = rules.max_broadcast_entries
    compute_metrics = partial(_compute_text_metrics, rules)
    scored = materialize(
        with_log_perplexity(df, model, limit, compute_metrics, _METRICS_SCHEMA)
    )

    margin = rules.deviations * F.col("spread") / _sqrt_length()
    lower_bound = rules.lower_factor * F.exp(F.col("centre") - margin)
    upper_bound = rules.upper_factor * F.exp(F.col("centre") + margin)
    in_band = F.exp("log_perplexity").between(lower_bound, upper_bound)
    return scored.join(_compute_perplexity_bands(scored), "model", "left").select(
        "doc_id",
        *COUNTS,
        "base_failed",
        (~F.col("base_failed") & F.coalesce(in_band, F.lit(True))).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"),
        lower_bound.alias("min_perplexity"),
        upper_bound.alias("max_perplexity"),
        "content_hash",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    key_col = unused_column_name(docs, "rejected")
    rejected = assess_quality(docs, rules).filter("NOT kept")
    rejected_keys = rejected.select(
        F.struct("doc_id", "content_hash").alias(key_col)
    ).distinct()
    is_rejected = F.struct("doc_id", _content_hash()) == F.col(key_col)
    return docs.join(materialize(rejected_keys), is_rejected, "left_anti")


def _compute_perplexity_bands(scored: DataFrame) -> DataFrame:
    """Compute the ``centre`` and ``spread`` of prose log-perplexity for each trained model."""

    def median(value: Column) -> Column:
        # Round first so the exact median only buffers a few thousand distinct values.
        return F.median(F.round(value, 3))

    prose = scored.filter("is_prose")
    representative = F.max(F.struct("content_hash", "log_perplexity", "n_bytes")).alias(
        "one"
    )
    deduped = materialize(
        prose.groupBy("model", "trains", "family")
        .agg(representative)
        .select("model", "trains", "one.log_perplexity", "one.n_bytes")
    )
    centres = deduped.groupBy("model", "trains").agg(
        median("log_perplexity").alias("centre")
    )
    trained_models = centres.select(F.col("trains").alias("model"))
    centres = materialize(
        centres.drop("trains").join(trained_models, "model", "left_semi")
    )
    deviation = F.abs(F.col("log_perplexity") - F.col("centre")) * _sqrt_length()
    spread = (_SIGMA_PER_MAD * median(deviation)).alias("spread")
    return materialize(
        deduped.join(centres, "model").groupBy("model", "centre").agg(spread)
    )


def _content_hash() -> Column:
    return F.xxhash64("text", F.isnull("lang"), "lang").alias("content_hash")


def _sqrt_length() -> Column:
    return F.sqrt(F.col("n_bytes") + 1)


def _compute_text_metrics(
    rules: QualityRules, texts: Sequence[bytes], languages: np.ndarray
) -> dict:
    """Compute each text's counts and training (``trains``) and scoring (``model``) model keys."""

    def count_bytes_excluding(excluded: bytes) -> np.ndarray:
        return lengths([text.translate(None, excluded) for text in texts])

    def count_duplicate_lines(text: bytes) -> int:
        lines = [line for line in text.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    word_hashes = [hash_words([text.split()]) for text in texts]
    n_bytes = lengths(texts)
    n_words = lengths(word_hashes)
    text_indices = segment_indices(n_words)
    window_hashes, starts = hash_windows(
        np.concatenate(word_hashes), text_indices, REPEAT_WINDOW
    )
    salted_hashes = window_hashes ^ mix64(text_indices[starts].astype(np.uint64))
    order = np.argsort(salted_hashes)
    dup_idx = np.flatnonzero(np.diff(salted_hashes[order]) == 0)
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        starts[order[np.r_[dup_idx, dup_idx + 1]], None] + np.arange(REPEAT_WINDOW)
    ] = True
    n_repeat_words = np.bincount(text_indices[is_repeated], minlength=len(texts))

    word_chars = count_bytes_excluding(_WHITESPACE_AND_CONTINUATION_BYTES)
    n_symbols = n_bytes - count_bytes_excluding(SYMBOLS)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    few_symbols = n_symbols <= rules.prose_symbols_per_word * n_words
    few_capitals = (
        n_bytes - count_bytes_excluding(_CAPITALS)
        <= rules.prose_capital_share * word_chars
    )
    minhashes = compute_minhashes(texts, window_hashes, text_indices[starts])
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": [*map(count_duplicate_lines, texts)],
        "n_repeat_words": n_repeat_words,
        "n_bytes": n_bytes,
        "family": minhashes,
        "trains": languages ^ (minhashes & 1),
        "model": languages ^ (~minhashes & 1),
        "base_failed": base_failed,
        "is_prose": ~base_failed & few_symbols & few_capitals,
    }
