"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.frames import collect_bounded
from orderlens.llm.arrays import normalize_code_points, find_runs
from orderlens.llm.runtime import apply_text_udf, prepare_session, text_slices, utf8
from orderlens.sources.scratch import materialize, releasing_scratch

UNDETERMINED = "und"
MAX_ORDER = 4
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS

# At 512 KiB per language, this caps the broadcast matrix at 128 MiB.
MAX_LANGUAGES = 256

# Bucket for n-grams that extend past the end of their text. Its weight is 0 in every language.
_IGNORED_BUCKET = 0

# An n-gram is typical of a language if its bucket's likelihood exceeds this uniform baseline.
# Occurrence alone is uninformative, because a large corpus fills every bucket.
_UNIFORM_LOG_PROB = -np.log(BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Language log-priors and per-language log-likelihoods of each n-gram bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    seen: np.ndarray

    @classmethod
    def from_counts(
        cls,
        languages: Sequence[str],
        doc_counts: np.ndarray,
        ngram_counts: np.ndarray,
        smoothing: float,
    ) -> "LanguageModel":
        """Build a model from each language's document count and per-bucket n-gram counts."""
        seen = ngram_counts.any(axis=0)
        seen[_IGNORED_BUCKET] = False
        log_likelihoods = np.zeros(ngram_counts.shape, np.float32)
        for weights, counts in zip(log_likelihoods, ngram_counts):
            smoothed = counts[seen].astype(float) + smoothing
            weights[seen] = np.log(smoothed / smoothed.sum())
        return cls(
            tuple(languages),
            np.log(doc_counts / doc_counts.sum()),
            log_likelihoods,
            seen,
        )

    def predict(self, texts: Sequence[bytes], letter_mask: np.ndarray) -> dict:
        """Return the most likely language and a confidence score for each text."""
        if not self.languages:
            return {"lang": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        row_starts, buckets, counts = _count_matrix(texts)

        def sum_per_text(ngram_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(ngram_values * counts, row_starts)

        log_joint = np.stack(
            [sum_per_text(weights.take(buckets)) for weights in self.log_likelihoods]
        )
        log_joint += self.log_priors[:, None]
        # Each character is counted once per order, so rescale to avoid overstating the evidence.
        posterior = 1 / np.exp((log_joint - log_joint.max(axis=0)) / MAX_ORDER).sum(
            axis=0
        )
        best_lang_idx = log_joint.argmax(axis=0)
        ngram_lang_idx = best_lang_idx.repeat(np.diff(row_starts, append=len(buckets)))
        is_typical = self.seen[buckets] & (
            self.log_likelihoods[ngram_lang_idx, buckets] > _UNIFORM_LOG_PROB
        )
        typical_fraction = sum_per_text(is_typical) / sum_per_text(
            buckets != _IGNORED_BUCKET
        )
        return {
            "lang": np.where(
                letter_mask,
                np.array(self.languages, object)[best_lang_idx],
                UNDETERMINED,
            ),
            "score": np.where(letter_mask, posterior * typical_fraction, 0.0),
        }


@releasing_scratch()
def fit_language_model(labelled: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit a language classifier on the n-gram counts of ``text``, using ``lang`` as the label.

    Rows with a null label or no letters are ignored, and duplicates are counted each time. Counts
    are pre-aggregated in each task, so a dominant language causes no skew. Empty input yields a
    model with no languages. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    prepare_session(labelled.sparkSession)
    counts = materialize(
        labelled.filter(F.col("lang").isNotNull() & has_letter("text"))
        .select(F.col("lang").cast("string"), utf8("text").alias("text"))
        .mapInArrow(_count_grams, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    lang_totals = counts.filter(F.col("bucket") == _IGNORED_BUCKET).select("lang", "n")
    doc_counts = dict(sorted(collect_bounded(lang_totals, MAX_LANGUAGES, "languages")))
    ngram_counts = np.zeros((len(doc_counts), BUCKETS), np.float32)
    if doc_counts:
        lang_idx = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        flat_idx = (lang_idx * BUCKETS + F.col("bucket")).cast("int")
        cells = counts.select(
            flat_idx.alias("cell"), F.col("n").cast("float")
        ).toArrow()
        ngram_counts.put(cells["cell"].to_numpy(), cells["n"].to_numpy())
    return LanguageModel.from_counts(
        list(doc_counts), np.array([*doc_counts.values()]), ngram_counts, smoothing
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct ``output_col`` with each full ``text``'s ``lang`` and a ``score`` from 0 to 1.

    The score is the language's posterior times the fraction of the text's n-grams that are typical
    of it, so scripts unseen in training score low. The result is ``und`` with score 0 if the text
    is null or has no letters, or if the model has no languages. Ties are broken by language in
    ascending order. Rows are neither dropped nor shuffled.
    """
    broadcast_model = prepare_session(docs.sparkSession).sparkContext.broadcast(model)

    def predict(texts: list[bytes], letter_mask: pa.Array) -> dict:
        return broadcast_model.value.predict(
            texts, letter_mask.to_numpy(zero_copy_only=False)
        )

    result_type = "struct<lang: string, score: double>"
    return docs.withColumn(
        output_col, apply_text_udf(predict, result_type, "text", has_letter("text"))
    )


def has_letter(text_col: str) -> Column:
    """Return whether the column contains any Unicode letter, or false for null."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def _gram_buckets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets by order and character position, and the text lengths."""
    code_points, sizes = normalize_code_points(texts)
    ends = np.cumsum(sizes)
    padded = np.pad(code_points, (0, MAX_ORDER))
    hash_state = np.zeros(len(code_points), np.uint32)
    buckets = np.empty((MAX_ORDER, len(code_points)), np.uint32)
    for offset, order_buckets in enumerate(buckets):
        hash_state ^= padded[offset : offset + len(code_points)]
        hash_state *= np.uint32(0x9E3779B1)
        np.right_shift(hash_state, 32 - BUCKET_BITS, out=order_buckets)
        hash_state ^= order_buckets
        for offset_from_end in range(1, offset + 1):
            order_buckets[ends - np.minimum(offset_from_end, sizes)] = _IGNORED_BUCKET
    return buckets, sizes


def _count_matrix(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the text-by-bucket count matrix in CSR form: (row starts, column indices, values)."""
    flat_indices, sizes = _gram_buckets(texts)
    row_offsets = np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS
    flat_indices |= np.repeat(row_offsets, sizes)
    flat_indices = np.sort(flat_indices, axis=None)
    starts, counts = find_runs(flat_indices)
    nonzero_indices = flat_indices[starts]
    buckets = (nonzero_indices & (BUCKETS - 1)).astype(np.intp)
    return np.searchsorted(nonzero_indices, row_offsets), buckets, counts.astype(float)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket; ``_IGNORED_BUCKET`` counts documents."""
    totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in text_slices(texts):
                buckets, sizes = _gram_buckets(texts[row_slice].to_pylist())
                counts = np.bincount(buckets.ravel(), minlength=BUCKETS)
                counts[_IGNORED_BUCKET] = len(sizes)
                totals[lang.as_py()] += counts
            if len(totals) > MAX_LANGUAGES:
                raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    for lang, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
        labels = pa.repeat(lang, len(nonzero_buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
        )
