"""Classify toxicity by compression distance, using one zstandard dictionary per class.

Each sliding window of a text is compressed with both dictionaries. A window is suspect if its
size under the toxic dictionary is small and saves enough bytes over the ordinary dictionary. Both
thresholds, and the logistic model that maps suspect counts to a probability, are calibrated on
held-out examples.

A toxic document is ordinary text with a few toxic words, so dictionaries trained on whole
documents barely differ. Instead, the toxic dictionary is trained on discriminative windows, and
the ordinary one on frequent windows and hard negatives that resemble the toxic windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrays import (
    compute_minhashes,
    normalize_code_points,
    lengths,
    segment_indices,
    hash_windows,
    hash_words,
)
from orderlens.llm.memo import GenerationalCache
from orderlens.llm.runtime import apply_text_udf, prepare_session
from orderlens.sources.scratch import materialize, releasing_scratch

MAX_TRAINING_EXAMPLES = 10_000
DICTIONARY_BYTES = 32 << 10

# Number of top-ranked windows per class used to train each dictionary.
DICTIONARY_WINDOWS = 3_000

# Minimum ratio of toxic to ordinary frequency for a window to be discriminative.
MIN_LIFT = 20

_NUM_FOLDS = 4
_MAX_THRESHOLDS = 3
_RIDGE = 0.3

# Thresholds that flag more than this fraction of windows in clean texts only measure text length.
_MAX_CLEAN_SHARE = 0.01

# Number of one-byte bins for toxic compressed lengths and savings; values beyond are clamped.
_LEVELS = 12

# Index of the first suspect-count column that requires a positive saving.
_FIRST_SAVING_COLUMN = 2 * _LEVELS

# zstandard skips matching near the end of its input and stores barely compressible input raw.
_PADDING = bytes(32)


@dataclass(frozen=True)
class DictionaryPair:
    """The toxic and ordinary dictionary contents, and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def compressed_lengths(self, window: bytes) -> list[int]:
        """Return a window's compressed size in bytes under the toxic and ordinary dictionaries."""
        padded = b" " + window + b" " + _PADDING
        return [
            len(compress(padded)) - overhead for compress, overhead in self._compressors
        ]

    def suspect_counts(self, texts: Sequence[bytes]) -> np.ndarray:
        """Count the distinct windows per text that satisfy each pair of thresholds.

        Column 0 counts all windows. Later columns require larger savings or shorter lengths.
        """
        windows = _distinct_windows(texts, self.window_words)
        bins = np.fromiter(
            map(self._cells.__getitem__, chain.from_iterable(windows)), np.int64
        )
        bins += segment_indices(lengths(windows)) * _LEVELS**2
        histogram = np.bincount(bins, minlength=len(texts) * _LEVELS**2).reshape(
            -1, _LEVELS, _LEVELS
        )
        return histogram.cumsum(axis=1).cumsum(axis=2).reshape(len(texts), -1)[:, ::-1]

    @cached_property
    def _cells(self) -> GenerationalCache:
        def compute_bin(window: bytes) -> int:
            toxic_size, ordinary_size = self.compressed_lengths(window)
            saving_bin = min(
                max(_LEVELS - 2 - (ordinary_size - toxic_size), 0), _LEVELS - 1
            )
            return saving_bin * _LEVELS + min(max(toxic_size, 0), _LEVELS - 1)

        return GenerationalCache(compute_bin)

    @cached_property
    def _compressors(self) -> list[tuple]:
        # Ignore matches under six bytes, which are syllables common to both classes.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=6,
            search_log=6,
            hash_log=16,
            chain_log=16,
        )
        compressors = []
        for content in (self.toxic, self.ordinary):
            dictionary = zstandard.ZstdCompressionDict(
                content + b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
            compressors.append(
                (compressor.compress, len(compressor.compress(_PADDING)))
            )
        return compressors


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, selected ``suspect_counts`` columns and logistic weights."""

    dictionaries: DictionaryPair
    thresholds: tuple[int, ...]
    weights: np.ndarray

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        counts = self.dictionaries.suspect_counts(texts)
        return _sigmoid((_design(counts, self.thresholds) * self.weights).sum(axis=1))


@releasing_scratch()
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_TRAINING_EXAMPLES,
    window_words: int = 1,
) -> ToxicityModel:
    """Train a model on up to ``max_examples`` documents labelled 0 or 1 in ``labels.toxic``.

    Examples are sampled by a hash of ``doc_id`` and are not truncated. Null ids and labels are
    skipped, a document with conflicting labels counts as toxic, and each near-duplicate cluster
    counts once. Without toxic examples all scores are low.
    """
    prepare_session(docs.sparkSession)
    examples = materialize(_sample_examples(docs, labels, max_examples))
    *fold_dictionaries, final_dictionaries = _train_dictionaries(examples, window_words)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(fold_dictionaries)

    def count_out_of_fold(texts: list[bytes], folds: pa.Array) -> list[np.ndarray]:
        counts = np.empty((len(texts), _LEVELS**2), np.int64)
        for fold in folds.unique().to_pylist():
            rows = np.flatnonzero(folds.to_numpy() == fold)
            counts[rows] = broadcast_dicts.value[fold].suspect_counts(
                [texts[row] for row in rows]
            )
        return list(counts)

    counts = apply_text_udf(count_out_of_fold, "array<long>", "text", "fold").alias(
        "counts"
    )
    held_out = examples.select("family", "toxic", counts).toArrow().sort_by("family")
    counts = (
        held_out["counts"].combine_chunks().flatten().to_numpy().reshape(-1, _LEVELS**2)
    )
    return ToxicityModel(
        final_dictionaries, *_calibrate(counts, held_out["toxic"].to_numpy() * 1.0)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, into: str = "toxicity"
) -> DataFrame:
    """Add the probability that each ``text`` is toxic as the column ``into``.

    Every window is compressed, regardless of text length. Texts that are null, empty or without
    letters have no suspect windows and score as clean. Rows are not dropped or shuffled.
    """
    uncached_model = replace(model, dictionaries=replace(model.dictionaries))
    broadcast_model = prepare_session(docs.sparkSession).sparkContext.broadcast(
        uncached_model
    )
    scores = apply_text_udf(
        lambda texts: broadcast_model.value.score(texts), "double", "text"
    )
    return docs.withColumn(into, scores)


def _distinct_windows(texts: Sequence[bytes], width: int) -> list[set[bytes]]:
    """Return the distinct sliding windows over each text's lowercased words.

    A text with fewer than ``width`` words forms a single window.
    """
    code_points, sizes = normalize_code_points(texts)
    normalized = code_points.tobytes().decode("utf-32-le")
    ends = np.cumsum(sizes).tolist()
    texts = (
        normalized[start:end].encode().split() for start, end in zip([0, *ends], ends)
    )
    if width == 1:
        return [*map(set, texts)]
    return [
        set(map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words)))))))
        for words in texts
    ]


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    def compute_cluster_ids(texts: list[bytes]) -> np.ndarray:
        words = [text.split() for text in texts]
        text_indices = segment_indices(lengths(words))
        window_hashes, starts = hash_windows(hash_words(words), text_indices, 5)
        return compute_minhashes(texts, window_hashes, text_indices[starts])

    sample = materialize(
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("family", apply_text_udf(compute_cluster_ids, "long", "text"))
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", F.pmod("family", F.lit(_NUM_FOLDS)))
    )


def _train_dictionaries(examples: DataFrame, window_words: int) -> list[DictionaryPair]:
    """Train a dictionary pair per ``view``: each fold held out in turn, then all examples."""

    def extract_windows(texts: list[bytes]) -> pa.Array:
        windows = _distinct_windows(texts, window_words)
        return pa.array([*map(list, windows)], pa.list_(pa.string()))

    def count_per_view(class_filter: Column) -> Column:
        return F.array(
            *(F.count_if(class_filter & (F.col("fold") != view)) for view in views)
        )

    views = range(_NUM_FOLDS + 1)
    counts = materialize(
        examples.withColumn(
            "windows", apply_text_udf(extract_windows, "array<string>", "text")
        )
        .select("toxic", "fold", F.explode("windows").alias("window"))
        .groupBy("window")
        .agg(
            count_per_view(F.col("toxic")).alias("toxic"),
            count_per_view(~F.col("toxic")).alias("ordinary"),
        )
    )
    rank_spec = Window.partitionBy("view", "is_toxic").orderBy(
        F.desc("merit"), "window"
    )
    top_windows = (
        _select_discriminative_windows(counts)
        .filter(F.octet_length("window") <= DICTIONARY_BYTES // 64)
        .withColumn("place", F.row_number().over(rank_spec))
        .filter(F.col("place") <= DICTIONARY_WINDOWS)
    )
    samples = {(view, is_toxic): [] for view in views for is_toxic in (True, False)}
    for view, is_toxic, _, window in sorted(
        top_windows.select("view", "is_toxic", "place", "window").collect(),
        reverse=True,
    ):
        samples[view, is_toxic].append(f" {window} ".encode())
    return [
        DictionaryPair(
            _train_dictionary(samples[view, True]),
            _train_dictionary(samples[view, False]),
            window_words,
        )
        for view in views
    ]


def _select_discriminative_windows(counts: DataFrame) -> DataFrame:
    """Select candidate dictionary windows per ``view`` and class, with a ``merit`` ranking score.

    A toxic window must have a stem (a prefix or the whole window) that is significantly
    overrepresented in toxic text after correcting for multiple comparisons. This lets rare forms
    of a word share evidence with its other forms.
    """

    def sum_per_view(name: str) -> Column:
        return F.array(
            *(F.sum(F.col(name)[view]) for view in range(_NUM_FOLDS + 1))
        ).alias(name)

    def explode_views(df: DataFrame, key: str) -> DataFrame:
        exploded = df.select(
            key, F.posexplode(F.arrays_zip("toxic", "ordinary")).alias("view", "n")
        )
        return exploded.select(key, "view", "n.*")

    def explode_stems(df: DataFrame) -> DataFrame:
        padded = F.concat("window", F.lit(" "))
        stems = F.array(padded, *(F.left(padded, F.lit(size)) for size in range(4, 10)))
        return df.withColumn("stem", F.explode(F.array_distinct(stems)))

    *totals, num_windows = counts.agg(
        sum_per_view("toxic"), sum_per_view("ordinary"), F.count("*")
    ).first()
    total_toxic, total_ordinary = (
        F.lit([float(n or 1) for n in t])[F.col("view")] for t in totals
    )
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    has_high_lift = toxic / total_toxic > MIN_LIFT * ordinary / total_ordinary
    expected_rate = (toxic + ordinary) / (total_toxic + total_ordinary)
    log_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / total / expected_rate)
        ).otherwise(0)
        for observed, total in ((toxic, total_toxic), (ordinary, total_ordinary))
    )
    stems = (
        explode_stems(counts)
        .groupBy("stem")
        .agg(sum_per_view("toxic"), sum_per_view("ordinary"))
    )
    significant_stems = explode_views(stems, "stem").filter(
        has_high_lift & (log_ratio > log(max(num_windows, 1)))
    )
    windows = explode_views(counts, "window")
    toxic_windows = materialize(
        explode_stems(windows.filter(has_high_lift))
        .join(
            materialize(significant_stems.select("view", "stem")),
            ["view", "stem"],
            "left_semi",
        )
        .select("view", "window", toxic.alias("merit"), F.lit(True).alias("is_toxic"))
        .distinct()
    )
    ordinary_windows = windows.filter((ordinary > 0) & ~has_high_lift)
    for affix, affix_sql in (("head", "left(window, 5)"), ("tail", "right(window, 6)")):
        toxic_affixes = toxic_windows.selectExpr(
            "view", f"{affix_sql} AS {affix}", f"1 AS same_{affix}"
        ).distinct()
        ordinary_windows = ordinary_windows.withColumn(affix, F.expr(affix_sql)).join(
            toxic_affixes, ["view", affix], "left"
        )
    score = ordinary + total_ordinary.cast("long") * F.coalesce(
        "same_head", "same_tail", F.lit(0)
    )
    return toxic_windows.union(
        ordinary_windows.select("view", "window", score, F.lit(False))
    )


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Concatenate the samples if they fit in a dictionary; otherwise train one with zstandard."""
    if lengths(samples).sum() <= DICTIONARY_BYTES:
        return b"".join(samples)
    train = partial(zstandard.train_dictionary, k=1024, d=6, split_point=1.0)
    return train(DICTIONARY_BYTES, samples).as_bytes()


def _calibrate(
    counts: np.ndarray, labels: np.ndarray
) -> tuple[tuple[int, ...], np.ndarray]:
    """Fit thresholds and weights by forward selection, stopping when the loss barely improves."""
    # Add a few synthetic clean examples with no windows to anchor the score of an empty text.
    counts, labels = np.pad(counts, ((0, 4), (0, 0))), np.pad(labels, (0, 4))
    clean_counts = counts[labels == 0].sum(axis=0)
    _, unique_indices = np.unique(
        counts[:, _FIRST_SAVING_COLUMN:], axis=1, return_index=True
    )
    unique_columns = (unique_indices + _FIRST_SAVING_COLUMN).tolist()
    candidates = [
        i
        for i in unique_columns
        if clean_counts[i] < _MAX_CLEAN_SHARE * clean_counts[0]
    ]
    selected = ()
    loss, weights = _fit_logistic(_design(counts, selected), labels)
    while candidates and len(selected) < _MAX_THRESHOLDS:
        fits = {
            i: _fit_logistic(_design(counts, (*selected, i)), labels)
            for i in candidates
        }
        best = min(fits, key=lambda i: fits[i][0])
        if fits[best][0] > loss - log(len(candidates) + 1):
            break
        selected, (loss, weights) = (*selected, best), fits[best]
        candidates.remove(best)
    return selected, weights


def _design(counts: np.ndarray, thresholds: tuple[int, ...]) -> np.ndarray:
    """Build the design matrix: an intercept plus suspect-window count and density features."""
    size = counts[:, :1] + 30
    suspect = counts[:, list(thresholds)]
    return np.hstack(
        [np.ones_like(size), np.log1p(suspect), 10 * np.sqrt(suspect / size)]
    )


def _fit_logistic(design: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    def compute_loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
        return log_loss + _RIDGE * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    previous_loss = np.inf
    current_loss = compute_loss(weights)
    while previous_loss - current_loss > 1e-3:
        probs = _sigmoid(design @ weights)
        hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + _RIDGE * weights)
        while (new_loss := compute_loss(weights - step)) > current_loss:
            step /= 2
        weights, previous_loss, current_loss = weights - step, current_loss, new_loss
    return current_loss, weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
