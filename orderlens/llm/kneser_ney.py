"""Byte-level interpolated modified Kneser-Ney models (Chen and Goodman, 1998), trained on Spark.

Byte-level models need no tokenizer, support every script and have no out-of-vocabulary tokens. An
n-gram is packed into an integer with its last byte in the least significant position. One table
stores multiple models, keyed by ``model``.

    P(last | context) = own(n-gram) + backoff(context) * P(last | context without its first byte)

``own`` is the discounted probability and ``backoff`` is the interpolation weight. Both are keyed
by a 64-bit hash; a missing ``own`` defaults to 0 and a missing ``backoff`` to 1.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrays import (
    lengths,
    mix64,
    segment_indices,
    concat_ranges,
    find_runs,
)
from orderlens.llm.runtime import (
    SLICE_BYTES,
    SLICE_ROWS,
    apply_text_udf,
    prepare_session,
    text_slices,
    utf8,
)
from orderlens.sources.scratch import materialize

ORDER = 5
MAX_ORDER = 6

# At 12 bytes per entry, this caps the broadcast at 96 MB.
MAX_BROADCAST_ENTRIES = 8_000_000

# Start- and end-of-text sentinels. Neither byte occurs in valid UTF-8.
START, END = b"\xff", b"\xfe"

_SLICE_BYTES = 2 * SLICE_BYTES
_BLOCK_GRAMS = 1 << 20
_ROW_BITS = (SLICE_ROWS - 1).bit_length()
_COUNTS_PER_TASK = 1_000_000
_KIND_SHIFT = 8 * MAX_ORDER

# Fixed per-row overhead used when sizing blocks, measured in n-grams.
_GRAMS_PER_ROW = 16

# Maps hashes to weights, using the second argument as the default for missing hashes.
LookupFn = Callable[[np.ndarray, float], np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """A materialized, unpruned table of the ``hash`` and ``weight`` of every n-gram and context.

    ``commonness`` is a log-scale frequency that increases by four when an entry's count doubles.
    """

    order: int
    entries: DataFrame


@dataclass(frozen=True)
class SortedWeights:
    """Model entries stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "SortedWeights":
        """Build a lookup table by sorting ``entries`` by hash."""
        hashes = entries["hash"].to_numpy()
        sort_idx = np.argsort(hashes)
        return cls(hashes[sort_idx], entries["weight"].to_numpy()[sort_idx])

    def look_up(self, hashes: np.ndarray, default: float | np.ndarray) -> np.ndarray:
        """Look up each hash's weight by binary search, falling back to ``default``."""
        weights = np.full(len(hashes), default)
        if len(self.hashes):
            sort_idx = np.argsort(hashes)
            positions = np.searchsorted(self.hashes, hashes[sort_idx]).clip(
                max=len(self.hashes) - 1
            )
            found = self.hashes[positions] == hashes[sort_idx]
            weights[sort_idx[found]] = self.weights[positions[found]]
        return weights


def compute_probabilities(
    lookup_fn: LookupFn, model: int, ngrams: np.ndarray, order: int
) -> np.ndarray:
    """Return the conditional probability of each n-gram's last byte given its context."""
    if order == 0:
        return np.full(len(ngrams), 1 / 256)
    suffixes, inverse = np.unique(_suffix(ngrams, order - 1), return_inverse=True)
    ngram_hashes, context_hashes = _entry_hashes(model, ngrams, order)
    lower_order_probs = compute_probabilities(lookup_fn, model, suffixes, order - 1)[
        inverse
    ]
    return (
        lookup_fn(ngram_hashes, 0.0)
        + lookup_fn(context_hashes, 1.0) * lower_order_probs
    )


def fit_ngram_model(
    rows: DataFrame,
    order: int = ORDER,
    select: Callable = lambda texts, models: (texts, models),
) -> NgramModel:
    """Fit one n-gram model on ``text`` per ``model`` key, which must be a non-null long.

    Counts are pre-aggregated in each task before the shuffle, so frequent n-grams cause no skew.
    A context has at most 256 continuations, which bounds each window partition. Triggers Spark jobs.

    ``select`` can filter the texts of each slice and reassign their model keys in the same pass.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 2 to {MAX_ORDER}")
    prepare_session(rows.sparkSession)
    top_order_counts = materialize(
        rows.select("model", utf8("text").alias("text"))
        .mapInArrow(
            partial(_count_grams, order, select), "model long, gram long, n long"
        )
        .groupBy("model", "gram")
        .agg(F.sum("n").alias("n"))
    ).withColumns({"order": F.lit(order), "uses": F.col("n")})
    counts = materialize(
        top_order_counts.unionByName(_continuation_counts(top_order_counts, order))
    )

    context_window = Window.partitionBy("model", "order", "context")
    context_total = F.sum("n").over(context_window)
    weights = (
        counts.join(materialize(_estimate_discounts(counts)), ["model", "order"])
        .selectExpr(
            "*",
            "shiftright(gram, 8) AS context",
            "discounts[int(least(n, 3)) - 1] AS cut",
        )
        .select(
            "*",
            ((F.col("n") - F.col("cut")) / context_total).alias("own"),
            (F.sum("cut").over(context_window) / context_total).alias("backoff"),
            F.sum("uses").over(context_window).alias("context_uses"),
            (F.col("gram") == F.min("gram").over(context_window)).alias("leads"),
        )
    )
    ngram_exprs = "2 * order, gram, own, uses"
    context_exprs = "2 * order + 1, context, if(leads, backoff, NULL), context_uses"
    entries = weights.selectExpr(
        "model",
        f"stack(2, {ngram_exprs}, {context_exprs}) AS (kind, value, weight, uses)",
    )
    hashed_entries = entries.dropna(subset="weight").select(
        F.arrow_udf(_hash_columns, "long")("model", "kind", "value").alias("hash"),
        F.col("weight").cast("float"),
        (4 * F.log2("uses")).cast("short").alias("commonness"),
    )
    return NgramModel(order, materialize(hashed_entries))


def with_log_perplexity(
    rows: DataFrame,
    model: NgramModel,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    derive_columns: Callable = lambda texts, models: {"model": models},
    derived_schema: str = "model long",
) -> DataFrame:
    """Replace ``text`` with its per-byte ``log_perplexity`` under the row's ``model``.

    Up to ``max_broadcast_entries`` of the most frequent entries are broadcast to avoid shuffling
    the texts. N-grams that may need any remaining entries are deferred and scored with a join.
    The result therefore reflects the full model at any limit, and only rare n-grams are shuffled.

    ``derive_columns`` computes the columns in ``derived_schema`` from each slice's texts and model
    keys in the same pass. They must include the ``model`` key used to score the text.
    """
    spark = prepare_session(rows.sparkSession)
    order = model.order
    frequent_entries, rare_entries = _split_entries(
        model.entries, max_broadcast_entries
    )
    broadcast_weights = spark.sparkContext.broadcast(
        SortedWeights.of(frequent_entries.toArrow())
    )
    is_fully_broadcast = rare_entries is None

    def look_up(hashes: np.ndarray, default: float) -> np.ndarray:
        return broadcast_weights.value.look_up(
            hashes, default if is_fully_broadcast else np.nan
        )

    def score_slice(texts: list[bytes], models: pa.Array) -> dict:
        derived = derive_columns(texts, models.to_numpy())
        return derived | _score_texts(look_up, texts, derived["model"], order)

    schema = (
        f"{derived_schema}, log_perplexity double, n_grams long, unscored array<long>"
    )
    result_col = apply_text_udf(
        score_slice, schema, "text", "model", slice_bytes=_SLICE_BYTES
    )
    scored_rows = rows.withColumn("model", result_col).selectExpr(
        "* EXCEPT (model, text)", "model.*"
    )
    if not is_fully_broadcast:
        scored_rows = _score_remaining_grams(
            scored_rows, broadcast_weights, rare_entries, order
        )
    return scored_rows.drop("n_grams", "unscored")


def _split_entries(
    entries: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split entries into at most ``limit`` of the most frequent and the rest (None if all fit)."""
    histogram = sorted(entries.groupBy("commonness").count().collect(), reverse=True)
    for (level, _), cumulative_count in zip(
        histogram, accumulate(count for _, count in histogram)
    ):
        if cumulative_count > limit:
            is_frequent = F.col("commonness") > level
            return tuple(
                entries.filter(cond).drop("commonness")
                for cond in (is_frequent, ~is_frequent)
            )
    return entries.drop("commonness"), None


def _score_texts(
    lookup_fn: LookupFn, texts: Sequence[bytes], models: np.ndarray, order: int
) -> dict:
    """Compute each text's mean negative log-probability over its ``n_grams`` (bytes plus ``END``).

    N-grams for which ``lookup_fn`` returns NaN contribute 0 and are returned in ``unscored``.
    """
    totals = np.empty(len(texts))
    unscored = [np.empty(0, np.int64)]
    for model, row_indices, ngrams, sizes in _grams_by_model(texts, models, order):
        ngrams <<= _ROW_BITS
        ngrams |= np.repeat(row_indices.astype(np.uint16), sizes)
        ngrams.sort()
        starts, counts = find_runs(ngrams >> _ROW_BITS)
        neg_log_probs = -np.log(
            compute_probabilities(lookup_fn, model, ngrams[starts] >> _ROW_BITS, order)
        )
        is_unscored = np.isnan(neg_log_probs)
        unscored.append(ngrams[concat_ranges(starts[is_unscored], counts[is_unscored])])
        neg_log_probs[is_unscored] = 0
        ngrams &= SLICE_ROWS - 1
        totals[row_indices] = np.bincount(ngrams, neg_log_probs.repeat(counts))[
            row_indices
        ]
    ngrams, row_indices = np.divmod(np.concatenate(unscored), SLICE_ROWS)
    offsets = np.r_[0, np.bincount(row_indices, minlength=len(texts)).cumsum()].astype(
        np.int32
    )
    ngrams_per_text = lengths(texts) + 1
    return {
        "log_perplexity": totals / ngrams_per_text,
        "n_grams": ngrams_per_text,
        "unscored": pa.ListArray.from_arrays(
            offsets, ngrams[np.argsort(row_indices, kind="stable")]
        ),
    }


def _score_remaining_grams(
    rows: DataFrame, broadcast_weights: Broadcast, rare_entries: DataFrame, order: int
) -> DataFrame:
    """Add the contribution of the ``unscored`` n-grams to ``log_perplexity``.

    Rows are hash-partitioned into blocks, and a single join fetches the rare entries that each
    block may need.
    """

    def get_missing_hashes(block: pa.Table) -> pa.Table:
        required = [
            hashes
            for model, _, ngrams in _unscored_by_model(block)
            for hashes in _required_hashes(model, ngrams, order)
        ]
        hashes = np.concatenate(required)
        hashes = hashes[np.isnan(broadcast_weights.value.look_up(hashes, np.nan))]
        return pa.table(
            {"served": pa.repeat(block["block"][0], len(hashes)), "hash": hashes}
        )

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        rare_weights = SortedWeights.of(entries)
        totals = np.zeros(len(block))

        def look_up(hashes: np.ndarray, default: float) -> np.ndarray:
            return rare_weights.look_up(
                hashes, broadcast_weights.value.look_up(hashes, default)
            )

        for model, row_indices, ngrams in _unscored_by_model(block):
            neg_log_probs = -np.log(
                compute_probabilities(look_up, model, ngrams, order)
            )
            totals += np.bincount(row_indices, neg_log_probs, len(block))
        scores = (
            block["log_perplexity"].to_numpy() + totals / block["n_grams"].to_numpy()
        )
        return block.select(passthrough_cols).append_column("log_perplexity", [scores])

    passthrough_cols = rows.drop("log_perplexity", "unscored").columns
    schema = rows.select(*passthrough_cols, "log_perplexity").schema.toNullable()
    # Materialized row IDs spread duplicate rows across blocks and are stable across task retries.
    indexed_rows = materialize(
        rows.withColumn("block", F.monotonically_increasing_id())
    )
    pending_rows = indexed_rows.filter(F.size("unscored") > 0)
    total_size = (
        pending_rows.agg(F.sum(F.size("unscored") + _GRAMS_PER_ROW)).first()[0] or 1
    )
    block_id = F.pmod(F.xxhash64("block"), F.lit(ceil(total_size / _BLOCK_GRAMS)))
    blocks = pending_rows.withColumn("block", block_id).groupBy("block")
    block_entries = blocks.applyInArrow(
        get_missing_hashes, "served long, hash long"
    ).join(rare_entries, "hash")
    scored_rows = blocks.cogroup(block_entries.groupBy("served")).applyInArrow(
        score_block, schema
    )
    return scored_rows.union(
        indexed_rows.filter(F.size("unscored") == 0).select(schema.names)
    )


def _continuation_counts(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Count distinct preceding bytes (``n``) and occurrences (``uses``) per lower-order n-gram."""

    def suffix_expr(length_expr: str) -> str:
        return f"gram & (shiftleft(1L, 8 * ({length_expr})) - 1) AS gram"

    total_uses = F.sum("uses").alias("uses")
    return (
        top_order_counts.withColumn("order", F.explode(F.lit([*range(1, order)])))
        .selectExpr("model", "order", "uses", suffix_expr("order + 1"))
        .groupBy("model", "order", "gram")
        .agg(total_uses)
        .selectExpr("model", "order", "uses", suffix_expr("order"))
        .groupBy("model", "order", "gram")
        .agg(F.count("*").alias("n"), total_uses)
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3 or more, per model and order."""
    count_of_counts = {count: F.count_if(F.col("n") == count) for count in (1, 2, 3, 4)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * scale * F.try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        # With few rare n-grams the estimate can be out of range; fall back to half the count.
        return F.when((estimate > 0) & (estimate < count), estimate).otherwise(
            count / 2
        )

    discounts = F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    return counts.groupBy("model", "order").agg(discounts)


def _count_grams(
    order: int, select: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            model, (ngrams, counts) = buffer.popitem()
            yield pa.record_batch(
                {"model": np.full(len(ngrams), model), "gram": ngrams, "n": counts}
            )

    for batch in batches:
        for row_slice in text_slices(batch["text"], _SLICE_BYTES):
            texts = batch["text"][row_slice].to_pylist()
            models = batch["model"][row_slice].to_numpy()
            for model, _, ngrams, _ in _grams_by_model(*select(texts, models), order):
                ngrams.sort()
                starts, counts = find_runs(ngrams)
                slice_counts = ngrams[starts], counts
                buffer[model] = (
                    _merge_counts(buffer[model], slice_counts)
                    if model in buffer
                    else slice_counts
                )
            if sum(len(ngrams) for ngrams, _ in buffer.values()) > _COUNTS_PER_TASK:
                yield from flush()
    yield from flush()


def _merge_counts(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    sort_idx = np.argsort(ngrams, kind="stable")
    starts, _ = find_runs(ngrams[sort_idx])
    return ngrams[sort_idx[starts]], np.add.reduceat(counts[sort_idx], starts)


def _grams_by_model(
    texts: Sequence[bytes], models: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (model key, row indices, concatenated n-grams, n-grams per row) for each model."""
    for model in np.unique(models).tolist():
        row_indices = np.flatnonzero(models == model)
        padded = [START * (order - 1) + texts[row_idx] + END for row_idx in row_indices]
        sizes = lengths(padded)
        buffer = b"".join([bytes(7), *padded])
        byte_windows = np.ndarray(sizes.sum(), ">i8", buffer, strides=1)
        is_target = np.ones(sizes.sum(), bool)
        is_target[(np.cumsum(sizes) - sizes)[:, None] + np.arange(order - 1)] = False
        yield model, row_indices, _suffix(byte_windows, order)[is_target], sizes - (
            order - 1
        )


def _unscored_by_model(block: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (model key, row index of each n-gram, unscored n-grams) for each model."""
    unscored = block["unscored"].combine_chunks()
    ngrams = unscored.flatten().to_numpy()
    row_indices = segment_indices(unscored.value_lengths().to_numpy())
    models = block["model"].to_numpy()
    for model in np.unique(models).tolist():
        model_mask = (models == model)[row_indices]
        yield model, row_indices[model_mask], ngrams[model_mask]


def _required_hashes(
    model: int, ngrams: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    for length in range(order, 0, -1):
        ngrams = np.sort(_suffix(ngrams, length))
        ngrams = ngrams[find_runs(ngrams)[0]]
        yield from _entry_hashes(model, ngrams, length)


def _suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << 8 * length) - 1)


def _entry_hashes(
    model: int, ngrams: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight lookup keys for the n-grams and for their contexts."""
    return _hash(model, 2 * order, ngrams), _hash(model, 2 * order + 1, ngrams >> 8)


def _hash(model, kind, values: np.ndarray) -> np.ndarray:
    return (
        mix64((values | (kind << _KIND_SHIFT)).view(np.uint64)).view(np.int64) ^ model
    )


def _hash_columns(model: pa.Array, kind: pa.Array, value: pa.Array) -> pa.Array:
    return pa.array(
        _hash(model.to_numpy(), kind.to_numpy().astype(np.int64), value.to_numpy())
    )
