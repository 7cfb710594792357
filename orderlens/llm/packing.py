"""Pack examples into training sequences subject to token, segment and loss-token limits.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each piece has a
demand vector of (tokens, one segment, loss tokens). A sequence is filled greedily: of the pieces
that fit, the one whose demand has the largest dot product with the remaining capacity is added
next, so that no single limit is exhausted early.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.runtime import SLICE_BYTES, prepare_session, text_slices, utf8
from orderlens.llm.tokenization import ID_BYTES, TextEncoder
from orderlens.sources.scratch import materialize

# Target number of pieces per random packing pool. Each pool leaves one partially filled sequence.
POOL_PIECES = 4096

_PIECE_COLUMNS = (
    "start long, length long, loss_tokens long, doc_tokens long, ids binary"
)
_SEQUENCE_COLUMNS = (
    "input_ids array<int>, segment_ids array<int>, loss_mask array<boolean>"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def encode_and_split_examples(
    examples: DataFrame,
    encoder: TextEncoder,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize each example and split oversized ones into pieces that fit within ``limits``.

    An example consists of the optional ``prompt_col`` (excluded from the loss), its ``text`` and
    the end token. Nulls are treated as empty, so every row yields at least the end token. Each
    piece has a ``doc_id``, a ``start`` and ``length`` within the example's ``doc_tokens``, a count
    of trailing ``loss_tokens``, and its token ``ids`` as little-endian 32-bit integers.
    """
    broadcast_encoder = prepare_session(examples.sparkSession).sparkContext.broadcast(
        replace(encoder)
    )
    end_token = encoder.end_id.to_bytes(ID_BYTES, "little")

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in text_slices(batch["text"], 4 * SLICE_BYTES)
            ):
                encoded = (
                    broadcast_encoder.value.encode(rows[name].to_pylist())
                    for name in ("prompt", "text")
                )
                pieces = [
                    (row_idx, *piece)
                    for row_idx, (prompt_ids, text_ids) in enumerate(zip(*encoded))
                    for piece in _pieces(
                        prompt_ids + text_ids + end_token,
                        len(prompt_ids) // ID_BYTES,
                        limits,
                    )
                ]
                row_indices, *columns = map(pa.array, zip(*pieces))
                yield pa.record_batch(
                    [rows["doc_id"].take(row_indices), *columns], schema.names
                )

    id_field = examples.select("doc_id").schema.toNullable()[0]
    schema = StructType([id_field, *StructType.fromDDL(_PIECE_COLUMNS)])
    text_cols = utf8(prompt_col or F.lit("")).alias("prompt"), utf8("text").alias(
        "text"
    )
    return examples.select("doc_id", *text_cols).mapInArrow(encode_and_split, schema)


def assign_pieces_to_sequences(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Each piece's ``length`` and ``loss_tokens`` must be within the limits; other columns are passed
    through. Pieces are assigned to pools by a content hash, which also breaks ties, so the result
    does not depend on partitioning. Duplicate pieces are all packed; heavily duplicated ones are
    distributed by row position instead to avoid skew. Sequence IDs are unique but not consecutive.
    Triggers Spark jobs.
    """
    prepare_session(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    hashed_pieces = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            F.xxhash64(F.struct("*")).alias("hash"),
            F.monotonically_increasing_id().alias("position"),
        )
    )
    num_pools = max(ceil(hashed_pieces.count() / pool_pieces), 1)
    hot_keys = materialize(
        hashed_pieces.groupBy("hash").count().filter(F.col("count") > pool_pieces // 8)
    )
    partition_key = F.when(F.isnull("count"), F.col("hash")).otherwise(
        F.xxhash64("position")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        sorted_pieces = pool.sort_by("hash")["piece"].combine_chunks()
        demands = (
            sorted_pieces.field(name).to_numpy() for name in ("length", "loss_tokens")
        )
        sequence_ids, offsets = pack_by_dot_product(*demands, limits)
        sequence_ids = sequence_ids * num_pools + pool["pool"][0].as_py()
        return pa.table(
            {"piece": sorted_pieces, "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        hashed_pieces.select("piece")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        hashed_pieces.join(hot_keys, "hash", "left")
        .select("piece", "hash", F.pmod(partition_key, F.lit(num_pools)).alias("pool"))
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    assigned_pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
) -> DataFrame:
    """Build one row per sequence with ``input_ids``, 1-based ``segment_ids`` and ``loss_mask``.

    A sequence is padded to the token limit, unless its length is a power of two. Padding has
    segment ID 0 and is excluded from the loss.
    """

    def assemble_batch(sequences: pa.Array) -> pa.Array:
        rows = [
            _assemble_arrays(pieces, limits.tokens, pad_id)
            for pieces in sequences.to_pylist()
        ]
        return pa.StructArray.from_arrays([*map(pa.array, zip(*rows))], schema.names)

    prepare_session(assigned_pieces.sparkSession)
    schema = StructType.fromDDL(_SEQUENCE_COLUMNS)
    assemble_udf = F.arrow_udf(assemble_batch, schema)
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "loss_tokens", "ids"))
    )
    grouped_pieces = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces")
    )
    return grouped_pieces.withColumn("row", assemble_udf("pieces")).select(
        "sequence_id", "row.*"
    )


def pack_by_dot_product(
    tokens: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence ID and offset of each piece in a pool, breaking ties by input order."""
    capacity = np.array(astuple(limits), float)
    demands = np.stack([tokens, np.ones(len(tokens)), loss_tokens])
    if not (demands <= capacity[:, None]).all():
        raise ValueError(
            "A piece has no size or exceeds a limit; cut the examples first"
        )
    # Normalize each dimension by its limit, giving more weight to the pool's scarcer dimensions.
    weighted_demands = demands * (demands.mean(axis=1) / capacity**3)[:, None]
    sequence_ids, offsets = np.empty((2, len(tokens)), np.int64)
    unassigned = np.ones(len(tokens), bool)
    sequence_id = 0
    remaining = capacity
    for _ in range(len(tokens)):
        fits = unassigned & (demands <= remaining[:, None]).all(axis=0)
        if not fits.any():
            fits = unassigned
            sequence_id = sequence_id + 1
            remaining = capacity
        best_idx = np.where(
            fits, (remaining[:, None] * weighted_demands).sum(axis=0), -1
        ).argmax()
        sequence_ids[best_idx], offsets[best_idx] = (
            sequence_id,
            capacity[0] - remaining[0],
        )
        unassigned[best_idx], remaining = False, remaining - demands[:, best_idx]
    return sequence_ids, offsets


def _pieces(
    token_ids: bytes, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple]:
    start = 0
    total_tokens = len(token_ids) // ID_BYTES
    while start < total_tokens:
        loss_start = max(start, prompt_tokens)
        end = min(total_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        piece_token_ids = token_ids[start * ID_BYTES : end * ID_BYTES]
        yield start, end - start, max(
            end - loss_start, 0
        ), total_tokens, piece_token_ids
        start = end


def _assemble_arrays(
    pieces: list[dict], width: int, pad_id: int
) -> tuple[np.ndarray, ...]:
    num_tokens = sum(len(piece["ids"]) for piece in pieces) // ID_BYTES
    padded_length = num_tokens if num_tokens.bit_count() == 1 else width
    input_ids = np.full(padded_length, pad_id, np.int32)
    segment_ids = np.zeros(padded_length, np.int32)
    loss_mask = np.zeros(padded_length, bool)
    for segment_id, piece in enumerate(pieces, 1):
        token_ids = np.frombuffer(piece["ids"], "<i4")
        end = piece["offset"] + len(token_ids)
        input_ids[piece["offset"] : end], segment_ids[piece["offset"] : end] = (
            token_ids,
            segment_id,
        )
        loss_mask[end - piece["loss_tokens"] : end] = True
    return input_ids, segment_ids, loss_mask
