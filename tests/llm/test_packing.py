"""Sequence packing preserves every token, respects all limits and needs little padding."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.frames import create_local_dataframe
from orderlens.llm import packing, queries
from orderlens.llm.packing import SequenceLimits
from orderlens.llm.tokenization import TextEncoder
from orderlens.llm.vocabularies import vocabulary_path
from tests.llm import corpus


@pytest.fixture(scope="module")
def encoder(spark):
    return queries.load_packing_encoder(spark)


def reference_token_ids(encoder: TextEncoder, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assemble_contiguous_sequences(pieces) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return [*sequences.values()]


def test_per_word_encoding_matches_reference_tokenizer(spark, encoder):
    edge_case_text = "ΟΔΟΣ Σ \u0301a a\x0cb J\u030c It'S Étés.$$ b,'s <|ENDOFTEXT|>"
    texts = [*corpus.EDGE_CASE_TEXTS, edge_case_text, corpus.prose(0, 999, "bb")] * 2
    byte_bpe_encoder = TextEncoder.from_file(
        spark, vocabulary_path("byte_bpe_50k.json"), end_id=50256
    )
    for text_encoder in (encoder, byte_bpe_encoder):
        encoded = text_encoder.encode([(text or "").encode() for text in texts])
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in encoded
        ] == reference_token_ids(text_encoder, texts)


def test_sample_corpus_packs_losslessly_with_high_utilization(
    spark, typical_market, encoder
):
    docs = queries.read_corpus_table(spark, typical_market, "documents").collect()
    encoded = reference_token_ids(encoder, [row.text for row in docs])
    ids_by_doc = {
        row.doc_id: np.array([*token_ids, 1], "<u4")
        for row, token_ids in zip(docs, encoded)
    }
    pieces = queries.packed_documents(spark, typical_market).collect()
    covered_tokens = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (covered_tokens[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        covered_tokens[doc_id] += length
    assert covered_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    sequence_lengths = [
        sum(piece.length for piece in sequence)
        for sequence in assemble_contiguous_sequences(pieces)
    ]
    assert max(sequence_lengths) == 2048 and np.mean(sequence_lengths) > 0.99 * 2048


def test_instruction_packing_respects_limits_and_masks_prompts(spark, encoder):
    # Synthetic prompts and responses.
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=40)
    rows = [
        (n, corpus.prose(n, n % 70) or None, corpus.prose(-n, n * 7 % 31))
        for n in range(150)
    ]
    examples = create_local_dataframe(
        spark, rows, "doc_id long, question string, text string"
    ).coalesce(2)
    pieces = packing.encode_and_split_examples(
        corpus.with_conflicting_columns(examples), encoder, limits, "question"
    )
    assigned_df = packing.assign_pieces_to_sequences(pieces, limits, pool_pieces=100)
    loss_tokens, prompt_tokens = [], []
    for _, ids, segments, mask in packing.assemble_sequences(
        assigned_df, limits, pad_id=-1
    ).collect():
        num_tokens = np.count_nonzero(segments)
        assert len(ids) == (num_tokens if num_tokens.bit_count() == 1 else 96) and set(
            ids[num_tokens:]
        ) <= {-1}
        assert max(segments) <= 4 and sum(mask) <= 40
        for token, is_loss_token in zip(ids[:num_tokens], mask):
            (loss_tokens if is_loss_token else prompt_tokens).append(token)
    _, prompts, responses = zip(*rows)
    assert sorted(prompt_tokens) == sorted(
        sum(reference_token_ids(encoder, prompts), [])
    )
    assert sorted(loss_tokens) == sorted(
        sum(reference_token_ids(encoder, responses), [1] * len(rows))
    )
    reassigned_df = packing.assign_pieces_to_sequences(
        pieces.repartition(3), limits, pool_pieces=100
    )
    assert sorted(reassigned_df.collect()) == sorted(assigned_df.collect())


def test_dot_product_packing_pairs_complementary_pieces():
    tokens = np.full(8, 50)
    loss_tokens = np.array([5] * 4 + [45] * 4)
    sequences, _ = packing.pack_by_dot_product(
        tokens, loss_tokens, SequenceLimits(100, 8, 50)
    )
    assert sequences.tolist() == [0, 1, 2, 3] * 2


def test_packs_all_edge_case_long_and_duplicate_rows(spark, encoder):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.make_long_text(), *["the same row"] * 600]
    docs = corpus.make_documents(spark, texts, ids=[None] * len(texts))
    pieces = packing.assign_pieces_to_sequences(
        packing.encode_and_split_examples(docs, encoder), pool_pieces=64
    ).collect()
    total_tokens = sum(len(ids) + 1 for ids in reference_token_ids(encoder, texts))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        max(map(len, assemble_contiguous_sequences(pieces)))
        <= SequenceLimits().segments
    )
    num_pools = -(-len(pieces) // 64)
    assert (
        len({piece.sequence_id % num_pools for piece in pieces if piece.length == 4})
        == num_pools
    )


def test_handles_empty_table_and_rejects_oversized_piece(spark, encoder):
    empty_df = packing.assign_pieces_to_sequences(
        packing.encode_and_split_examples(corpus.make_documents(spark, []), encoder)
    )
    assert packing.assemble_sequences(empty_df).collect() == []
    with pytest.raises(ValueError, match="exceeds a limit"):
        packing.pack_by_dot_product(np.array([2049]), np.array([1]), SequenceLimits())
