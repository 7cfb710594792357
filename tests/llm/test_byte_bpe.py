"""Tests that the backtracking BPE encoder matches tiktoken and round-trips text."""

import hashlib
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.frames import create_local_dataframe
from orderlens.llm import queries
from orderlens.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from orderlens.llm.memo import MAX_KEY_LENGTH, GenerationalCache
from orderlens.llm.vocabularies import vocabulary_path
from tests.llm import corpus


def make_reference_encoder(vocabulary: ByteBpe):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(spark):
    return ByteBpe.from_file(spark, vocabulary_path(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_reference_encoder(vocabulary)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text(st.characters(exclude_categories=["Cn", "Cs"])) | st.text("ab '\n-=.0é"))
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    vocabulary, expected_ids, text
):
    ids = vocabulary.encode([text.encode()])
    assert ids.to_pylist() == [expected_ids(text)]
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize("seed", range(5))
def test_matches_tiktoken_under_heavy_backtracking(seed):
    rng, tokens = Random(seed), ["a", "b"]
    while len(tokens) < 40:
        if (
            len(merged := rng.choice(tokens) + rng.choice(tokens)) < 8
            and merged not in tokens
        ):
            tokens.append(merged)
    tokenizer = ByteBpe(
        {t: rank for rank, t in enumerate([*map(chr, range(256)), *tokens[2:]])}
    )
    texts = ["".join(rng.choices("ab", k=length % 60)) for length in range(300)]
    actual = tokenizer.encode([*map(str.encode, texts)]).to_pylist()
    assert actual == [*map(make_reference_encoder(tokenizer), texts)]


def test_edge_case_long_and_duplicate_texts_round_trip(spark, vocabulary, expected_ids):
    texts = [*corpus.EDGE_CASE_TEXTS, *corpus.EDGE_CASE_TEXTS, corpus.make_long_text()]
    encoded = encode_texts(
        corpus.with_conflicting_columns(corpus.make_documents(spark, texts)), vocabulary
    )
    actual = decode_ids(encoded, vocabulary).select("ids", "decoded").collect()
    assert actual == [
        (expected_ids(text or ""), (text or "").encode()) for text in texts
    ]


def test_handles_unknown_ids_null_ids_and_empty_tables(spark, vocabulary):
    ids_df = create_local_dataframe(
        spark, zip([[64], None, [64, 10**6], [None], [-1], []]), "ids array<int>"
    )
    actual = decode_ids(ids_df.coalesce(1), vocabulary).collect()
    assert [row.decoded for row in actual] == [b"a", None, None, None, None, b""]
    assert encode_texts(corpus.make_documents(spark, []), vocabulary).collect() == []


def test_sample_corpus_digests_match_reference(spark, typical_market, expected_ids):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(v).hexdigest() for v in (ids, text.encode())),
        )

    docs = queries.read_corpus_table(spark, typical_market, "documents").select(
        "doc_id", "text"
    )
    actual = queries.token_round_trips(spark, typical_market).collect()
    assert sorted(actual) == sorted(build_expected_row(*row) for row in docs.collect())


def test_cache_stays_bounded_and_retains_hot_keys():
    misses = []
    cache = GenerationalCache(lambda key: misses.append(key) or str(key), generation=3)
    assert all(
        (cache[key], cache["common"]) == (str(key), "common") for key in range(50)
    )
    assert len(cache) <= 3 and misses.count("common") == 1


def test_oversized_keys_are_computed_but_not_cached():
    cache = GenerationalCache(len)
    short = "a" * MAX_KEY_LENGTH
    long = "a" * (MAX_KEY_LENGTH + 1)
    assert [cache[key] for key in (short, long, long)] == [
        len(short),
        len(long),
        len(long),
    ]
    assert list(cache) == [short]
