"""Linear-time byte-level BPE using greedy longest matching with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of its own bytes. The encoder therefore never applies merges to a whole text. It takes the
longest token at each position and backtracks to shorter ones until adjacent tokens are compatible.
"""

import base64
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.arrays import lengths
from orderlens.llm.memo import GenerationalCache
from orderlens.llm.runtime import apply_text_udf, prepare_session
from orderlens.llm.vocabularies import read_vocabulary

# The published pre-tokenization pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_MERGE = 1 << 31


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary: token ranks, which also serve as ids, and a pre-tokenization pattern.

    Tokens are stored as Latin-1, one character per byte, because the automaton matches strings.
    """

    ranks: Mapping[str, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if not all(chr(byte) in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(
            None, map(bytes.split, read_vocabulary(spark, path).splitlines())
        )
        ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in lines
        }
        return cls(ranks, pattern)

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each text, encoding each pattern match independently."""
        split = regex.compile(self.pattern).findall
        get_ids = self._pieces.__getitem__
        packed = [
            b"".join(map(get_ids, split(text.decode(errors="replace"))))
            for text in texts
        ]
        offsets = np.r_[0, np.cumsum(lengths(packed) // 4)].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes; null if the list is null or contains an unknown id."""
        vocab_ids, tokens = self._tokens
        pieces = tokens.take(pc.index_in(ids.flatten(), vocab_ids))
        offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0))].astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=ids.is_null()), b""
        )

    def split_piece(self, piece: str) -> list[str]:
        """Split a piece into tokens. A piece that is already in the vocabulary is not split.

        Each prefix has a unique encoding, so a position with no compatible token is never retried.
        Each match is therefore tried a bounded number of times.
        """
        if piece in self.ranks:
            return [piece]
        # Matches are ordered by end position, so the longest match for each start comes last.
        longest = {
            end - len(token) + 1: token for end, token in self._automaton.iter(piece)
        }
        next_prefix = self._shorter
        compatible = self._compatible
        tokens, dead_ends, position, token = [""], set(), 0, longest[0]
        while True:
            end = position + len(token)
            if not token:
                dead_ends.add(position)
                position -= len(tokens[-1])
                token = next_prefix[tokens.pop()]
            elif end in dead_ends or not compatible[tokens[-1], token]:
                token = next_prefix[token]
            elif end == len(piece):
                return [*tokens[1:], token]
            else:
                tokens.append(token)
                position, token = end, longest[end]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self.ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _pieces(self) -> GenerationalCache:
        def encode_piece(piece: str) -> bytes:
            tokens = self.split_piece(piece.encode().decode("latin-1"))
            return array("i", map(self.ranks.__getitem__, tokens)).tobytes()

        return GenerationalCache(encode_piece)

    @cached_property
    def _shorter(self) -> GenerationalCache:
        def find_longest_prefix(token: str) -> str:
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            return next((prefix for prefix in prefixes if prefix in self.ranks), "")

        return GenerationalCache(find_longest_prefix)

    @cached_property
    def _compatible(self) -> GenerationalCache:
        get_rank = self.ranks.get

        def is_compatible(pair: tuple[str, str]) -> bool:
            """Check that BPE merges reproduce the pair. The first token is empty at position 0."""
            parts = [*pair[0], *pair[1]]
            merge_ranks = [
                get_rank(left + right, _NO_MERGE) for left, right in pairwise(parts)
            ]
            while (min_rank := min(merge_ranks, default=_NO_MERGE)) < _NO_MERGE:
                merge_index = merge_ranks.index(min_rank)
                parts[merge_index] += parts.pop(merge_index + 1)
                del merge_ranks[merge_index]
                for i in range(
                    max(merge_index - 1, 0), min(merge_index + 1, len(merge_ranks))
                ):
                    merge_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
            return parts == [token for token in pair if token]

        return GenerationalCache(is_compatible)

    @cached_property
    def _tokens(self) -> tuple[pa.Array, pa.Array]:
        tokens = [token.encode("latin-1") for token in self.ranks]
        return pa.array(self.ranks.values(), pa.int32()), pa.array(tokens)


def encode_texts(docs: DataFrame, vocabulary: ByteBpe, into: str = "ids") -> DataFrame:
    """Tokenize each ``text`` in full and add its token ids as the array column ``into``.

    Null and empty texts produce no ids. Special token strings are encoded as ordinary text. Rows
    are not dropped or shuffled, and encoding takes linear time for words of any length.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)
    ids = apply_text_udf(
        lambda texts: broadcast_vocab.value.encode(texts), "array<int>", "text"
    )
    return docs.withColumn(into, ids)


def decode_ids(
    df: DataFrame, vocabulary: ByteBpe, ids: str = "ids", into: str = "decoded"
) -> DataFrame:
    """Add the decoded bytes as column ``into``; null if the array is null or an id is unknown."""
    broadcast_vocab = _broadcast_vocabulary(df, vocabulary)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(id_lists)

    return df.withColumn(
        into, F.arrow_udf(decode, "binary")(F.col(ids).cast("array<int>"))
    )


def _broadcast_vocabulary(df: DataFrame, vocabulary: ByteBpe):
    uncached_vocab = ByteBpe(vocabulary.ranks, vocabulary.pattern)
    return prepare_session(df.sparkSession).sparkContext.broadcast(uncached_vocab)
