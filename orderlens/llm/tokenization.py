"""Tokenize documents or prompt-response pairs into chunks that fit the sequence length."""

from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderlens.llm.arrays import lengths
from orderlens.llm.memo import MAX_KEY_LENGTH
from orderlens.llm.vocabularies import read_vocabulary

ID_BYTES = 4

# Separator for words that are encoded in one call. It never occurs inside a word.
_WORD_BREAK = "\x0c"
_WORDS_PER_CALL = 64

# Encoded words are cached in two generations of about 30 MB each.
_WORDS_PER_GENERATION = 170_000

# Matches Latin-1 letters, which Unicode normalisation preserves, and any trailing punctuation.
_PLAIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"


@dataclass(frozen=True)
class TextEncoder:
    """An encoder built from a ``tokenizers`` JSON definition and an end-of-text token id.

    Set ``by_word`` if the tokenizer lowercases, discards whitespace and tokenizes each run of
    letters independently. Each distinct word is then encoded only once, regardless of case and
    trailing punctuation, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ) -> "TextEncoder":
        """Load an encoder from a tokenizer JSON file."""
        return cls(read_vocabulary(spark, path).decode(), end_id, by_word)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text as little-endian uint32 token ids, without adding special tokens."""
        decoded = [text.decode(errors="replace") for text in texts]
        if not self.by_word:
            return [array("I", ids).tobytes() for ids in self._ids(decoded)]
        words = pc.ascii_split_whitespace(pa.array(decoded, pa.string()))
        distinct = words.values.dictionary_encode()
        letters, punctuation = pc.extract_regex(
            distinct.dictionary, _PLAIN_WORD
        ).flatten()
        parts = pc.coalesce(
            pc.ascii_lower(letters), distinct.dictionary
        ), punctuation.fill_null("")
        ids = pc.binary_join_element_wise(*map(self._word_ids, parts), b"")
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(distinct.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _word_ids(self, column: pa.Array) -> pa.Array:
        distinct = column.dictionary_encode()
        words = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._generations[0]) > _WORDS_PER_GENERATION:
            self._generations[:] = {}, self._generations[0]
        cache, previous_cache = self._generations
        misses = [word for word in words if word not in cache]
        cache.update(
            {word: previous_cache.get(word) or self._merged(word) for word in misses}
        )
        unencoded = [word for word in misses if cache[word] is None]
        cache.update(zip(unencoded, self._encode_words(unencoded)))
        ids = pa.array([*map(cache.__getitem__, words)], pa.binary())
        for i in np.flatnonzero(lengths(misses) > MAX_KEY_LENGTH):
            del cache[misses[i]]
        return ids.take(distinct.indices)

    def _merged(self, word: str) -> bytes | None:
        """Encode a word of ASCII letters using only the model's merges; otherwise return None."""
        if word.isascii() and word.isalpha():
            tokens = self._tokenizer.model.tokenize(word)
            return array("I", [token.id for token in tokens]).tobytes()
        return None

    def _encode_words(self, words: list[str]) -> list[bytes]:
        offsets = range(0, len(words), _WORDS_PER_CALL)
        batch_ids = self._ids(
            [_WORD_BREAK.join([*words[i : i + offsets.step], ""]) for i in offsets]
        )
        ids = np.fromiter(
            chain.from_iterable(batch_ids), "<u4", lengths(batch_ids).sum()
        )
        ends = (
            ID_BYTES * np.flatnonzero(ids == self._tokenizer.token_to_id(_WORD_BREAK))
        ).tolist()
        packed = ids.tobytes()
        return [
            packed[prev_end + ID_BYTES : end]
            for prev_end, end in zip([-ID_BYTES, *ends], ends)
        ]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        # Encode one text per call so the library does not start threads inside a Spark task.
        encode = self._tokenizer.encode_batch_fast
        return [encode([text], add_special_tokens=False)[0].ids for text in texts]

    @cached_property
    def _generations(self) -> list[dict]:
        return [{}, {}]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.by_word:
            tokenizer.add_special_tokens([_WORD_BREAK])
        return tokenizer
