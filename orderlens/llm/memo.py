"""A bounded cache for memoizing per-word computations."""

from collections.abc import Callable, Hashable
from operator import length_hint

# One generation of words and their cached results uses about 60 MB.
GENERATION_SIZE = 300_000

# Longer words are encoded data or text without spaces. They rarely repeat, and caching them
# would make a generation as large as the source texts.
MAX_KEY_LENGTH = 64


class GenerationalCache(dict):
    """A dictionary that computes values on a cache miss and evicts keys not used recently.

    At most two generations of keys are retained. Keys longer than ``MAX_KEY_LENGTH`` bypass the
    cache and are recomputed on every access. A cache hit is a plain dictionary lookup.
    """

    def __init__(self, compute: Callable, generation: int = GENERATION_SIZE):
        self._compute = compute
        self._generation = generation
        self._older = {}

    def __missing__(self, key: Hashable):
        if length_hint(key) > MAX_KEY_LENGTH:
            return self._compute(key)
        if len(self) >= self._generation:
            self._older = dict(self)
            self.clear()
        value = self._older.pop(key, None)
        self[key] = value = self._compute(key) if value is None else value
        return value
