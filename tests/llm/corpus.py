"""Small test corpora. All words and languages here are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe

SYLLABLES = {
    "aa": "ka lo mi ren tu vas el ori dun pe sha wi".split(),
    "bb": "zü ßch gö pfä nix qui yb üch tz bjö krä xo".split(),
    "cc": "ка ло ми рен ту вас ел ори дун пе ша жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12 34 !?",
    "É é\u00a0ß İ\u2028\x1c\x85 \U0001f600 e\u0301 \x00 漢字",
    "a a a a a a",
    "line one\n\nline one\n \n \nline one \nline one",
    "x" * 30_000,
    "<|endoftext|> it's  we'll\n\n\nend ",
]

# Column names that the operators use for outputs and intermediate results.
CONFLICTING_COLUMN_NAMES = """
    fingerprint component_id language score kept model block key row root node salt hash piece
    position pool count ids start length offset scan rejected details toxic fold family measures
    host path rule verdict _found _features _scores x a.b
""".split()


def prose(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences with a few very common words and many rare ones."""
    rng, syllables = Random(seed), SYLLABLES[lang]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    words = [
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )
    return " ".join(sentences)


def make_long_text() -> str:
    """Generate a text longer than the slice size that tasks process at a time."""
    return "\n".join(prose(seed, 2000) for seed in range(100))


def make_documents(spark: SparkSession, texts, langs=None, ids=None) -> DataFrame:
    """Create a documents DataFrame. By default, ids start at 0 and the language is ``aa``."""
    texts = list(texts)
    records = zip(ids or range(len(texts)), texts, langs or ["aa"] * len(texts))
    rows = [(*row, "web", None if row[1] is None else len(row[1])) for row in records]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_local_dataframe(spark, rows, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def brute_force_components(fingerprints: dict, radius: int) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    labels = {}
    for root in sorted(fingerprints):
        queue = [root] if root not in labels else []
        labels.setdefault(root, root)
        for key in queue:
            for candidate in fingerprints.keys() - labels.keys():
                if (
                    hamming_distance(fingerprints[key], fingerprints[candidate])
                    <= radius
                ):
                    labels[candidate] = root
                    queue.append(candidate)
    return labels


def hamming_distance(left: int, right: int) -> int:
    """Return the number of bits in which two fingerprints differ."""
    return ((left ^ right) % 2**64).bit_count()


def to_signed_long(fingerprint: int) -> int:
    """Reinterpret a 64-bit value as a signed Spark long."""
    return (fingerprint + 2**63) % 2**64 - 2**63


def make_clustered_fingerprints() -> list[int]:
    """Generate distinct fingerprints: singletons, near pairs, a chain and a dense cluster.

    The dense cluster holds about a third of the values.
    """
    rng = Random(3)

    def flip_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    base_values = [rng.getrandbits(64) for _ in range(200)]
    chain = [base_values[0]]
    for _ in range(12):
        chain.append(flip_bits(chain[-1], 3))
    pairs = [flip_bits(value, rng.randint(1, 6)) for value in base_values]
    dense = [flip_bits(base_values[1], rng.randint(1, 5), 18) for _ in range(250)]
    return sorted(
        {
            to_signed_long(value)
            for value in [0, -1, *base_values, *chain, *pairs, *dense]
        }
    )
