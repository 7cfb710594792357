"""Synthetic labelled findings for bootstrapping a model when no reviewed findings are available.

Real leaked credentials cannot be distributed, so each value is derived from a hash of its row
number and formatted like a common type of secret or false positive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.secret_scan import DICTIONARY

_SECRET_PREFIXES = (
    *(
        'token = "',
        "password=",
        "password: ",
        'api_key="',
        "SECRET_KEY=",
        "the password is ",
    ),
    *("Authorization: Bearer ", '"client_secret": "', "postgres://admin:", "pwd = '"),
)
_DIGEST_PREFIXES = (
    "commit ",
    "sha256: ",
    "checksum=",
    'md5 = "',
    "request_id=",
    "key id: ",
    "etag: ",
)
_PLAIN_PREFIXES = (
    "",
    "see ",
    "and then ",
    "Note: ",
    "value = ",
    "a token of thanks, ",
    "an example ",
)
_ALL_PREFIXES = _SECRET_PREFIXES + _DIGEST_PREFIXES + _PLAIN_PREFIXES
_SUFFIXES = (
    "",
    '"',
    " and so on",
    "\n",
    '", next',
    " in the example",
    "@db.example.com/main",
)
_PATHS = (
    "",
    "",
    "web",
    "src/app.py",
    "config/prod.yml",
    ".env",
    "tests/test_api.py",
    "docs/a.md",
)


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 10_000
) -> DataFrame:
    """Generate deterministic synthetic findings in the schema ``fit_secret_forest`` expects."""
    templates = _finding_templates()
    field_names = ("before", "value", "after", "path")
    template_id = F.col("id") % len(templates)
    finding = F.when(F.lit(False), None)
    for i, (is_secret, prefixes, paths, value) in enumerate(templates):
        columns = (
            _random_choice("lead", prefixes),
            value,
            _random_choice("tail", _SUFFIXES),
            _random_choice("path", paths),
        )
        fields = (column.alias(name) for column, name in zip(columns, field_names))
        finding = finding.when(
            template_id == i, F.struct(*fields, F.lit(is_secret).alias("is_secret"))
        )
    random_hex = F.concat(
        *(F.sha2(F.concat_ws("-", "id", F.lit(salt)), 512) for salt in range(3))
    )
    base64 = F.regexp_replace(F.base64(F.unhex("hex")), r"\s", "")
    return (
        spark.range(num_rows, numPartitions=1)
        .withColumn("hex", random_hex)
        .withColumn("base64", base64)
        .select(F.inline(F.array(finding)))
    )


def _finding_templates() -> list[tuple[bool, tuple[str, ...], tuple[str, ...], Column]]:
    """Return the label, context prefixes, file paths and value expression per finding type."""

    def concat(*parts: Column | str) -> Column:
        return F.concat(*map(F.lit, parts))

    def rand_word(seed: str) -> Column:
        return _random_choice(seed, DICTIONARY)

    def rand_str(
        charset: str, min_length: int, max_length: int, source: str = "base64"
    ) -> Column:
        allowed = F.regexp_replace(source, f"[^{charset}]", "")
        return F.left(
            allowed, min_length + _random_index("length", max_length - min_length + 1)
        )

    def rand_hex(min_length: int, max_length: int) -> Column:
        digits = rand_str("0-9a-f", min_length, max_length, "hex")
        return F.when(_random_index("case", 5) == 0, F.upper(digits)).otherwise(digits)

    def rand_syllables(count: int) -> Column:
        syllables = (
            "an",
            "er",
            "th",
            "tion",
            "ing",
            "ble",
            "sch",
            "ou",
            "re",
            "st",
            "la",
            "ment",
        )
        return concat(*(_random_choice(f"sound{i}", syllables) for i in range(count)))

    alphanumeric = "A-Za-z0-9"
    non_secret_prefixes = _DIGEST_PREFIXES + _PLAIN_PREFIXES
    token_prefixes = (
        "ghp_",
        "gho_",
        "sk-",
        "sk_live_",
        "AIza",
        "glpat-",
        "hf_",
        "xoxb-2048-",
    )
    uuid = F.regexp_replace(
        "hex", "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    pem_body = rand_str(r"\w+/", 120, 250)
    account_id = rand_str("0-9", 10, 13, "hex")
    secrets = [
        (
            _ALL_PREFIXES,
            concat(
                _random_choice("cloud", ("AKIA", "ASIA")), rand_str("A-Z2-7", 16, 16)
            ),
        ),
        (
            _ALL_PREFIXES,
            concat(
                _random_choice("prefix", token_prefixes), rand_str(alphanumeric, 20, 48)
            ),
        ),
        (
            _ALL_PREFIXES,
            concat(
                _random_choice("prefix", ("dop_v1_", "shpat_")),
                rand_str("0-9a-f", 32, 64, "hex"),
            ),
        ),
        (
            _ALL_PREFIXES,
            concat(
                "xoxb-",
                account_id,
                "-",
                F.reverse(account_id),
                "-",
                rand_str(r"\w", 24, 32),
            ),
        ),
        (
            _ALL_PREFIXES,
            concat(
                "eyJ",
                rand_str(r"\w", 30, 60),
                ".eyJ",
                F.reverse(rand_str(r"\w", 60, 150)),
            ),
        ),
        (
            _ALL_PREFIXES,
            concat(
                "-----BEGIN PRIVATE KEY-----\n", pem_body, "\n-----END PRIVATE KEY-----"
            ),
        ),
        (_SECRET_PREFIXES, rand_hex(10, 24)),
        (_SECRET_PREFIXES, rand_hex(24, 64)),
        (_SECRET_PREFIXES, uuid),
        (_SECRET_PREFIXES, rand_str(r"\w+/", 10, 64)),
        (_SECRET_PREFIXES, rand_str(alphanumeric, 10, 48)),
        (
            _SECRET_PREFIXES,
            concat(
                rand_str(alphanumeric, 8, 24), rand_word("a"), rand_str("0-9", 0, 2)
            ),
        ),
        (_SECRET_PREFIXES, rand_str("a-z0-9", 10, 40)),
        (
            _SECRET_PREFIXES,
            concat(
                F.initcap(rand_syllables(3)),
                rand_str("0-9", 1, 4),
                _random_choice("end", ("", "!")),
            ),
        ),
    ]
    false_positives = [
        (non_secret_prefixes, rand_hex(16, 64)),
        (non_secret_prefixes, uuid),
        (non_secret_prefixes, rand_str("0-9", 6, 20, "hex")),
        (non_secret_prefixes, rand_str(r"\w+/", 16, 250)),
        (
            non_secret_prefixes,
            concat(
                rand_syllables(3),
                _random_choice("mark", ("", ".", "-", "_")),
                rand_str("0-9", 1, 6),
            ),
        ),
        (
            non_secret_prefixes,
            concat(
                "20",
                rand_str("0-9", 2, 2),
                "-03-14",
                _random_choice("time", ("", "T09:26:53Z")),
            ),
        ),
        (
            _ALL_PREFIXES,
            F.concat_ws(
                "_", rand_word("a"), rand_word("b"), rand_word("c"), rand_word("d")
            ),
        ),
        (
            _ALL_PREFIXES,
            F.upper(F.concat_ws("_", rand_word("a"), rand_word("b"), rand_word("c"))),
        ),
        (
            _ALL_PREFIXES,
            F.concat_ws(
                "_",
                _random_choice("tool", ("hf", "npm", "sk")),
                rand_word("a"),
                rand_syllables(4),
            ),
        ),
        (
            _ALL_PREFIXES,
            concat(rand_word("a"), *(F.initcap(rand_word(seed)) for seed in "bcd")),
        ),
        (
            _ALL_PREFIXES,
            concat(
                rand_word("a"),
                _random_choice("mark", (".", "/", "-", "")),
                rand_word("b"),
            ),
        ),
        (
            _ALL_PREFIXES,
            F.upper(F.left(rand_syllables(12), 6 + _random_index("length", 24))),
        ),
        (
            _ALL_PREFIXES,
            concat(
                F.left(rand_syllables(12), 6 + _random_index("length", 16)),
                _random_choice("e", "éü.e"),
            ),
        ),
        (
            _ALL_PREFIXES,
            concat(
                _random_choice("p", ("", *token_prefixes)),
                F.repeat(_random_choice("fill", "xX0*"), 24),
            ),
        ),
    ]
    dummy_value = concat(
        _random_choice("fake", ("test", "dummy", "fake")),
        rand_word("a"),
        rand_str("0-9", 1, 3),
    )
    return [
        *((True, prefixes, _PATHS, value) for prefixes, value in secrets),
        *((False, prefixes, _PATHS, value) for prefixes, value in false_positives),
        (False, _SECRET_PREFIXES, _PATHS[-2:], dummy_value),
        (True, _SECRET_PREFIXES, _PATHS[4:6], dummy_value),
    ]


def _random_index(seed: str, num_choices: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(num_choices)).cast("int")


def _random_choice(seed: str, options) -> Column:
    return F.split(F.lit("\t".join(options)), "\t")[_random_index(seed, len(options))]
