"""Detect and redact credentials using only Spark SQL.

A broad regex extracts candidates, and a random forest filters out false positives: checksums,
ids, placeholders and plain words. The forest is trained with Spark ML and compiled to a SQL
expression, so a scan is a single pass over the texts with no shuffle and no Python UDFs.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.runtime import column_named, unused_column_name, let
from orderlens.sources.scratch import materialize, releasing_scratch

MAX_FINDINGS = 50_000
CONTEXT_CHARS = 48
REDACTION = "<SECRET>"

# Words that are common in identifiers and placeholders but rare in generated secrets.
DICTIONARY = tuple("""
    access account admin api application auth base button cache change class client code config
    connection content context count create data default demo dummy enter env error event example
    factory fake false field file function get handler here hidden http index input insert item
    key length list manager message model name none null number object optional password path
    placeholder process provider public read redacted replace request required response result
    sample secret server service session set string system test text the this time todo token true
    type update user value version view with word write xxx your
    """.split())

# Documented prefixes of cloud keys, access tokens, JWTs and PEM blocks.
_KNOWN_FORMAT = (
    r"^(AKIA|ASIA|AIza|dop_v1_|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|pypi-|[rs]k[-_]|SG\.|shpat_"
    r"|whsec_|xox.-|eyJ|-----BEGIN)"
)

# Keywords in a candidate's context or file path that indicate a secret or a false positive.
_PASSWORD_NAMES = (
    "password|passwd|passphrase|pwd|_pass|passwort|kennwort|mot de passe|contraseña"
)
_SECRET_NAMES = f"{_PASSWORD_NAMES}|secret|token|key|credentials?"
_SECRET_WORDS = rf"{_SECRET_NAMES}|auth\b|bearer|authorization(?:\W+basic)?|://[^\s/]*:"
_DIGEST_WORDS = (
    r"commit|sha\d*|md5|hash|checksum|digest|etag|uuid|\bid|_id|revision|version"
)
_EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder|replace"
_TEST_PATHS = r"test|spec|example|sample|fixture|mock|docs?/|\.md$|lock|\.sum$"
_CONFIG_PATHS = (
    r"\.env|conf|settings|secret|credential|deploy|\.(ya?ml|ini|pem|properties)$"
)

# A candidate value may follow a prefix that is not redacted: the "=" of an assignment, the
# "://user:" of a URL, or the end of "<token>" or "password is ". Every quantifier is possessive or
# bounded, so matching takes linear time.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+(?:Proc-Type|DEK-Info):[^\n]*+){0,2}"
    r"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----|[A-Za-z0-9+/=\r\n]*+)"
)
_URL_PREFIX = r"://[^\s:/@]{0,64}+:"
_ASSIGNMENT_PREFIX = r"""(?:=>|:=|=|:(?!//))[ \t]{0,8}+["']?+"""
_KEYWORD_PREFIX = f">(?<=(?i:{_SECRET_NAMES})>)| is (?<=(?i:{_PASSWORD_NAMES}) is )"

# A value ends where another assignment begins, as in "env: TOKEN=" or "?page=2&key=".
_VALUE = rf"""(?:(?!(?i:{_SECRET_NAMES}) ?[=:]|&\w{{1,32}}+=)[^\s"'`,;<>(){{}}\[\]]){{6,}}+"""
_LONG_TOKEN = (
    r"(?<![\w+/-])(?:SG\.)?+(?=[\w+/-]{16})(?=.[a-z]*+[\w+/-])"
    r"[\w+/-]++(?:\.[\w-]{10,}+){0,4}={0,2}"
)
_CANDIDATE = "|".join(
    [
        _PRIVATE_KEY,
        rf"{_URL_PREFIX}[^\s/@]++(?=@)",
        f"(?:{_ASSIGNMENT_PREFIX}|{_KEYWORD_PREFIX})(?!-----BEGIN|Bearer ){_VALUE}",
        rf"(?>{_LONG_TOKEN})(?<!=(?=[^\s,;.)])(?![\"'](?:\W|\z)))",
    ]
)
_CANDIDATE_PREFIX = f"^(?:{_URL_PREFIX}|{_ASSIGNMENT_PREFIX}|>| is )?"

_SUM_BLOCK_SIZE = 64


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose trees are SQL expressions voting 0 or 1 on a feature array ``x``."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...] = DICTIONARY

    def scores(self, features_col: str) -> Column:
        """Return the fraction of positive votes for each feature array in ``features_col``."""
        votes = " + ".join(self.trees)
        return F.expr(
            f"transform(`{features_col}`, x -> ({votes}) / {len(self.trees)})"
        )


@releasing_scratch()
def fit_secret_forest(
    findings: DataFrame,
    max_findings: int = MAX_FINDINGS,
    trees: int = 25,
    depth: int = 10,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretForest:
    """Train a forest on up to ``max_findings`` labelled findings, sampled by content hash.

    A finding has a ``value``, the text ``before`` and ``after`` it, a ``path`` and the label
    ``is_secret``. Rows with a null value or label are dropped; other nulls become empty strings.
    With no findings there are no false positives to learn from, so every candidate is flagged.
    """
    input_cols = [
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    ]
    label = F.col("is_secret").cast("double")
    sample = materialize(
        findings.dropna(subset=["value", "is_secret"])
        .orderBy(F.xxhash64(*input_cols, label))
        .limit(max_findings)
        .select(
            candidate_features(*input_cols, dictionary).alias("features"),
            label.alias("label"),
        )
    )
    if sample.isEmpty():
        return SecretForest(("1",), tuple(dictionary))
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.5",
        seed=1,
    )
    model = classifier.fit(
        sample.coalesce(1).withColumn("features", array_to_vector("features"))
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return SecretForest(tuple(map(_tree_to_sql, tree_dumps)), tuple(dictionary))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    min_score: float = 0.5,
    into: str = "scan",
) -> DataFrame:
    """Add a struct column ``into`` with ``n_candidates``, ``secrets`` and the ``redacted`` text.

    A secret is a candidate that scores at least ``min_score``. It is reported with its zero-based
    ``start`` and ``length``, both in code points, and its ``score``, but never its value.
    ``path`` optionally names a column with each text's file name or source; null means unknown.
    A null text has no candidates and stays null. Texts are scanned in full, with no limit on
    candidates, and rows are not dropped or shuffled.
    """
    candidates_col, features_col, scores_col = (
        unused_column_name(docs, f"_{n}") for n in ("found", "features", "scores")
    )
    source_path = F.coalesce(
        column_named(path).cast("string") if path else F.lit(""), F.lit("")
    )

    def extract_features(candidate: Column) -> Column:
        # Include the previous match, since a long name like "aws_secret_access_key" also matches.
        before = F.right(
            F.concat(candidate.previous, candidate.before), F.lit(CONTEXT_CHARS)
        )
        return candidate_features(
            candidate.value, before, candidate.after, source_path, forest.dictionary
        )

    def redact_candidate(candidate: Column, score: Column) -> Column:
        return F.concat(
            candidate.before,
            F.when(score >= min_score, REDACTION).otherwise(candidate.value),
        )

    def build_result(end_offsets: Column) -> Column:
        def build_span(candidate: Column, i: Column) -> Column:
            length = F.length(candidate.value)
            start = (end_offsets[i] - length).alias("start")
            score = F.col(scores_col)[i].alias("score")
            return F.struct(start, length.alias("length"), score)

        secrets = F.filter(
            F.transform(candidates_col, build_span),
            lambda span: span.score >= min_score,
        )
        trailing_text = F.substr(
            "text", F.zeroifnull(F.try_element_at(end_offsets, F.lit(-1))) + 1
        )
        redacted = F.concat(
            F.array_join(F.zip_with(candidates_col, scores_col, redact_candidate), ""),
            trailing_text,
        )
        count = F.size(candidates_col).alias("n_candidates")
        return F.struct(count, secrets.alias("secrets"), redacted.alias("redacted"))

    segment_lengths = F.transform(
        candidates_col, lambda c: F.length(c.before) + F.length(c.value)
    )
    return (
        docs.withColumn(
            candidates_col, _extract_candidates(F.coalesce("text", F.lit("")))
        )
        .withColumn(features_col, F.transform(candidates_col, extract_features))
        .withColumn(scores_col, forest.scores(features_col))
        .withColumn(into, let(let(segment_lengths, _running_sums), build_result))
        .drop(candidates_col, features_col, scores_col)
    )


def candidate_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build a candidate's feature vector as an array of doubles."""
    length = F.greatest(F.length(value), F.lit(1))
    word_pattern = "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def contains_pattern(text: Column, pattern: str) -> Column:
        return F.lower(text).rlike(pattern)

    transitions = [
        "[a-z](?=[A-Z])|[A-Z](?=[a-z])",
        r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
        r"(.)(?=\1)",
    ]
    char_classes = [
        r"\d",
        "[A-Z]",
        "[0-9a-fA-F]",
        "[aeiouAEIOU]",
        r"[\W_]",
        r"[^\x00-\x7F]",
    ]
    features = [
        length,
        *map(match_rate, transitions + char_classes),
        1 - F.length(F.regexp_replace(F.lower(value), word_pattern, "")) / length,
        value.rlike(_KNOWN_FORMAT),
        contains_pattern(path, _TEST_PATHS),
        contains_pattern(path, _CONFIG_PATHS),
        contains_pattern(before, rf"(?:{_SECRET_WORDS})(?: is)?\W{{0,12}}\z"),
        contains_pattern(before, rf"(?:{_DIGEST_WORDS})\W{{0,12}}\z"),
        contains_pattern(before, _SECRET_WORDS),
        contains_pattern(F.concat_ws(" ", before, after), _EXAMPLE_WORDS),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _extract_candidates(text: Column) -> Column:
    """Return an array of candidate structs.

    Each holds the ``previous`` match, all text since that match (``before``), the ``value`` and
    a short trailing context (``after``).
    """

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def parse_match(match: Column, i: Column) -> Column:
            return F.struct(
                F.coalesce(F.get(matches, i - 1), F.lit("")).alias("previous"),
                F.concat(gaps[i], F.regexp_extract(match, _CANDIDATE_PREFIX, 0)).alias(
                    "before"
                ),
                F.regexp_replace(match, _CANDIDATE_PREFIX, "").alias("value"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(matches, parse_match)

    def add_context(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, _CANDIDATE))
        return let(gaps, lambda gaps: build_candidates(matches, gaps))

    return let(F.regexp_extract_all(text, F.lit(_CANDIDATE), 0), add_context)


def _running_sums(values: Column) -> Column:
    """Compute an array's running sums in blocks to avoid copying a long array at every step."""

    def accumulate_block(block: Column, initial_sum: Column) -> Column:
        def append_sum(sums: Column, value: Column) -> Column:
            return F.array_append(sums, F.element_at(sums, -1) + value)

        return F.slice(
            F.aggregate(block, F.array(initial_sum), append_sum), 2, _SUM_BLOCK_SIZE
        )

    def append_block(sums: Column, offset: Column) -> Column:
        total = F.zeroifnull(F.try_element_at(sums, F.lit(-1)))
        return F.concat(
            sums, accumulate_block(F.slice(values, offset + 1, _SUM_BLOCK_SIZE), total)
        )

    block_offsets = F.sequence(F.lit(0), F.size(values), F.lit(_SUM_BLOCK_SIZE))
    return F.aggregate(block_offsets, F.array().cast("array<int>"), append_block)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in a Spark ML tree's debug string to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.removeprefix("Predict:"))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"
