"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import re
import string
from random import Random

import pytest
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe
from orderlens.llm.secret_examples import generate_synthetic_findings
from orderlens.llm.secret_scan import REDACTION, fit_secret_forest, scan_secrets
from tests.llm import corpus
from tests.test_plan_shapes import explain_plan

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def random_string(characters: str, length: int, seed: int = 0) -> str:
    return "".join(Random(length + 1000 * seed).choices(characters, k=length))


def secrets(seed: int) -> list[tuple[str, str, str]]:
    key = "\n".join(
        random_string(ALPHANUMERIC + "+/", 64, seed + line) for line in range(20)
    )
    return [
        ('token = "', random_string(HEX, 40, seed), '"'),
        ("password=", random_string(HEX, 18, seed), ""),
        ("", "AKIA" + random_string(string.ascii_uppercase + "234567", 16, seed), ""),
        ("", "ghp_" + random_string(ALPHANUMERIC, 36, seed), "."),
        ("aws_secret_access_key=", random_string(ALPHANUMERIC + "/", 40, seed), ""),
        ("aws_secret_access_key = ", random_string(ALPHANUMERIC + "/", 40, seed), ""),
        ("", "npm_" + random_string(ALPHANUMERIC, 36, seed), ""),
        ("", "shpat_" + random_string(HEX, 32, seed), ""),
        (
            "",
            f"xoxb-{random_string(string.digits, 24, seed)}-{random_string(ALPHANUMERIC, 25, seed)}",
            "",
        ),
        ("Note: token=", random_string(HEX, 32, seed), ""),
        ("env: DATABASE_PASSWORD=", random_string(ALPHANUMERIC, 24, seed), ""),
        (
            "https://example.com/v1?page=2&api_key=",
            random_string(ALPHANUMERIC, 32, seed),
            "&size=9",
        ),
        ("<password>", random_string(ALPHANUMERIC, 13, seed) + "7", "</password>"),
        ("my password is ", random_string(ALPHANUMERIC, 13, seed) + "7", ""),
        ("Passwort: ", random_string(ALPHANUMERIC, 20, seed), ""),
        ("Authorization: Basic ", random_string(ALPHANUMERIC, 26, seed) + "==", ""),
        ("Authorization: Bearer ", random_string(ALPHANUMERIC, 32, seed), ""),
        (
            "mysql://root:",
            random_string(ALPHANUMERIC, 14, seed) + "7",
            "@db.example.com/shop",
        ),
        (
            "\n",
            f"-----BEGIN RSA PRIVATE KEY-----\n{key}\n-----END RSA PRIVATE KEY-----",
            "\n",
        ),
    ]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def run_secret_scan(spark, forest, texts) -> list:
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    return [row.scan for row in scan_secrets(docs, forest, "source").collect()]


def test_secrets_are_located_and_redacted(spark, forest):
    cases = [
        (
            f"é\U0001f600 {corpus.prose(seed, 9)} {prefix}",
            value,
            f"{suffix} {corpus.prose(seed, 5)}",
        )
        for seed in range(25)
        for prefix, value, suffix in secrets(seed)
    ]
    for (before, value, after), scan in zip(
        cases, run_secret_scan(spark, forest, map("".join, cases))
    ):
        assert scan.redacted == before + REDACTION + after
        assert [secret[:2] for secret in scan.secrets] == [(len(before), len(value))]


def test_forest_filters_false_positives(spark, forest):
    false_positives = [
        f"fixed in commit {random_string(HEX, 40)} today",
        f"sha256: {random_string(HEX, 64)}",
        "request_id=3f2c9a1e-7b4d-4e8a-9c1f-5d6e7a8b9c0d",
        "password = your_password_here",
        'api_key = "XXXXXXXXXXXXXXXXXXXXXXXX"',
        "token = getSessionTokenProvider",
        "the password is incorrect",
        "set npm_config_registry first",
        "ANTIDISESTABLISHMENTARIANISM!!",
        "order 4018709761430345 has shipped",
    ]
    for text, scan in zip(
        false_positives, run_secret_scan(spark, forest, false_positives)
    ):
        assert scan.n_candidates > 0 and (scan.secrets, scan.redacted) == ([], text)


def test_edge_case_long_and_duplicate_texts_are_unchanged(spark, forest):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        corpus.make_long_text(),
        "=" * 9999,
        "A" * 99_999,
    ]
    texts.append("fill=" + "x" * 200_000)
    assert [scan[1:] for scan in run_secret_scan(spark, forest, texts)] == [
        ([], text) for text in texts
    ]
    assert run_secret_scan(spark, forest, []) == []


def test_detects_all_secrets_in_text_with_many_matches(spark, forest):
    text = "".join(
        f'token = "{random_string(HEX, 40, seed)}"\n' for seed in range(1024)
    )
    (scan,) = run_secret_scan(spark, forest, [text])
    assert [secret.start for secret in scan.secrets] == [*range(9, len(text), 51)]
    assert scan.redacted == f'token = "{REDACTION}"\n' * 1024


def test_forest_learns_path_features_from_custom_findings(spark):
    rows = [
        (random_string(HEX, 32, n), "key=", None, path, path == ".env")
        for n in range(100)
        for path in (".env", "tests/keys.py")
    ]
    rows += [(None, "", "", "", True), ("unlabelled", "", "", "", None)]
    custom_forest = fit_secret_forest(
        create_local_dataframe(spark, rows, FINDINGS_SCHEMA), trees=9, depth=4
    )
    docs = corpus.make_documents(spark, [f"key={random_string(HEX, 32, 999)}"] * 2)
    docs = docs.withColumn(
        "file", F.expr("if(doc_id = 0, 'app/.env', 'tests/other.py')")
    )
    scanned_df = scan_secrets(docs, custom_forest, "file")
    assert [len(row.scan.secrets) for row in scanned_df.collect()] == [1, 0]
    assert not re.search("Join|Exchange|Python", explain_plan(scanned_df))


def test_untrained_forest_classifies_every_candidate_as_secret(spark):
    untrained_forest = fit_secret_forest(
        create_local_dataframe(spark, [], FINDINGS_SCHEMA)
    )
    assert (
        run_secret_scan(spark, untrained_forest, ["colour=purple"])[0].redacted
        == f"colour={REDACTION}"
    )
