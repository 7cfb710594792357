"""Predefined queries, each applying one operator to a whole table with production settings."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from orderlens.llm.html_extraction import extract_main_text, fit_extractor
from orderlens.llm.language_id import fit_language_model, identify_language
from orderlens.llm.near_dedup import near_duplicate_components
from orderlens.llm.packing import encode_and_split_examples, assign_pieces_to_sequences
from orderlens.llm.page_examples import generate_synthetic_pages
from orderlens.llm.quality import assess_quality
from orderlens.llm.secret_examples import generate_synthetic_findings
from orderlens.llm.secret_scan import fit_secret_forest, scan_secrets
from orderlens.llm.simhash import as_hex
from orderlens.llm.tokenization import TextEncoder
from orderlens.llm.toxicity import fit_toxicity_model, score_toxicity
from orderlens.llm.url_filter import ALLOW, BLOCK, classify_urls, create_literal_table
from orderlens.llm.vocabularies import vocabulary_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# Tracking, adult, gambling and spam sites, under each top-level domain they use.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)

# DuckDB equivalent of ``url_verdicts``, written without the filter cascade.
URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT *, CASE
        WHEN '.' || host LIKE '%.example.org' AND path LIKE '/en/1%' THEN 'example.org/en/1'
        WHEN '.' || host LIKE '%.example.org' AND path LIKE '/es/%' THEN 'example.org/es/'
        WHEN '.' || host LIKE '%.com' AND path LIKE '/de/%' THEN 'com/de/'
        WHEN '.' || host LIKE '%.com' AND path LIKE '/fr/%' THEN 'com/fr/'
        WHEN '.' || host LIKE '%.org' AND path LIKE '/%' THEN 'org/'
    END AS rule
    FROM parts
)
SELECT *, CASE
    WHEN rule IN ('org/', 'com/fr/') THEN 'allow'
    WHEN rule IS NOT NULL OR regexp_matches(
        host,
        '(^|[.@])(ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)'
        || '\.example\.(com|net|org)\.?(:\d*)?$'
    ) THEN 'block'
    ELSE 'allow'
END AS verdict
FROM ruled
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    model = fit_extractor(generate_synthetic_pages(spark))
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"), model)
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    components = near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn("fingerprint", as_hex("fingerprint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return identify_language(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter result."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).drop(
        "content_hash"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = ByteBpe.from_file(
        spark, vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    encoded = encode_texts(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_sha256_digests, "string")("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout set's labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model, into="score")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matched rule and allow/block verdict."""
    rules = create_literal_table(spark, URL_RULES, "verdict", "host", "path")
    blocklist = create_literal_table(spark, zip(BLOCKED_DOMAINS), "domain")
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules, blocklist
    )
    return classified.select("page_id", "url_verdict.*")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's sequence and offset, with a checksum replacing its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = encode_and_split_examples(docs, load_packing_encoder(spark, tokenizer_dir))
    with_checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_pieces_to_sequences(with_checksums).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secret spans and redacted text."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    scanned = scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), forest, path="source"
    )
    n_secrets = F.size("scan.secrets").alias("n_secrets")
    return scanned.select(
        "doc_id", "scan.n_candidates", n_secrets, "scan.secrets", "scan.redacted"
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_packing_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load the tokenizer used for sequence packing."""
    path = vocabulary_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    return TextEncoder.from_file(spark, path, END_OF_DOCUMENT, by_word=True)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _sha256_digests(ids: pa.Array) -> pa.Array:
    packed = (row.values.to_numpy().astype("<u4") for row in ids)
    return pa.array([hashlib.sha256(row).hexdigest() for row in packed], pa.string())
