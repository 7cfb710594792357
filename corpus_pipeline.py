"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Extra columns pass through regardless of their names, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.language_id import fit_language_model, has_letter, identify_language
from orderlens.llm.near_dedup import drop_near_duplicates
from orderlens.llm.packing import encode_and_split_examples, assign_pieces_to_sequences
from orderlens.llm.quality import drop_low_quality
from orderlens.llm.queries import read_corpus_table, load_packing_encoder
from orderlens.llm.runtime import unused_column_name
from orderlens.llm.secret_examples import generate_synthetic_findings
from orderlens.llm.secret_scan import fit_secret_forest, scan_secrets
from orderlens.sources.filesystem import list_completed_writes, success_marker_writer
from orderlens.sources.scratch import releasing_scratch, scratch_folder

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one of the corpus's labelled languages, and correct ``lang``.

    Null texts and texts without letters are dropped. A null or incorrect ``lang`` is replaced by
    the detected language. If no document has a language label, every text with a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    prediction_col = unused_column_name(docs, "language")
    identified_df = identify_language(docs, model, prediction_col).filter(
        F.col(prediction_col).score >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", F.col(prediction_col).lang).drop(
        prediction_col
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or outside their perplexity range."""
    return drop_low_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets and update ``n_chars``. Rows without secrets are unchanged."""
    scan_col = unused_column_name(docs, "scan")
    scanned_df = scan_secrets(
        docs,
        fit_secret_forest(generate_synthetic_findings(spark)),
        "source",
        into=scan_col,
    )
    redacted_text = F.col(scan_col).redacted
    has_secrets = F.size(F.col(scan_col).secrets) > 0
    n_chars = F.when(has_secrets, F.length(redacted_text)).otherwise(F.col("n_chars"))
    return scanned_df.withColumns({"text": redacted_text, "n_chars": n_chars}).drop(
        scan_col
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and sequence position. Null text is treated as empty."""
    packed_df = assign_pieces_to_sequences(
        encode_and_split_examples(docs, load_packing_encoder(spark))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet.

    If ``target`` is set, outputs persist there and an interrupted run resumes after its last
    completed stage. Use a new target whenever the documents or stages change.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = target or scratch_folder(spark)
    for name, stage in STAGES:
        docs = _load_or_compute(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


@releasing_scratch()
def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the completed output in ``folder``, computing it if absent, and release scratch data."""
    if not list_completed_writes(spark, folder):
        success_marker_writer(compute()).parquet(f"{folder}/attempt-{uuid4().hex}")
    return spark.read.parquet(f"{folder}/{min(list_completed_writes(spark, folder))}")
