"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks."""

from collections.abc import Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.crf import Crf, fit_crf
from orderlens.llm.html_blocks import Block, extract_leaf_blocks
from orderlens.llm.html_features import extract_block_features
from orderlens.llm.runtime import apply_text_udf, prepare_session

MAX_TRAINING_PAGES = 2000

# Boilerplate before, within and after the main text gets separate states, so the CRF can learn
# that an article may resume after an advert, but not after the comments have begun.
BEFORE, MAIN, AMID, AFTER = range(4)


def fit_extractor(labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> Crf:
    """Train a CRF on up to ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash.

    A block is labelled as main text if it equals a whitespace-normalized line of ``main_text``.
    Rows with a null in either column are skipped. A model trained on no blocks extracts nothing.
    """

    def build_examples(pages: list[bytes], main_texts: pa.Array) -> dict:
        parsed = [extract_leaf_blocks(page.decode(errors="replace")) for page in pages]
        states = map(_states, (blocks for _, blocks in parsed), main_texts.to_pylist())
        features = [extract_block_features(*page) for page in parsed]
        return {
            "features": pa.array(features, pa.list_(pa.list_(pa.string()))),
            "states": pa.array(states, pa.list_(pa.int32())),
        }

    prepare_session(labelled.sparkSession)
    pages = labelled.select("html", "main_text").dropna()
    sample = pages.orderBy(F.xxhash64("html", "main_text")).limit(max_pages)
    schema = "features array<array<string>>, states array<int>"
    featurized = sample.select(
        apply_text_udf(build_examples, schema, "html", "main_text").alias("page")
    )
    examples = featurized.select("page.*").toArrow()
    return fit_crf(
        examples["features"].to_pylist(), examples["states"].to_pylist(), AFTER + 1
    )


def extract_main_text(pages: DataFrame, model: Crf, into: str = "text") -> DataFrame:
    """Add the main text of each full ``html`` page as the column ``into``, one block per line.

    Null and empty pages, and pages without an article, get an empty string. Malformed markup is
    parsed on a best-effort basis. Run time is linear in page size, regardless of nesting depth.
    Rows are not dropped or shuffled, and identical pages produce identical text.
    """
    broadcast_model = prepare_session(pages.sparkSession).sparkContext.broadcast(model)
    texts = apply_text_udf(
        lambda batch: extract_main_text_batch(batch, broadcast_model.value),
        "string",
        "html",
    )
    return pages.withColumn(into, texts)


def extract_main_text_batch(pages: Sequence[bytes], model: Crf) -> list[str]:
    """Return the main text of each page in a batch."""
    parsed = [extract_leaf_blocks(page.decode(errors="replace")) for page in pages]
    decoded = model.decode([extract_block_features(*page) for page in parsed])
    return [
        "\n".join(block.text for block in compress(blocks, states == MAIN))
        for (_, blocks), states in zip(parsed, decoded)
    ]


def _states(blocks: Sequence[Block], main_text: str) -> list[int]:
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    main_indices = [i for i, block in enumerate(blocks) if block.text in lines]
    first, last = (
        (main_indices[0], main_indices[-1])
        if main_indices
        else (len(blocks), len(blocks))
    )
    return [
        (
            MAIN
            if block.text in lines
            else BEFORE if i < first else AMID if i < last else AFTER
        )
        for i, block in enumerate(blocks)
    ]
