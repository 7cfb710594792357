"""Locate and read tokenizer files."""

import os

from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Limit the size because vocabularies are broadcast. The largest public ones are a few dozen MB.
MAX_FILE_BYTES = 128 << 20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{directory}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary from a local file if it exists, otherwise from any Spark-readable storage.

    Executors receive the contents by broadcast, so they do not need a copy of the file.
    """
    if os.path.isfile(path):
        path = f"file://{os.path.abspath(path)}"
    file = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(f"length <= {MAX_FILE_BYTES}")
        .first()
    )
    if file is None:
        raise ValueError(f"{path} is empty or larger than {MAX_FILE_BYTES} bytes")
    return bytes(file.content)
