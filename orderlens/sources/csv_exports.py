"""Read CSV exports as string columns, splitting large files across tasks.

Spark's CSV reader can only split files with single-line records. In multi-line mode it reads each
file in one task and rewrites CRLF inside quoted fields. The native reader is therefore used only
if every line is a well-formed record; otherwise multi-line records are reassembled in parallel.
Gzip files are not splittable, so a large gzipped export should be a folder of many files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.functions.measures import any_of
from orderlens.sources.csv_records import (
    NULL_TOKENS,
    nullify_missing_values,
    is_well_formed,
    parse_records,
)
from orderlens.sources.filesystem import parquet_compression_options
from orderlens.sources.scratch import materialize

# Characters that Spark's CSV reader would drop or treat as a line terminator.
_MISREAD_CHARACTERS = "\r\N{NULL}\N{BYTE ORDER MARK}"

# Maximum number of characters of a malformed record to include in an error message.
_ERROR_SNIPPET_LENGTH = 120


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of an export, reading only its first line."""
    if not (columns := _read_native_csv(spark, path).columns):
        raise ValueError(f"{path} has no header")
    return columns


def read_raw_csv(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multi_line: bool = True,
    header: list[str] | None = None,
) -> DataFrame:
    """Read a UTF-8 CSV file, or all files under a folder, each with a header, as string columns.

    Leading zeros, spaces and line breaks are preserved. Empty fields and ``null_tokens`` become
    null, and short records are padded. Malformed records, invalid UTF-8 and, unless ``multi_line``
    is set, line breaks in values fail the job that reads them. Runs Spark jobs eagerly; pass the
    ``header`` returned by ``read_header`` to skip one.
    """
    columns = header or read_header(spark, path)
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines = text_df.selectExpr("value AS line", "_metadata")
    has_unsafe_chars = any_of(map(F.col("record").contains, _MISREAD_CHARACTERS))
    is_valid = F.is_valid_utf8("line") & is_well_formed("record", len(columns))
    if _normalize_lines(lines).filter(has_unsafe_chars | ~is_valid).isEmpty():
        schema = StructType([StructField(name, StringType()) for name in columns])
        return nullify_missing_values(
            _read_native_csv(spark, path, schema), columns, null_tokens
        )
    records = _normalize_lines(_merge_multiline_records(lines, len(columns))).filter(
        ~_is_expected_header(columns)
    )
    validated_df = records.select(_validate_record(len(columns), multi_line))
    return parse_records(validated_df, "record", columns, null_tokens)


def _read_native_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        enforceSchema=False,
        recursiveFileLookup=True,
    )


def _error_message(reason: str) -> Column:
    """Build an error message containing the start of ``line`` and its ``file`` path."""
    snippet = F.left(F.make_valid_utf8("line"), F.lit(_ERROR_SNIPPET_LENGTH))
    return F.concat(F.lit(f"{reason}: "), snippet, F.lit(" in "), "file")


def _is_expected_header(columns: list[str]) -> Column:
    """Evaluate to false for data rows and true for a matching header; raise on any other header."""
    return (
        F.when(~F.col("is_header"), False)
        .when(
            F.replace("record", F.lit('"')) == ",".join(columns).replace('"', ""), True
        )
        .otherwise(F.raise_error(_error_message("CSV header differs between files")))
    )


def _validate_record(field_count: int, multi_line: bool) -> Column:
    """Build a column that returns the record if it is valid and raises otherwise.

    This is a projection because Spark could push a filter down to lines that are not yet merged.
    """
    record = F.col("record")
    is_valid = is_well_formed("record", field_count)
    if not multi_line:
        is_valid &= ~record.contains("\n")
    csv_error = F.raise_error(_error_message("Malformed CSV record"))
    utf8_error = F.raise_error(_error_message("CSV record is not UTF-8"))
    checked = (
        F.when(~F.is_valid_utf8("line"), utf8_error)
        .when(is_valid, record)
        .otherwise(csv_error)
    )
    return checked.alias("record")


def _normalize_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add a ``record`` column with the trailing carriage return stripped."""
    record = F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    return lines.filter(r"trim(LEADING ' \t\r' FROM line) <> ''").withColumn(
        "record", record
    )


def _index_lines(lines: DataFrame) -> DataFrame:
    """Add each line's file, split, position and per-task running count of unbalanced lines.

    A line is *unbalanced* if it has an odd number of quotes. The running count, ``seen``, needs no
    window and therefore no shuffle: duplicating each unbalanced line offsets the row IDs by
    exactly that count.
    """
    indexed_df = lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "line",
        """(octet_length(line) - octet_length(replace(line, '"'))) & 1 AS unbalanced""",
    )
    return (
        indexed_df.withColumn(
            "copy", F.expr("explode(if(unbalanced = 1, array(0, 1), array(0)))")
        )
        .withColumn("seen", F.monotonically_increasing_id() - F.col("position"))
        .filter("copy = unbalanced")
        .drop("copy")
    )


def _merge_multiline_records(lines: DataFrame, field_count: int) -> DataFrame:
    """Merge lines into records, shuffling only the lines of multi-line records.

    A multi-line record starts and ends with an unbalanced line and has none in between, so the
    per-file running count of unbalanced lines identifies it. The lines are materialized because
    a second scan could produce different file splits if the cluster has been resized.
    """
    compression_options = parquet_compression_options(lines.sparkSession)
    indexed_df = materialize(_index_lines(lines), **compression_options)
    file_window = Window.partitionBy("file")
    quote_error = F.raise_error(F.concat(F.lit("A quote is never closed in "), "file"))
    correction = F.sum("count").over(file_window.orderBy("split")) - F.col(
        "seen_at_end"
    )
    splits = (
        indexed_df.groupBy("file", "split")
        .agg(
            F.sum("unbalanced").alias("count"),
            F.max("seen").alias("seen_at_end"),
            F.min("position").alias("start"),
        )
        .withColumn(
            "correction",
            F.when(F.sum("count").over(file_window) % 2 == 1, quote_error).otherwise(
                correction
            ),
        )
    )
    annotated_df = indexed_df.join(materialize(splits), ["file", "split"]).withColumns(
        {
            "seen": F.expr("seen + correction"),
            "is_header": F.expr("split = 0 AND position = start"),
        }
    )
    is_fragment = F.expr("unbalanced = 1 OR (seen & 1) = 1")
    # Materialize the fragments so that validating and merging them don't each rescan all lines.
    fragments = materialize(annotated_df.filter(is_fragment), **compression_options)
    _validate_fragment_quotes(fragments, field_count)
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "position", "line")))
    merged_df = (
        fragments.groupBy("file", F.expr("(seen + 1) div 2"))
        .agg(
            F.array_join(sorted_lines["line"], "\n").alias("line"),
            F.max("is_header").alias("top"),
        )
        .select("file", "line", "top")
    )
    return (
        annotated_df.filter(~is_fragment)
        .select("file", "line", "is_header")
        .union(merged_df)
    )


def _validate_fragment_quotes(fragments: DataFrame, field_count: int) -> None:
    """Check line by line that each fragment can open, continue or close a quoted field.

    Without this check, two stray quotes would collect all lines between them into a single task.
    """

    def quote_if(condition: str) -> Column:
        return F.when(F.expr(condition), '"').otherwise("")

    prefix = quote_if("((seen - unbalanced) & 1) = 1")
    suffix = quote_if("(seen & 1) = 1")
    balanced_line = F.regexp_replace(F.concat(prefix, "line", suffix), r"\r\z", "")
    quoted_df = fragments.filter(F.col("line").contains('"')).withColumn(
        "record", balanced_line
    )
    malformed_df = quoted_df.filter(~is_well_formed("record", field_count))
    if first_error := malformed_df.select(
        _error_message("Malformed CSV record")
    ).first():
        raise ValueError(first_error[0])
