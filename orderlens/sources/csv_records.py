"""Validate and parse CSV records stored in a string column.

``from_csv`` is not used because it silently tolerates unclosed and stray quotes, which are
exactly the errors that must be detected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholders that spreadsheets and data tools write for missing values.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a quoted or unquoted field. Possessive quantifiers keep matching linear in input length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def is_well_formed(record_col: str, field_count: int) -> Column:
    """Check that a record has valid quoting and at most ``field_count`` fields."""
    return F.col(record_col).rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{field_count - 1}}}\z"
    )


def parse_records(
    df: DataFrame,
    record_col: str,
    columns: Sequence[str],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Replace a column of well-formed records with one untrimmed string column per field.

    Missing trailing fields, empty fields and ``null_tokens`` become null.
    """
    matches = F.regexp_extract_all(
        F.concat(F.lit(","), record_col), F.lit(f",({_FIELD_PATTERN})")
    )
    fields = F.when(F.col(record_col).contains('"'), matches).otherwise(
        F.split(record_col, ",")
    )
    parsed_df = (
        df.withColumn("_fields", fields)
        .drop(record_col)
        .withColumns(
            {name: _unquote(f"get(_fields, {i})") for i, name in enumerate(columns)}
        )
        .drop("_fields")
    )
    return nullify_missing_values(parsed_df, columns, null_tokens)


def nullify_missing_values(
    df: DataFrame, columns: Sequence[str], null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace empty strings and exact matches of ``null_tokens`` with null."""
    tokens = [F.lit(token) for token in ("", *null_tokens)]
    exprs = {name: F.col("`" + name.replace("`", "``") + "`") for name in columns}
    return df.withColumns(
        {name: F.when(~col.isin(tokens), col) for name, col in exprs.items()}
    )


def rejected_files(records: DataFrame, field_count: int) -> DataFrame:
    """Return the malformed record count and first bad record ID for each affected file."""
    return (
        records.filter(~is_well_formed("record_text", field_count))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("malformed_records"),
            F.min("record_id").alias("first_bad_record_id"),
        )
    )


def _unquote(field: str) -> Column:
    inner = f"substr({field}, 2, length({field}) - 2)"
    return F.expr(
        f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
    )
