"""CSV reader tests. All records, including the deliberately malformed ones, are synthetic."""

import csv
import io
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.frames import create_local_dataframe
from orderlens.plans import storage
from orderlens.sources.csv_exports import read_header, read_raw_csv
from orderlens.sources.csv_records import NULL_TOKENS, is_well_formed, parse_records
from orderlens.sources.tables import Namespace
from tests.support import write_tables
from tests.test_batch_reads import rows_read_by_stage

SINGLE_LINE_FRAGMENTS = [
    "a",
    "007",
    ",",
    '"',
    '""',
    " ",
    "\\",
    "\t",
    "#",
    "é",
    "\U0001f600",
    "NA",
]
ALL_FRAGMENTS = [*SINGLE_LINE_FRAGMENTS, "\n", "\r\n", "\r", "\n\n"]


def as_record(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def as_read(fields) -> tuple:
    return tuple(None if field in ("", *NULL_TOKENS) else field for field in fields)


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(*file_contents: str, **options):
        for index, text in enumerate(file_contents):
            (tmp_path / f"part{index}.csv").write_bytes(text.encode())
        return read_raw_csv(spark, str(tmp_path), **options)

    return write_and_read


@pytest.mark.parametrize(
    "pieces",
    [
        SINGLE_LINE_FRAGMENTS,
        [*SINGLE_LINE_FRAGMENTS, "\r"],
        [*SINGLE_LINE_FRAGMENTS, "\0", "\ufeff"],
        ALL_FRAGMENTS,
    ],
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_round_trip_across_many_input_splits(read, configure, pieces, line_end):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(0)
    fields = ["".join(rng.choices(pieces, k=rng.randint(0, 5))) for _ in range(1800)]
    rows = [fields[start : start + 3] for start in range(0, 1800, 3)]
    rows += [
        ["a", "b", "c"],
        rows[0],
        ["longer than a split", "".join(pieces) * 100, ""],
    ]
    files = (
        line_end.join(map(as_record, ["abc", *part]))
        for part in (rows[:200], rows[200:])
    )
    df = read(*files)
    assert df.dtypes == [(name, "string") for name in "abc"]
    assert Counter(df.collect()) == Counter(map(as_read, rows))


@pytest.mark.parametrize("note", [" x ", "x\ny"])
def test_short_records_are_padded_and_blank_lines_skipped(read, note):
    df = read(f'\ufeffid,note.1\n007\n\n"NA","{note}"\n')
    assert df.columns == ["id", "note.1"]
    assert set(df.collect()) == {("007", None), (None, note)}
    assert df.count() == 2


def test_multiline_staging_files_are_smaller_than_source(read):
    rng = random.Random(0)
    text = 'id,note\n0,"x\ny"\n' + "".join(
        f"{rng.randbytes(32).hex()},\n" for _ in range(5000)
    )
    staging_files = [Path(urlparse(file).path) for file in read(text).inputFiles()]
    assert 0 < sum(file.stat().st_size for file in staging_files) < 0.7 * len(text)


def test_multiline_fragments_are_extracted_once(spark, read, tmp_path_factory):
    line_count = 5000
    with rows_read_by_stage(
        spark, tmp_path_factory.mktemp("events") / "log"
    ) as rows_read:
        actual = read("id,note\n" + ',"x\ny"\n' * 2 + "1,\n" * line_count).collect()
    assert Counter(actual) == {(None, "x\ny"): 2, ("1", None): line_count}
    # Four scans: number the lines, count quotes, extract multiline fragments and parse the rest.
    assert rows_read.total() < 4.1 * line_count


@pytest.mark.parametrize("note", ["x", "x\ny"])
def test_explicit_header_skips_header_scan(spark, tmp_path, note):
    path = str(tmp_path / "export.csv")
    Path(path).write_text(f'id,note.1\n,"{note}"\n7\n7\n')
    header = read_header(spark, path)
    with rows_read_by_stage(spark, tmp_path / "unknown") as inferred_header_stages:
        read_raw_csv(spark, path)
    with rows_read_by_stage(spark, tmp_path / "known") as explicit_header_stages:
        df = read_raw_csv(spark, path, header=header)
    assert len(explicit_header_stages) == len(inferred_header_stages) - 1
    assert Counter(df.collect()) == {(None, note): 1, ("7", None): 2}


def test_embedded_newline_raises_when_multiline_is_disabled(read):
    with pytest.raises(Exception, match="Malformed CSV record"):
        read('a\n"x\ny"\n', multi_line=False).collect()


def test_null_tokens_are_configurable(read):
    assert read("a,b\nNA,-\n", null_tokens=["-"]).collect() == [("NA", None)]


@pytest.mark.parametrize("value", ["x", "x\ny"])
@pytest.mark.parametrize("subfolder", ["2024/09", "day=1"])
def test_subdirectories_are_read_recursively(read, tmp_path, subfolder, value):
    (tmp_path / subfolder).mkdir(parents=True)
    (tmp_path / subfolder / "more.csv").write_text(f'a\n"{value}"\n')
    assert sorted(read("a\ntop\n").collect()) == [("top",), (value,)]


@pytest.mark.parametrize("value", ["x", "x\ny"])
def test_whitespace_only_lines_are_skipped(read, value):
    assert read(f'a,b\n  \n1,"{value}"\n \t\r\n').collect() == [("1", value)]


def test_header_only_file_returns_empty_dataframe(read):
    df = read("a,b\n")
    assert df.columns == ["a", "b"] and df.isEmpty()


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("a,b\n1,2,3\n", "Malformed CSV record: 1,2,3"),
        ('a,b\n1,"x\ny",3\n', "Malformed CSV record"),
        ('a,b\n1,"open\n2,next\n', "never closed"),
        ('a,b\n1,5" nail\n2,6" nail\n', "Malformed CSV record"),
        ('a,b\n1,"x"y\n', "Malformed CSV record"),
    ],
)
def test_malformed_record_raises(read, text, message):
    with pytest.raises(Exception, match=message):
        read(text).collect()


@pytest.mark.parametrize("city", ["São Tomé", "Tomé\r", '"São\nTomé"'])
def test_non_utf8_encoding_raises(spark, tmp_path, city):
    (tmp_path / "cities.csv").write_bytes(f"id,city\n1,{city}\n".encode("latin-1"))
    with pytest.raises(Exception, match="not UTF-8"):
        read_raw_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("value", ["1", '"1\n"'])
def test_header_mismatch_across_files_raises(read, value):
    with pytest.raises(Exception, match="header"):
        read(f"a,b\n{value},2\n", "b,a\n2,1\n").collect()


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text() | st.text('",\r\n'), min_size=3, max_size=3), min_size=30
    )
)
def test_parse_records_round_trips_arbitrary_text(spark, rows):
    records = create_local_dataframe(spark, zip(map(as_record, rows)), "text string")
    parsed_df = parse_records(records.filter(is_well_formed("text", 3)), "text", "abc")
    assert parsed_df.collect() == list(map(as_read, rows))


def test_long_field_with_many_quotes_is_not_truncated(spark):
    text = 'a"\n' * 100_000
    records = create_local_dataframe(
        spark, [[as_record([text])], [as_record([text])[:-1]]], "text string"
    )
    valid_df = records.filter(is_well_formed("text", 1))
    assert parse_records(valid_df, "text", "a").collect() == [(text,)]


def test_distant_unescaped_quotes_raise_short_error_before_lines_are_merged(read):
    with pytest.raises(
        ValueError, match='Malformed CSV .*" screen in .*part0.csv'
    ) as exc_info:
        read('a,b\n1,5" screen\n' + "2,plain\n" * 100_000 + '3,6" screen\n')
    assert len(str(exc_info.value)) < 400


def test_all_rejected_files_are_logged_when_no_target_is_set(spark, tmp_path, caplog):
    rows = [
        {"record_id": n, "file_name": f"cut{n}.csv", "record_text": '"'}
        for n in range(25)
    ]
    assert storage.read_raw_csv(
        spark, write_tables(tmp_path, review_csv_records=rows)
    ).isEmpty()
    assert all(row["file_name"] in caplog.text for row in rows)


def test_rejected_files_are_logged_and_written_to_quality_table(
    spark, tmp_path, caplog
):
    records = [
        ("ok.csv", "r1,o1,5"),
        ("cut.csv", "r2,o2,4"),
        ("cut.csv", 'r3,o3,1,"never'),
    ]
    rows = [
        {"record_id": n, "file_name": f, "record_text": t}
        for n, (f, t) in enumerate(records)
    ]
    data_dir = write_tables(tmp_path, review_csv_records=rows)
    accepted_df = storage.read_raw_csv(spark, data_dir, data_dir)
    assert [row.review_id for row in accepted_df.collect()] == ["r1"]
    assert "cut.csv" in caplog.text
    rejected_df = Namespace.named(spark, data_dir, "quality").read("rejected_files")
    assert rejected_df.collect() == [("cut.csv", 1, 2)]
