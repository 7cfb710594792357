"""Tests for table storage, keyed tables and scratch space."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe
from orderlens.session import RUNTIME_DEFAULTS, apply_defaults, run_concurrently
from orderlens.sources import scratch, tables
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.tables import (
    EmptyTableError,
    Namespace,
    TableExistsError,
    write_clustered,
)
from tests.support import assert_same_table, collect_by_key

KEY_VALUE_SCHEMA = "k string, v int"


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace.named(spark, str(tmp_path), "sales")


@pytest.fixture
def pairs(spark):
    return lambda mapping: create_local_dataframe(
        spark, mapping.items(), KEY_VALUE_SCHEMA
    )


def test_write_modes(spark, namespace):
    namespace.write("other", spark.range(1))
    assert namespace.write("t", spark.range(2), "fail").count() == 2
    assert namespace.write("t", spark.range(3), "append").count() == 5
    with pytest.raises(TableExistsError):
        namespace.write("t", spark.range(9), "fail")
    assert namespace.read("t").count() == 5
    assert namespace.write("t", spark.range(4)).count() == 4
    assert namespace.tables() == ["other", "t"]
    with pytest.raises(ValueError, match="if_exists"):
        namespace.write("t", spark.range(1), "merge")


@pytest.mark.parametrize("columns", [["k", "v AS w"], ["k", "string(v) AS v"], ["k"]])
def test_append_rejects_schema_mismatch(namespace, pairs, columns):
    Path(namespace.path("t")).mkdir(parents=True)
    namespace.write("t", pairs({"a": 1}), "append")
    with pytest.raises(ValueError, match="columns"):
        namespace.write("t", pairs({"b": 2}).selectExpr(*columns), "append")
    namespace.write("t", pairs({"c": 3}).select("v", "k"), "append")
    assert collect_by_key(namespace.read("t"), "k", "v") == {"a": 1, "c": 3}


def test_failed_replace_all_preserves_existing_tables(spark, namespace):
    namespace.replace_all({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(4).selectExpr("if(id = 3, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        namespace.replace_all({"a": spark.range(5), "b": failing_df})
    assert [namespace.read(name).count() for name in "ab"] == [1, 2]


def test_read_table_raises_after_failed_initial_write(spark, namespace):
    with pytest.raises(Exception, match="lost"):
        namespace.write(
            "t", spark.range(1).selectExpr("bigint(raise_error('lost')) AS id")
        )
    with pytest.raises(tables.IncompleteTableError):
        tables.read_table(spark, namespace.path("t"), schema=spark.range(1).schema)


def test_interrupted_overwrite_leaves_new_tables_readable(
    spark, namespace, monkeypatch
):
    def overwrite_with_failure(df, path, original_overwrite=tables._overwrite):
        failing_df = df.selectExpr("bigint(raise_error('lost')) AS id")
        original_overwrite(failing_df if path == namespace.path("b") else df, path)

    namespace.replace_all({"a": spark.range(1), "b": spark.range(2)})
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(tables, "_overwrite", overwrite_with_failure)
        namespace.replace_all({"a": spark.range(5), "b": spark.range(6)})
    assert [namespace.read(name).count() for name in "ab"] == [5, 6]
    namespace.write("a", spark.range(7))
    assert [spark.read.parquet(namespace.path(name)).count() for name in "ab"] == [7, 6]
    assert namespace.read("a").count() == 7


@pytest.mark.parametrize("name", ["", "1st", "raw; drop", "../up", "raw\n"])
def test_names_must_be_plain_identifiers(spark, namespace, name):
    with pytest.raises(ValueError, match="plain identifier"):
        Namespace.named(spark, namespace.folder, name)
    with pytest.raises(ValueError, match="plain identifier"):
        namespace.path(name)


def test_read_selects_columns_and_optionally_rejects_empty_table(namespace, pairs):
    namespace.write("t", pairs({}))
    assert namespace.read("t", ["v"]).columns == ["v"]
    with pytest.raises(EmptyTableError):
        namespace.read("t", require_rows=True)


def test_published_tables_are_queryable_and_reflect_overwrites(spark, namespace):
    namespace.write("t", spark.range(2))
    namespace.publish("published_sales")
    assert spark.sql("SELECT count(*) FROM published_sales.t").first() == (2,)
    namespace.write("t", spark.range(3))
    assert spark.sql("SELECT count(*) FROM published_sales.t").first() == (3,)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_clustered_files_have_disjoint_sorted_ranges_with_skewed_key(spark, tmp_path):
    df = spark.range(4000).selectExpr(
        "id",
        "CASE WHEN id < 3000 THEN '2024-01' WHEN id < 3900 THEN '2024-02' END AS month",
        "if(id % 2 = 0, 'reseller', string(id % 97)) AS user",
    )
    assert_same_table(write_clustered(df, str(tmp_path), "month", ["user", "id"]), df)
    rows_by_file = sorted(
        [(row["user"], row["id"]) for row in pq.read_table(path).to_pylist()]
        for path in tmp_path.glob("month=2024-01/*.parquet")
    )
    partition_rows = [row for file_rows in rows_by_file for row in file_rows]
    assert partition_rows == sorted(partition_rows) and len(partition_rows) == 3000
    assert max(map(len, rows_by_file)) < 1000


def test_keyed_table_supports_upsert_delete_and_time_travel(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["k"], KEY_VALUE_SCHEMA)
    assert table.version() is None and table.read().isEmpty()
    table.create(pairs({"a": 1, "b": 1, None: 1}))
    table.create(pairs({"ignored": 0}))
    table.upsert(pairs({None: 2, "c": 2}), deleted=pairs({"a": 0}))
    table.upsert(pairs({"a": 3}), deleted=pairs({"c": 0}))
    assert collect_by_key(table.read(), "k", "v") == {"a": 3, "b": 1, None: 2}
    assert collect_by_key(table.read(as_of=1), "k", "v") == {"b": 1, "c": 2, None: 2}
    assert collect_by_key(
        table.look_up(pairs({"b": 0, "c": 0, None: 0})), "k", "v"
    ) == {"b": 1, None: 2}


def test_failed_upsert_leaves_keyed_table_unchanged(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["k"], KEY_VALUE_SCHEMA)
    table.create(pairs({"0": 1}))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "string(id) AS k", "if(id = 3, raise_error('lost'), 2) AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert collect_by_key(table.read(), "k", "v") == {"0": 1}
    table.upsert(pairs({"1": 5}))
    assert collect_by_key(table.read(), "k", "v") == {"0": 1, "1": 5}


def test_compaction_preserves_rows_and_deletes_only_own_directories(
    spark, tmp_path, pairs
):
    KeyedTable(spark, str(tmp_path), ["k"], KEY_VALUE_SCHEMA).create(pairs({"old": 0}))
    table = KeyedTable(spark, str(tmp_path), ["k"], KEY_VALUE_SCHEMA, compact_after=2)
    for n in range(1, 6):
        table.upsert(pairs({"latest": n, str(n): n}), deleted=pairs({str(n - 2): 0}))
    assert collect_by_key(table.read(), "k", "v") == {
        "old": 0,
        "latest": 5,
        "4": 4,
        "5": 5,
    }
    assert collect_by_key(table.read(as_of=3), "k", "v") == {
        "old": 0,
        "latest": 3,
        "2": 2,
        "3": 3,
    }
    assert (tmp_path / "snapshot-0").exists() and not (tmp_path / "changes-1").exists()


def test_superseded_folders_from_previous_runs_are_listed_and_safe_to_delete(
    spark, tmp_path, pairs
):
    for run in range(5):
        table = KeyedTable(
            spark,
            str(tmp_path),
            ["k"],
            KEY_VALUE_SCHEMA,
            compact_after=2,
            buckets=run + 2,
        )
        table.upsert(pairs({str(run): run}))
    assert [Path(path).name for path in table.superseded_folders()] == [
        "changes-1",
        "changes-2",
    ]
    for path in table.superseded_folders():
        shutil.rmtree(path)
    expected = {str(run): run for run in range(5)}
    assert collect_by_key(table.look_up(pairs(expected)), "k", "v") == expected


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["k"], KEY_VALUE_SCHEMA, compact_after=2)
    table.create(pairs({str(n): 0 for n in range(100)}))
    for n in range(1, 4):
        table.upsert(pairs({"0": n}), deleted=pairs({str(n): 0}))
    assert collect_by_key(table.read(), "k", "v") == {"0": 3} | {
        str(n): 0 for n in range(4, 100)
    }
    assert [path.name for path in tmp_path.glob("snapshot-*")] == ["snapshot-0"]


@pytest.mark.parametrize("starting_rows", [1, 100])
def test_reading_version_removed_by_compaction_raises(
    spark, tmp_path, pairs, starting_rows
):
    table = KeyedTable(spark, str(tmp_path), ["k"], KEY_VALUE_SCHEMA, compact_after=2)
    table.create(pairs({str(n): 0 for n in range(starting_rows)}))
    for n in range(1, 5):
        table.upsert(pairs({f"new{n}": n}))
    with pytest.raises(LookupError, match="no longer kept"):
        table.read(as_of=1)
    with pytest.raises(LookupError, match="no longer kept"):
        table.changed_keys(since=0)
    assert table.changed_keys(since=3).collect() == [("new4",)]
    assert table.read(as_of=3).count() == starting_rows + 3


def test_writes_are_visible_when_success_markers_are_disabled(
    spark, configure, namespace, tmp_path, pairs
):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    table = KeyedTable(spark, str(tmp_path / "keyed"), ["k"], KEY_VALUE_SCHEMA)
    table.create(pairs({"a": 1}))
    table.upsert(pairs({"b": 2}))
    assert collect_by_key(table.read(), "k", "v") == {"a": 1, "b": 2}
    namespace.write("t", spark.range(1))
    assert namespace.tables() == ["t"]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5).withColumn("draw", F.rand()))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    for file in materialized_df.inputFiles():
        assert Path(urlparse(file).path).is_relative_to(urlparse(checkpoint_dir).path)
    assert materialized_df.count() == 5


def test_releasing_scratch_deletes_only_files_created_in_scope(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = create_scratch_file()
    with scratch.releasing_scratch():
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and not any(file.exists() for file in scoped_files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_apply_defaults_preserves_explicit_config(spark):
    session = spark.newSession()
    overridden_key, *other_keys = RUNTIME_DEFAULTS
    session.conf.set(overridden_key, "false")
    apply_defaults(session)
    assert session.conf.get(overridden_key) == "false"
    assert all(session.conf.get(key) == RUNTIME_DEFAULTS[key] for key in other_keys)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
