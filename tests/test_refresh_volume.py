"""An incremental refresh shuffles only the changed rows, even when they span every bucket."""

from unittest.mock import Mock

import pytest

from orderlens.frames import create_local_dataframe
from orderlens.jobs import refresh, releases
from orderlens.jobs.quality import summarize_model_changes
from orderlens.jobs.refresh import keyed_table
from orderlens.jobs.releases import ReleasedWarehouse
from orderlens.sources import buckets
from orderlens.sources.raw import RawTables
from tests.support import (
    assert_same_table,
    customer,
    collect_by_key,
    order,
    update,
    write_tables,
)
from tests.test_batch_reads import rows_read_by_stage, rows_shuffled_by_stage

NUM_ROWS = 100_000


@pytest.fixture
def rows(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "nullif(string(id), '0') k", "sha2(string(id), 256) v"
    )


def test_table_with_few_buckets_is_written_without_shuffle(spark, rows, tmp_path):
    with rows_shuffled_by_stage(spark, tmp_path / "log") as rows_shuffled:
        table = keyed_table(rows, str(tmp_path / "table"), "k", buckets=4)
    assert rows_shuffled.total() == 0
    assert_same_table(table.read(), rows)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("unique", [True, False])
def test_reads_and_lookups_do_not_shuffle_unchanged_rows(spark, rows, tmp_path, unique):
    def make_df(values: dict):
        return create_local_dataframe(spark, values.items(), "k string, v string")

    table = keyed_table(rows, str(tmp_path / "table"), "k", buckets=4, unique=unique)
    changes = dict.fromkeys([None, "added", *map(str, range(2, 500))], "new")
    table.upsert(make_df(changes), deleted=make_df({"1": ""}))
    with rows_shuffled_by_stage(spark, tmp_path / "log") as rows_shuffled:
        current_values = collect_by_key(table.read(), "k", "v")
        lookup_values = collect_by_key(
            table.look_up(make_df(changes | {"1": "", "777": ""})), "k", "v"
        )
    assert current_values == collect_by_key(rows.filter("k <> '1'"), "k", "v") | changes
    assert lookup_values == changes | {"777": current_values["777"]}
    assert rows_shuffled.total() < NUM_ROWS / 10


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("unique", [True, False])
def test_snapshot_is_scanned_once_per_read_and_skipped_for_incremental_lookups(
    spark, rows, tmp_path, unique
):
    def make_df(*values: tuple):
        return create_local_dataframe(spark, values, "k string, v string")

    def verify_and_count_scans(log_name: str, actual_df, expected_df) -> int:
        with rows_read_by_stage(spark, tmp_path / log_name) as rows_read:
            result = actual_df.toArrow()
        assert_same_table(expected_df, result)
        return round(rows_read.total() / NUM_ROWS)

    table = keyed_table(rows, str(tmp_path / "table"), "k", buckets=2, unique=unique)
    table.upsert(make_df((None, "old"), ("1", "old"), ("3", None)))
    latest_rows = [(None, "new"), ("2", "new")] * (1 if unique else 2)
    table.upsert(make_df(*latest_rows), deleted=make_df(("1", "")))
    keys_df = table.changed_keys(0)
    changed_df = make_df(*latest_rows, ("3", None))
    current_df = rows.filter("k NOT IN ('1', '2', '3')").union(changed_df)
    assert verify_and_count_scans("lookup", table.look_up(keys_df), changed_df) == 1
    assert (
        verify_and_count_scans("changed", table.look_up(keys_df, since=0), changed_df)
        == 0
    )
    assert (
        verify_and_count_scans("unchanged", table.look_up(keys_df, since=2), make_df())
        == 0
    )
    assert verify_and_count_scans("pass", table.read(repeatedly=True), current_df) == 1


@pytest.mark.parametrize("starting_rows", [1, 100])
def test_changed_keys_are_tracked_across_compaction(
    spark, rows, tmp_path, starting_rows
):
    table = keyed_table(
        rows.limit(starting_rows), str(tmp_path), "k", buckets=1, compact_after=2
    )
    for changes in ([("a", "1")], [(None, "2"), ("b", "2")], [("b", "3")]):
        table.upsert(create_local_dataframe(spark, changes, "k string, v string"))
        previous_version = table.version() - 1
        changed_df = table.look_up(
            table.changed_keys(previous_version), since=previous_version
        )
        assert collect_by_key(changed_df, "k", "v") == dict(changes)


def test_batch_is_looked_up_once_and_not_reported_until_released(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[order("moved", customer_id="ann")],
        raw_customers=[customer(name, name) for name in ("ann", "bo")],
        order_updates=[update(1, 1, order("moved", customer_id="bo"))],
    )
    raw = RawTables.in_folder(spark, data_dir)
    warehouse = ReleasedWarehouse(raw, str(tmp_path / "live"), buckets=1)
    monkeypatch.setattr(refresh, "_dated_history", Mock(wraps=refresh._dated_history))
    monkeypatch.setattr(releases, "check_models", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        warehouse.apply(raw.updates)
    # One call for the previous state of the changed orders and one for their current state.
    assert refresh._dated_history.call_count == 2
    assert {row[1:4] for row in warehouse.changes(since=0).collect()} == {(0, 0, 0)}


def test_changes_between_releases_match_full_model_diff(
    spark, awkward_market, tmp_path, monkeypatch
):
    raw = RawTables.in_folder(spark, awkward_market)
    warehouse = ReleasedWarehouse(raw, str(tmp_path), buckets=2)
    monkeypatch.setattr(buckets, "MIN_SIFTED_BYTES", 0)
    warehouse.apply(raw.updates)
    report_df = warehouse.changes(since=0)
    monkeypatch.undo()
    assert_same_table(
        report_df, summarize_model_changes(warehouse.models(0), warehouse.models())
    )
