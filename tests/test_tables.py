"""Test that table writes are atomic and idempotent."""

from itertools import chain, repeat
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fleetframe.session import session_settings
from fleetframe.sources import scratch
from fleetframe.sources.files import Location
from fleetframe.sources.tables import MissingTableError
from tests.compare import assert_rows_equal, rows
from tests.made_up import make_df


@pytest.fixture
def table(warehouse):
    return warehouse.table("things")


@pytest.fixture
def things(spark):
    return lambda *pairs: make_df(spark, list(pairs), "key bigint, value string")


def test_missing_table_error_includes_path(table):
    assert not table.exists()
    with pytest.raises(MissingTableError, match="warehouse/things"):
        table.read()


def test_create_makes_empty_table_and_is_idempotent(table, things):
    df = things((1, "a"))
    assert_rows_equal(table.create(df.schema).read(), df.limit(0))
    table.commit(df, 0)
    assert_rows_equal(table.create(df.schema).read(), df)


def test_replace_preserves_snapshot_for_existing_readers(table, things):
    snapshot_df = table.replace(things((1, "old"))).read()
    table.replace(snapshot_df.selectExpr("key + 1 AS key"))
    assert rows(table.read()) == [(2,)]
    assert rows(snapshot_df) == [(1, "old")]
    assert [Path(folder).name for folder in table.superseded_folders()] == ["version=0"]


def test_upsert_replaces_entire_rows_including_nulls(table, things):
    table.replace(things((1, "a"), (2, "b"), (None, "c")), key=["key"])
    table.commit(things((2, None), (None, "d"), (3, "e")), 0)
    assert_rows_equal(table.read(), [(1, "a"), (2, None), (None, "d"), (3, "e")])


def test_replayed_commit_is_ignored_after_compaction(table, things):
    table.create(things((1, "a")).schema, key=["key"])
    assert table.commit(things((1, "a")), 9)
    assert table.commit(things((1, "b")), 10)
    table.compact()
    assert not table.commit(things((1, "a")), 9)
    assert rows(table.history()) == [(1, "b", 10)]


def test_read_during_compaction_returns_no_stale_rows(table, things):
    table.replace(things((1, "old")), key=["key"]).commit(things((1, "new")), 0)
    old_folder = table.folder()
    table.compact()
    with mock.patch.object(
        table,
        "folder",
        side_effect=chain([old_folder, old_folder], repeat(table.folder())),
    ):
        assert rows(table.read()) == [(1, "new")]


def test_failed_write_is_not_visible_to_readers(spark, table, things):
    table.replace(things((1, "a")))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "id AS key", "IF(id < 7, 'x', raise_error('lost')) AS value"
    )
    for write in (
        lambda: table.replace(failing_df),
        lambda: table.commit(failing_df, 0),
    ):
        with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
            write()
        assert rows(table.read()) == [(1, "a")]
    assert table.commit(things((2, "b")), 0)
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_read_by_dates_prunes_partitions(spark, table):
    days_df = spark.range(3).selectExpr(
        "id AS key", "date_from_unix_date(int(id)) AS day"
    )
    table.replace(
        days_df.selectExpr("*", "'old' AS value"), key=["key"], partition_by=["day"]
    )
    table.commit(days_df.filter("key > 0").selectExpr("*", "'new' AS value"), 0)
    pruned_df = table.read(dates=["1970-01-01", "1970-01-03", "1999-01-01"])
    assert_rows_equal(pruned_df.drop("day"), [(0, "old"), (2, "new")])
    assert not any("1970-01-02" in path for path in pruned_df.inputFiles())
    for missing_dates in ([], ["1999-01-01"]):
        assert_rows_equal(table.read(dates=missing_dates), pruned_df.limit(0))


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    folder.publish_text("name", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("name", "second")
    assert (folder / "name").read_text() == "first"


def test_listings_preserve_special_characters_and_sort_ids_numerically(spark, tmp_path):
    names = ["a,b", "commit=-1", "commit=10", "commit=9", "commit=x", "é {1}"]
    for name in names:
        (tmp_path / "x, y" / name).mkdir(parents=True)
    folder = Location(spark, str(tmp_path / "x, y"))
    assert folder.names() == names
    assert folder.numbered("commit") == [-1, 9, 10]
    assert (folder / "a,b").names() == (folder / "absent").names() == []


def make_stub_session(master, scratch_dir):
    """Return a SparkSession stub, since the tests have no cluster."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={scratch.SCRATCH_SETTING: scratch_dir}
    )


def test_scratch_path_uses_configured_dir():
    assert scratch.new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/fleetframe-x-")


def test_local_master_uses_temp_dir_without_modifying_session():
    assert Path(
        scratch.new_scratch_path(make_stub_session("local[2]", None), "x")
    ).parent.is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_scratch_dir_raises(master):
    with pytest.raises(RuntimeError, match=scratch.SCRATCH_SETTING):
        scratch.new_scratch_path(make_stub_session(master, None), "x")


def test_session_settings_are_restored_after_exception(spark):
    config_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
    with pytest.raises(KeyError), session_settings(
        spark, dict.fromkeys(config_keys, "3")
    ):
        raise KeyError
    assert [spark.conf.get(key, None) for key in config_keys] == ["8", None]
