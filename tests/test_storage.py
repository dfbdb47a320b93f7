"""Test that writes are atomic regardless of where a job is interrupted."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.rows import list_data_files, table, collect_tuples
from tripmesh.schemas import DASHBOARD_FEED
from tripmesh.session import run_concurrently
from tripmesh.sources.commits import CommittedTable
from tripmesh.sources.feed import read_feed, write_feed
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.parquet import publish_parquet, write_parquet
from tripmesh.sources.paths import StoragePath
from tripmesh.sources.scratch import cached, materialise, create_scratch_folder
from tripmesh.sources.snapshots import SnapshotTable

SCHEMA = {"value": "int", "part": "int"}
JOB_FAILURES = (Py4JJavaError, PySparkException)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(spark, SCHEMA, pairs).coalesce(1)


@pytest.fixture
def unwritable(spark):
    error_expr = F.raise_error("fault planned by the test").cast("int")
    return spark.range(1).select(*(error_expr.alias(name) for name in SCHEMA))


@pytest.fixture
def store(spark, tmp_path):
    return CommittedTable(spark, tmp_path / "odd [name] 100%", SCHEMA, ["part"])


def test_named_commit_is_idempotent(store, rows):
    assert store.read().count() == 0
    for commit_name in ("first", "second", "first"):
        store.append(rows((1, 1)), commit_name)
    assert collect_tuples(store.read()) == [(1, 1), (1, 1)]


def test_concurrent_appends_all_succeed(spark, store, rows):
    run_concurrently(
        spark, lambda value: store.append(rows((value, 1), (value, 2))), range(6)
    )
    assert collect_tuples(store.read()) == [
        (value, part) for value in range(6) for part in (1, 2)
    ]


@pytest.mark.parametrize("failing_rename", range(6))
def test_replace_is_atomic_when_any_rename_fails(
    store, rows, fail_rename, failing_rename
):
    old_rows = [(1, 1), (2, 2)]
    new_rows = [(3, 2), (4, 3)]
    store.append(rows(*old_rows))
    rename_counter = count()
    fail_rename(lambda source, target: next(rename_counter) == failing_rename)
    with pytest.raises(ConnectionError):
        store.replace(list_data_files(store.path), rows(*new_rows))
    assert collect_tuples(store.read()) == (
        old_rows if failing_rename == 0 else new_rows
    )


def test_failed_append_commits_nothing_and_allows_retry_with_same_name(
    store, rows, unwritable
):
    with pytest.raises(JOB_FAILURES):
        store.append(unwritable, "first")
    store.append(rows((1, 1)), "first")
    assert collect_tuples(store.read()) == [(1, 1)]


def test_conflicting_commit_fails(store, rows):
    with pytest.raises(FileExistsError), store.commit("first") as staging_path:
        write_parquet(rows((1, 1)), staging_path, ["part"])
        store.append(rows((1, 1)), "first")
    files = list_data_files(store.path)
    store.replace(files, rows((2, 1)))
    with pytest.raises(FileNotFoundError):
        store.replace(files, rows((3, 1)))
    assert collect_tuples(store.read()) == [(2, 1)]


@pytest.mark.parametrize("name", ["../up", "a b", "_hidden"])
def test_append_rejects_invalid_commit_name(store, rows, name):
    with pytest.raises(ValueError, match="no usable name"):
        store.append(rows(), name)


def test_snapshot_stays_readable_during_and_after_replacement(
    spark, tmp_path, rows, unwritable
):
    summary_table = SnapshotTable(spark, tmp_path / "summary", SCHEMA)
    summary_table.publish(rows((1, 1)))
    first_snapshot = summary_table.current()
    first_df = summary_table.read()
    with pytest.raises(JOB_FAILURES):
        summary_table.publish(unwritable)
    summary_table.publish(
        summary_table.read().withColumn("value", F.col("value") + 1),
        based_on=first_snapshot,
    )
    with pytest.raises(FileExistsError):
        summary_table.publish(rows((9, 9)), based_on=first_snapshot)
    assert (collect_tuples(first_df), collect_tuples(summary_table.read())) == (
        [(1, 1)],
        [(2, 1)],
    )


def test_publish_parquet_overwrites_atomically_and_only_when_requested(
    spark, tmp_path, rows, unwritable, fail_rename
):
    output_path = tmp_path / "output"
    publish_parquet(rows((1, 1)), output_path, overwrite=False)
    with pytest.raises(FileExistsError):
        publish_parquet(rows((2, 2)), output_path, overwrite=False)
    with pytest.raises(JOB_FAILURES):
        publish_parquet(unwritable, output_path, overwrite=True)
    fail_rename(lambda source, target: target == str(output_path))
    with pytest.raises(ConnectionError):
        publish_parquet(rows((2, 2)), output_path, overwrite=True)
    assert collect_tuples(spark.read.parquet(str(output_path))) == [(1, 1)]

    assert collect_tuples(
        publish_parquet(rows((2, 2)), output_path, overwrite=True)
    ) == [(2, 2)]
    assert collect_tuples(spark.read.parquet(str(tmp_path / "_replaced/*"))) == [(1, 1)]


def test_feed_round_trip_preserves_values(spark, tmp_path):
    values = [
        "plain",
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "two\r\nlines",
        "back\\slash",
        "#é😀",
        "NULL",
    ]
    feed_df = table(
        spark,
        DASHBOARD_FEED,
        [{"start_geo_hash": value, "start_lat": 0.1 + 0.2} for value in values],
    )
    write_feed(feed_df, tmp_path / "feed")
    assert collect_tuples(read_feed(spark, tmp_path / "feed")) == collect_tuples(
        feed_df
    )
    headers = {
        file.read_text("utf-8").partition("\n")[0]
        for file in (tmp_path / "feed").glob("*.csv")
    }
    assert headers == {",".join(DASHBOARD_FEED)}


def test_next_read_completes_interrupted_swap(spark, tmp_path, monkeypatch):
    original_rename = StoragePath._rename
    feed_path = tmp_path / "feed"

    def fail_rename_to_feed_path(source, target):
        if str(target) == str(feed_path):
            raise ConnectionError("fault planned by the test")
        original_rename(source, target)

    write_feed(table(spark, DASHBOARD_FEED, [{"start_geo_hash": "old"}]), feed_path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoragePath, "_rename", fail_rename_to_feed_path)
        write_feed(table(spark, DASHBOARD_FEED, [{"start_geo_hash": "new"}]), feed_path)
    assert not feed_path.exists()
    assert collect_tuples(read_feed(spark, feed_path), "start_geo_hash") == [("new",)]


def test_large_commit_publishes_all_staged_files(spark, store, rows):
    store.append(rows((-1, 1)))
    with store.commit("many") as staging_path:
        df = rows(*((value, 1) for value in range(70)))
        df.write.option("maxRecordsPerFile", 1).partitionBy("part").parquet(
            str(staging_path)
        )
    assert collect_tuples(store.read(), "value") == list(zip(range(-1, 70)))


def test_read_feed_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        ",".join(sorted(DASHBOARD_FEED)) + "\n" + ",".join("1" * 12) + "\n"
    )
    with pytest.raises(JOB_FAILURES):
        read_feed(spark, tmp_path / "feed.csv").collect()


def test_materialise_writes_to_checkpoint_dir(spark, rows):
    (file,) = materialise(rows((1, 1))).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


def test_cached_df_is_unpersisted_after_failure(rows):
    with pytest.raises(ZeroDivisionError), cached(rows((1, 1))) as cached_df:
        assert cached_df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not cached_df.storageLevel.useDisk
