"""Tests for the versioned store and scratch tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from courseloom.schemas import CATALOGUE
from courseloom.sources import store as store_module
from courseloom.sources.scratch import materialise, temporary_tables
from courseloom.sources.store import ConcurrentCommitError, Store, Upsert
from tests.support import parse_utc, create_df, collect_as_dict


def create_key_value_df(spark, **values: int):
    return create_df(spark, values.items(), "key string, value int").coalesce(1)


def read_table_as_dict(snapshot, table_name: str = "numbers") -> dict:
    assert (
        snapshot[table_name].count()
        == snapshot[table_name].select("key").distinct().count()
    )
    return collect_as_dict(snapshot[table_name], "key", "value")


def test_open_creates_tables_once(store):
    first_snapshot = store.open()
    assert all(
        first_snapshot[table.name].schema == table.schema
        and first_snapshot[table.name].isEmpty()
        for table in CATALOGUE
    )
    assert store.open() == first_snapshot


def test_earlier_versions_stay_readable(spark, store):
    first_snapshot = store.commit(
        store.current(), {"numbers": create_key_value_df(spark, a=1, b=2)}
    )
    store.commit(
        first_snapshot,
        {"numbers": Upsert(create_key_value_df(spark, b=20, c=30), ["key"])},
    )
    reopened = Store(spark, store.root)
    assert read_table_as_dict(reopened.current()) == {"a": 1, "b": 20, "c": 30}
    assert read_table_as_dict(reopened.at_version(0)) == {"a": 1, "b": 2}


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    before = store.commit(store.current(), {"numbers": create_key_value_df(spark, a=1)})
    failing_df = spark.range(1).select(
        F.raise_error("the disk is full").cast("int").alias("value")
    )
    with pytest.raises(Exception, match="the disk is full"):
        store.commit(
            before, {"numbers": create_key_value_df(spark, a=2), "others": failing_df}
        )
    assert store.current() == before
    assert read_table_as_dict(store.current()) == {"a": 1}


def test_commit_from_stale_snapshot_is_rejected(spark, store):
    stale_snapshot = store.current()
    store.commit(stale_snapshot, {"numbers": create_key_value_df(spark, a=1)})
    with pytest.raises(ConcurrentCommitError):
        store.commit(stale_snapshot, {"numbers": create_key_value_df(spark, a=2)})
    assert read_table_as_dict(store.current()) == {"a": 1}


@pytest.mark.parametrize(
    "rewrite_share", [0.0, 1000.0], ids=["into the table", "with each other"]
)
def test_accumulated_patches_are_compacted(spark, store, monkeypatch, rewrite_share):
    monkeypatch.setattr(store_module, "MOST_PATCHES", 2)
    monkeypatch.setattr(store_module, "REWRITE_SHARE", rewrite_share)
    expected = {}
    for i in range(5):
        updates = {"always": i, f"only_{i}": i}
        snapshot = store.commit(
            store.current(),
            {"numbers": Upsert(create_key_value_df(spark, **updates), ["key"])},
        )
        expected |= updates
        assert len(snapshot.layers("numbers")) <= 1 + 2
    assert read_table_as_dict(store.current()) == expected

    matched_df = snapshot.find(
        "numbers",
        snapshot["numbers"].schema,
        create_key_value_df(spark, always=0, only_0=0, absent=0).select("key"),
    )
    assert sorted(matched_df.collect()) == [("always", 4), ("only_0", 0)]


def test_reset_preserves_all_backups(spark, store):
    assert store.reset(parse_utc("2026-01-01")) is None
    for day in (2, 3):
        store.commit(store.current(), {"numbers": create_key_value_df(spark, day=day)})
        store.reset(parse_utc(f"2026-01-0{day}"))
    assert set(store.current().tables) == {table.name for table in CATALOGUE}
    backups = {
        name: read_table_as_dict(store.backup(name)) for name in store.backup_names()
    }
    assert backups == {
        "backup_20260102_000000": {"day": 2},
        "backup_20260103_000000": {"day": 3},
    }

    store.revert_to(store.backup("backup_20260102_000000"))
    with pytest.raises(FileExistsError):
        store.reset(parse_utc("2026-01-03"))
    assert read_table_as_dict(store.current()) == {"day": 2}


def test_scratch_tables_use_checkpoint_dir_and_temporary_tables_are_removed(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    persistent_dir = get_table_dir(materialise(spark.range(1)))
    with temporary_tables(spark):
        temporary_dir = get_table_dir(materialise(spark.range(1)))
        assert temporary_dir.exists()
    assert persistent_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert persistent_dir.exists() and not temporary_dir.exists()
