"""Tests for atomic, idempotent writes to Parquet tables and for scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatetally import storage
from gatetally.session import session_settings
from gatetally.sinks import tables
from gatetally.sinks.tables import KeyedTable, Table
from tests.builders import make_df
from tests.comparison import collect_sorted

NAME_TOTAL_SCHEMA = "name string, total bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, NAME_TOTAL_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), NAME_TOTAL_SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "keyed"), NAME_TOTAL_SCHEMA, ["name"])


def test_tables_are_empty_before_first_write(table, keyed):
    assert not table.exists()
    assert collect_sorted(table.read()) == collect_sorted(keyed.read()) == []
    assert keyed.read().columns == ["name", "total"]


def test_append_is_idempotent_for_named_batches(table, pairs):
    table.append(pairs(("a", 1)), "first")
    retry_df = table.append(pairs(("b", 2)), "first")
    table.append(pairs(("a", 1)))
    assert collect_sorted(retry_df) == [("a", 1)]
    assert collect_sorted(table.read()) == [("a", 1), ("a", 1)]


def test_batch_name_must_be_path_safe(table, pairs):
    with pytest.raises(ValueError, match="batch name"):
        table.append(pairs(("a", 1)), "2024/01")


def test_replace_overwrites_rows_and_schema(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = table.replace(pairs(("a", 1)))
    table.replace(spark.range(2))
    assert table.read().columns == ["id"]
    assert collect_sorted(table.read()) == [(0,), (1,)]
    assert collect_sorted(previous_df) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table, pairs):
    table.replace(pairs(("a", 1)))
    failing_col = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error(F.lit("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(8, numPartitions=4).select(
                F.lit("b").alias("name"), failing_col.alias("total")
            )
        )
    assert collect_sorted(table.read()) == [("a", 1)]


def test_upsert_keeps_latest_row_per_key(keyed, pairs):
    keyed.upsert(pairs(("a", 1), ("b", 1), (None, 1)), "first")
    keyed.upsert(pairs(("a", 2), ("c", None), (None, 2)), "second")
    keyed.upsert(pairs(("a", 1)), "first")
    assert collect_sorted(keyed.read()) == [(None, 2), ("a", 2), ("b", 1), ("c", None)]
    assert collect_sorted(keyed.read(lambda df: df.filter(F.col("name") == "a"))) == [
        ("a", 2)
    ]


def test_deleted_key_can_be_reinserted(keyed, pairs):
    keyed.upsert(pairs(("a", 1), ("b", 1)))
    keyed.upsert(pairs(("a", None), ("b", 2)), deleted=F.col("total").isNull())
    assert collect_sorted(keyed.read()) == [("b", 2)]
    keyed.upsert(pairs(("a", 3)))
    assert collect_sorted(keyed.read()) == [("a", 3), ("b", 2)]


def test_compaction_preserves_data_and_last_batch_idempotency(keyed, pairs):
    keyed.upsert(pairs(("a", 1), ("b", 1)), "first")
    keyed.upsert(
        pairs(("a", 2), ("b", None)), "second", deleted=F.col("total").isNull()
    )
    keyed.compact()
    assert len(keyed.log.live_commits()) == 1
    assert [Path(commit_dir).name for commit_dir in keyed.log.superseded()] == [
        "0000000000-change-first"
    ]

    keyed.upsert(pairs(("a", 9)), "second")
    assert collect_sorted(keyed.read()) == [("a", 2)]
    keyed.upsert(pairs(("a", 3)), "third")
    assert collect_sorted(keyed.read()) == [("a", 3)]


@pytest.mark.parametrize(("untouched_keys", "live_commits"), [(1, 1), (100, 5)])
def test_log_auto_compacts_unless_changes_are_small(
    keyed, pairs, monkeypatch, untouched_keys, live_commits
):
    monkeypatch.setattr(tables, "WRITES_PER_COMPACTION_CHECK", 3)
    untouched_rows = [(f"b{i:03d}", 0) for i in range(untouched_keys)]
    keyed.upsert(pairs(("a", 0), *untouched_rows))
    for total in range(1, 5):
        keyed.upsert(pairs(("a", total)))
    assert len(keyed.log.live_commits()) == live_commits
    assert collect_sorted(keyed.read()) == [("a", 4), *untouched_rows]


def test_repeated_compaction_bounds_commit_listing_and_retains_superseded_commits(
    keyed, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_COMPACTION_CHECK", 3)
    commit_counts = []
    for total in range(9):
        keyed.upsert(pairs(("a", total)))
        commit_counts.append(len(keyed.log.commits()))
    assert commit_counts[2::2] == [4, 4, 4, 4]
    assert collect_sorted(keyed.read()) == [("a", 8)]
    assert [Path(commit_dir).is_dir() for commit_dir in keyed.log.superseded()] == [
        True
    ] * 11


def test_load_is_noop_for_existing_table(keyed, pairs):
    keyed.load(pairs(("a", 1)))
    keyed.load(pairs(("a", 2)))
    assert collect_sorted(keyed.read()) == [("a", 1)]


def test_scratch_storage_uses_shared_folder(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {storage.SHARED_FOLDER_SETTING: str(tmp_path)}):
            materialized_df = storage.materialize(spark.range(3))
            with storage.temporary_folder(spark, "steps") as temp_dir:
                storage.materialize(spark.range(3), temp_dir)
                assert Path(temp_dir).parent == tmp_path
    assert materialized_df.count() == 3
    assert [path.name.split("-")[0] for path in tmp_path.iterdir()] == ["rows"]


def test_scratch_storage_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.folder.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert storage.new_scratch_path(spark, "rows").startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.new_scratch_path(spark, "rows")
