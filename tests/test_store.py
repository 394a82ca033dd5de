"""Tests for the Parquet store and the scratch directory."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import (
    make_dataframe,
    make_store,
    get_scanned_buckets,
    make_timeline_rows,
    written_files,
)
from tests.comparing import assert_rows_equal
from yieldloom.sources import store as store_module
from yieldloom.sources.blocks import BLOCKS_PER_BUCKET
from yieldloom.sources.schemas import CALL_RESULTS, HOURLY_BLOCKS, SILO_RAW, Table
from yieldloom.sources.scratch import scratch_path, stage, staged
from yieldloom.sources.store import SchemaMismatch, Store

NOTES = Table("notes", {"id": "bigint", "note": "string"}, key=("id",))


def make_notes_df(spark, notes_by_id):
    return make_dataframe(
        spark, NOTES, [{"id": key, "note": note} for key, note in notes_by_id.items()]
    )


def test_unwritten_table_is_empty_but_a_missing_input_raises(spark, tmp_path):
    store = make_store(spark, tmp_path)
    assert store.read(SILO_RAW).dtypes == list(SILO_RAW.columns.items())
    assert store.read(SILO_RAW).isEmpty()
    with pytest.raises(FileNotFoundError, match="call_results"):
        store.read(CALL_RESULTS)
    with pytest.raises(FileNotFoundError, match="mistyped"):
        Store(spark, str(tmp_path / "mistyped")).read(SILO_RAW)


def test_schema_mismatch_reports_missing_columns(spark, tmp_path):
    store = make_store(spark, tmp_path)
    pq.write_table(pa.table({"block": [1]}), tmp_path / "input" / "silo_raw.parquet")
    with pytest.raises(SchemaMismatch, match="silo_raw lacks columns: silo_address"):
        store.check_columns(SILO_RAW)


def test_append_adds_rows_without_modifying_the_input(spark, tmp_path):
    input_row, appended_row = make_timeline_rows(10, 20)
    store = make_store(spark, tmp_path, hourly_blocks=[input_row])
    store.append(HOURLY_BLOCKS, make_dataframe(spark, HOURLY_BLOCKS, [appended_row]))
    assert_rows_equal(
        store.read(HOURLY_BLOCKS), [input_row.values(), appended_row.values()]
    )
    assert_rows_equal(store.read_appended(HOURLY_BLOCKS), [appended_row.values()])
    assert_rows_equal(store.read_input(HOURLY_BLOCKS), [input_row.values()])


def test_empty_append_leaves_no_files(spark, tmp_path):
    make_store(spark, tmp_path).append(NOTES, make_notes_df(spark, {}))
    assert written_files(tmp_path, "notes") == set()


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    store = make_store(spark, tmp_path)
    store.append(NOTES, make_notes_df(spark, {1: "half written"}))
    (success_marker,) = tmp_path.glob("output/notes/*/_SUCCESS")
    success_marker.unlink()
    store.append(NOTES, make_notes_df(spark, {1: "whole"}))
    assert_rows_equal(store.read(NOTES), [(1, "whole")])


def test_publish_supersedes_earlier_writes_without_affecting_existing_readers(
    spark, tmp_path
):
    store = make_store(spark, tmp_path)
    previous_df = store.append(NOTES, make_notes_df(spark, {1: "old"}))
    store.publish("notes", make_notes_df(spark, {2: "new"}), partition_by=["id"])
    assert_rows_equal(store.read(NOTES), [(2, "new")])
    assert_rows_equal(previous_df, [(1, "old")])


def test_latest_upsert_wins_before_and_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD_AFTER_UPSERTS", 3)
    store = make_store(spark, tmp_path)
    expected = {1: "first", 2: "first"}
    store.append(NOTES, make_notes_df(spark, expected))
    for updates in ({2: "b", 3: "b"}, {3: None}, {4: "d"}, {1: "e", 4: "e"}):
        store.upsert(NOTES, make_notes_df(spark, updates))
        expected |= updates
        assert_rows_equal(store.read(NOTES), expected.items())
    assert len({Path(file).parent for file in store.read(NOTES).inputFiles()}) == 2


def test_upsert_compaction_rewrites_only_updated_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD_AFTER_UPSERTS", 2)
    store = make_store(spark, tmp_path)
    table = replace(NOTES, bucketed_by="id")
    bucket_size = BLOCKS_PER_BUCKET
    expected = {-1: "first", 1: "first", bucket_size: "first", bucket_size + 1: "first"}
    store.replace(table, make_notes_df(spark, expected))
    for updates in (
        {bucket_size: "b"},
        {2 * bucket_size: "c"},
        {bucket_size + 1: "d"},
        {bucket_size: "e"},
        {1: "f"},
    ):
        store.upsert(table, make_notes_df(spark, updates))
        expected |= updates
        assert_rows_equal(store.read(table), expected.items())
    compacted_buckets = [
        path.name for path in sorted(tmp_path.glob("output/notes/*-fold-*/block*"))
    ]
    assert compacted_buckets == ["block_bucket=1", "block_bucket=2", "block_bucket=1"]
    assert get_scanned_buckets(store.read_buckets(table, [2]), "notes") == {
        "block_bucket=2"
    }


def test_store_without_output_directory_is_read_only(spark, tmp_path):
    with pytest.raises(ValueError, match="read-only"):
        Store(spark, str(tmp_path)).append(NOTES, make_notes_df(spark, {1: "a"}))


def test_staged_context_deletes_only_its_own_files_on_exit(spark):
    retained_df = stage(spark.range(3))
    with staged(spark.range(2)) as temp_df:
        staging_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        assert temp_df.count() == 2
    assert not staging_dir.exists()
    assert retained_df.count() == 3


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_requires_a_shared_checkpoint_directory_on_a_cluster():
    cluster_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_path(cluster_session, "x").startswith("hdfs:///shared/yieldloom-x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_cluster_session({}), "x")
