"""Tests for change tracking on snapshot tables."""

import pytest

from tests.building import SimulatedCrash, make_dataframe, make_store
from yieldloom.jobs.maintenance import compact
from yieldloom.sources.changes import ChangeLevel, unseen
from yieldloom.sources.schemas import SILO_RAW


def make_silo_df(spark, block):
    return make_dataframe(spark, SILO_RAW, [{"silo_address": "a", "block": block}])


def consume_changes(store, consumer="reader"):
    with unseen(store, SILO_RAW, consumer) as (change_level, changed_df):
        return change_level, sorted(row.block for row in changed_df.collect())


def test_each_write_type_is_classified_and_reported_once(spark, tmp_path):
    store = make_store(spark, tmp_path / "an-upsert-like name")
    assert consume_changes(store) == (ChangeLevel.REWRITTEN, [])
    store.append(SILO_RAW, make_silo_df(spark, 1))
    assert consume_changes(store) == (ChangeLevel.APPENDED, [1])
    assert consume_changes(store) == (ChangeLevel.NONE, [])
    store.append(SILO_RAW, make_silo_df(spark, 2))
    store.delete(SILO_RAW, make_silo_df(spark, 1))
    assert consume_changes(store) == (ChangeLevel.REVISED, [1, 2])
    compact(store, SILO_RAW)
    assert consume_changes(store) == (ChangeLevel.REWRITTEN, [2])


def test_changes_are_redelivered_after_crash_regardless_of_other_consumers(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, silo_raw=[{"silo_address": "a", "block": 1}])
    consume_changes(store)
    store.append(SILO_RAW, make_silo_df(spark, 2))
    with pytest.raises(SimulatedCrash), unseen(store, SILO_RAW, "reader"):
        raise SimulatedCrash
    assert consume_changes(store, "other") == (ChangeLevel.REWRITTEN, [1, 2])
    assert consume_changes(store) == (ChangeLevel.APPENDED, [2])
