"""Tests for the streaming jobs, stopped after each input batch and resumed from checkpoints."""

import json
import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    USDC,
    at,
    make_call_attempt,
    make_dataframe,
    write_landing_file,
    make_store,
    corrupt_files,
    inject_store_failure,
    make_timeline_rows,
)
from tests.comparing import assert_rows_equal
from yieldloom.analytics.alerts import silo_utilization, utilization_alerts
from yieldloom.jobs.capture import get_withheld_blocks
from yieldloom.jobs.maintenance import compact
from yieldloom.jobs.polls import API_LEDGER, read_stored_documents
from yieldloom.plans.inputs import load_recorded_node
from yieldloom.protocols import SILO
from yieldloom.sources import schemas
from yieldloom.sources.blocks import BLOCKS_PER_BUCKET, BLOCKS_PER_RANGE
from yieldloom.streaming import alerts, ingest, rates
from yieldloom.streaming.landing import LandingZone


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes rows to the landing zone and runs a stream to completion."""
    landing_dir = tmp_path / "landing"
    tables = {table.name: table for table in schemas.INPUT_TABLES}
    for name in tables:
        (landing_dir / name).mkdir(parents=True)

    def run_stream(start_stream, store, *args, **rows_by_table):
        for name, rows in rows_by_table.items():
            write_landing_file(landing_dir, tables[name], rows)
        start_stream(store, LandingZone(str(landing_dir)), *args).awaitTermination()

    return run_stream


def make_silo_row(silo_address, block, borrowed, deposits=100):
    return {
        "silo_address": silo_address,
        "block": block,
        "total_borrow_amount_with_interest": borrowed,
        "total_deposits_with_interest": deposits,
    }


def make_vault_row(vault, block, borrowed_usdc, borrow_rate=500):
    borrowed_base_units = None if borrowed_usdc is None else borrowed_usdc * 10**6
    return {
        "vault": vault,
        "block": block,
        "total_borrowed": borrowed_base_units,
        "borrow_rate": borrow_rate,
        "debt_token": USDC,
    }


def make_token_row(block):
    return {
        "symbol": "fUSDC",
        "underlying": USDC,
        "decimals": 0,
        "total_supply": 9,
        "block": block,
    }


def test_late_header_corrects_streamed_hours_but_not_input_hours(
    spark, tmp_path, deliver
):
    store = make_store(spark, tmp_path, hourly_blocks=make_timeline_rows(None))
    for headers, expected_blocks in [
        ({30: 3.5}, [None, 30, 30, 30]),
        ({1: 0.5, 20: 2, 30: 3.5}, [None, 20, 20, 30]),
        ({41: 4.1, 40: 4.1}, [None, 20, 20, 30, 40]),
    ]:
        rows = [{"block": block, "ts": at(hours)} for block, hours in headers.items()]
        deliver(ingest.stream_hourly_blocks, store, block_headers=rows)
        assert_rows_equal(
            store.read(schemas.HOURLY_BLOCKS),
            [row.values() for row in make_timeline_rows(*expected_blocks)],
        )


def test_block_shared_across_batches_is_captured_once(spark, tmp_path, deliver):
    market_row = {
        "market": "a",
        "protocol": "silo",
        "contract": "0xLens",
        "block_live": 0,
    }
    call_log = [
        make_call_attempt("silo", b, "0xLens", r.method, 7, ["a", ""])
        for r in SILO.reads
        for b in (1, 2)
    ]
    store = make_store(spark, tmp_path, markets=[market_row], call_results=call_log)
    timeline_rows = make_timeline_rows(1, 1, 2, 3)
    for batch, expected_blocks in [
        (timeline_rows[:1], [(1,)]),
        (timeline_rows[1:], [(1,), (2,)]),
    ]:
        deliver(
            ingest.stream_capture,
            store,
            load_recorded_node(store),
            [SILO],
            hourly_blocks=batch,
        )
        assert_rows_equal(store.read(schemas.SILO_RAW).select("block"), expected_blocks)
    assert_rows_equal(get_withheld_blocks(store).select("block").distinct(), [(3,)])


def test_duplicate_poll_is_stored_once(spark, tmp_path, deliver):
    store = make_store(spark, tmp_path)
    first_poll = {
        "poll_id": 1,
        "ingest_timestamp": 5,
        "http_status": 200,
        "body": '[{"a":1}]',
    }
    deliver(ingest.stream_api_snapshots, store, api_polls=[first_poll])
    second_batch = [
        first_poll,
        first_poll | {"poll_id": 2, "body": '[{"b":1}]'},
        first_poll | {"poll_id": 3, "body": ""},
    ]
    deliver(ingest.stream_api_snapshots, store, api_polls=second_batch)
    assert_rows_equal(
        store.read(API_LEDGER),
        [(1, 5, "stored", 1, 1), (2, 5, "stored", 1, 1), (3, 5, "bad_body", 0, 0)],
    )
    assert_rows_equal(
        read_stored_documents(store).select("a.integer", "b.integer"),
        [(1, None), (None, 1)],
    )


def test_poll_with_over_ten_thousand_fields_is_stored_alongside_a_normal_poll(
    spark, tmp_path, deliver
):
    store = make_store(spark, tmp_path)
    normal_poll = {
        "poll_id": 1,
        "ingest_timestamp": 5,
        "http_status": 200,
        "body": '[{"a":1}]',
    }
    wide_poll = normal_poll | {
        "poll_id": 2,
        "body": json.dumps([{f"k{n}": n for n in range(10_001)}]),
    }
    deliver(ingest.stream_api_snapshots, store, api_polls=[normal_poll, wide_poll])
    assert_rows_equal(
        store.read(API_LEDGER), [(1, 5, "stored", 1, 1), (2, 5, "stored", 1, 10_001)]
    )
    values_df = read_stored_documents(store).select("a.integer", "k10000.integer")
    assert_rows_equal(values_df, [(1, None), (None, 10_000)])


def test_large_batch_updates_only_the_affected_hour_and_prunes_other_buckets(
    spark, tmp_path, deliver
):
    next_bucket_block = BLOCKS_PER_BUCKET
    blocks = [1, next_bucket_block + 1, next_bucket_block + 3, next_bucket_block + 5]
    store = make_store(spark, tmp_path, hourly_blocks=make_timeline_rows(*blocks))
    deliver(
        rates.stream_rate_index,
        store,
        silo_raw=[make_silo_row("s", block, 1) for block in blocks],
    )
    corrupt_files(tmp_path, "live_rate_index_journal", bucket=0)

    off_timeline_rows = [
        make_silo_row("s", next_bucket_block + 2 * i, 1) for i in range(6_000)
    ]
    deliver(
        rates.stream_rate_index,
        store,
        silo_raw=[*off_timeline_rows, make_silo_row("t", next_bucket_block + 3, 1)],
    )
    latest_write_dir = max(tmp_path.glob("output/live_rate_index/*"))
    assert_rows_equal(
        spark.read.parquet(str(latest_write_dir)).select("hour", "markets"),
        [(at(2), 2)],
    )


def test_index_updates_only_affected_hours_and_recovers_after_a_crash(
    spark, tmp_path, deliver, monkeypatch
):
    store = make_store(spark, tmp_path, hourly_blocks=make_timeline_rows(1, 2))
    first_batch = {
        "fluid_ftoken_raw": [make_token_row(1), make_token_row(2)],
        "fluid_vault_raw": [make_vault_row("v", 1, 1, 400)],
    }
    deliver(rates.stream_rate_index, store, **first_batch)

    inject_store_failure(monkeypatch, "upsert", rates.LIVE_RATE_INDEX.name)
    late_rows = [
        make_vault_row("v", 1, 1, 400),
        make_vault_row("w", 1, 3, 800),
        make_vault_row("off the timeline", 7, 1),
    ]
    with pytest.raises(StreamingQueryException):
        deliver(
            rates.stream_rate_index,
            store,
            fluid_vault_raw=late_rows,
            silo_raw=[make_silo_row("s", 1, 0)],
        )
    deliver(rates.stream_rate_index, store)

    assert_rows_equal(
        store.read(rates.LIVE_RATE_INDEX).select(
            "hour", "markets", "total_borrow", "borrow_index"
        ),
        [(at(0), 2, 4.0, 0.07), (at(1), 1, 0.0, None)],
    )
    latest_write_dir = max(tmp_path.glob("output/live_rate_index/*"))
    assert_rows_equal(
        spark.read.parquet(str(latest_write_dir)).select("hour"), [(at(0),)]
    )


def test_fluid_tokens_and_vaults_join_in_any_arrival_order_even_after_compaction(
    spark, tmp_path, deliver
):
    store = make_store(spark, tmp_path)
    early_vault_row = make_vault_row("v", 1, 2)
    deliver(
        rates.stream_fluid_rates,
        store,
        fluid_vault_raw=[early_vault_row],
        fluid_ftoken_raw=[make_token_row(2)],
    )
    columns = ["block", "vaults", "total_borrow_f"]
    assert_rows_equal(store.read(rates.LIVE_FLUID_RATES).select(columns), [(2, 0, 0.0)])

    source_tables = [schemas.FLUID_FTOKEN_RAW, schemas.FLUID_VAULT_RAW]
    compact(store, rates.build_journal_table(rates.LIVE_FLUID_RATES, source_tables))
    late_batch = {
        "fluid_vault_raw": [early_vault_row, make_vault_row("v", 2, 3)],
        "fluid_ftoken_raw": [make_token_row(1), make_token_row(2)],
    }
    deliver(rates.stream_fluid_rates, store, **late_batch)
    assert_rows_equal(
        store.read(rates.LIVE_FLUID_RATES).select(columns), [(1, 1, 2.0), (2, 1, 3.0)]
    )


def test_older_snapshot_never_replaces_a_newer_one(spark, tmp_path, deliver):
    store = make_store(spark, tmp_path)
    for rows in (
        [make_vault_row("v", 5, None), make_vault_row("V", 5, 1)],
        [make_vault_row("v", 2, 9), make_vault_row("V", 6, 2)],
    ):
        deliver(rates.stream_latest_vaults, store, fluid_vault_raw=rows)
    assert_rows_equal(
        store.read(rates.LATEST_VAULTS).select(
            "vault", "first_block", "block", "total_borrowed"
        ),
        [("v", 2, 5, None), ("V", 5, 6, 2 * 10**6)],
    )


def reference_alerts(rows):
    expected_alerts = []
    readings = sorted({tuple(row.values()) for row in rows if None not in row.values()})
    for silo_address, silo_readings in groupby(readings, lambda reading: reading[0]):
        alert = None
        for _, block, borrowed, deposits in silo_readings:
            if not deposits:
                continue
            utilization = borrowed / deposits
            if alert is None and utilization >= 0.95:
                alert = {
                    "silo": silo_address,
                    "opened": block,
                    "closed": None,
                    "rows": 0,
                    "peak": utilization,
                }
                expected_alerts.append(alert)
            if alert and utilization < 0.9:
                alert["closed"], alert = block, None
            elif alert:
                alert.update(
                    rows=alert["rows"] + 1, peak=max(alert["peak"], utilization)
                )
    return [alert.values() for alert in expected_alerts]


def generate_readings(rng):
    return [
        make_silo_row(
            silo_address,
            i * block_step,
            rng.choice(borrow_amounts),
            rng.choice([100] * 20 + [0, None]),
        )
        for silo_address, block_step, borrow_amounts in [
            ("dense", 1, [10, 89, 90, 94, 95, 99]),
            ("spread", BLOCKS_PER_RANGE // 7, [10, 89, 90, 94, 95, 120, None]),
            ("sticky", BLOCKS_PER_RANGE // 3, [89, 97, *[92] * 20]),
            ("sparse", BLOCKS_PER_BUCKET * 2, [89, 92, 92, 96]),
        ]
        for i in range(150)
    ]


def test_alerts_match_sequential_reference_implementation(spark, many_tasks):
    rows = generate_readings(random.Random(1))
    readings_df = silo_utilization(make_dataframe(spark, schemas.SILO_RAW, rows * 2))
    assert_rows_equal(utilization_alerts(readings_df), reference_alerts(rows))


def test_alert_table_matches_reference_after_every_batch(spark, tmp_path, deliver):
    rng = random.Random(2)
    store = make_store(spark, tmp_path)
    batches = [[] for _ in range(4)]
    for i, row in enumerate(generate_readings(rng)):
        on_time_batch_index = i % 150 // 50
        batches[on_time_batch_index + (rng.random() < 0.1)].append(row)

    delivered_rows = []
    for batch in batches:
        deliver(
            alerts.stream_utilization_alerts,
            store,
            silo_raw=batch + delivered_rows[-3:],
        )
        delivered_rows += batch
        assert_rows_equal(
            alerts.current_alerts(store), reference_alerts(delivered_rows)
        )


def test_open_alert_is_updated_without_scanning_old_readings(spark, tmp_path, deliver):
    store = make_store(spark, tmp_path)
    deliver(
        alerts.stream_utilization_alerts,
        store,
        silo_raw=[make_silo_row("s", 5, 96), make_silo_row("s", 6, 91)],
    )
    corrupt_files(tmp_path, alerts.SILO_READINGS.name, bucket=0)
    deliver(
        alerts.stream_utilization_alerts,
        store,
        silo_raw=[make_silo_row("s", BLOCKS_PER_BUCKET, 99)],
    )
    assert_rows_equal(alerts.current_alerts(store), [("s", 5, None, 3, 0.99)])


def test_late_reading_retracts_the_superseded_alert(spark, tmp_path, deliver):
    store = make_store(spark, tmp_path)
    deliver(
        alerts.stream_utilization_alerts, store, silo_raw=[make_silo_row("s", 5, 96)]
    )
    deliver(
        alerts.stream_utilization_alerts, store, silo_raw=[make_silo_row("s", 3, 99)]
    )
    assert_rows_equal(alerts.current_alerts(store), [("s", 3, None, 2, 0.99)])


def test_journal_rows_are_clustered_by_market(spark, tmp_path, deliver):
    store = make_store(spark, tmp_path, hourly_blocks=make_timeline_rows(1, 2))
    rows = [
        make_silo_row(silo_address, block, 1)
        for block in (1, 2)
        for silo_address in "cab"
    ]
    deliver(rates.stream_rate_index, store, silo_raw=rows)
    (journal_file,) = tmp_path.glob("output/live_rate_index_journal/*/*/*.parquet")
    assert pq.ParquetFile(journal_file).read(["market"])["market"].to_pylist() == list(
        "aabbcc"
    )
    index_df = store.read(rates.LIVE_RATE_INDEX)
    assert_rows_equal(index_df.select("hour", "markets"), [(at(0), 3), (at(1), 3)])
