"""Tests for flattening and storing API responses. The malformed bodies are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import (
    SimulatedCrash,
    at,
    make_dataframe,
    make_timeline_row,
    make_store,
    corrupt_files,
    inject_store_failure,
    make_timeline_rows,
)
from tests.comparing import assert_rows_equal
from yieldloom.jobs.polls import (
    API_LEDGER,
    API_QUARANTINE,
    ingest_polls,
    read_stored_documents,
)
from yieldloom.operators import documents, wide_table
from yieldloom.operators.flattening import parse_without_recursion
from yieldloom.quality.reconciliation import reconcile_api_with_chain
from yieldloom.sources.schemas import API_POLLS, FLUID_VAULT_RAW, HOURLY_BLOCKS


def make_poll_row(poll_id, body, status=200, seconds=0):
    text = body if isinstance(body, str | None) else json.dumps(body)
    return {
        "poll_id": poll_id,
        "market": "site",
        "ingest_timestamp": seconds,
        "http_status": status,
        "body": text,
    }


def parse_poll_rows(spark, *polls):
    return documents.parse_polls(make_dataframe(spark, API_POLLS, polls))


def test_each_poll_is_assigned_the_first_matching_outcome(spark):
    cases = [
        (None, "[]", "http_error"),
        (400, "<html>", "http_error"),
        (399, " [ ] ", "stored"),
        (200, None, "bad_body"),
        (200, '[{"a":1}', "bad_body"),
        (200, '[{"a":1}] x', "bad_body"),
        (200, '[{"a":NaN}]', "bad_body"),
        (200, '{"a":1}', "bad_body"),
        (200, "[{},null]", "bad_body"),
        (200, '[{"a":{"b":1}},{"a_b":null}]', "name_clash"),
        (200, '[{"a":{"b":{}},"a_b":1,"A_b":2}]', "stored"),
        (200, '[{"a":{"b":1},"a":2,"a_b":3}]', "stored"),
    ]
    polls = [
        make_poll_row(poll_id, body, status)
        for poll_id, (status, body, _) in enumerate(cases)
    ]
    assert_rows_equal(
        parse_poll_rows(spark, *polls, *polls).select("poll_id", "outcome"),
        [(poll_id, case[2]) for poll_id, case in enumerate(cases)],
    )


def test_flattening_preserves_values_at_any_depth(spark):
    nested_object = '{"d":' * 40 + "true" + "}" * 40
    body = rf"""[{{}}, {{"n": 1, "n": 1.50E+2, "big": {10**50}, "text": " é\n\ud800",
        "none": null, "empty": {{}}, "list": [ 1.0, {{ "k" : "a b" }}, null ], "x": {nested_object}}}]"""
    assert_rows_equal(
        documents.flatten_json_snapshot(
            parse_poll_rows(spark, make_poll_row(7, body))
        ).drop("poll_id"),
        [
            (1, "n", "number", "1.50E+2"),
            (1, "big", "number", str(10**50)),
            (1, "text", "string", " é\n?"),
            (1, "list", "array", '[1.0,{"k":"a b"},null]'),
            (1, "x" + "_d" * 40, "boolean", "true"),
        ],
    )


@pytest.mark.parametrize("depth", [2_000, 50_000])
def test_deeply_nested_documents_are_stored_without_truncation(spark, tmp_path, depth):
    nested_object = '{"d":' * depth + "1.50" + "}" * depth
    nested_array = "[" * depth + f'{nested_object},"x"' + "]" * depth
    body = f'[{{"x": {nested_object}, "lists": {nested_array}}}]'
    store = make_store(spark, tmp_path)
    ingest_polls(
        store,
        make_dataframe(
            spark, API_POLLS, [make_poll_row(1, body), make_poll_row(2, body[:-1])]
        ),
    )
    assert_rows_equal(
        store.read(API_LEDGER).select("poll_id", "outcome"),
        [(1, "stored"), (2, "bad_body")],
    )
    stored_row = wide_table.flatten_stored_columns(read_stored_documents(store)).first()
    assert stored_row["x" + "_d" * depth] == 1.5 and stored_row["lists"] == nested_array


JSON_PARTS = [
    "[",
    "]",
    "{",
    "}",
    ",",
    ":",
    " ",
    "1",
    "null",
    '"k"',
    '"k":',
    "[1]",
    '{"k":2}',
    "\f",
]


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(["%s", "[%s]", "{%s}"]),
    st.lists(st.sampled_from(JSON_PARTS), max_size=6),
)
def test_iterative_parser_matches_json_loads(template, parts):
    def try_parse(parse, *args):
        try:
            return parse(template % "".join(parts), *args)
        except ValueError:
            return "rejected"

    assert try_parse(parse_without_recursion, json.JSONDecoder()) == try_parse(
        json.loads
    )


def test_fill_rate_counts_documents_without_fields(spark):
    polls = [
        make_poll_row(1, [{"a": 1}, {}, {"a": None}], seconds=10),
        make_poll_row(2, [{"a": "1"}], seconds=20),
    ]
    assert_rows_equal(
        documents.summarise_schema_drift(parse_poll_rows(spark, *polls)),
        [("a", "number", 1, 1, 10, 10, 0.25), ("a", "string", 1, 1, 20, 20, 0.25)],
    )


def test_schema_evolves_with_new_fields_and_changed_types(spark, tmp_path):
    store = make_store(spark, tmp_path)
    first_poll = make_poll_row(
        1, [{"id": 1, "totalBorrow": "5", "fee": 1, "old": True}]
    )
    second_poll = make_poll_row(
        2, [{"id": "x", "totalBorrow": 10**30, "fee": 0.5, "limits": {"minimum": 3}}]
    )
    ingest_polls(store, make_dataframe(spark, API_POLLS, [first_poll]))
    ingest_polls(store, make_dataframe(spark, API_POLLS, [first_poll, second_poll]))

    stored_df = read_stored_documents(store)
    flattened_df = wide_table.flatten_stored_columns(stored_df)
    assert_rows_equal(
        flattened_df.select("id", "totalBorrow", "fee", "old", "limits_minimum"),
        [("1", "5", 1.0, True, None), ("x", str(10**30), 0.5, None, 3)],
    )
    assert_rows_equal(
        wide_table.vault_fields_from_wide_table(stored_df).select(
            "vault_id", "total_borrow", "limits_minimum"
        ),
        [(1, "5", None), (None, None, 3)],
    )


def test_edge_case_field_names_map_to_distinct_columns(spark, tmp_path):
    store = make_store(spark, tmp_path)
    names = [
        "ID",
        "position",
        "Poll_Id",
        "a.b",
        "a b",
        "`'${x}",
        "",
        "é",
        "1e3",
        "select",
        "id",
    ]
    for poll_id, poll_fields in enumerate([names[:-1], names]):
        document = {name: index for index, name in enumerate(poll_fields)}
        ingest_polls(
            store,
            make_dataframe(spark, API_POLLS, [make_poll_row(poll_id, [document])]),
        )

    stored_df = read_stored_documents(store)
    latest_row = (
        wide_table.flatten_stored_columns(stored_df).filter("poll_id = 1").first()
    )
    assert sorted(latest_row[3:]) == list(range(len(names)))
    assert_rows_equal(
        wide_table.vault_fields_from_wide_table(stored_df).select("vault_id"),
        [(None,), (10,)],
    )


def test_retry_after_crash_before_ledger_write_is_idempotent(
    spark, tmp_path, monkeypatch
):
    store = make_store(spark, tmp_path)
    polls_df = make_dataframe(
        spark,
        API_POLLS,
        [make_poll_row(1, [{"a": 1, "b": None}, {"c": 2}]), make_poll_row(2, "oops")],
    )
    inject_store_failure(monkeypatch, "append", "api_ledger")
    with pytest.raises(SimulatedCrash):
        ingest_polls(store, polls_df)
    ingest_polls(store, polls_df)

    assert read_stored_documents(store).count() == 2
    assert_rows_equal(
        store.read(API_QUARANTINE), [(2, "site", 0, 200, "oops", "bad_body")]
    )
    assert_rows_equal(
        store.read(API_LEDGER), [(1, 0, "stored", 2, 2), (2, 0, "bad_body", 0, 0)]
    )


def test_reconciliation_is_exact_at_the_one_percent_boundary(spark):
    onchain_amount = 9 * 10**37
    upper_bound = onchain_amount + onchain_amount // 100
    cases = [
        ("0xAB", str(upper_bound), "match"),
        ("0xab", str(upper_bound + 1), "mismatch"),
        ("0xab", "0", "mismatch"),
        ("0xab", "12\n", "no_value"),
        ("0xCd", "1", "no_snapshot"),
        (None, "1", "no_snapshot"),
    ]
    body = [{"address": address, "totalBorrow": amount} for address, amount, _ in cases]
    parsed_df = parse_poll_rows(
        spark,
        make_poll_row(1, body, seconds=make_timeline_row(at(3), None)["timestamp"] - 1),
    )
    snapshots = [
        ("0xab", 1, 5),
        ("0xAb", 2, onchain_amount),
        ("0xab", 2, 5),
        ("0xab", 4, 5),
        ("0xCd", 4, 1),
    ]
    vaults = [dict(zip(("vault", "block", "total_borrowed"), row)) for row in snapshots]
    result_df = reconcile_api_with_chain(
        wide_table.vault_fields_from_documents(documents.explode_documents(parsed_df)),
        make_dataframe(spark, FLUID_VAULT_RAW, vaults),
        make_dataframe(spark, HOURLY_BLOCKS, make_timeline_rows(1, 2, 3, 4)),
    )
    assert_rows_equal(
        result_df.select("position", "verdict"),
        [(position, case[2]) for position, case in enumerate(cases)],
    )


def test_ingestion_skips_files_that_cannot_contain_batch_poll_ids(spark, tmp_path):
    store = make_store(spark, tmp_path)

    def ingest(*poll_ids):
        polls = [
            make_poll_row(poll_id, [{"id": poll_id}], 500 if poll_id % 2 else 200)
            for poll_id in poll_ids
        ]
        ingest_polls(store, make_dataframe(spark, API_POLLS, polls))

    ingest(-4, -1)
    ingest(50_000, 50_001)
    for table_name in ("api_documents", "api_quarantine", "api_ledger"):
        corrupt_files(tmp_path, table_name, write="00000002-*")
    ingest(50_002, 50_003)
    ingest(-4, -2, 50_003, 50_004)
    (latest_write_dir,) = tmp_path.glob("output/api_ledger/00000004-*")
    assert_rows_equal(
        spark.read.parquet(str(latest_write_dir)).select("poll_id"), [(-2,), (50_004,)]
    )
