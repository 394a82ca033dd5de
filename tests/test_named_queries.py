"""Tests that run each named query against its DuckDB reference SQL and on empty tables."""

import re
from importlib.resources import files

import pytest

from tests.building import write_tables
from tests.comparing import assert_matches_sql, get_physical_plan
from yieldloom.analytics.indexes import rate_breakdown
from yieldloom.plans import inputs, sql
from yieldloom.plans.catalog import QUERIES

QUERIES_WITH_SQL = [
    name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_without_cross_join(
    spark, data_dir, database, name
):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, database, sql.statement(name))
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def unpublished_breakdown(spark, data_dir):
    return rate_breakdown(inputs.load_market_history(spark, data_dir))


QUERIES_READING_HISTORY_TWICE = [
    "supply_concentration",
    "protocol_lead_lag",
    "capture_gap_runs",
    "rate_curve_fit",
]


@pytest.mark.parametrize(
    "query", [*map(QUERIES.get, QUERIES_READING_HISTORY_TWICE), unpublished_breakdown]
)
def test_query_that_reuses_history_computes_it_once(spark, data_dir, query):
    result_df = query(spark, data_dir)
    result_df.collect()
    final_plan, _ = get_physical_plan(result_df, "simple").split("== Initial Plan ==")
    assert len(re.findall(r"FileScan parquet \[silo_address", final_plan)) == 1


@pytest.mark.parametrize("named", [False, True])
def test_history_deduplication_uses_hash_aggregation(spark, data_dir, named):
    plan_lines = get_physical_plan(
        inputs.load_market_history(spark, data_dir, named=named), "simple"
    ).splitlines()
    hourly_aggregates = [
        line for line in plan_lines if re.search(r"Aggregate\(keys?=\[[^]]*hour", line)
    ]
    assert hourly_aggregates and all(
        "HashAggregate" in line for line in hourly_aggregates
    )


@pytest.mark.parametrize("name", ["rate_spikes", "smoothed_market_rates"])
def test_market_windows_reuse_history_partitioning(spark, data_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, data_dir), "simple")
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*market_id.*protocol", plan)) == 1
    )
    assert not re.search(r"Exchange hashpartitioning\(.*hour", plan)


@pytest.fixture(scope="module")
def new_deployment(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    return write_tables(input_dir, block_headers=[], call_results=[], api_polls=[])


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, new_deployment, name):
    rows = QUERIES[name](spark, new_deployment).collect()
    if name == "validate_raw_tables":
        assert [(row.rows_checked, row.rows_failed) for row in rows] == [(0, 0)] * 22
    elif name == "views_stay_current":
        assert [tuple(row)[2:] for row in rows] == [(0, 0, 0, None, None)] * 18
    else:
        assert rows == []
