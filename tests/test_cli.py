"""Tests for the command-line interface."""

import pytest

from tests.building import (
    at,
    make_dataframe,
    write_landing_file,
    make_timeline_rows,
    write_tables,
)
from tests.comparing import assert_rows_equal
from yieldloom import cli
from yieldloom.plans.catalog import QUERIES
from yieldloom.sources.schemas import BLOCK_HEADERS, HOURLY_BLOCKS
from yieldloom.sources.store import Store


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def constant_client():
    """Create a stub node client that returns one million for every call."""
    return lambda block, calls: ["1000000"] * len(calls)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_new_deployment_plans_calls_for_every_known_market(spark, tmp_path):
    silos_csv = tmp_path / "silos.csv"
    silos_csv.write_text(
        'silo_address,silo_name,asset_symbol,block_live\n0xS,"One, two",ETH,5\n'
    )
    cli.main(["init", "--data", str(tmp_path / "input"), "--silos", str(silos_csv)])

    dirs = str(tmp_path / "input"), str(tmp_path / "output")
    Store(spark, *dirs).append(
        HOURLY_BLOCKS, make_dataframe(spark, HOURLY_BLOCKS, make_timeline_rows(10**9))
    )
    assert_rows_equal(
        QUERIES["plan_calls"](spark, *dirs).groupBy("protocol").count(),
        [("aave", 15), ("compound", 27), ("dolomite", 16), ("fluid", 2), ("silo", 4)],
    )


def test_initial_refresh_with_client_produces_queryable_results(
    spark, tmp_path, capsys
):
    input_dir = write_tables(
        tmp_path / "input",
        markets=[
            {"market": "s", "protocol": "silo", "contract": "0xLens", "block_live": 0}
        ],
        block_headers=[{"block": hour + 1, "ts": at(hour)} for hour in range(3)],
    )
    dir_args = ["--data", input_dir, "--output", str(tmp_path / "output")]
    client_args = ["--client", f"{__name__}:constant_client", "--concurrency", "2"]
    cli.main(["refresh", *dir_args, *client_args, "--clock", at(1).isoformat()])
    assert "|silo|2|2|0|" in capsys.readouterr().out.replace(" ", "")

    cli.main(
        ["query", "hourly_rate_index", *dir_args, "--save", str(tmp_path / "saved")]
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert_rows_equal(
        saved_df.select("hour", "total_supply"), [(at(0), 1.0), (at(1), 1.0)]
    )


def test_stream_processes_landed_files_and_stops(spark, tmp_path):
    input_dir = write_tables(tmp_path / "input")
    output_dir = str(tmp_path / "output")
    for i in range(2):
        write_landing_file(
            tmp_path / "landing", BLOCK_HEADERS, [{"block": i, "ts": at(i)}]
        )
    landing_args = ["--landing", str(tmp_path / "landing"), "--files-per-batch", "1"]
    cli.main(
        [
            "stream",
            "hourly_blocks",
            "--data",
            input_dir,
            "--output",
            output_dir,
            *landing_args,
        ]
    )
    assert Store(spark, input_dir, output_dir).read(HOURLY_BLOCKS).count() == 2


def test_sql_command_reflects_capture_recheck_and_restore(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path / "input",
        markets=[
            {"market": "s", "protocol": "silo", "contract": "0xLens", "block_live": 0}
        ],
        hourly_blocks=make_timeline_rows(1, 2, 3),
        silo_raw=[{"silo_address": "s", "block": block} for block in (1, 2)],
    )
    dir_args = ["--data", input_dir, "--output", str(tmp_path / "output")]
    capture_args = [
        *dir_args,
        "--client",
        f"{__name__}:constant_client",
        "--protocols",
        "silo",
    ]
    cli.main(["capture", *capture_args])
    cli.main(["recheck", *capture_args, "--since", at(1).isoformat()])
    query = "SELECT block_number, utilization(total_borrow_f, total_supply_f) FROM silo_rates"
    cli.main(["sql", f"{query} ORDER BY 1", *dir_args])
    assert "|1|NULL|\n|2|1.0|\n|3|1.0|" in capsys.readouterr().out.replace(" ", "")

    cli.main(["restore", *dir_args, "--protocols", "silo"])
    cli.main(["sql", f"{query} ORDER BY 1", *dir_args])
    assert "|1|NULL|\n|2|NULL|\n|3|1.0|" in capsys.readouterr().out.replace(" ", "")
