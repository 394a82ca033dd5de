"""Run the named queries, the periodic jobs and the streams from the command line."""

import argparse
import inspect
import pkgutil
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from yieldloom.jobs.capture import capture_concurrently, get_withheld_blocks
from yieldloom.jobs.publishing import register_views
from yieldloom.jobs.recheck import recheck_snapshots, restore_snapshots
from yieldloom.jobs.refresh import refresh
from yieldloom.operators.formulas import register_formulas
from yieldloom.plans.catalog import QUERIES
from yieldloom.plans.inputs import load_recorded_node
from yieldloom.protocols import PROTOCOL_NAMES, PROTOCOLS, Protocol
from yieldloom.session import build_session
from yieldloom.sources.blocks import BlockScope
from yieldloom.sources.csv_files import read_csv
from yieldloom.sources.known_markets import (
    SILO_LIST_SCHEMA,
    known_assets,
    known_markets,
)
from yieldloom.sources.node import LiveNode, Node
from yieldloom.sources.schemas import ASSETS, HOURLY_BLOCKS
from yieldloom.sources.store import Store
from yieldloom.streaming import alerts, closed_hours, ingest, rates, retries
from yieldloom.streaming.landing import LandingZone

STREAMS = {
    "hourly_blocks": ingest.stream_hourly_blocks,
    "closed_hours": closed_hours.stream_closed_hours,
    "capture": ingest.stream_capture,
    "capture_retries": retries.stream_capture_retries,
    "api_snapshots": ingest.stream_api_snapshots,
    "rate_index": rates.stream_rate_index,
    "fluid_rates": rates.stream_fluid_rates,
    "latest_vaults": rates.stream_latest_vaults,
    "utilization_alerts": alerts.stream_utilization_alerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the chosen command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_queries(_options: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:<{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _initialize(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    silos = read_csv(spark, options.silos, SILO_LIST_SCHEMA) if options.silos else None
    known_markets(spark, silos).write.parquet(f"{options.data}/markets.parquet")
    known_assets(spark).write.parquet(f"{options.data}/assets.parquet")


def _run_query(options: argparse.Namespace) -> None:
    result = QUERIES[options.name](
        build_session(options.master), options.data, options.output
    )
    _output_result(result, options)


def _run_sql(options: argparse.Namespace) -> None:
    store = _create_store(options)
    register_views(store)
    register_formulas(store.read(ASSETS))
    _output_result(store.spark.sql(options.statement), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _run_capture(options: argparse.Namespace) -> None:
    store = _create_store(options)
    capture_concurrently(
        store, _create_node(options, store), _get_selected_protocols(options)
    )
    get_withheld_blocks(store).groupBy("protocol", "verdict").count().orderBy(
        "protocol"
    ).show()


def _run_recheck(options: argparse.Namespace) -> None:
    store = _create_store(options)
    blocks = _get_block_scope(options, store)
    report = recheck_snapshots(
        store, _create_node(options, store), _get_selected_protocols(options), blocks
    )
    report.drop("block").groupBy("table_name").sum().orderBy("table_name").show()


def _run_restore(options: argparse.Namespace) -> None:
    store = _create_store(options)
    restore_snapshots(
        store, _get_selected_protocols(options), _get_block_scope(options, store)
    )


def _run_refresh(options: argparse.Namespace) -> None:
    store = _create_store(options)
    refresh(store, _create_node(options, store), options.clock)
    store.read_undeclared("run_report").orderBy("protocol").show()


def _run_stream(options: argparse.Namespace) -> None:
    store = _create_store(options)
    start_stream = STREAMS[options.name]
    landing = LandingZone(options.landing, options.interval, options.files_per_batch)
    if start_stream is retries.stream_capture_retries:
        node = _create_node(options, store)
        node_for_round = (
            (lambda _: node) if options.client else retries.recorded_rounds(node.log)
        )
        policy = retries.RetryPolicy(
            timedelta(seconds=options.retry_seconds), options.rounds
        )
        query = start_stream(store, landing, node_for_round, policy)
        if not options.interval:
            retries.await_settled(store, query)
    elif start_stream is ingest.stream_capture:
        query = start_stream(store, landing, _create_node(options, store))
    else:
        query = start_stream(store, landing)
    query.awaitTermination()


def _create_store(options: argparse.Namespace) -> Store:
    return Store(build_session(options.master), options.data, options.output)


def _get_selected_protocols(options: argparse.Namespace) -> list[Protocol]:
    return [protocol for protocol in PROTOCOLS if protocol.name in options.protocols]


def _get_block_scope(options: argparse.Namespace, store: Store) -> BlockScope | None:
    if not options.since:
        return None
    recent_hours = store.read(HOURLY_BLOCKS).filter(
        f"hour >= TIMESTAMP_NTZ '{options.since}'"
    )
    return BlockScope(recent_hours.selectExpr("first_block AS block").dropna())


def _create_node(options: argparse.Namespace, store: Store) -> Node:
    if options.client:
        return LiveNode(
            pkgutil.resolve_name(options.client), concurrency=options.concurrency
        )
    return load_recorded_node(store)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="yieldloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="list the named queries").set_defaults(
        command=_list_queries
    )

    init_cmd = commands.add_parser(
        "init", help="write the starting lists of assets and markets"
    )
    init_cmd.set_defaults(command=_initialize)
    init_cmd.add_argument(
        "--data", required=True, help="folder of input tables, without these two"
    )
    init_cmd.add_argument(
        "--silos", help=f"CSV file with a header and the columns: {SILO_LIST_SCHEMA}"
    )
    _add_master_option(init_cmd)

    query_cmd = commands.add_parser("query", help="run a named query")
    query_cmd.set_defaults(command=_run_query)
    query_cmd.add_argument("name", choices=QUERIES, metavar="name")

    sql_cmd = commands.add_parser(
        "sql", help="run SQL over the tables, rate views and formulas"
    )
    sql_cmd.set_defaults(command=_run_sql)
    sql_cmd.add_argument("statement")

    for subparser in (query_cmd, sql_cmd):
        _add_store_options(subparser, needs_output=False)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show without --save"
        )

    capture_cmd = commands.add_parser(
        "capture", help="capture missing blocks, a job per protocol"
    )
    capture_cmd.set_defaults(command=_run_capture)

    recheck_cmd = commands.add_parser(
        "recheck", help="read stored blocks again and correct them"
    )
    recheck_cmd.set_defaults(command=_run_recheck)

    restore_cmd = commands.add_parser(
        "restore", help="undo each snapshot's latest correction"
    )
    restore_cmd.set_defaults(command=_run_restore)

    for subparser in (capture_cmd, recheck_cmd, restore_cmd):
        _add_store_options(subparser, needs_output=True)
        subparser.add_argument(
            "--protocols", nargs="+", choices=PROTOCOL_NAMES, default=PROTOCOL_NAMES
        )
    for subparser in (capture_cmd, recheck_cmd):
        _add_node_options(subparser)
    for subparser in (recheck_cmd, restore_cmd):
        subparser.add_argument(
            "--since", type=datetime.fromisoformat, help="first hour, in UTC"
        )

    refresh_cmd = commands.add_parser(
        "refresh", help="extend the timeline, capture and publish"
    )
    refresh_cmd.set_defaults(command=_run_refresh)
    _add_store_options(refresh_cmd, needs_output=True)
    _add_node_options(refresh_cmd)
    refresh_cmd.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="time to run up to (default: newest header)",
    )

    stream_cmd = commands.add_parser("stream", help="follow landed files")
    stream_cmd.set_defaults(command=_run_stream)
    stream_cmd.add_argument("name", choices=STREAMS)
    _add_store_options(stream_cmd, needs_output=True)
    _add_node_options(stream_cmd)
    stream_cmd.add_argument(
        "--landing", required=True, help="folder with one subfolder per table"
    )
    stream_cmd.add_argument(
        "--interval", help="keep running and poll this often, as in '5 minutes'"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="most files of a table in one batch"
    )
    stream_cmd.add_argument(
        "--retry-seconds",
        type=float,
        default=retries.RetryPolicy.delay.total_seconds(),
        help="delay between the rounds of capture_retries",
    )
    stream_cmd.add_argument(
        "--rounds",
        type=int,
        default=retries.RetryPolicy.rounds,
        help="tries before giving up",
    )
    return parser


def _add_store_options(parser: argparse.ArgumentParser, needs_output: bool) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of input tables; never written to"
    )
    parser.add_argument(
        "--output", required=needs_output, help="folder for what jobs write"
    )
    _add_master_option(parser)


def _add_master_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )


def _add_node_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--client",
        metavar="MODULE:FUNCTION",
        help="function that opens a node client (default: answer from the call_results table)",
    )
    parser.add_argument(
        "--concurrency",
        type=int,
        default=LiveNode.concurrency,
        help="most clients open at once",
    )
