"""Expected results of the jobs that modify tables, computed step by step in DuckDB and Python."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

from duckdb import DuckDBPyConnection

from tests.comparing import load_tables
from yieldloom.plans.sql import statement
from yieldloom.protocols import PROTOCOL_NAMES
from yieldloom.sources.schemas import SNAPSHOT_TABLES

CAPTURE_STATEMENTS = {
    "aave_raw": "aave_capture",
    "compound_raw": "compound_capture",
    "dolomite_raw": "dolomite_capture",
    "fluid_ftoken_raw": "fluid_token_capture",
    "fluid_vault_raw": "fluid_capture",
    "silo_raw": "silo_capture",
}


def capture_in_duckdb(
    conn: DuckDBPyConnection, tables: Iterable[str] = CAPTURE_STATEMENTS
) -> None:
    """Simulate a capture by appending its rows to the given raw tables."""
    for table in tables:
        conn.execute(f"INSERT INTO {table} {statement(CAPTURE_STATEMENTS[table])}")


def query_after_capture(name: str, data_dir: str | Path) -> list[tuple]:
    """Capture every protocol, then return the rows of the named SQL statement."""
    conn = load_tables(data_dir)
    capture_in_duckdb(conn)
    return conn.sql(statement(name)).fetchall()


def view_totals_by_stage(data_dir: str | Path) -> list[tuple]:
    """Return totals for the six views initially, after an Aave capture, and after a refresh."""
    conn = load_tables(data_dir)
    view_filters = {f"{name}_rates": f"protocol = '{name}'" for name in PROTOCOL_NAMES}

    def compute_totals(stage: str) -> list[tuple]:
        conn.execute(f"CREATE OR REPLACE TABLE rates AS {statement('all_markets')}")
        return [
            conn.sql(f"""
                SELECT '{stage}', '{view}', count(*), count(*) - count(hour),
                       count(DISTINCT block_number), max(hour), sum(total_supply_f)
                FROM rates WHERE {condition}""").fetchall()[0]
            for view, condition in (view_filters | {"all_markets": "true"}).items()
        ]

    expected = compute_totals("published")
    capture_in_duckdb(conn, ["aave_raw"])
    expected += compute_totals("captured")
    conn.execute(f"INSERT INTO hourly_blocks {statement('extend_hourly_blocks')}")
    capture_in_duckdb(conn)
    return expected + compute_totals("refreshed")


def expected_timeline_repair(
    data_dir: str | Path,
) -> tuple[list[tuple], DuckDBPyConnection]:
    """Return the repair report and repaired database; ``missing_before`` holds the old backlog."""
    conn = load_tables(data_dir)
    conn.execute(f"""
        CREATE TABLE missing_before AS {statement("missing_blocks")};
        CREATE TABLE before AS
        SELECT hour, first_block AS old_block, coalesce(markets, 0) AS markets_before,
               hour IN (SELECT hour FROM ({statement("timeline_audit")})
                        WHERE finding IN ('no_block', 'not_first', 'too_early')) AS faulty
        FROM hourly_blocks LEFT JOIN ({statement("hourly_rate_index")}) USING (hour);
        UPDATE hourly_blocks SET first_block = rebuilt.first_block
        FROM ({statement("hourly_first_block")}) rebuilt JOIN before USING (hour)
        WHERE faulty AND rebuilt.hour = hourly_blocks.hour""")
    report = conn.sql(f"""
        SELECT hour, old_block, first_block,
               CASE WHEN NOT faulty THEN 'kept'
                    WHEN old_block IS NOT DISTINCT FROM first_block THEN 'unresolved'
                    WHEN old_block IS NULL THEN 'filled' ELSE 'corrected' END,
               markets_before, coalesce(markets, 0), supply_index, borrow_index,
               (SELECT count(*) FROM ({statement("missing_blocks")}) WHERE block = h.first_block)
        FROM hourly_blocks h JOIN before USING (hour)
        LEFT JOIN ({statement("hourly_rate_index")}) USING (hour)""")
    return report.fetchall(), conn


def _iter_stored_and_fresh_rows(data_dir: str | Path) -> Iterator[tuple]:
    """Yield each table's distinct rows with their matches from a capture into empty tables."""
    conn = load_tables(data_dir)

    def fetch_distinct_rows(table) -> list[dict]:
        rows = conn.sql(f"SELECT DISTINCT {', '.join(table.columns)} FROM {table.name}")
        return [dict(zip(table.columns, row, strict=True)) for row in rows.fetchall()]

    stored_by_table = {table: fetch_distinct_rows(table) for table in SNAPSHOT_TABLES}
    for table in SNAPSHOT_TABLES:
        conn.execute(f"DELETE FROM {table.name}")
    capture_in_duckdb(conn)

    for table, rows in stored_by_table.items():
        fresh_by_key = defaultdict(list)
        for row in fetch_distinct_rows(table):
            fresh_by_key[row[table.market], row[table.block]].append(row)
        for row in rows:
            yield table, row, fresh_by_key[row[table.market], row[table.block]]


def expected_corrected_fields(data_dir: str | Path) -> list[tuple]:
    """Return the fields the first recheck should correct, with their old and new values."""

    def to_str(value):
        return None if value is None else str(value)

    return [
        (
            table.name,
            str(old[table.market]),
            old[table.block],
            1,
            c,
            to_str(old[c]),
            to_str(new[0][c]),
        )
        for table, old, new in _iter_stored_and_fresh_rows(data_dir)
        for c in old
        if len(new) == 1 and old[c] != new[0][c]
    ]


def expected_recheck_report(data_dir: str | Path) -> list[tuple]:
    """Return the expected recheck counts per table and block."""
    counts_by_key = defaultdict(Counter)
    for table, row, fresh_rows in _iter_stored_and_fresh_rows(data_dir):
        counts = counts_by_key[table.name, row[table.block]]
        counts["stored"] += 1
        match fresh_rows:
            case [new]:
                counts["confirmed" if new == row else "corrected"] += 1
                counts["filled"] += sum(
                    row[c] is None and new[c] is not None for c in row
                )
            case _:
                counts["unverified"] += 1
    metrics = ("stored", "confirmed", "corrected", "unverified", "filled")
    return [
        (*key, *(counts[name] for name in metrics))
        for key, counts in counts_by_key.items()
    ]


def expected_retry_ledger(data_dir: str | Path) -> list[tuple]:
    """Return each pending block's rounds, final status and row count at four attempts per round."""
    conn = load_tables(data_dir)
    conn.execute("ALTER TABLE call_results RENAME TO whole_log")
    ((max_attempt,),) = conn.sql("SELECT max(attempt) FROM whole_log").fetchall()
    ledger = {}
    for round_number in range(1, math.ceil(max_attempt / 4) + 1):
        # The SQL only allows four attempts, so renumber them to include this round's attempts.
        conn.execute(f"""
            CREATE OR REPLACE TABLE call_results AS
            SELECT * REPLACE (1 AS attempt,
                              dense_rank() OVER (ORDER BY attempt, call_id) AS call_id)
            FROM whole_log WHERE whole_log.attempt BETWEEN 1 AND {4 * round_number}""")
        for *key, row_count, reason, _ in conn.sql(
            statement("concurrent_captures")
        ).fetchall():
            if "complete" not in ledger.get(tuple(key), ()):
                ledger[tuple(key)] = (
                    *key,
                    round_number,
                    reason or "complete",
                    row_count,
                )
    return list(ledger.values())


def expected_exact_balances(data_dir: str | Path) -> list[tuple]:
    """Compute exact Dolomite balances using Python's arbitrary-precision integers."""
    rows = load_tables(data_dir).sql("""
        SELECT DISTINCT asset_index, block, symbol, decimals,
               supply_par, supply_index, borrow_par, borrow_index
        FROM dolomite_raw LEFT JOIN assets ON lower(asset_address) = lower(addr)""")

    def multiply(*factors):
        return None if None in factors else math.prod(map(int, factors))

    expected = []
    for asset_index, block, coin, decimals, *factors in rows.fetchall():
        balances = multiply(*factors[:2]), multiply(*factors[2:])
        balance_strs = (
            None if balance is None else str(balance) for balance in balances
        )
        expected.append(
            (
                asset_index,
                block,
                coin,
                *balance_strs,
                *_format_token_balances(*balances, decimals),
            )
        )
    return expected


def expected_exact_coin_totals(data_dir: str | Path) -> list[tuple]:
    """Sum the exact Dolomite balances per block and coin."""
    decimals = dict(
        load_tables(data_dir).sql("SELECT symbol, decimals FROM assets").fetchall()
    )
    balances_by_key = defaultdict(list)
    for _, block, coin, *balance_strs in expected_exact_balances(data_dir):
        if coin is not None:
            balances_by_key[block, coin].append(balance_strs[:2])

    def sum_non_null(values):
        amounts = [int(value) for value in values if value is not None]
        return sum(amounts) if amounts else None

    return [
        (
            block,
            coin,
            len(balances),
            *_format_token_balances(*map(sum_non_null, zip(*balances)), decimals[coin]),
        )
        for (block, coin), balances in balances_by_key.items()
    ]


def _format_token_balances(
    supply: int | None, borrow: int | None, decimals: int | None
) -> list[str | None]:
    def format_amount(amount):
        if None in (amount, decimals):
            return None
        whole, fraction = divmod(abs(amount), 10 ** (18 + decimals))
        return f"{'-' * (amount < 0)}{whole}.{fraction:0{18 + decimals}d}"

    return [
        format_amount(supply),
        format_amount(borrow),
        format_amount(None if None in (supply, borrow) else supply - borrow),
    ]
