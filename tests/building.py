"""Builders for small test tables. All addresses, names and amounts in the tests are synthetic."""

import itertools
import json
import os
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from yieldloom.operators.rates import MEASURES
from yieldloom.sources.schemas import INPUT_TABLES, WIDE_DECIMAL, Table
from yieldloom.sources.store import Store

USDC, USDT, DAI = "0xUsdC", "0xUsdT", "0xDaI"
ASSET_ROWS = [
    {"addr": USDC, "symbol": "USDC", "decimals": 6},
    {"addr": USDT, "symbol": "USDT", "decimals": 6},
    {"addr": "0xUsdCe", "symbol": "USDC.e", "decimals": 6},
    {"addr": DAI, "symbol": "DAI", "decimals": 18},
]

HISTORY = Table(
    "market_history",
    {
        "protocol": "string",
        "market_id": "string",
        "hour": "timestamp_ntz",
        "block_number": "bigint",
        "market_name": "string",
        "coin": "string",
        **dict.fromkeys((*MEASURES, "utilization"), "double"),
    },
    key=("protocol", "market_id", "hour"),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    WIDE_DECIMAL: pa.decimal128(38, 0),
}
_call_ids = itertools.count(1)


def at(hours: float) -> datetime:
    """Return the time ``hours`` after a base midnight, two hours before DST starts in New York."""
    return datetime(2025, 3, 9) + timedelta(hours=hours)


def make_timeline_row(hour: datetime, block: int | None) -> dict:
    """Build a timeline row for the given hour and first block."""
    epoch_seconds = int(hour.replace(tzinfo=UTC).timestamp())
    return {"timestamp": epoch_seconds, "hour": hour, "first_block": block}


def make_timeline_rows(*blocks: int | None) -> list[dict]:
    """Build consecutive hourly timeline rows starting at ``at(0)``."""
    return [
        make_timeline_row(at(hour_offset), block)
        for hour_offset, block in enumerate(blocks)
    ]


def make_call_attempt(
    protocol, block, contract, method, result, args=(), **overrides
) -> dict:
    """Build a log row for a successful first attempt; JSON-encode results other than str or None."""
    return {
        "call_id": next(_call_ids),
        "protocol": protocol,
        "block": block,
        "contract": contract,
        "method": method,
        "args": list(args),
        "attempt": 1,
        "fetched_at": at(0),
        "ok": True,
        "result": result if isinstance(result, str | None) else json.dumps(result),
    } | overrides


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the table's schema, filling missing columns with null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )

    def coerce(name: str, value: object) -> object:
        return (
            Decimal(value)
            if table.columns[name] == WIDE_DECIMAL and value is not None
            else value
        )

    return pa.Table.from_pylist(
        [{k: coerce(k, v) for k, v in row.items()} for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(input_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write input tables as Parquet, defaulting to the standard assets and an empty registry."""
    input_dir.mkdir(parents=True, exist_ok=True)
    tables = {table.name: table for table in INPUT_TABLES}
    for name, rows in ({"assets": ASSET_ROWS, "markets": []} | rows_by_table).items():
        pq.write_table(
            make_arrow_table(tables[name], rows), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def make_store(
    spark: SparkSession, base_dir: Path, **rows_by_table: Iterable[Mapping]
) -> Store:
    """Create a store with the given tables in ``base_dir/input``, writing to ``base_dir/output``."""
    return Store(
        spark,
        write_tables(base_dir / "input", **rows_by_table),
        str(base_dir / "output"),
    )


def write_landing_file(
    landing_dir: Path, table: Table, rows: Iterable[Mapping]
) -> None:
    """Write the rows to a new Parquet file in the table's landing directory."""
    (landing_dir / table.name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        landing_dir / table.name / f"{uuid.uuid4().hex}.parquet",
    )


def written_files(base_dir: Path, table_name: str) -> set[Path]:
    """Return the paths written for a table by a store created with :func:`make_store`."""
    return set((base_dir / "output" / table_name).rglob("*"))


def get_scanned_buckets(rows: DataFrame, table_name: str) -> set[str]:
    """Return the names of the table's bucket directories that the DataFrame scans."""
    return {
        file.split("/")[-2] for file in rows.inputFiles() if f"/{table_name}" in file
    }


def corrupt_files(
    base_dir: Path, table_name: str, bucket: int | None = None, write: str = "*"
) -> None:
    """Zero out a table's matching files so that reads fail, preserving size and timestamps."""
    partition_path = "" if bucket is None else f"/block_bucket={bucket}"
    files = list(
        base_dir.glob(f"output/{table_name}/{write}{partition_path}/*.parquet")
    )
    assert files
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def inject_store_failure(monkeypatch, method: str, table_name: str) -> None:
    """Make only the next ``Store.<method>`` call for the given table fail."""
    original_method = getattr(Store, method)

    def fail_once(store, table, *args, **kwargs):
        if getattr(table, "name", table) == table_name:
            monkeypatch.setattr(Store, method, original_method)
            raise SimulatedCrash
        return original_method(store, table, *args, **kwargs)

    monkeypatch.setattr(Store, method, fail_once)
