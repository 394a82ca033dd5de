"""The backlog of snapshots still to be captured, by block and by market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate, get_shuffle_partitions, union_all
from yieldloom.functions.clock import hours_between
from yieldloom.functions.literals import quote_all
from yieldloom.operators.registry import get_registered_markets
from yieldloom.protocols import PROTOCOLS, REGISTERED_PROTOCOLS, Protocol
from yieldloom.sources.schemas import HOURLY_BLOCKS, MARKETS, TableReader

PROTOCOL_BLOCK_KEY = ["protocol", "block"]
MARKET_BLOCK_KEY = ["protocol", "market", "block"]

_SLICES_PER_TASK = 4


def sampled_hours(timeline: DataFrame, protocols: Sequence[Protocol]) -> DataFrame:
    """Return one row per protocol and hour in its history, skipping hours without a block."""
    names = quote_all(protocol.name for protocol in protocols)
    in_history = " OR ".join(
        f"(protocol = '{p.name}' AND {p.hours})" for p in protocols
    )
    return timeline.selectExpr(
        f"explode(array({names})) AS protocol", "first_block AS block", "hour"
    ).filter(f"block IS NOT NULL AND ({in_history})")


def sampled_blocks(timeline: DataFrame, protocols: Sequence[Protocol]) -> DataFrame:
    """Return one row per protocol and sampled block, with the latest hour that sampled it."""
    return aggregate(
        sampled_hours(timeline, protocols), PROTOCOL_BLOCK_KEY, "max(hour) AS hour"
    )


def snapshot_keys(snapshots: DataFrame, protocol: Protocol) -> DataFrame:
    """Select the protocol, market and block of each row in a protocol's snapshot table."""
    return snapshots.selectExpr(
        f"'{protocol.name}' AS protocol",
        f"string({protocol.table.market}) AS market",
        f"{protocol.table.block} AS block",
    )


def stored_snapshot_keys(
    read: TableReader, protocols: Sequence[Protocol] = PROTOCOLS
) -> DataFrame:
    """Return the :func:`snapshot_keys` of all stored snapshots, including duplicates."""
    return union_all(
        snapshot_keys(read(protocol.table), protocol) for protocol in protocols
    )


def captured_blocks(stored_keys: DataFrame) -> DataFrame:
    """Return the distinct protocol and block pairs that have at least one snapshot."""
    return stored_keys.selectExpr(*PROTOCOL_BLOCK_KEY).distinct()


def missing_blocks(
    read: TableReader, protocols: Sequence[Protocol] = PROTOCOLS
) -> DataFrame:
    """Return the sampled blocks at which a protocol has no snapshots."""
    captured = captured_blocks(stored_snapshot_keys(read, protocols))
    sampled = sampled_blocks(read(HOURLY_BLOCKS), protocols)
    return sampled.join(captured, PROTOCOL_BLOCK_KEY, "left_anti")


def rank_for_backfill(missing: DataFrame) -> DataFrame:
    """Rank each protocol's missing blocks (at most one per hour), newest first."""
    position = "row_number() OVER (PARTITION BY protocol ORDER BY block DESC)"
    return missing.selectExpr("*", f"bigint({position}) AS queue_position")


def _live_condition(protocols: Sequence[Protocol]) -> str:
    return " OR ".join(f"(protocol = '{p.name}' AND {p.live})" for p in protocols)


def _expand_to_markets(registry: DataFrame, per_protocol: DataFrame) -> DataFrame:
    """Join markets by protocol to ``per_protocol``, which is no larger than the timeline.

    Joining on protocol alone would be skewed, with one task producing all of a protocol's output.
    The join key is therefore salted with a hash of the market (``slice``), and the small side is
    replicated for every salt value.
    """
    num_partitions = get_shuffle_partitions(registry.sparkSession)
    num_salts = num_partitions * _SLICES_PER_TASK
    join_key = ["slice", "protocol"]
    salted = registry.selectExpr("*", f"pmod(hash(market), {num_salts}) AS slice")
    replicated = per_protocol.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS slice"
    )
    # The replicated side may be too large to broadcast, so each task hashes only its own partition.
    build_side = replicated.repartition(num_partitions, *join_key).hint("shuffle_hash")
    return (
        salted.repartition(num_partitions, *join_key)
        .join(build_side, join_key)
        .drop("slice")
    )


def live_market_grid(
    markets: DataFrame, blocks: DataFrame, protocols: Sequence[Protocol]
) -> DataFrame:
    """Return one row per given block and market live at that block, with the registry's columns."""
    registry = get_registered_markets(markets, protocols)
    grid = _expand_to_markets(registry, blocks.selectExpr(*PROTOCOL_BLOCK_KEY))
    return grid.filter(_live_condition(protocols))


def pending_work(
    read: TableReader,
    protocols: Sequence[Protocol] = PROTOCOLS,
    missing: DataFrame | None = None,
) -> DataFrame:
    """Return the live markets to capture at the ``missing`` blocks (by default, all of them)."""
    blocks = missing_blocks(read, protocols) if missing is None else missing
    return live_market_grid(read(MARKETS), blocks, protocols)


def pending_blocks(
    read: TableReader,
    protocols: Sequence[Protocol] = PROTOCOLS,
    missing: DataFrame | None = None,
) -> DataFrame:
    """Return the protocols and blocks of :func:`pending_work` without building the market grid."""
    blocks = missing_blocks(read, protocols) if missing is None else missing
    first_live = aggregate(read(MARKETS), ["protocol"], "min(block_live) AS block_live")
    return (
        blocks.join(first_live, "protocol")
        .filter(_live_condition(protocols))
        .select(*PROTOCOL_BLOCK_KEY)
    )


def batch_markets_by_block(work: DataFrame, items_per_block: int = 1) -> DataFrame:
    """Group markets by protocol and block into work items for an external worker.

    Item size grows with the registry, so raise ``items_per_block`` to split large items. The
    capture jobs never build these lists; they keep one row per market and block.
    """
    return aggregate(
        work,
        [*PROTOCOL_BLOCK_KEY, f"pmod(xxhash64(market), {items_per_block}) AS item"],
        "sort_array(collect_list(market)) AS addresses",
        "count(*) AS market_count",
    ).drop("item")


def expected_snapshots(read: TableReader, protocols: Sequence[Protocol]) -> DataFrame:
    """Return the live market grid for all sampled blocks; ``stored`` flags existing snapshots.

    Sampled blocks are indexed and packed into 64-bit words. Snapshots are reduced to one bitmask
    per market and word before any shuffle, and the grid is exploded only after joining the masks.
    """
    block_index = "(row_number() OVER (PARTITION BY protocol ORDER BY block) - 1)"
    indexed_blocks = sampled_blocks(read(HOURLY_BLOCKS), protocols).selectExpr(
        "*", f"{block_index} DIV 64 AS word", f"{block_index} % 64 AS bit"
    )
    blocks_by_word = aggregate(
        indexed_blocks,
        ["protocol", "word"],
        "collect_list(struct(bit, block, hour)) AS samples",
    )
    mask_key = ["market", "protocol", "word"]
    masks = aggregate(
        stored_snapshot_keys(read, protocols).join(indexed_blocks, PROTOCOL_BLOCK_KEY),
        mask_key,
        "bit_or(shiftleft(1L, bit)) AS mask",
    )
    return (
        _expand_to_markets(
            get_registered_markets(read(MARKETS), protocols),
            blocks_by_word.drop("samples"),
        )
        .join(masks, mask_key, "left")
        .join(blocks_by_word, ["protocol", "word"])
        .selectExpr(*MARKETS.columns, "coalesce(mask, 0) AS mask", "inline(samples)")
        .filter(_live_condition(protocols))
        .selectExpr(
            *MARKETS.columns, "block", "hour", "bit_get(mask, bit) = 1 AS stored"
        )
    )


def pending_market_work(
    read: TableReader, protocols: Sequence[Protocol] = REGISTERED_PROTOCOLS
) -> DataFrame:
    """Like :func:`pending_work`, but also include markets missing from captured blocks."""
    return (
        expected_snapshots(read, protocols).filter("NOT stored").drop("hour", "stored")
    )


def pending_market_blocks(
    read: TableReader, protocols: Sequence[Protocol] = REGISTERED_PROTOCOLS
) -> DataFrame:
    """Return the keys of all missing snapshots; ``hidden`` flags those in captured blocks."""
    captured = captured_blocks(stored_snapshot_keys(read, protocols)).selectExpr(
        "*", "true AS hidden"
    )
    return (
        pending_market_work(read, protocols)
        .join(captured, PROTOCOL_BLOCK_KEY, "left")
        .selectExpr(*MARKET_BLOCK_KEY, "hidden IS NOT NULL AS hidden")
    )


def market_coverage(
    read: TableReader, protocols: Sequence[Protocol] = REGISTERED_PROTOCOLS
) -> DataFrame:
    """Return each registered market's fraction of captured blocks and lag behind the timeline."""
    market_key = ["protocol", "market"]
    counts = aggregate(
        expected_snapshots(read, protocols),
        market_key,
        "count(*) AS expected",
        "count_if(stored) AS stored",
        "max(IF(stored, hour, NULL)) AS last_hour",
    )
    return (
        get_registered_markets(read(MARKETS), protocols)
        .join(counts, market_key, "left")
        .withColumn(
            "timeline_end", read(HOURLY_BLOCKS).selectExpr("max(hour)").scalar()
        )
        .selectExpr(
            *market_key,
            "market_name",
            "coalesce(expected, 0) AS expected_blocks",
            "coalesce(stored, 0) AS stored_blocks",
            "stored / expected AS coverage",
            "last_hour",
            f"{hours_between('last_hour', 'timeline_end')} AS hours_behind",
        )
    )
