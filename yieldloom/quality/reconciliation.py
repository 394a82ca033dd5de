"""Reconcile the vault debt reported by the API with on-chain snapshots."""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.functions.clock import SECONDS_PER_HOUR, epoch_hours
from yieldloom.functions.literals import quote
from yieldloom.operators.rates import attach_hour
from yieldloom.sources.schemas import WIDE_DECIMAL

_AMOUNT_PATTERN = quote(r"\A[0-9]{1,38}\z")


def reconcile_api_with_chain(
    api_documents: DataFrame, vaults: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Compare each polled vault with its latest snapshot at or before the poll, with 1% tolerance.

    This is an as-of join. Polls and snapshots are aggregated to one row per vault and hour before
    the latest snapshot is forward-filled, so frequent polling does not enlarge a vault's window
    partition. All snapshots before the first poll are reduced to one ahead of the shuffle.
    """
    join_keys = ["vault", "hour_number"]
    api_debt = api_documents.selectExpr(
        "poll_id",
        "position",
        "lower(address) AS vault",
        f"floor(ingest_timestamp / {SECONDS_PER_HOUR}) AS hour_number",
        f"IF(total_borrow RLIKE {_AMOUNT_PATTERN}, try_cast(total_borrow AS {WIDE_DECIMAL}), NULL) AS api_borrowed",
    )
    first_poll_hour, last_poll_hour = api_debt.selectExpr(
        "coalesce(min(hour_number), 0)", "coalesce(max(hour_number), 0)"
    ).first()
    hour_expr = epoch_hours("hour")
    relevant_hours = timeline.filter(f"{hour_expr} <= {last_poll_hour}")
    snapshots = attach_hour(vaults, relevant_hours, "block", "inner").selectExpr(
        "lower(vault) AS vault",
        f"greatest({hour_expr}, {first_poll_hour}) AS hour_number",
        f"struct(-{hour_expr} AS age, vault AS spelling, hour, total_borrowed) AS snapshot",
        "false AS polled",
    )
    vault_hours = aggregate(
        snapshots.unionByName(
            api_debt.selectExpr(*join_keys, "NULL AS snapshot", "true AS polled")
        ),
        join_keys,
        "min(snapshot) AS snapshot",
        "bool_or(polled) AS polled",
    )
    ffill_expr = "last(snapshot, true) OVER (PARTITION BY vault ORDER BY hour_number)"
    as_of_df = vault_hours.selectExpr(
        *join_keys, "polled", f"{ffill_expr} AS snapshot"
    ).filter("polled")
    chain_debt_expr = "snapshot.total_borrowed"
    return api_debt.join(as_of_df, join_keys, "left").selectExpr(
        "poll_id",
        "position",
        "vault",
        "snapshot.hour AS snapshot_hour",
        "api_borrowed",
        f"{chain_debt_expr} AS chain_borrowed",
        f"""CASE WHEN snapshot IS NULL THEN 'no_snapshot'
                 WHEN api_borrowed IS NULL OR {chain_debt_expr} IS NULL THEN 'no_value'
                 WHEN try_multiply(greatest(api_borrowed, {chain_debt_expr}) - least(api_borrowed, {chain_debt_expr}),
                                   100) <= {chain_debt_expr} THEN 'match'
                 ELSE 'mismatch' END AS verdict""",
    )
