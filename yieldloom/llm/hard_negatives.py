"""Mine hard negatives: rows with a different label that score almost as high as a positive.

Each positive of an anchor defines a score window, and these windows overlap. Their upper bounds
partition the scores into disjoint slots, so a negative is stored in one slot instead of once per
window. Each tile emits its top k per slot, the results are merged, and each window takes the top k
from its own slot and those below it. A tile's output size is therefore bounded by the number of
anchors, not by the number of rows in their windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate
from yieldloom.llm.vectors import (
    TileSize,
    Vectors,
    filter_finite_vectors,
    top_k_per_group,
    compare_in_tiles,
    smallest_k_indices_per_group,
    query_batch_slices,
)
from yieldloom.sources.scratch import stage

_SCORED_SCHEMA = pa.schema(dict.fromkeys(("anchor_id", "vec_id", "score"), pa.int64()))
_SLOTTED_SCHEMA = _SCORED_SCHEMA.append(pa.field("slot", pa.int64()))
_NO_SCORE = np.iinfo(np.int64).min
_FLOAT64_EXACT_LIMIT = 2.0**52
# Far larger than any valid score, but small enough to square without overflow.
_MAX_COMPONENT = 1e150


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: Number of top-scoring rows with the same label to pair with each anchor.
        negatives: Number of negatives per anchor-positive pair.
        low_percent: Minimum negative score, as a percentage of the positive's score. Rows below
            this are too easy.
        high_percent: Maximum negative score, as a percentage of the positive's score. Rows above
            this may be mislabelled positives.
        scale: Each component ``x`` is quantised to ``floor(scale * x)``, so that scores are exact.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256

    def __post_init__(self):
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(
                "a window lies between 0 and 100 percent of its positive's score"
            )
        if min(self.positives, self.negatives) < 1:
            raise ValueError("at least one positive and one negative must be asked for")


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    mining: MiningConfig = MiningConfig(),
    size: TileSize = TileSize(),
) -> DataFrame:
    """Mine training triplets for ``anchors`` from ``rows``, both with ``vec_id, embedding, label``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Scores
    are inner products with the anchor, ranked in descending order with ties broken by smaller id.

    Rows with a null id, label or vector, or a null or non-finite component, are excluded, as are
    pairs whose vectors differ in length or whose score overflows 64 bits. Two empty vectors score
    0. Rows are deduplicated by id, keeping the smallest vector and label. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    anchors = stage(filter_finite_vectors(anchors, "label"))
    rows = filter_finite_vectors(rows, "label")
    score_order = [F.desc("score"), F.asc("vec_id")]

    tile_positives = compare_in_tiles(
        anchors, rows, partial(_top_positives, mining), _SCORED_SCHEMA, size
    )
    positives = top_k_per_group(
        tile_positives, ["anchor_id"], score_order, mining.positives
    )
    windows = stage(_build_score_windows(positives, mining))

    score_bounds = windows.selectExpr(
        "anchor_id AS vec_id",
        "sort_array(array_distinct(windows.upper), false) AS slots",
        "array_min(windows.lower) AS lowest",
    )
    tile_negatives = compare_in_tiles(
        anchors.join(score_bounds, "vec_id"),
        rows,
        partial(_top_negatives_per_slot, mining),
        _SLOTTED_SCHEMA,
        size,
    )
    candidates = top_k_per_group(
        tile_negatives, ["anchor_id", "slot"], score_order, mining.negatives
    )
    return _merge_suffixes(windows, candidates, mining.negatives)


def _build_score_windows(positives: DataFrame, mining: MiningConfig) -> DataFrame:
    """Collect each anchor's positives with inclusive integer score bounds for their negatives."""
    one_percent_expr = "CAST(score AS DECIMAL(19, 0)) * 0.01"
    with_bounds = positives.selectExpr(
        "anchor_id",
        "vec_id",
        "score",
        f"bigint(ceil({one_percent_expr} * {mining.low_percent})) AS lower",
        f"bigint(floor({one_percent_expr} * {mining.high_percent})) AS upper",
    ).filter("lower <= upper")
    return aggregate(
        with_bounds,
        ["anchor_id"],
        "collect_list(struct(vec_id, score, lower, upper)) AS windows",
    )


def _merge_suffixes(
    windows: DataFrame, candidates: DataFrame, num_negatives: int
) -> DataFrame:
    """Select each window's top negatives from its own and lower slots, which are in score order."""
    sorted_expr = (
        "sort_array(collect_list(struct(slot, -rank AS place, vec_id, score)), false)"
    )
    slots = aggregate(candidates, ["anchor_id"], f"{sorted_expr} AS kept")
    suffix_expr = "filter(kept, negative -> negative.slot <= positive.upper)"
    return (
        windows.join(slots, "anchor_id")
        .selectExpr("anchor_id", "kept", "explode(windows) AS positive")
        .selectExpr(
            "*",
            f"posexplode(slice({suffix_expr}, 1, {num_negatives})) AS (place, negative)",
        )
        .filter("negative.score >= positive.lower")
        .selectExpr(
            "anchor_id",
            "positive.vec_id AS positive_id",
            "place + 1 AS rank",
            "negative.vec_id AS negative_id",
            "positive.score AS positive_score",
            "negative.score AS negative_score",
        )
    )


class _Quantised(NamedTuple):
    """Integer-valued vectors with their ids, norms and encoded labels."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    labels: np.ndarray

    def only(self, indexer: slice | np.ndarray) -> "_Quantised":
        """Select vectors by slice, index array or boolean mask."""
        return self._make(column[indexer] for column in self)


def _top_positives(
    mining: MiningConfig, anchors: Vectors, rows: Vectors
) -> Iterator[dict]:
    """Yield each anchor's top positives within a tile.

    Both sides are sorted by label, so an anchor batch is scored only against its own label range.
    """
    left, right = (
        side.only(np.argsort(side.labels, kind="stable"))
        for side in _quantise(anchors, rows, mining.scale)
    )
    left = left.only(left.labels >= 0)
    for batch_slice in query_batch_slices(len(left.ids), len(right.ids)):
        batch = left.only(batch_slice)
        candidates = right.only(
            slice(*np.searchsorted(right.labels, batch.labels[[0, -1]] + [0, 1]))
        )
        scores = _compute_scores(batch, candidates)
        scores[
            (batch.labels[:, None] != candidates.labels)
            | (batch.ids[:, None] == candidates.ids)
        ] = _NO_SCORE
        kth = -min(mining.positives, len(candidates.ids))
        thresholds = np.maximum(np.partition(scores, kth)[:, [kth]], _NO_SCORE + 1)
        anchor, row = _nonzero_indices(scores >= thresholds)
        top_k = smallest_k_indices_per_group(
            anchor, -scores[anchor, row], mining.positives
        )
        anchor, row = anchor[top_k], row[top_k]
        yield {
            "anchor_id": batch.ids[anchor],
            "vec_id": candidates.ids[row],
            "score": scores[anchor, row],
        }


def _top_negatives_per_slot(
    mining: MiningConfig, anchors: Vectors, rows: Vectors
) -> Iterator[dict]:
    """Yield the top negatives for each anchor and slot within a tile.

    A slot is identified by its upper bound and extends down to the next slot's upper bound.
    """
    upper_bounds = np.full((len(anchors.ids), mining.positives), _NO_SCORE)
    for anchor_bounds, slots in zip(
        upper_bounds, anchors.table["slots"].to_pylist(), strict=True
    ):
        anchor_bounds[: len(slots)] = slots
    min_scores = anchors.table["lowest"].to_numpy()

    left, right = _quantise(anchors, rows, mining.scale)
    for batch_slice in query_batch_slices(len(left.ids), len(right.ids)):
        scores = _compute_scores(left.only(batch_slice), right)
        in_range = (scores <= upper_bounds[batch_slice, :1]) & (
            scores >= min_scores[batch_slice, None]
        )
        anchor, row = _nonzero_indices(
            in_range & (left.labels[batch_slice, None] != right.labels)
        )
        score = scores[anchor, row]
        anchor = anchor + batch_slice.start
        slot = (upper_bounds[anchor, 1:] >= score[:, None]).sum(axis=1)
        top_k = smallest_k_indices_per_group(
            anchor * mining.positives + slot, -score, mining.negatives
        )
        yield {
            "anchor_id": anchors.ids[anchor[top_k]],
            "vec_id": rows.ids[row[top_k]],
            "score": score[top_k],
            "slot": upper_bounds[anchor[top_k], slot[top_k]],
        }


def _quantise(anchors: Vectors, rows: Vectors, scale: int) -> Iterator[_Quantised]:
    """Quantise both sides of a tile. Anchor labels missing from ``rows`` are encoded as -1."""
    row_labels = rows.table["label"].unique()
    limit = _MAX_COMPONENT / scale
    for side in (anchors, rows):
        values = np.floor(side.values.clip(-limit, limit) * scale)
        labels = pc.index_in(side.table["label"], row_labels).fill_null(-1).to_numpy()
        yield _Quantised(side.ids, values, np.linalg.norm(values, axis=1), labels)


def _compute_scores(anchors: _Quantised, rows: _Quantised) -> np.ndarray:
    """Compute exact inner products, falling back to Python integers for large values.

    No partial sum exceeds the product of the norms, so float64 is exact when that product is below
    ``_FLOAT64_EXACT_LIMIT``.
    """
    products = anchors.values @ rows.values.T
    if anchors.norms.max() * rows.norms.max() < _FLOAT64_EXACT_LIMIT:
        return products.astype(np.int64)
    is_exact = np.outer(anchors.norms, rows.norms) < _FLOAT64_EXACT_LIMIT
    scores = (products * is_exact).astype(np.int64)
    for anchor, row in np.argwhere(~is_exact):
        score = sum(
            map(mul, map(int, anchors.values[anchor]), map(int, rows.values[row]))
        )
        scores[anchor, row] = score if abs(score) < 2**63 else _NO_SCORE
    return scores


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero(mask)`` via the flattened matrix, which is many times faster."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])
