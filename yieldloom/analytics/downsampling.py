"""Error-bounded downsampling of rate histories for charts."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from yieldloom.frames import aggregate, get_shuffle_partitions
from yieldloom.functions.clock import hour_start
from yieldloom.operators.history import MARKET_KEY, select_market_series

# Small enough for the search arrays to fit in the CPU cache, large enough to amortise each step.
_MARKETS_PER_BATCH = 256

_INITIAL_WINDOW_WIDTH = 32
_MAX_CELLS_PER_SCAN = 1 << 20

# Prevents floating-point rounding from pushing the error just above the tolerance.
_SAFETY_FACTOR = 1 - 1e-9

# Pickle this module by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def downsample_rates(history: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Downsample each market's borrow rates with linear interpolation error within ``tolerance``.

    Keeps at most twice the optimal number of points. A market's series has at most one point per
    timeline hour, so it is collected into a single array.
    """
    points = select_market_series(
        history, "borrow_rate_f", where="borrow_rate_f IS NOT NULL"
    )
    series = aggregate(
        points.repartition(get_shuffle_partitions(history.sparkSession), *MARKET_KEY),
        MARKET_KEY,
        "sort_array(collect_list(struct(hour_number, borrow_rate_f))) AS points",
    )
    return (
        series.mapInArrow(
            partial(_downsample_partition, tolerance * _SAFETY_FACTOR), series.schema
        )
        .selectExpr(*MARKET_KEY, "inline(points)")
        .selectExpr(
            *MARKET_KEY, f"{hour_start('hour_number')} AS hour", "borrow_rate_f"
        )
    )


def _downsample_partition(
    tolerance: float, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        for offset in range(0, chunk.num_rows, _MARKETS_PER_BATCH):
            batch = chunk.slice(offset, _MARKETS_PER_BATCH)
            series = batch["points"]
            points = series.flatten()
            ends = np.cumsum(series.value_lengths().to_numpy())
            x, y = (column.to_numpy() for column in points.flatten())
            mask = fewest_points(x, y, ends, tolerance)
            offsets = pa.array(np.append(0, np.cumsum(mask)[ends - 1]), pa.int32())
            downsampled = pa.ListArray.from_arrays(
                offsets, points.filter(mask), type=series.type
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], downsampled], schema=chunk.schema
            )


def fewest_points(
    x: np.ndarray, y: np.ndarray, ends: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep from concatenated series with exclusive end offsets ``ends``.

    Searches for a shortest path over all admissible segments (Imai and Iri, 1986): each point scans
    an expanding lookback window for the reachable predecessor with the shortest path.

    In a flat region, every point would scan the entire region. To avoid this, a predecessor is
    accepted early if no visible point has a path at least two segments shorter, and is also
    assigned to the later points it reaches. This adds at most one segment per optimal segment.
    """
    starts = np.append(0, ends[:-1])
    predecessors = np.full(len(x), -1)
    path_lengths = np.zeros(len(x), np.int64)
    predecessors[starts] = starts
    lower_bounds = np.zeros(len(ends), np.int64)

    def find_predecessors(series: np.ndarray, position: int, width: int) -> np.ndarray:
        """Find predecessors within ``width`` points and return the series needing a wider scan."""
        targets = starts[series] + position
        points = targets[:, None] - np.arange(1, min(width, position) + 1)
        reachable, cone_open = _cones(x, y, targets, points, tolerance)
        # A line that passes near the target can be shifted onto it, at twice the error.
        _, visible = _cones(x, y, targets, points, 2 * tolerance)
        lengths = path_lengths[points]
        scan_complete = ~visible[:, -1] | (width >= position)
        min_lengths = np.where(visible, lengths, len(x)).min(axis=1)
        lower_bounds[series[scan_complete]] = min_lengths[scan_complete]

        best = targets - 1 - np.where(reachable, lengths, len(x)).argmin(axis=1)
        predecessors[targets], path_lengths[targets] = best, path_lengths[best] + 1
        accepted = (path_lengths[best] <= lower_bounds[series] + 1) & (
            width > _INITIAL_WINDOW_WIDTH
        )
        if accepted.any():
            propagate_forward(best[accepted], ends[series[accepted]], 2 * width)
        return series[cone_open[:, -1] & ~accepted & (width < position)]

    def propagate_forward(
        origins: np.ndarray, series_ends: np.ndarray, width: int
    ) -> None:
        points = np.minimum(
            origins[:, None] + np.arange(1, width + 1), series_ends[:, None] - 1
        )
        reachable, _ = _cones(x, y, origins, points, tolerance)
        row, column = np.nonzero(reachable & (predecessors[points] < 0))
        predecessors[points[row, column]] = origins[row]
        path_lengths[points[row, column]] = path_lengths[origins[row]] + 1

    for position in range(1, int((ends - starts).max())):
        pending = np.flatnonzero(
            predecessors[np.minimum(starts + position, ends - 1)] < 0
        )
        width = _INITIAL_WINDOW_WIDTH
        while len(pending):
            batch_size = max(1, _MAX_CELLS_PER_SCAN // width)
            batches = np.split(pending, range(batch_size, len(pending), batch_size))
            pending = np.concatenate(
                [find_predecessors(batch, position, width) for batch in batches]
            )
            width *= 4

    mask = np.zeros(len(x), bool)
    current = ends - 1
    while len(current):
        mask[current] = True
        current = predecessors[current][predecessors[current] != current]
    return mask


def _cones(
    x: np.ndarray,
    y: np.ndarray,
    apexes: np.ndarray,
    points: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over each apex's row of points: whether the segment to a point is within
    ``tolerance`` of all points so far, and whether any line through the apex still is.
    """
    distance = np.abs(x[points] - x[apexes, None])
    slope = (y[points] - y[apexes, None]) / distance
    margin = tolerance / distance
    low = np.maximum.accumulate(slope - margin, axis=1)
    high = np.minimum.accumulate(slope + margin, axis=1)
    return (low <= slope) & (slope <= high), low <= high
