"""Approximate nearest neighbour search using a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots in a similar order by distance. Each vector is represented by
its nearest pivots, nearest first, and added to each pivot's posting list with that pivot's rank. A
query reads the posting lists of its nearest pivots, ranks the rows by Spearman's footrule between
the two permutations, and computes exact distances only for the top candidates.

The inverted index is partitioned by row, not by pivot: each shard holds part of every posting list.
This avoids skew even when a pivot is near a third of the corpus, and lets a row's footrule be
computed in the task that holds its vector.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.llm.arrays import to_binary_array, from_binary_array
from yieldloom.llm.vectors import (
    TileSize,
    Vectors,
    as_matrix,
    filter_finite_vectors,
    top_k_per_group,
    compare_in_tiles,
    query_batch_slices,
)
from yieldloom.sources.scratch import stage

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_PIVOT_TYPE = "<u2"
_MIN_RERANKED_PER_NEIGHBOUR = 10


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``rows``, each stored with the ids of its ``posted`` nearest ``pivots``.

    Inputs need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id
    or vector is null, or its vector is empty, all zeros, or has a null or non-finite component.
    Vectors of different dimensions are never neighbours. Duplicate ids resolve to the minimum
    vector. Searching an empty index, or with no queries, returns no rows.
    """

    pivots: list[list[float]]
    posted: int
    rows: DataFrame

    @classmethod
    def build(
        cls, rows: DataFrame, pivots: int = 1024, posted: int = 128
    ) -> "PermutationIndex":
        """Index all rows, sampling at most ``pivots`` distinct vectors to use as pivots."""
        if not 0 < posted <= pivots <= np.iinfo(np.int16).max:
            raise ValueError(
                "a vector is posted under at least one of at most 32,767 pivots"
            )
        vectors_df = _filter_valid_vectors(rows)
        sampled_pivots = _sample_pivots(vectors_df, pivots)
        posted = min(posted, len(sampled_pivots))
        return cls(
            sampled_pivots,
            posted,
            stage(_with_permutations(vectors_df, sampled_pivots, posted)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PermutationIndex":
        """Load an index written by :meth:`save`."""
        pivots, posted = spark.read.parquet(f"{path}/pivots").first()
        return cls(pivots, posted, spark.read.parquet(f"{path}/rows"))

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        metadata = pa.table({"pivots": [self.pivots], "posted": [self.posted]})
        self.rows.write.parquet(f"{path}/rows")
        self.rows.sparkSession.createDataFrame(metadata).write.parquet(f"{path}/pivots")

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        reranked: float = 0.2,
        size: TileSize = TileSize(),
        widen: bool = False,
    ) -> DataFrame:
        """Return ``k`` approximate nearest neighbours per query: ``query_id, rank, vec_id, score``.

        The score is the exact Euclidean distance, with ties broken by the smaller id. Self-matches
        are excluded. Each shard reranks the top ``reranked`` fraction of its rows by footrule, and
        at least ten per neighbour, so recall does not drop as the index grows. With a fraction of
        1 the search is exact.

        With ``widen``, a query's candidate count keeps doubling while any neighbour ranks in the
        bottom half of its candidates. This helps in dense clusters that the pivots separate poorly.
        """
        queries_df = _with_permutations(
            _filter_valid_vectors(queries), self.pivots, self.posted
        )
        search_fn = partial(_search_shard, len(self.pivots), k, reranked, widen)
        return _rank_neighbours(
            compare_in_tiles(
                stage(queries_df), self.rows, search_fn, _NEIGHBOUR_SCHEMA, size
            ),
            k,
        )


def exact_neighbours(
    queries: DataFrame, rows: DataFrame, k: int = 10, size: TileSize = TileSize()
) -> DataFrame:
    """Compute the ground truth for :meth:`PermutationIndex.search` by brute force."""
    neighbours_df = compare_in_tiles(
        _filter_valid_vectors(queries),
        _filter_valid_vectors(rows),
        partial(_scan_shard, k),
        _NEIGHBOUR_SCHEMA,
        size,
    )
    return _rank_neighbours(neighbours_df, k)


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if ``exact_df`` is empty."""
    flagged_df = retrieved_df.selectExpr("query_id", "vec_id", "true AS found")
    joined_df = exact_df.join(flagged_df, ["query_id", "vec_id"], "left")
    return joined_df.selectExpr(
        "coalesce(try_divide(count(found), count(*)), 1)"
    ).first()[0]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return filter_finite_vectors(rows).filter("exists(embedding, x -> x != 0)")


def _sample_pivots(vectors_df: DataFrame, pivots: int) -> list[list[float]]:
    """Sample distinct vectors by hash, falling back to the origin if there are none."""
    bucket = F.pmod(
        F.xxhash64("vec_id", "embedding"), F.lit(max(vectors_df.count(), 1))
    )
    sampled_df = vectors_df.filter(bucket < 2 * pivots).select("embedding").distinct()
    pivots_df = sampled_df.orderBy(F.xxhash64("embedding"), "embedding").limit(pivots)
    return pivots_df.toArrow()["embedding"].to_pylist() or [[0.0]]


def _with_permutations(
    vectors_df: DataFrame, pivots: list[list[float]], posted: int
) -> DataFrame:
    def add_permutations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = np.empty((len(batch), posted), _PIVOT_TYPE)
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                vectors = as_matrix(batch["embedding"].filter(dims == dim))
                nearest[dims == dim] = _nearest_pivots(vectors, pivots, posted)
            packed = to_binary_array(
                nearest.ravel(), np.arange(len(batch) + 1) * posted
            )
            yield batch.append_column("permutation", packed)

    return vectors_df.mapInArrow(
        add_permutations, f"{vectors_df.schema.toDDL()}, permutation binary"
    )


def _nearest_pivots(
    vectors: np.ndarray, pivots: list[list[float]], posted: int
) -> np.ndarray:
    """Return the ids of each vector's ``posted`` nearest pivots, nearest first.

    Any point is a valid pivot, so pivots of a different dimension are truncated or tiled to fit.
    """
    pivot_matrix = np.stack([np.resize(pivot, vectors.shape[1]) for pivot in pivots])
    centre = np.median(pivot_matrix, axis=0)
    pivot_matrix = pivot_matrix - centre
    squared_norms = np.square(pivot_matrix).sum(axis=1)
    nearest = np.empty((len(vectors), posted), _PIVOT_TYPE)
    for batch in query_batch_slices(len(vectors), len(pivot_matrix)):
        nearest[batch] = np.argsort(
            squared_norms - 2 * (vectors[batch] - centre) @ pivot_matrix.T
        )[:, :posted]
    return nearest


class _Neighbours(NamedTuple):
    places: np.ndarray
    distances: np.ndarray


class _InvertedIndex:
    """Per-pivot posting lists for one shard.

    Each posting holds a row index and a height: the pivot's rank from the end of that row's
    permutation.
    """

    def __init__(self, permutations: np.ndarray, pivots: int):
        self._size, self._posted = permutations.shape
        rows, positions = np.divmod(
            np.argsort(permutations, None, "stable"), self._posted
        )
        self._lengths = np.bincount(permutations.ravel(), minlength=pivots)
        end_offsets = self._lengths.cumsum()
        self._rows = np.split(rows, end_offsets)
        self._heights = np.split(
            (self._posted - positions).astype(np.int32), end_offsets
        )

    def footrules(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to ``permutation``.

        A missing pivot is ranked one past the end of the permutation. Disjoint permutations have
        the maximum distance, and each shared pivot subtracts twice the smaller of its two heights.
        """
        pivot_ids = permutation.tolist()
        rows = np.concatenate([self._rows[pivot] for pivot in pivot_ids])
        heights = np.concatenate([self._heights[pivot] for pivot in pivot_ids])
        query_heights = np.arange(self._posted, 0, -1, dtype=np.int32).repeat(
            self._lengths[permutation]
        )
        overlap = np.zeros(self._size, np.int32)
        np.add.at(overlap, rows, np.minimum(query_heights, heights, out=query_heights))
        return self._posted * (self._posted + 1) - 2 * overlap.astype(np.int64)


def _search_shard(
    pivots: int, k: int, reranked: float, widen: bool, queries: Vectors, rows: Vectors
) -> Iterator[dict]:
    index = _InvertedIndex(_decode_permutations(rows), pivots)
    min_candidates = max(
        math.ceil(reranked * len(rows.ids)), _MIN_RERANKED_PER_NEIGHBOUR * k
    )

    def search(own: int, vector: np.ndarray, permutation: np.ndarray) -> _Neighbours:
        footrules = index.footrules(permutation)
        n_candidates = min_candidates
        while True:
            neighbours = _find_nearest(
                own, vector, rows, _smallest_k_indices(footrules, n_candidates), k
            )
            worst_rank = np.count_nonzero(
                footrules <= footrules[neighbours.places].max(initial=0)
            )
            if not widen or n_candidates >= min(2 * worst_rank, len(rows.ids)):
                return neighbours
            n_candidates *= 2

    results = map(search, queries.ids, queries.values, _decode_permutations(queries))
    yield _as_columns(queries, rows, results)


def _scan_shard(k: int, queries: Vectors, rows: Vectors) -> Iterator[dict]:
    scan = partial(_find_nearest, rows=rows, candidates=np.arange(len(rows.ids)), k=k)
    yield _as_columns(queries, rows, map(scan, queries.ids, queries.values))


def _decode_permutations(vectors: Vectors) -> np.ndarray:
    pivot_ids, _ = from_binary_array(
        vectors.table["permutation"].combine_chunks(), _PIVOT_TYPE
    )
    return pivot_ids.reshape(len(vectors.ids), -1)


def _find_nearest(
    own: int, vector: np.ndarray, rows: Vectors, candidates: np.ndarray, k: int
) -> _Neighbours:
    """Return the ``k`` candidates nearest to ``vector``, excluding the query id ``own``.

    ``candidates`` must be ascending indices into ``rows``.
    """
    indices = candidates[rows.ids[candidates] != own]
    differences = rows.values.take(indices, axis=0)
    differences -= vector
    distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
    nearest = _smallest_k_indices(distances, k)
    return _Neighbours(indices[nearest], distances[nearest])


def _as_columns(
    queries: Vectors, rows: Vectors, neighbours: Iterable[_Neighbours]
) -> dict:
    indices, distances = zip(*neighbours, strict=True)
    return {
        "query_id": queries.ids.repeat(list(map(len, indices))),
        "vec_id": rows.ids[np.concatenate(indices)],
        "score": np.concatenate(distances),
    }


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lower index."""
    if k >= len(values):
        return np.arange(len(values))
    cutoff = np.partition(values, k)[k]
    mask = values < cutoff
    mask[np.flatnonzero(values == cutoff)[: k - np.count_nonzero(mask)]] = True
    return np.flatnonzero(mask)


def _rank_neighbours(neighbours_df: DataFrame, k: int) -> DataFrame:
    ranked_df = top_k_per_group(
        neighbours_df, ["query_id"], [F.asc("score"), F.asc("vec_id")], k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
