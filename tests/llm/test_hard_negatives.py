"""Tests for hard-negative mining against a brute-force, all-pairs reference."""

import math
import random

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.building import make_embeddings_df
from yieldloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from yieldloom.llm.queries import hard_negatives
from yieldloom.llm.statements import HARD_NEGATIVES_SQL
from yieldloom.llm.vectors import TileSize

SMALL_TILES = TileSize(queries=7, rows=40)


def brute_force_hard_negatives(rows, is_anchor, config=MiningConfig()):
    valid_vectors = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor_id in filter(is_anchor, valid_vectors):
        anchor_vector, anchor_label = valid_vectors[anchor_id]
        scored = [
            (
                sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (vector, label) in valid_vectors.items()
            if vec_id != anchor_id and len(vector) == len(anchor_vector)
        ]
        scored = sorted(
            (row for row in scored if abs(row[0]) < 2**63), key=lambda r: (-r[0], r[1])
        )
        for positive_score, positive_id, _ in [row for row in scored if row[2]][
            : config.positives
        ]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            negatives = [
                row for row in scored if not row[2] and low <= 100 * row[0] <= high
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negatives[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def test_overlapping_score_windows_share_negatives_from_lower_slots(spark):
    scores = {1: (100, 0), 2: (90, 0), 3: (101, 1), 4: (100, 1), 5: (90, 1), 6: (90, 2)}
    scores |= {7: (80, 1), 8: (79, 1), 9: (72, 1), 10: (71, 1)}
    rows = [
        (0, [1.0], 0),
        *((n, [float(score)], label) for n, (score, label) in scores.items()),
    ]
    df = make_embeddings_df(spark, rows)
    triplets_df = mine_hard_negatives(
        df.filter("vec_id = 0"), df, MiningConfig(scale=1)
    )
    expected_first = [
        (0, 1, rank, n, 100, scores[n][0]) for rank, n in enumerate([4, 5, 6, 7], 1)
    ]
    expected_second = [
        (0, 2, rank, n, 90, scores[n][0]) for rank, n in enumerate([5, 6, 7, 8, 9], 1)
    ]
    assert_rows_equal(triplets_df, expected_first + expected_second)


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(3, 7, 0, 95, scale=2), MiningConfig(1, 1, 100, 100)],
)
def test_tiling_matches_brute_force_with_ties_duplicates_and_label_skew(spark, mining):
    rng = random.Random(3)
    rows = [
        (
            n,
            (
                [rng.randint(-2, 2) / 2 for _ in range(4)]
                if n % 3
                else [1.0, 0.5, 0.0, 0.0]
            ),
            label,
        )
        for n, label in enumerate(rng.choices(range(5), [5, 1, 1, 1, 1], k=150), -20)
    ]
    df = make_embeddings_df(spark, rows)
    triplets_df = mine_hard_negatives(
        df.filter("vec_id % 10 = 0"), df, mining, SMALL_TILES
    )
    expected = list(brute_force_hard_negatives(rows, lambda n: n % 10 == 0, mining))
    assert expected
    assert_rows_equal(triplets_df, expected)


def test_finds_positives_for_labels_missing_from_most_shards(spark):
    rng = random.Random(5)
    labels = rng.choices(range(900), k=1600)
    rows = [
        (n, [rng.randint(0, 8) / 8 for _ in range(3)], label)
        for n, label in enumerate(labels)
    ]
    df = make_embeddings_df(spark, rows)
    triplets_df = mine_hard_negatives(
        df.filter("vec_id % 2 = 0"), df, size=TileSize(rows=800)
    )
    assert_rows_equal(
        triplets_df, brute_force_hard_negatives(rows, lambda n: n % 2 == 0)
    )


def test_ignores_invalid_rows_and_keeps_large_scores_exact(spark):
    large_value = 2.0**22 + 1 / 256
    rows = [
        *[
            (1, [1.0, 0.0], 0),
            (2, [1.0, 1.0], 0),
            (3, [0.9, 5.0], 1),
            (3, [0.9, 5.0], 1),
        ],
        *[
            (4, None, 1),
            (5, [1.0, None], 1),
            (6, [math.nan, 0.0], 1),
            (7, [1.0, math.inf], 1),
        ],
        *[(8, [1.0, 0.0], None), (None, [1.0, 0.0], 1), (9, [1.0, 0.0, 0.0], 1)],
        *[
            (10, [], 0),
            (11, [], 0),
            (12, [], 1),
            (13, [-1.0, 0.0], 2),
            (14, [0.0, 0.0], 0),
        ],
        *[
            (20, [large_value, large_value], 3),
            (21, [large_value, large_value + 1], 3),
            (22, [large_value, large_value - 1], 4),
        ],
        *[(23, [1e30, 0.0], 3), (24, [1e300, 1e300], 4)],
    ]
    df = make_embeddings_df(spark, rows)
    expected = list(brute_force_hard_negatives(rows, lambda _: True))
    assert any(score > 2**60 and score % 2**8 for *_, score in expected)
    assert_rows_equal(mine_hard_negatives(df, df), expected)


def test_uses_smallest_vector_for_duplicate_id(spark):
    rows = [(0, [1.0], 0), (1, [10.0], 0), (2, [10.0], 1), (2, [9.0], 1), (2, [9.0], 2)]
    df = make_embeddings_df(spark, rows)
    triplets_df = mine_hard_negatives(
        df.filter("vec_id = 0"), df, MiningConfig(scale=1)
    )
    assert_rows_equal(triplets_df, [(0, 1, 1, 2, 10, 9)])


def test_empty_input_returns_no_triplets(spark):
    empty_df = make_embeddings_df(spark, [])
    assert mine_hard_negatives(empty_df, empty_df).collect() == []


def test_rejects_window_above_positive_score():
    with pytest.raises(ValueError, match="window"):
        MiningConfig(high_percent=101)


def test_sample_matches_brute_force_without_cross_join(spark, data_dir, corpus):
    rows = corpus.sql("SELECT vec_id, embedding, label FROM embeddings").fetchall()
    triplets_df = hard_negatives(spark, data_dir)
    assert [dtype for _, dtype in triplets_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]
    assert_rows_equal(
        triplets_df, brute_force_hard_negatives(rows, lambda n: n % 100 == 0)
    )
    assert_matches_sql(triplets_df, corpus, HARD_NEGATIVES_SQL)
    assert "Cartesian" not in get_physical_plan(
        triplets_df
    ) and "NestedLoop" not in get_physical_plan(triplets_df)
