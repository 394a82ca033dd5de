"""Tests that downsampling rate histories minimizes the point count within the error tolerance."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from yieldloom.analytics import downsampling
from yieldloom.analytics.downsampling import fewest_points
from yieldloom.plans.markets import chart_downsampling
from yieldloom.plans.sql import statement

# Irrational, so no interpolation error in the generated series equals the tolerance exactly.
TOLERANCE = 2**0.5

series = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 6)), min_size=1, max_size=14
)


def brute_force_min_points(x, y):
    min_points = [1]
    for end in range(1, len(x)):
        valid_starts = [
            start
            for start in range(end)
            if max_interpolation_error(x[start : end + 1], y[start : end + 1], [0, -1])
            <= TOLERANCE
        ]
        min_points.append(1 + min(min_points[start] for start in valid_starts))
    return min_points[-1]


def max_interpolation_error(x, y, selected):
    return np.abs(np.interp(x, x[selected], y[selected]) - y).max()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(series, min_size=1, max_size=4))
def test_selects_fewest_points_within_tolerance(markets):
    xs = [np.cumsum([step for step, _ in points]) for points in markets]
    ys = [np.array([value for _, value in points], float) for points in markets]
    end_offsets = np.cumsum([len(x) for x in xs])
    combined_mask = fewest_points(
        np.concatenate(xs), np.concatenate(ys), end_offsets, TOLERANCE
    )
    for x, y, mask in zip(
        xs, ys, np.split(combined_mask, end_offsets[:-1]), strict=True
    ):
        assert mask[0] and mask[-1]
        assert max_interpolation_error(x, y, mask) <= TOLERANCE
        assert mask.sum() == brute_force_min_points(x, y)


@pytest.mark.parametrize("noise", [0.1, 0.6, 1.2])
def test_long_stable_series_keep_at_most_twice_the_minimum_points(noise):
    rng, x = np.random.default_rng(5), np.arange(400)
    y = 4 * np.sin(x / 70) + rng.uniform(-noise, noise, len(x)) + 9 * (x == 250)
    mask = fewest_points(x, y, np.array([len(x)]), TOLERANCE)
    assert mask[0] and mask[-1] and max_interpolation_error(x, y, mask) <= TOLERANCE
    assert mask.sum() <= 2 * brute_force_min_points(x, y)


@pytest.mark.parametrize(("noise", "spike"), [(0, 0), (0.3, 0), (0.3, 9)])
def test_stable_five_year_series_is_downsampled_in_linear_time(
    monkeypatch, noise, spike
):
    x = np.arange(5 * 8_760)
    y = np.random.default_rng(6).uniform(-noise, noise, len(x)) + spike * (x == 20_000)
    original_cones = downsampling._cones
    point_counts = []

    def spy_on_cones(x, y, apexes, points, tolerance):
        point_counts.append(points.size)
        return original_cones(x, y, apexes, points, tolerance)

    monkeypatch.setattr(downsampling, "_cones", spy_on_cones)
    mask = fewest_points(x, y, np.array([len(x)]), TOLERANCE)
    assert max_interpolation_error(x, y, mask) <= TOLERANCE and mask.sum() <= (
        10 if spike else 4
    )
    assert sum(point_counts) < 100 * len(x)


def test_every_market_is_downsampled_within_half_a_percentage_point(
    spark, data_dir, database
):
    downsampled_rates = {
        row[:3]: row[3] for row in chart_downsampling(spark, data_dir).collect()
    }
    markets = database.sql(f"""
        SELECT protocol, market_id, list(hour ORDER BY hour), list(borrow_rate_f ORDER BY hour)
        FROM ({statement("market_history")}) WHERE borrow_rate_f IS NOT NULL
        GROUP BY ALL""").fetchall()
    for protocol, market, hours, rates in markets:
        x = np.array(hours, "datetime64[h]").astype(int)
        y = np.array(rates)
        values = np.array(
            [downsampled_rates.pop((protocol, market, hour), np.nan) for hour in hours]
        )
        mask = ~np.isnan(values)
        assert mask[0] and mask[-1] and np.allclose(values[mask], y[mask], rtol=1e-12)
        assert max_interpolation_error(x, y, mask) <= 0.005
    assert not downsampled_rates
