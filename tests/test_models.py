"""Tests for the fitted models using brute-force search, synthetic patterns and held-out hours."""

import numpy as np
import pytest

from tests.building import HISTORY, at, make_dataframe, make_store
from tests.comparing import assert_rows_equal
from yieldloom.models.anomalies import find_anomalies
from yieldloom.models.forecast import backtest_forecast
from yieldloom.models.rate_curve import KINKS, fit_rate_curves
from yieldloom.models.segments import FEATURE_COLUMNS, assign_segments, segment_markets
from yieldloom.models.stress import backtest_stress
from yieldloom.plans import inputs
from yieldloom.plans.sql import statement
from yieldloom.sources.scratch import stage


@pytest.fixture(scope="module")
def sample_history(spark, data_dir):
    return stage(inputs.load_market_history(spark, data_dir))


@pytest.fixture
def store(spark, tmp_path):
    return make_store(spark, tmp_path)


def market(name, **series):
    """Build consecutive hourly history rows for one market from a sequence of values per column."""
    return [
        {"protocol": "silo", "market_id": str(name), "hour": at(hour)}
        | dict(zip(series, values))
        for hour, values in enumerate(zip(*series.values(), strict=True))
    ]


def generate_random_walk(rng, mean, noise_std, hours=300):
    values = [mean]
    for _ in range(hours - 1):
        values.append(mean + 0.9 * (values[-1] - mean) + rng.normal(0, noise_std))
    return np.maximum(values, 0)


def assert_optimal_curve_fits(history_df):
    points_pdf = history_df.where(
        "borrow_rate_f IS NOT NULL AND utilization BETWEEN 0 AND 1"
    ).toPandas()
    groups = {
        k: g for k, g in points_pdf.groupby(["protocol", "market_id"]) if len(g) >= 48
    }
    fits = fit_rate_curves(history_df).collect()
    assert {fit[:2]: fit.points for fit in fits} == {
        key: len(g) for key, g in groups.items()
    }
    for fit in fits:
        utilization, rate = (
            groups[fit[:2]][["utilization", "borrow_rate_f"]].to_numpy().T
        )
        design_matrices = {
            kink: np.c_[
                np.ones(len(utilization)),
                np.minimum(utilization, kink),
                np.maximum(utilization - kink, 0),
            ]
            for kink in KINKS
        }
        min_rmse = min(
            np.std(x @ np.linalg.lstsq(x, rate)[0] - rate)
            for x in design_matrices.values()
        )
        residuals = (
            design_matrices[fit.kink] @ [fit.base_rate, fit.slope_low, fit.slope_high]
            - rate
        )
        assert fit.rmse == pytest.approx(np.sqrt(np.mean(residuals**2)), abs=1e-9)
        assert fit.rmse <= min_rmse * 1.0001 + 1e-7


def test_curve_fits_are_optimal_on_sample_history(sample_history):
    assert_optimal_curve_fits(sample_history)


def test_curve_fits_handle_underdetermined_inputs(spark):
    rng = np.random.default_rng(1)
    samples = rng.random(60)
    utilization_cases = {
        "constant": np.full(60, 0.7),
        "two values": rng.choice([0.3, 0.97], 60),
        "all low": samples / 3,
        "all high": 0.96 + samples / 30,
        "narrow": 0.8 + samples / 1e6,
        "few in range": samples * 3,
    }
    rows = market(
        "exact", utilization=samples, borrow_rate_f=np.maximum(samples - 0.8, 0) + 0.01
    )
    for name, utilization in utilization_cases.items():
        rows += market(
            name,
            utilization=utilization,
            borrow_rate_f=samples / 10 + rng.random(60) / 100,
        )
    assert_optimal_curve_fits(make_dataframe(spark, HISTORY, rows))


def test_forecast_beats_naive_baseline_without_data_leakage(spark, store):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(30):
        spikes = np.where(rng.random(300) < 0.02, 5, 1)
        rows += market(
            i, borrow_rate_f=generate_random_walk(rng, 0.03 + i / 200, 0.004) * spikes
        )
    predictions_df = backtest_forecast(store, make_dataframe(spark, HISTORY, rows))
    errors = store.read_undeclared("forecast_errors").first()
    assert errors.examples == 30 * 48 and errors.model_mae < 0.85 * errors.no_change_mae

    altered_rows = [
        row | {"borrow_rate_f": 9.0} if row["hour"] > at(230) else row for row in rows
    ]
    unaltered_filter = f"hour <= TIMESTAMP_NTZ '{at(230)}'"
    assert_rows_equal(
        backtest_forecast(store, make_dataframe(spark, HISTORY, altered_rows))
        .where(unaltered_filter)
        .drop("actual_rate"),
        predictions_df.where(unaltered_filter).drop("actual_rate").collect(),
    )


def test_forecast_without_training_data_predicts_no_change(spark, store):
    rows = market("new", borrow_rate_f=[0.1, None, 0.3, *[0.2] * 24])
    assert_rows_equal(
        backtest_forecast(store, make_dataframe(spark, HISTORY, rows)).select(
            "hour", "predicted_rate"
        ),
        [(at(0), 0.1), (at(2), 0.3)],
    )


def test_forecast_covers_every_example_after_the_cutoff(
    sample_history, store, database
):
    expected = database.sql(f"""
        WITH h AS ({statement("market_history")})
        SELECT protocol, market_id, a.hour, a.borrow_rate_f, b.borrow_rate_f
        FROM h a JOIN h b USING (protocol, market_id)
        WHERE b.hour = a.hour + INTERVAL 24 HOUR AND a.borrow_rate_f + b.borrow_rate_f IS NOT NULL
          AND a.hour > (SELECT max(hour) FROM h) - INTERVAL 72 HOUR""")
    predictions_df = backtest_forecast(store, sample_history)
    assert_rows_equal(predictions_df.drop("predicted_rate"), expected.fetchall())


def test_stress_model_ranks_held_out_hours(sample_history, store, database):
    scored_rows = backtest_stress(store, sample_history).collect()
    expected = database.sql(f"""
        WITH h AS ({statement("market_history")})
        SELECT protocol, market_id, a.hour, a.utilization, bool_or(b.utilization >= 0.95)
        FROM h a JOIN h b USING (protocol, market_id)
        WHERE date_diff('hour', a.hour, b.hour) BETWEEN 1 AND 6
          AND a.utilization < 0.95 AND b.utilization IS NOT NULL
          AND a.hour > (SELECT max(hour) FROM h) - INTERVAL 72 HOUR
        GROUP BY ALL""")
    assert_rows_equal([row[:5] for row in scored_rows], expected.fetchall())

    positive_scores, negative_scores = (
        np.array([r.probability for r in scored_rows if r.stressed == label])
        for label in (1, 0)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc > 0.7 and all(0 <= row.probability <= 1 for row in scored_rows)
    assert store.read_undeclared("stress_metrics").first().roc_auc == pytest.approx(
        roc_auc, abs=0.005
    )


@pytest.mark.parametrize("hours", [10, 120])
def test_stress_model_without_positive_examples_is_constant(spark, store, hours):
    rows = market("calm", utilization=np.linspace(0.1, 0.5, hours))
    scores_df = backtest_stress(store, make_dataframe(spark, HISTORY, rows))
    (probability,) = {row.probability for row in scores_df.collect()}
    assert 0 <= probability <= 0.5


def test_segments_have_low_within_cluster_variance(sample_history, store):
    assignments_pdf = segment_markets(store, sample_history).toPandas()
    features = assignments_pdf[list(FEATURE_COLUMNS)].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            scaled_features[assignments_pdf.segment == segment].mean(axis=0)
            for segment in range(4)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments_pdf.segment).mean() >= 0.95
    assert squared_distances.min(axis=1).sum() <= 0.6 * (scaled_features**2).sum()
    assert_rows_equal(
        store.read_undeclared("segment_centres").select("segment", "markets"),
        assignments_pdf.segment.value_counts().to_dict().items(),
    )


@pytest.mark.parametrize("sizes", [[1], [1, 1, 10], [1] * 20 + [10, 100, 10**9]])
def test_few_distinct_markets_each_get_a_segment(spark, store, sizes):
    constant_columns = {"utilization": [0.1] * 24, "borrow_rate_f": [0.1] * 24}
    rows = [
        row
        for i, size in enumerate(sizes)
        for row in market(i, total_supply_f=[float(size)] * 24, **constant_columns)
    ]
    assignments = segment_markets(store, make_dataframe(spark, HISTORY, rows)).collect()
    assert len(assignments) == len(sizes)
    assert len({row.segment for row in assignments}) == len(set(sizes))


def test_segmentation_warns_on_low_explained_variance(spark):
    corners_df = spark.range(8).selectExpr(
        *(
            f"double(bit_get(id, {i})) AS {column}"
            for i, column in enumerate(FEATURE_COLUMNS)
        )
    )
    with pytest.warns(UserWarning, match="unexplained"):
        assign_segments(corners_df, segments=2)


def test_only_injected_anomalies_are_flagged(spark, store):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(10):
        rows += market(
            i,
            total_supply_f=generate_random_walk(rng, 1, 0.01) * 10**i,
            total_borrow_f=generate_random_walk(rng, 0.6, 0.01) * 10**i,
            supply_rate_f=generate_random_walk(rng, 0.03, 0.001),
            borrow_rate_f=generate_random_walk(rng, 0.06, 0.002),
        )
    rows[1000]["total_supply_f"] *= 1000
    rows[2000]["borrow_rate_f"] = 0.6
    rows[2500]["total_borrow_f"] = None

    scores_df = find_anomalies(store, make_dataframe(spark, HISTORY, rows))
    assert scores_df.count() == len(rows)
    assert_rows_equal(
        scores_df.where("suspect").selectExpr(
            "market_id", "hour", "IF(incomplete, NULL, signal)"
        ),
        [
            ("3", at(100), "supply_jump"),
            ("6", at(200), "borrow_rate_jump"),
            ("8", at(100), None),
        ],
    )


def generate_volatile_market(rng, name, hours):
    return market(
        name,
        total_supply_f=generate_random_walk(rng, 1, 0.01, hours) * 1e6,
        total_borrow_f=generate_random_walk(rng, 0.6, 0.01, hours) * 1e6,
        supply_rate_f=generate_random_walk(rng, 0.03, 0.001, hours),
        borrow_rate_f=generate_random_walk(rng, 0.05, 0.002, hours),
    )


def test_spike_is_flagged_in_market_with_short_history(spark, store):
    rows = generate_volatile_market(np.random.default_rng(8), "young", hours=18)
    rows[12]["borrow_rate_f"] = 50.0
    scores_df = find_anomalies(store, make_dataframe(spark, HISTORY, rows))
    assert_rows_equal(scores_df.where("suspect").select("hour"), [(at(12),)])


def test_anomalies_injected_into_sample_history_are_detected(
    spark, store, sample_history
):
    rng = np.random.default_rng(9)
    table = sample_history.toArrow().sort_by(
        [(name, "ascending") for name in HISTORY.key]
    )
    rows = table.drop_columns("unit_value").to_pylist()
    injected = {}
    value_columns = [
        "total_supply_f",
        "total_borrow_f",
        "supply_rate_f",
        "borrow_rate_f",
    ]
    for start in range(10, len(rows) - 10, 150):
        anomaly_type = rng.choice(["spike", "units", "frozen"])
        window = rows[start - 1 : start + (6 if anomaly_type == "frozen" else 1)]
        if window[0]["market_id"] != window[-1]["market_id"] or not all(
            window[0][name] for name in value_columns
        ):
            continue
        for row in window[1:]:
            injected[tuple(row[name] for name in HISTORY.key)] = anomaly_type
            row |= {
                "spike": {
                    "borrow_rate_f": window[0]["borrow_rate_f"] * rng.uniform(8, 30)
                    + 0.2
                },
                "units": {
                    "total_supply_f": window[0]["total_supply_f"]
                    * 10.0 ** rng.choice([-2, 2])
                },
                "frozen": {name: window[0][name] for name in value_columns},
            }[anomaly_type]

    scores_df = find_anomalies(store, make_dataframe(spark, HISTORY, rows))
    flagged_keys = set(
        map(tuple, scores_df.where("suspect").select(*HISTORY.key).collect())
    )
    for anomaly_type in set(injected.values()):
        detected = [
            key in flagged_keys
            for key, injected_type in injected.items()
            if injected_type == anomaly_type
        ]
        assert len(detected) >= 10 and np.mean(detected) >= 0.9, anomaly_type
    assert len(flagged_keys - injected.keys()) < 0.07 * len(rows)
