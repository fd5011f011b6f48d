"""Blend weights, skill and network scores on small rows made up for the tests."""

import itertools

import numpy as np
import pytest

from panelcast.plans.forecasts import least_error_weights, skill_by_segment
from panelcast.plans.models import network_forward, network_score


@pytest.mark.parametrize("seed", [0, 1])
def test_weights_reach_the_least_error_of_a_fine_grid(spark, seed):
    rng = np.random.default_rng(seed)
    y = rng.gamma(2, 5, 300)
    x = np.stack([y + rng.normal(2, 4, 300), y * .5 + rng.standard_cauchy(300), rng.gamma(2, 5, 300)], 1)
    cases = spark.createDataFrame([(a.tolist(), float(b), 1 / 300) for a, b in zip(x, y)], "forecasts array<double>, label double, share double")
    w, error, equal = least_error_weights(cases.cache(), 3)
    grid = [(a / 50, b / 50, (50 - a - b) / 50) for a, b in itertools.product(range(51), repeat=2) if a + b <= 50]
    least = min(np.abs(x @ np.array(g) - y).mean() for g in grid)
    assert w.min() >= 0 and abs(w.sum() - 1) < 1e-6
    assert np.isclose(np.abs(x @ w - y).mean(), error) and error <= least * 1.01
    assert np.isclose(equal, np.abs(x.mean(1) - y).mean())


def test_a_perfect_model_takes_all_weight(spark):
    cases = spark.createDataFrame([([float(i), 5.0], float(i), .1) for i in range(10)], "forecasts array<double>, label double, share double")
    w, error, _ = least_error_weights(cases, 2)
    assert w[0] > .99 and error < .05


def test_skill_per_segment(spark):
    rows = [("target1", 10.0, 9.0, 6.0, "a"), ("target1", 4.0, 4.0, 4.0, "b"), ("target1", 2.0, 5.0, 0.0, "a")]
    cases = spark.createDataFrame(rows, "target string, label double, forecast double, baseline double, team string")
    got = {(r.segment, r.value): (r.n, r.mae_forecast, r.mae_baseline, r.skill) for r in skill_by_segment(cases, {"team": "team"}).collect()}
    assert got[("team", "b")] == (1, 0.0, 0.0, None)
    assert got[("team", "a")][:3] == (2, 2.0, 3.0) and np.isclose(got[("team", "a")][3], 1 / 3)


def test_network_by_hand(spark):
    net = {"input": np.array([[0, 10, .5, 1 - 1e-5, 2], [0, 0, 0, 1 - 1e-5, 1.]]), "input_bias": np.array([1., 0]),
           "fc1": np.array([[1., 0]]), "fc1_bias": np.array([0.5]), "h1": np.array([[0.]]), "h1_bias": np.array([np.arctanh(.5)]),
           "classifier": np.array([[.1], [.2], [0], [-.1]]), "classifier_bias": np.array([0, 0, .1, 0])}
    # Input 10 scales to 1 and gives 2 * 0.5 + 1 = 2; the dense layer adds 0.5, the gate half of that again.
    assert np.allclose(network_forward(np.array([[10., np.nan]]), net), [[.375, .75, .1, -.375]])
    rows = spark.createDataFrame([(1, 10.0, None), (2, 99.0, 0.0)], "k int, a double, b double")
    for r in network_score(rows, ["a", "b"], [net, net]).collect():
        assert np.allclose([r.target1, r.target2, r.target3, r.target4], [14.0625, 56.25, 1, 14.0625])
