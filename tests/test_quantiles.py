"""Tests that exact quantiles match NumPy on numerically difficult distributions."""

import numpy as np
import pyarrow as pa

from tillcast.operators.quantiles import exact_medians, exact_quantiles

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]


def test_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng, n = np.random.default_rng(0), 5002
    columns = {
        "smooth": rng.normal(size=n),
        "huge": 1e15 + rng.integers(0, 10**6, n).astype(float),
        "tiny": rng.normal(size=n) * 1e-200,
        "wide": np.exp(rng.normal(scale=100, size=n)) * rng.choice([-1, 1], n),
        "adjacent": 1 + rng.integers(0, 4, n) * np.finfo(float).eps,
        "two_values": np.arange(n) % 2,
        "constant": np.full(n, 0.1),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    actual = exact_quantiles(df, {name: name for name in columns}, PROBABILITIES)
    for name, values in columns.items():
        expected = np.quantile(values, PROBABILITIES)
        np.testing.assert_allclose(actual[name], expected, rtol=1e-12, err_msg=name)


def test_medians_ignore_null_and_non_finite_values(spark):
    values = [1.0, None, float("nan"), float("inf"), float("-inf"), 2.0]
    df = spark.createDataFrame(pa.table({"x": values}))
    medians = exact_medians(df, {"some": "x", "none": "IF(x = 3, x, NULL)"})
    assert medians == {"some": 1.5, "none": None}
