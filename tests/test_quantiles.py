import numpy as np
import pandas as pd
import pytest

from staycast.operators.quantiles import exact_quantiles
from staycast.plans.exploration import approx_quartiles
from tests.support import run_sql_definition

SHARES = [0, 0.25, 0.5, 0.75, 1]


def make_test_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "one": np.array([4.0]),
        "four": np.array([1.0, 2, 3, 10]),
        "constant": np.full(900, 0.1),
        "two_values": np.repeat([1.0, 9.0], 2000),
        "hot_value": np.append(np.zeros(2000), rng.normal(size=4000)),
        "heavy_tails": rng.standard_cauchy(5001),
        "all_magnitudes": rng.choice([-1, 1], 3001)
        * np.exp(rng.uniform(-740, 700, 3001)),
        "last_bits": np.append(
            1 + rng.integers(0, 900, 2000) * 2.0**-52, 1 + 10.0 ** -np.arange(2, 13)
        ),
    }


def test_exact_quantiles_match_numpy(spark):
    distributions = make_test_distributions()
    samples = pd.concat(
        pd.DataFrame({"name": name, "value": values})
        for name, values in distributions.items()
    )
    expressions = {
        name: f"IF(name = '{name}', value, NULL)" for name in [*distributions, "absent"]
    }
    quantiles = exact_quantiles(
        spark.createDataFrame(samples).repartition(5), expressions, SHARES
    )
    assert (quantiles["absent"].count, set(quantiles["absent"].values)) == (0, {None})
    for name, values in distributions.items():
        assert quantiles[name].count == len(values)
        assert quantiles[name].values == pytest.approx(
            np.quantile(values, SHARES), rel=1e-15, abs=0
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    inputs = run_sql_definition("account_inputs", folder).to_pandas()
    estimates = approx_quartiles(spark, folder).collect()
    assert len(estimates) == 18
    for row in estimates:
        values = np.sort(inputs[inputs.label == row.label][row.column_name].dropna())
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert row.n_values == len(values)
        assert (
            np.abs(ranks - len(values) * row.percent / 100).min()
            <= 0.001 * len(values) + 1
        )
