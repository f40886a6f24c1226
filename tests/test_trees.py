"""The forest of one region, as arrays."""

import numpy as np
import pytest

from gridcast.functions import trees


def test_a_forest_holds_the_smaller_ones():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 6))
    x[:, 5] = rng.integers(0, 2, 3000)
    load = 5 * (x[:, 0] > 0.3) + x[:, 1] + 3 * x[:, 5]
    large, small = (trees.fit_forest(x[:2000], load[:2000], n, depth, seed=7) for n, depth in ((9, 8), (4, 5)))
    part = trees.smaller_forest(large, 4, 5)
    assert np.array_equal(trees.apply_forest(part, x), trees.apply_forest(small, x))
    error = np.abs(trees.apply_forest(large, x[2000:]) - load[2000:]).mean()
    assert error < 0.3 * np.abs(load[2000:] - load[:2000].mean()).mean()


@pytest.mark.parametrize("load", [[4.1], [0.1] * 50])
def test_constant_loads_are_predicted_exactly(load):
    x = np.arange(2.0 * len(load)).reshape(-1, 2)
    found = trees.apply_forest(trees.fit_forest(x, np.array(load), 10, 3, seed=1), x)
    assert set(found) == {load[0]}
