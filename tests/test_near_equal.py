"""Near-equal measurements against comparing all samples with each other."""

import os

import numpy as np
import pytest

from cellar.columns import FEATURES
from cellar.operators.box_join import near_pairs
from cellar.operators.prepare import current_samples, finite_condition
from cellar.plans.near_equal import near_equal_measurements
from cellar.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("tolerance", [0.1, 0.8])
def test_equals_comparing_all_samples(spark, data_root, folder, tolerance):
    tables = os.path.join(data_root, folder)
    samples = current_samples(read_table(spark, tables, "wine_samples"), FEATURES).where(finite_condition(FEATURES)).toPandas()
    ids, x = samples["sample_id"].to_numpy(), samples[FEATURES].to_numpy(dtype=float)
    most = tolerance * x.std(axis=0, ddof=1)
    expected = {}
    for i, own in enumerate(x):
        near = (np.abs(x - own) <= most).all(axis=1)
        near[i] = False
        if near.any():
            equal = near & (x == own).all(axis=1)
            expected[int(ids[i])] = (int(equal.sum()), int((near & ~equal).sum()), int(ids[near].min()))
    found = near_equal_measurements(spark, tables, tolerance).collect()
    assert {r["sample_id"]: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(expected)


def test_crowded_cells_are_divided(spark):
    """Points on a line that are made up for the test, dense in one place."""
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.uniform(0, 100, 300), rng.uniform(50, 52, 300)])
    points = spark.createDataFrame([(i, [float(v), 7.0]) for i, v in enumerate(x)], "id long, x array<double>")
    near = np.abs(x[:, None] - x[None]) <= 0.05
    np.fill_diagonal(near, False)
    expected = sorted(zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True))
    assert sorted(map(tuple, near_pairs(points, [0.05, 0.0], most_points=4).collect())) == expected


def test_points_are_shuffled_once_for_both_sides(spark, capsys):
    """The copies of a point in the cells around it are what large tables cost."""
    points = spark.createDataFrame([(i, [float(i), 7.0]) for i in range(50)], "id long, x array<double>")
    pairs = near_pairs(points, [1.0, 0.0])
    assert len(pairs.collect()) == 98
    pairs.explain()
    assert "ReusedExchange" in capsys.readouterr().out
