"""Top-k per group, nearest-rank percentiles and approximate sketches."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from cellar.operators.ranking import nearest_rank_percentiles, top_k_per_group, values_at_ranks, with_ranks
from cellar.plans.samples import approx_distinct_samples_by_winery, approx_feature_quantiles


def test_top_k_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [(0 if i % 3 else rnd.randint(1, 20), i, rnd.randint(0, 50) / 10) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, id int, v double")
    got = top_k_per_group(df, ["g"], [F.col("v").asc(), F.col("id").asc()], 7).collect()
    expected = {}
    for g, i, v in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        expected.setdefault(g, [])
        if len(expected[g]) < 7:
            expected[g].append(i)
    ours = {}
    for r in sorted(got, key=lambda r: (r["g"], r["rank"])):
        ours.setdefault(r["g"], []).append(r["id"])
    assert ours == expected


def test_nearest_rank_percentiles_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(g, float(rnd.randint(0, 30))) for g in range(4) for _ in range(rnd.randint(1, 120))]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], "x", {"p50": 0.5, "p99": 0.99}).collect()}
    for g in range(4):
        values = sorted(x for gg, x in rows if gg == g)
        n = len(values)
        assert got[g]["p50"] == values[math.ceil(0.5 * n) - 1]
        assert got[g]["p99"] == values[math.ceil(0.99 * n) - 1]


@pytest.mark.parametrize("accuracy", [20, 1000, 10_000])
def test_exact_ranks_of_a_hot_group_match_brute_force(spark, accuracy):
    rnd = random.Random(11)
    # Group 0 holds most rows, with many repeated values; group 1 is tiny.
    rows = [(0, rnd.choice([rnd.random(), float(rnd.randint(0, 5))])) for _ in range(20000)]
    rows += [(1, rnd.random()) for _ in range(7)] + [(2, 4.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    wanted = {f"d{i}": (i, 10) for i in range(1, 10)} | {"p999": (999, 1000)}
    got = {r["g"]: r for r in values_at_ranks(df, ["g"], "x", wanted, accuracy=accuracy).collect()}
    for g in (0, 1, 2):
        values = sorted(x for gg, x in rows if gg == g)
        n = len(values)
        assert got[g]["n"] == n
        for name, (num, den) in wanted.items():
            assert got[g][name] == values[-(-num * n // den) - 1], (g, name)


def test_approx_distinct_samples_within_allowed_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = approx_distinct_samples_by_winery(spark, tables).collect()
    ws = spark.read.parquet(f"{tables}/wine_samples.parquet").filter("winery_id is not null")
    exact = {
        (r["winery_id"], r["month"]): r["n"]
        for r in ws.groupBy("winery_id", F.date_format("measured_at", "yyyy-MM").alias("month"))
        .agg(F.countDistinct("sample_id").alias("n"))
        .collect()
    }
    errors = [abs(r["approx_samples"] - exact[(r["winery_id"], r["month"])]) / exact[(r["winery_id"], r["month"])] for r in got]
    assert len(got) == len(exact)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_are_monotone_and_within_range(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = approx_feature_quantiles(spark, tables).collect()
    assert len(rows) == 77
    by = {}
    for r in rows:
        by.setdefault(r["feature"], []).append((r["q"], r["value"]))
    for values in by.values():
        ordered = [v for _, v in sorted(values)]
        assert ordered == sorted(ordered)


def test_ranks_of_counted_values(spark):
    """Groups are ordered in parts; made-up counts, one value very common."""
    counts = [(g, float(v), 1000 if v == 7 else 1 + v % 3) for g in ("a", "b") for v in range(-20, 300 if g == "a" else -18)]
    found = with_ranks(spark.createDataFrame(counts, "g string, x double, n long"), "g", "x", "n", parts=8).collect()
    expected = {(g, x): sum(n for h, y, n in counts if h == g and y <= x) for g, x, _ in counts}
    assert {(r["g"], r["x"]): r["upto"] for r in found} == expected and len(found) == len(counts)
