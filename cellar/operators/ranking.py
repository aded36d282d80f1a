"""Top-k per group and exact rank statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.operators.joins import bounded_broadcast
from cellar.operators.persist import checkpointed


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so every task sends at most ``k`` rows per group and a group
    holding most of the data costs no more to exchange than a small one.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: dict[str, tuple[int, int]],
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact nearest-rank quantiles per group, without sorting a group in one task.

    For each ``name: (num, den)`` the result is the value at 1-based rank
    ceil(num * n / den) of the group's sorted values (n = group size): the
    smallest value whose cumulative share is at least num/den.  Returns the
    group columns, ``n`` and one column per name.

    Phase one is a ``percentile_approx`` sketch per group (a partial
    aggregate, rank error at most n / ``accuracy``) that brackets each target
    rank between two values lo and hi.  Phase two counts the rows below lo
    (another partial aggregate) and ranks only the rows between lo and hi, a
    band of a few n / ``accuracy`` rows, so even a group holding most of the
    data is never sorted in one task.  A group whose band does not cover
    its target rank is ranked in full instead, so the result is always exact.
    """
    g = list(group_cols)
    names = list(quantiles)
    k = len(names)
    margin = 3.0 / accuracy
    probes = []
    for name in names:
        num, den = quantiles[name]
        probes += [max(num / den - margin, 0.0), min(num / den + margin, 1.0)]
    v = F.col(value_col).cast("double")
    sketch = df.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, probes, accuracy).alias("_bounds"),
    )
    ranks = [
        F.floor((F.col("n") * num + (den - 1)) / den).cast("long") for num, den in (quantiles[x] for x in names)
    ]
    # One row per group: computed once and kept in the checkpoint folder,
    # since every later step reads it.
    sketch = checkpointed(sketch.withColumn("_ranks", F.array(*ranks)))
    # One sketch row per group, small next to the data: a size-checked
    # broadcast when groups are few, a join on the group key otherwise.
    rows = df.select(*g, v.alias("_v")).join(bounded_broadcast(sketch), g)

    def lo(i: int) -> Column:
        return F.col("_bounds")[2 * i]

    def hi(i: int) -> Column:
        return F.col("_bounds")[2 * i + 1]

    counts = rows.groupBy(*g).agg(
        *[F.sum(F.when(F.col("_v") < lo(i), 1).otherwise(0)).alias(f"_below{i}") for i in range(k)],
        *[F.sum(F.when((F.col("_v") >= lo(i)) & (F.col("_v") <= hi(i)), 1).otherwise(0)).alias(f"_band{i}") for i in range(k)],
    )
    per_q = counts.select(
        *g,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_i"), F.col(f"_below{i}").alias("_below"), F.col(f"_band{i}").alias("_band"))
                    for i in range(k)
                ]
            )
        ).alias("c"),
    ).select(*g, "c.*")
    checked = per_q.join(sketch.select(*g, "_ranks", "_bounds"), g).select(
        *g,
        "_i",
        "_below",
        F.col("_ranks")[F.col("_i")].alias("_rank"),
        F.col("_bounds")[2 * F.col("_i")].alias("_lo"),
        F.col("_bounds")[2 * F.col("_i") + 1].alias("_hi"),
        ((F.col("_below") < F.col("_ranks")[F.col("_i")]) & (F.col("_ranks")[F.col("_i")] <= F.col("_below") + F.col("_band"))).alias("_covered"),
    )
    # Rows inside some band, once per band they fall in.
    in_bands = rows.select(
        *g,
        "_v",
        F.explode(
            F.filter(
                F.sequence(F.lit(0), F.lit(k - 1)),
                lambda i: (F.col("_v") >= F.col("_bounds")[2 * i]) & (F.col("_v") <= F.col("_bounds")[2 * i + 1]),
            )
        ).alias("_i"),
    )
    # Equal values are counted first, so a value that very many rows share is
    # one row in the ordered pass.
    w = Window.partitionBy(*g, "_i").orderBy("_v")

    def at_rank(values: DataFrame) -> DataFrame:
        counted = values.withColumn("_upto", F.col("_below") + F.sum("_same").over(w))
        reached = (F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_same") < F.col("_rank"))
        return counted.filter(reached).select(*g, "_i", "_v")

    band_values = in_bands.groupBy(*g, "_i", "_v").agg(F.count(F.lit(1)).alias("_same"))
    from_band = at_rank(band_values.join(checked.filter("_covered").select(*g, "_i", "_below", "_rank"), [*g, "_i"]))
    # Groups whose band missed the target (not expected from the sketch's
    # error bound) are ranked in full.
    missed = checked.filter(~F.col("_covered")).select(*g, "_i", "_rank")
    all_values = rows.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_same"))
    from_full = at_rank(all_values.join(missed.withColumn("_below", F.lit(0)), g))
    found = from_band.unionByName(from_full)
    wide = found.groupBy(*g).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_v"))).alias(name) for i, name in enumerate(names)]
    )
    return sketch.select(*g, "n").join(wide, g, "left")


def with_ranks(counts: DataFrame, group: str, value_col: str, count_col: str, parts: int = 64) -> DataFrame:
    """``counts``, one row per ``group`` and value, with ``upto``: how many rows of
    the group have this value or a smaller one.  Exact, and meant for few groups
    of any size.

    Each group's values are divided at approximate quantiles, ordered within these
    parts, and the rows of all parts before are added: no task orders a whole group.
    """
    cuts = counts.groupBy(group).agg(F.percentile_approx(value_col, [i / parts for i in range(1, parts)], 1000).alias("_cuts"))
    placed = counts.join(bounded_broadcast(checkpointed(cuts)), group)
    placed = placed.withColumn("_part", F.size(F.filter("_cuts", lambda c: c < F.col(value_col)))).drop("_cuts")
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(group, "_part").agg(F.sum(count_col).alias("_rows"))
    sizes = checkpointed(sizes.select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, "_part").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(bounded_broadcast(sizes), [group, "_part"])
    return ranked.withColumn("upto", F.col("_before") + F.sum(count_col).over(within)).drop("_part", "_before")


def nearest_rank_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Nearest-rank percentiles per group: the smallest value whose cumulative
    share of rows is at least q, i.e. the value at rank ceil(q * n).

    ``q`` is taken to thousandths.  Returns group columns plus one column per
    entry of ``quantiles``.
    """
    exact = {name: (int(round(q * 1000)), 1000) for name, q in quantiles.items()}
    return values_at_ranks(df, group_cols, value_col, exact).drop("n")
