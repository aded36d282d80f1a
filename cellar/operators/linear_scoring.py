"""Scoring with published coefficient tables.

A published model is a set of rows (model_id, version, class_label,
intercept, coefficients, published_at).  Scoring needs no fitted Spark
object: margins are ``intercept_k + coefficients_k . x``, probabilities are
their softmax and the prediction is the class of the largest margin (ties to
the smaller class).  The per-version matrices are tiny and bounded by the
number of published versions, so they are joined to the scored rows by
broadcast after a size check; the scored side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.columns import FEATURES, MODEL_CLASSES
from cellar.functions.vectors import log_sum_exp
from cellar.operators.dedupe import latest_per_key
from cellar.operators.joins import bounded_broadcast

# Published versions above this count are joined by shuffle instead of broadcast.
MAX_BROADCAST_VERSIONS = 100_000


def resolve_weight_rows(weights: DataFrame) -> DataFrame:
    """One row per (model_id, version, class_label).

    Identical republished rows count once; if rows for the same class
    differ, the one published last wins.
    """
    cols = ["model_id", "version", "class_label", "intercept", "coefficients", "published_at"]
    return latest_per_key(
        weights.select(*cols), ["model_id", "version", "class_label"], ["published_at"]
    )


def class_count(weights: DataFrame) -> int:
    """Number of classes of the published models: the largest label + 1."""
    top = weights.agg(F.max("class_label")).first()[0]
    return 1 if top is None else top + 1


def version_matrices(weights: DataFrame, n_classes: int | None = None) -> DataFrame:
    """One row per (model_id, version) with dense ``intercepts`` (n_classes)
    and ``coefficients`` (n_classes arrays), indexed by class_label, and the
    moment the version became usable (its first published row)."""
    rows = resolve_weight_rows(weights)
    n_classes = n_classes or class_count(weights)
    return rows.groupBy("model_id", "version").agg(
        F.array(
            *[F.max(F.when(F.col("class_label") == k, F.col("intercept"))) for k in range(n_classes)]
        ).alias("intercepts"),
        F.array(
            *[F.max(F.when(F.col("class_label") == k, F.col("coefficients"))) for k in range(n_classes)]
        ).alias("coefficients"),
        F.min("published_at").alias("published_at"),
    )


def current_matrices(weights: DataFrame, n_classes: int | None = None) -> DataFrame:
    """The highest version of every model_id."""
    versions = version_matrices(weights, n_classes)
    return latest_per_key(versions, "model_id", ["version"])


def versions_in_force(weights: DataFrame, n_classes: int | None = None) -> DataFrame:
    """Versions with the interval [published_at, valid_until) in which each
    is the latest published version of its model."""
    versions = version_matrices(weights, n_classes)
    w = Window.partitionBy("model_id").orderBy("published_at", "version")
    return versions.withColumn("valid_until", F.lead("published_at").over(w))


def flatten_matrices(
    models: DataFrame, n_classes: int | None = None, n_features: int = len(FEATURES)
) -> DataFrame:
    """Spread ``intercepts`` and ``coefficients`` into scalar columns
    ``__b{k}`` and ``__w{k}_{j}``.

    Done on the small model side before the join, so that scoring is plain
    scalar arithmetic: compact generated code, no array lookups per row.
    """
    if n_classes is None:
        n_classes = models.agg(F.max(F.size("intercepts"))).first()[0] or 1
    keep = [f"`{c}`" for c in models.columns if c not in ("intercepts", "coefficients")]
    spread = [f"intercepts[{k}] AS __b{k}" for k in range(n_classes)] + [
        f"coefficients[{k}][{j}] AS __w{k}_{j}" for k in range(n_classes) for j in range(n_features)
    ]
    return models.selectExpr(*keep, *spread)


def _matrix_columns(n_classes: int, n_features: int) -> list[str]:
    return [f"__b{k}" for k in range(n_classes)] + [
        f"__w{k}_{j}" for k in range(n_classes) for j in range(n_features)
    ]


def add_scores(
    df: DataFrame,
    features_col: str = "features",
    n_classes: int | None = None,
    n_features: int = len(FEATURES),
    keep_margins: bool = True,
) -> DataFrame:
    """Add raw_prediction, probability and prediction to rows that carry a
    flattened model (:func:`flatten_matrices`) next to their feature array.

    Features and class margins each become a column first.  Each is then
    referenced several times (margins, maximum, softmax, argmax), which stops
    the optimiser from inlining it into every use: every value is computed
    once per row and the chain stays in one generated-code stage.  The
    expressions are handed to Spark as SQL text, one parse per column.
    """
    if n_classes is None:
        n_classes = sum(c.startswith("__b") for c in df.columns)
    matrix = set(_matrix_columns(n_classes, n_features))
    keep = [f"`{c}`" for c in df.columns if c not in matrix]
    xs = [f"`{features_col}`[{j}] AS __x{j}" for j in range(n_features)]
    step = df.selectExpr(*[f"`{c}`" for c in df.columns], *xs)
    margins = [
        f"__b{k} + " + " + ".join(f"__w{k}_{j} * __x{j}" for j in range(n_features)) + f" AS __z{k}"
        for k in range(n_classes)
    ]
    step = step.selectExpr(*keep, *margins)
    z = [f"__z{k}" for k in range(n_classes)]
    step = step.selectExpr(*keep, *z, f"greatest({', '.join(z)}) AS __zmax")
    shifted = [f"exp(__z{k} - __zmax)" for k in range(n_classes)]
    step = step.selectExpr(
        *keep, *z, "__zmax", " + ".join(f"coalesce({e}, 0D)" for e in shifted) + " AS __zsum"
    )
    first_max = "coalesce(" + ", ".join(f"CASE WHEN __z{k} = __zmax THEN {k}D END" for k in range(n_classes)) + ")"
    out = [f"array({', '.join(z)}) AS raw_prediction"] if keep_margins else []
    out += [
        "array(" + ", ".join(f"{e} / __zsum" for e in shifted) + ") AS probability",
        f"{first_max} AS prediction",
    ]
    return step.selectExpr(*keep, *out)


def score_with_models(
    rows: DataFrame,
    models: DataFrame,
    features_col: str = "features",
    n_classes: int | None = None,
) -> DataFrame:
    """Score every row with every model of ``models`` (one row per pair).

    ``models`` is a bounded set of published versions; it is broadcast after
    a size check, so the scored side is streamed through without a shuffle.
    """
    small = bounded_broadcast(flatten_matrices(models, n_classes), MAX_BROADCAST_VERSIONS)
    return add_scores(rows.crossJoin(small), features_col, n_classes)


def log_loss_column(margins_col: str, label_col: str, n_classes: int = MODEL_CLASSES):
    """-ln softmax(margins)[label] computed as logsumexp - margin_label."""
    return log_sum_exp(margins_col, n_classes) - F.col(margins_col)[F.col(label_col)]


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    time_col: str,
    key_col: str = "model_id",
) -> DataFrame:
    """Attach to each event the version of its model in force at ``time_col``.

    Events without such a version keep null version columns.  Each event
    matches at most one interval, so the join neither multiplies nor drops
    events.
    """
    flat = flatten_matrices(versions)
    v = bounded_broadcast(flat, MAX_BROADCAST_VERSIONS).alias("v")
    e = events.alias("e")
    cond = (
        (F.col(f"e.{key_col}") == F.col(f"v.{key_col}"))
        & (F.col(f"v.published_at") <= F.col(f"e.{time_col}"))
        & (F.col("v.valid_until").isNull() | (F.col(f"e.{time_col}") < F.col("v.valid_until")))
    )
    matrix = [F.col(f"v.{c}") for c in flat.columns if c.startswith("__")]
    return e.join(v, cond, "left").select("e.*", F.col("v.version"), *matrix)
