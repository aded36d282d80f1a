"""A classifier for ordered classes (proportional odds).

``P(label <= c_k) = 1 / (1 + exp(w . x - t_k))``: one weight per feature and a
rising threshold between each two neighbouring classes.  The weights and
thresholds that minimise the penalised log loss are found by Newton's method; each
step is one pass over the cached rows, of which only sums are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 100
FLATTEST = 1e-10  # largest slope at the minimum


@dataclass
class OrdinalModel:
    classes: list[int]
    thresholds: list[float]
    weights: list[float]


def _soft(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def _loss_sums(x: np.ndarray, k: np.ndarray, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Loss, gradient and Hessian summed over rows ``x`` of the classes numbered
    ``k``, as one array.

    With a and b the distances to the thresholds above and below, the probability
    of a class is ``s(a) * s(-b) * (1 - exp(b - a))``, s being the logistic
    function: it never cancels out.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    score = x @ weights
    a, b = edges[k + 1] - score, edges[k] - score
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        gap = np.where(np.isfinite(a) & np.isfinite(b), a - b, np.inf)
        loss = _soft(-a) + _soft(b) - np.log(-np.expm1(-gap))
        r = 1 / np.expm1(gap)
        up, down = 1 / (1 + np.exp(a)), 1 / (1 + np.exp(-b))
    slope_a, slope_b = up + r, -down - r
    bend_a, bend_b, bend_ab = -up * (1 - up) - r * (1 + r), -down * (1 - down) - r * (1 + r), r * (1 + r)
    numbers = np.arange(len(thresholds))
    above, below = (np.hstack([-x, (k[:, None] - lower == numbers).astype(float)]) for lower in (0, 1))
    gradient = -(slope_a @ above + slope_b @ below)
    cross = above.T @ (bend_ab[:, None] * below)
    hessian = -(above.T @ (bend_a[:, None] * above) + below.T @ (bend_b[:, None] * below) + cross + cross.T)
    return np.concatenate([[loss.sum()], gradient, hessian.ravel()])


def fit_ordinal(rows: DataFrame, penalty: float = 1e-6) -> OrdinalModel:
    """Fit to ``rows(label, features)``, features being an array.  ``penalty / 2``
    times the squared weights of the standardised features is added to the mean
    loss.  Keep ``rows`` cached.  Without rows there is nothing to fit: ValueError.
    """
    counts = rows.groupBy("label").count().orderBy("label").collect()  # one row per class
    if not counts:
        raise ValueError("no rows to fit")
    classes, share = [r["label"] for r in counts], np.cumsum([r["count"] for r in counts])
    n = int(share[-1])
    width = len(rows.first()["features"])
    figures = rows.agg(*[f(F.col("features")[j]) for f in (F.avg, F.stddev_samp) for j in range(width)]).first()
    mean, spread = np.array([v or 0.0 for v in figures]).reshape(2, width)
    scale = np.where(spread > 0, spread, 1.0)

    def sums(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        weights, thresholds = point[:width], point[width:]
        if (np.diff(thresholds) <= 0).any():
            return np.inf, point, point

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = (batch.column(1).flatten().to_numpy().reshape(-1, width) - mean) / scale
                    k = np.searchsorted(classes, batch.column(0).to_numpy())
                    yield pa.RecordBatch.from_arrays([pa.array([_loss_sums(x, k, weights, thresholds)])], names=["sums"])

        total = rows.select("label", "features").mapInArrow(add, "sums array<double>").select(F.posexplode("sums").alias("at", "v"))
        found = [r["v"] for r in total.groupBy("at").agg(F.sum("v").alias("v")).orderBy("at").collect()]
        size, shrink = len(point), np.where(np.arange(len(point)) < width, penalty, 0.0)
        loss, gradient, hessian = found[0] / n, np.array(found[1 : size + 1]) / n, np.array(found[size + 1 :]).reshape(size, size) / n
        return loss + (shrink * point**2).sum() / 2, gradient + shrink * point, hessian + np.diag(shrink)

    # The best thresholds without any feature.
    point = np.concatenate([np.zeros(width), np.log(share[:-1] / (n - share[:-1]))])
    loss, gradient, hessian = sums(point)
    for _ in range(MOST_STEPS):
        if np.abs(gradient).max(initial=0) <= FLATTEST:
            break
        step = np.linalg.lstsq(hessian, -gradient, rcond=None)[0]
        after = sums(point + step)
        while not after[0] < loss and np.abs(step).max() > 1e-12:
            step = step / 2
            after = sums(point + step)
        if not after[0] < loss:  # as low as rounding allows
            break
        point, (loss, gradient, hessian) = point + step, after
    weights = point[:width] / scale
    return OrdinalModel(classes, (point[width:] + weights @ mean).tolist(), weights.tolist())


def score_ordinal(rows: DataFrame, model: OrdinalModel) -> DataFrame:
    """``rows`` with ``prediction``, the most probable class (ties to the smaller),
    and ``loss``, minus the log of the probability of ``label``; null for a label
    that the model does not know."""

    def soft(x: str) -> str:
        return f"(greatest({x}, 0D) + log1p(exp(-abs({x}))))"

    last = len(model.thresholds)
    logs = []
    for k in range(last + 1):
        parts = ["0D"]
        if k < last:
            parts.append(f"- {soft(f'(score - ({model.thresholds[k]!r}D))')}")
        if k > 0:
            parts.append(f"- {soft(f'(({model.thresholds[k - 1]!r}D) - score)')}")
        if 0 < k < last:
            parts.append(f"+ ({float(np.log(-np.expm1(model.thresholds[k - 1] - model.thresholds[k])))!r}D)")
        logs.append(" ".join(parts))
    score = " + ".join(f"features[{j}] * ({w!r}D)" for j, w in enumerate(model.weights))
    classes = f"array({', '.join(map(str, model.classes))})"
    scored = rows.withColumn("score", F.expr(score)).withColumn("logs", F.expr(f"array({', '.join(logs)})"))
    return scored.selectExpr(
        *[f"`{c}`" for c in rows.columns],
        f"cast({classes}[array_position(logs, array_max(logs)) - 1] as double) as prediction",
        f"-get(logs, cast(nullif(array_position({classes}, label), 0) - 1 as int)) as loss",
    )
