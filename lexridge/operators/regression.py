"""Ridge regression without intercept, as aggregates over labelled rows.

Rows carry ``features ARRAY<DOUBLE>`` and ``label DOUBLE``. With ``r = y - x.beta``:

* objective ``F(beta) = mean(r^2) + lam * |beta|^2`` (every coefficient penalised,
  the penalty not divided by the row count);
* gradient ``grad F = mean(-2 r x) + 2 lam beta``.

Per-row quantities (prediction, squared error, row gradient) are column
expressions. Dataset-level quantities are aggregates that Spark combines map-side.

Training. ``F`` is quadratic, so everything gradient descent computes is fixed by
the second moments of ``z = (x, y)``: ``G = E[x x^T]``, ``b = E[x y]`` and
``c = E[y^2]``. ``second_moments`` gets them for every dataset in one pass over
the rows; the descent loop then runs on ``O(d^2)`` numbers per dataset, without
touching the rows again. ``train_by_scan`` is the row-level variant (two
aggregates per update over persisted rows) for feature counts too wide for a
``d x d`` matrix; both follow the same update rule and agree to rounding.

The update rule: from ``beta_0 = 0``, ``beta <- beta - t g`` with ``t = b0^j`` for
the smallest ``j >= 0`` such that ``F(beta - t g) <= F(beta) - a t |g|^2``
(``a = 0.2``, ``b0 = 0.6``; equality passes), stopping after an update when the
gradient norm at the new point is below ``eps`` (strictly), or after
``max_iter`` updates. Along the line, ``F(beta - t g) = F(beta) - t |g|^2 + t^2 q``
with ``q = g^T G g + lam |g|^2``, so the test is ``t q <= (1 - a) |g|^2``.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Backtracking constants: sufficient-decrease factor a and step shrink factor b.
ARMIJO_A = 0.2
SHRINK_B = 0.6
# Longest ladder of trial steps before the search gives up (0.6**400 underflows to 0).
MAX_BACKTRACK = 400


# ---------------------------------------------------------------- per-row expressions


def dot(features: Column | str, beta: Column | str) -> Column:
    """``sum_i features[i] * beta[i]``, summed left to right."""
    x = F.col(features) if isinstance(features, str) else features
    b = F.col(beta) if isinstance(beta, str) else beta
    return F.aggregate(F.zip_with(x, b, lambda u, v: u * v), F.lit(0.0), lambda acc, p: acc + p)


def checked_dot(features: Column | str, beta: Column | str) -> Column:
    """``dot`` that raises when the two arrays differ in length (``zip_with`` would pad with nulls)."""
    x = F.col(features) if isinstance(features, str) else features
    b = F.col(beta) if isinstance(beta, str) else beta
    return F.when(F.size(x) == F.size(b), dot(x, b)).otherwise(
        F.raise_error(F.concat(F.lit("feature count "), F.size(x).cast("string"),
                               F.lit(" differs from coefficient count "), F.size(b).cast("string")))
    )


def add_predictions(rows: DataFrame, beta: Column | str = "beta") -> DataFrame:
    """Adds ``prediction = x.beta``, ``residual = y - prediction`` and ``squared_error``."""
    out = rows.withColumn("prediction", checked_dot("features", beta))
    out = out.withColumn("residual", F.col("label") - F.col("prediction"))
    return out.withColumn("squared_error", F.col("residual") * F.col("residual"))


def row_gradient(residual: Column | str = "residual", features: Column | str = "features") -> Column:
    """The per-row gradient of the squared error, ``-2 r x``, as an array."""
    r = F.col(residual) if isinstance(residual, str) else residual
    x = F.col(features) if isinstance(features, str) else features
    return F.transform(x, lambda v: F.lit(-2.0) * r * v)


# ---------------------------------------------------------------- model-level aggregates


def mean_squared_error(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., n_rows, mse)`` from rows with ``squared_error``."""
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("squared_error").alias("mse"))


def second_moments(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., n_rows, moments)``: the mean outer product of ``z = features ++ [label]``.

    ``moments`` is the flattened ``(d+1) x (d+1)`` matrix, row-major. One pass, one
    partial buffer of ``(d+1)^2`` numbers per group and task; nothing per row
    crosses the shuffle. Every row counts, repeated rows included.
    """
    z = F.concat("features", F.array("label"))
    outer = F.flatten(F.transform(z, lambda a: F.transform(z, lambda c: a * c)))
    staged = rows.select(*by, outer.alias("_outer"))
    agg = staged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), Summarizer.mean(array_to_vector("_outer")).alias("_m")
    )
    return agg.select(*by, "n_rows", vector_to_array("_m").alias("moments"))


def moments_long(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Long form ``(by..., row_idx, col_idx, n_rows, value)`` of ``second_moments``."""
    exploded = moments.select(*by, "n_rows", F.sqrt(F.size("moments")).cast("int").alias("_k"),
                              F.posexplode("moments").alias("_pos", "value"))
    return exploded.select(
        *by,
        (F.col("_pos") / F.col("_k")).cast("int").alias("row_idx"),
        (F.col("_pos") % F.col("_k")).cast("int").alias("col_idx"),
        F.col("n_rows").cast("long").alias("n_rows"),
        "value",
    )


# ---------------------------------------------------------------- descent on moments


@dataclass
class Moments:
    """``G = E[x x^T]``, ``b = E[x y]``, ``c = E[y^2]`` and the row count of one dataset."""

    gram: np.ndarray
    xy: np.ndarray
    yy: float
    n_rows: int

    @classmethod
    def from_flat(cls, flat: Sequence[float], n_rows: int) -> Moments:
        m = np.asarray(flat, dtype=np.float64)
        k = int(round(math.sqrt(m.size)))
        if k * k != m.size or k < 1:
            raise ValueError(f"moment vector of size {m.size} is not a square matrix")
        mat = m.reshape(k, k)
        return cls(gram=mat[:-1, :-1].copy(), xy=mat[:-1, -1].copy(), yy=float(mat[-1, -1]), n_rows=int(n_rows))

    @property
    def d(self) -> int:
        return self.xy.size

    def objective(self, beta: np.ndarray, lam: float) -> float:
        return float(beta @ self.gram @ beta - 2.0 * self.xy @ beta + self.yy + lam * (beta @ beta))

    def gradient(self, beta: np.ndarray, lam: float) -> np.ndarray:
        return 2.0 * (self.gram @ beta - self.xy) + 2.0 * lam * beta

    def curvature(self, g: np.ndarray, lam: float) -> float:
        return float(g @ self.gram @ g + lam * (g @ g))


@dataclass
class Step:
    """One update: its number (1-based), step size, and objective and gradient norm after it."""

    iteration: int
    t: float
    objective: float
    grad_norm: float
    converged: bool
    elapsed_seconds: float


@dataclass
class TrainResult:
    beta: np.ndarray
    iterations: int
    grad_norm: float
    converged: bool
    objective: float
    trace: list[Step] = field(default_factory=list)


def backtrack(grad_sq: float, curvature: float) -> tuple[int, float]:
    """``(j, t)`` for the first ``t = 0.6**j`` passing the sufficient-decrease test."""
    if grad_sq == 0.0:
        return 0, 1.0
    bound = (1.0 - ARMIJO_A) * grad_sq
    t = 1.0
    for j in range(MAX_BACKTRACK + 1):
        if t * curvature <= bound:
            return j, t
        t *= SHRINK_B
    raise ArithmeticError("line search found no step that decreases the objective")


def descend(
    objective: Callable[[np.ndarray], float],
    gradient: Callable[[np.ndarray], np.ndarray],
    curvature: Callable[[np.ndarray], float],
    beta0: np.ndarray,
    max_iter: int,
    eps: float,
    start_iteration: int = 0,
    on_update: Callable[[int, np.ndarray], None] | None = None,
) -> TrainResult:
    """Gradient descent with backtracking from ``beta0``; ``start_iteration`` updates already made.

    ``on_update(k, beta)`` is called after every update (for checkpoints).
    """
    started = time.monotonic()
    beta = np.array(beta0, dtype=np.float64)
    g = gradient(beta)
    trace: list[Step] = []
    k = start_iteration
    grad_norm = float(np.linalg.norm(g))
    converged = grad_norm < eps
    if not math.isfinite(grad_norm):
        raise ArithmeticError("gradient is not finite; the training rows hold non-finite values")
    while k < max_iter:
        gg = float(g @ g)
        _, t = backtrack(gg, curvature(g))
        beta = beta - t * g
        k += 1
        g = gradient(beta)
        grad_norm = float(np.linalg.norm(g))
        obj = objective(beta)
        if not (math.isfinite(obj) and math.isfinite(grad_norm)):
            raise ArithmeticError(f"objective is not finite after update {k}")
        converged = grad_norm < eps
        trace.append(Step(k, t, obj, grad_norm, converged, time.monotonic() - started))
        if on_update is not None:
            on_update(k, beta)
        if converged:
            break
    return TrainResult(beta, k, grad_norm, converged, objective(beta), trace)


def train_on_moments(
    m: Moments,
    lam: float,
    max_iter: int,
    eps: float,
    beta0: np.ndarray | None = None,
    start_iteration: int = 0,
    on_update: Callable[[int, np.ndarray], None] | None = None,
) -> TrainResult:
    """Gradient descent on one dataset's moments."""
    b0 = np.zeros(m.d) if beta0 is None else np.asarray(beta0, dtype=np.float64)
    return descend(
        lambda b: m.objective(b, lam),
        lambda b: m.gradient(b, lam),
        lambda g: m.curvature(g, lam),
        b0,
        max_iter,
        eps,
        start_iteration,
        on_update,
    )


def exact_solution(m: Moments, lam: float) -> np.ndarray:
    """The optimum: ``(G + lam I) beta = b``; least squares when the system is singular."""
    a = m.gram + lam * np.eye(m.d)
    try:
        return np.linalg.solve(a, m.xy)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, m.xy, rcond=None)[0]


FITTED = "n_features int, n_rows long, beta array<double>, iterations int, converged boolean"


def fit_each(moments: DataFrame, by: str, fit: Callable[[Moments], TrainResult | np.ndarray]) -> DataFrame:
    """One model per row of ``moments`` (see :func:`second_moments`), fitted where the row is.

    Returns ``by`` and ``FITTED``. ``fit`` is a training run or gives the coefficients alone, which have no
    iterations. A group whose numbers are too large to train on has a null ``beta``; the others don't notice.
    """

    def one(flat: Sequence[float], n_rows: int) -> tuple:
        own = Moments.from_flat(flat, n_rows)
        try:
            fitted = fit(own)
        except ArithmeticError:
            return own.d, n_rows, None, 0, False
        if isinstance(fitted, TrainResult):
            return own.d, n_rows, fitted.beta.tolist(), fitted.iterations, fitted.converged
        return own.d, n_rows, fitted.tolist() if np.isfinite(fitted).all() else None, None, None

    def fit_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fitted = [one(flat, int(n)) for flat, n in zip(frame["moments"], frame["n_rows"])]
            out = pd.DataFrame(fitted, columns=[column.split()[0] for column in FITTED.split(", ")])
            yield out.astype({"iterations": "Int32", "converged": "boolean"}).assign(**{by: frame[by].to_numpy()})

    rows = moments.select(by, "n_rows", "moments")
    fitted = rows.mapInPandas(fit_rows, f"{FITTED}, {by} {rows.schema[by].dataType.simpleString()}")
    return fitted.select(by, *(column.split()[0] for column in FITTED.split(", ")))


def collect_moments(moments: DataFrame, key: str) -> dict[str, Moments]:
    """Bring the per-dataset moment vectors (``(d+1)^2`` numbers each) to the driver."""
    return {r[key]: Moments.from_flat(r["moments"], r["n_rows"]) for r in moments.collect()}


# ---------------------------------------------------------------- descent by row scans


def _literal(values: np.ndarray) -> Column:
    """An array as a single text literal, which Spark parses once; thousands of values stay one expression."""
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


def train_by_scan(
    rows: DataFrame,
    lam: float,
    max_iter: int,
    eps: float,
    beta0: np.ndarray | None = None,
    start_iteration: int = 0,
    on_update: Callable[[int, np.ndarray], None] | None = None,
) -> TrainResult:
    """Gradient descent where every objective, gradient and curvature is an aggregate over ``rows``.

    ``rows`` should be persisted by the caller. Each update costs two passes: one
    for the objective and gradient at the current point, one for the curvature
    ``mean((x.g)^2)`` along the gradient. Objective and gradient are one vector mean, so
    the plan doesn't grow with the number of features.
    """
    d = rows.select(F.size("features")).first()[0]
    x = F.col("features")
    y = F.col("label")
    cache: dict[bytes, tuple[float, np.ndarray]] = {}

    def at(beta: np.ndarray) -> tuple[float, np.ndarray]:
        key = beta.tobytes()
        if key not in cache:
            r = y - dot(x, _literal(beta))
            slopes = F.zip_with(x, F.array_repeat(r, d), lambda v, rest: -2.0 * rest * v)  # r is worked out once, not per feature
            means = Summarizer.mean(array_to_vector(F.concat(F.array(r * r), slopes)))
            vals = rows.agg(vector_to_array(means)).first()[0]
            obj = float(vals[0]) + lam * float(beta @ beta)
            grad = np.array(vals[1:], dtype=np.float64) + 2.0 * lam * beta
            cache.clear()
            cache[key] = (obj, grad)
        return cache[key]

    def curvature(g: np.ndarray) -> float:
        xg = dot(x, _literal(g))
        return float(rows.agg(F.avg(xg * xg)).first()[0]) + lam * float(g @ g)

    b0 = np.zeros(d) if beta0 is None else np.asarray(beta0, dtype=np.float64)
    return descend(lambda b: at(b)[0], lambda b: at(b)[1], curvature, b0, max_iter, eps, start_iteration, on_update)


def coefficient_frame(spark: SparkSession, beta: np.ndarray, extra: dict | None = None) -> DataFrame:
    """``(feature_idx, value, extra...)`` rows of one coefficient vector."""
    extra = extra or {}
    rows = [(i, float(v), *extra.values()) for i, v in enumerate(beta)]
    schema = "feature_idx int, value double" + "".join(f", {k} {_sql_type(v)}" for k, v in extra.items())
    return spark.createDataFrame(rows, schema)


def _sql_type(v) -> str:
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "double"
    return "string"


def literal_beta(beta: np.ndarray) -> Column:
    """A coefficient vector as an array literal column."""
    return _literal(beta)


def combine(parts: Sequence[Moments]) -> Moments:
    """Moments of the union of row sets, from their moments and row counts."""
    n = sum(p.n_rows for p in parts)
    if n == 0:
        raise ValueError("no rows to combine")

    def mix(attr):
        return sum(getattr(p, attr) * (p.n_rows / n) for p in parts)

    return Moments(gram=mix("gram"), xy=mix("xy"), yy=float(mix("yy")), n_rows=n)


def mean_squared_error_of(m: Moments, beta: np.ndarray) -> float:
    """``mean((y - x.beta)^2)`` over the rows behind ``m``."""
    return m.objective(beta, 0.0)
