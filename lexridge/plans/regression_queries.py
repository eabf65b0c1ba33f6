"""Ridge-regression queries over stored labelled CSV lines and saved coefficient files.

Tables: ``example_lines`` (labelled CSV part files, one row per line, with the
dataset and split folders) and ``model_lines`` (saved coefficient files).

Row-level queries (predictions, objectives, gradients, line search) are single
Spark plans: the parsed rows are joined with the models of their dataset and
aggregated per model. Training uses the per-dataset second moments (one pass
over the rows) and runs gradient descent on them; see
``lexridge.operators.regression``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexridge.operators import regression as reg
from lexridge.operators.resampling import mean_intervals
from lexridge.plans.common import DATASET_DIMS, persist_to, table
from lexridge.session import path_exists, read_small_file, work_path, write_small_file
from lexridge.sources.labelled import feature_counts
from lexridge.sources.labelled import labelled_csv_audit as _audit
from lexridge.sources.labelled import scan_labelled_csv as _scan
from lexridge.sources.models import parse_model_lines, read_model_line, write_model_line
from lexridge.sources.text import numbered_lines

SERVING_LAM = "0.1"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "example_lines")


def dataset_dims(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> dict[str, int]:
    """The feature count of every dataset of the stored lines, or at least of ``dataset``."""
    if dataset in DATASET_DIMS:
        return DATASET_DIMS
    lines = _lines(spark, tables_dir)
    return feature_counts(lines if dataset is None else lines.where(F.col("dataset") == dataset), DATASET_DIMS)


def _rows(spark: SparkSession, tables_dir: str, split: str | None = None, dataset: str | None = None) -> DataFrame:
    """Valid labelled rows, every row read kept; filters reach the parquet scan."""
    lines = _lines(spark, tables_dir)
    if split is not None:
        lines = lines.where(F.col("split") == split)
    if dataset is not None:
        lines = lines.where(F.col("dataset") == dataset)
    return _scan(lines, dataset_dims(spark, tables_dir, dataset))


def _distinct_rows(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    """Valid rows with repeated reads of one ``(path, line_no)`` collapsed."""
    return _rows(spark, tables_dir, split).dropDuplicates(["path", "line_no"])


def _models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_model_lines(table(spark, tables_dir, "model_lines"), dataset_dims(spark, tables_dir))


def _serving_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dataset, beta)``: the ``lam=0.1`` model of each dataset, when it parses."""
    m = _models(spark, tables_dir)
    path = F.concat(F.lit("models/"), F.col("dataset"), F.lit(f"/lam={SERVING_LAM}/beta"))
    return m.where((F.col("status") == "ok") & (F.col("model_path") == path)).select("dataset", "beta")


def _penalised_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(model_path, dataset, lam, beta)`` of every ok model whose path names its lambda."""
    m = _models(spark, tables_dir)
    return m.where((F.col("status") == "ok") & F.col("lam").isNotNull()).select("model_path", "dataset", "lam", "beta")


# DuckDB: the same validity rule as the Spark reader, for the check SQL below.
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = r"^[+-]?(?i)(nan|inf|infinity)$"
_TRIM = r"^\s+|\s+$"
_DIMS_SQL = "dims(dataset, d) AS (VALUES " + ", ".join(f"('{k}', {v})" for k, v in DATASET_DIMS.items()) + ")"
PARSED_EXAMPLES_SQL = f"""{_DIMS_SQL},
pf AS (SELECT e.*, dims.d, list_transform(string_split(e.line, ','), lambda x: regexp_replace(x, '{_TRIM}', '', 'g')) AS fields
       FROM example_lines e LEFT JOIN dims USING (dataset)),
pc AS (SELECT *, CASE
         WHEN regexp_replace(line, '{_TRIM}', '', 'g') = '' THEN 'blank'
         WHEN d IS NULL OR len(fields) <> d + 1 THEN 'field_count'
         WHEN NOT list_bool_or(list_transform(fields, lambda x: regexp_matches(x, '{_DEC}') OR regexp_matches(x, '{_SPECIAL}'))) THEN 'header'
         WHEN list_bool_and(list_transform(fields, lambda x: regexp_matches(x, '{_DEC}'))) THEN NULL
         WHEN list_bool_and(list_transform(fields, lambda x: regexp_matches(x, '{_DEC}') OR regexp_matches(x, '{_SPECIAL}'))) THEN 'not_finite'
         ELSE 'bad_number' END AS reason FROM pf),
rows AS (SELECT dataset, split, path, line_no, list_transform(fields[1:d], lambda x: x::DOUBLE) AS features,
                fields[d + 1]::DOUBLE AS label FROM pc WHERE reason IS NULL),
drows AS (SELECT dataset, split, path, line_no, any_value(features) AS features, any_value(label) AS label
          FROM rows GROUP BY dataset, split, path, line_no)"""

PARSED_MODELS_SQL = f"""{_DIMS_SQL},
ms AS (SELECT m.model_path, m.dataset, dims.d, regexp_replace(m.line, '{_TRIM}', '', 'g') AS s,
              CASE WHEN regexp_matches(model_path, '(^|/)lam=([^/]+)') THEN regexp_extract(model_path, '(^|/)lam=([^/]+)', 2) END AS lam_text
       FROM model_lines m LEFT JOIN dims USING (dataset)),
mf AS (SELECT *, CASE WHEN s = '' THEN []::VARCHAR[] ELSE list_transform(string_split(s, ','), lambda x: regexp_replace(x, '{_TRIM}', '', 'g')) END AS fields FROM ms),
models AS (SELECT model_path, dataset, CASE WHEN regexp_matches(lam_text, '{_DEC}') THEN lam_text::DOUBLE END AS lam,
                  len(fields)::INTEGER AS n_values,
                  CASE WHEN len(fields) = 0 THEN 'empty'
                       WHEN NOT list_bool_and(list_transform(fields, lambda x: regexp_matches(x, '{_DEC}'))) THEN 'bad_number'
                       WHEN d IS NULL OR len(fields) <> d THEN 'wrong_length' ELSE 'ok' END AS status,
                  fields FROM mf),
okm AS (SELECT model_path, dataset, lam, list_transform(fields, lambda x: x::DOUBLE) AS beta FROM models WHERE status = 'ok'),
serving AS (SELECT dataset, beta FROM okm WHERE model_path = 'models/' || dataset || '/lam={SERVING_LAM}/beta')"""

_DOT = "list_sum(list_transform(list_zip(features, beta), lambda p: p[1] * p[2]))"

# ---------------------------------------------------------------- sources and audits


def scan_labelled_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid labelled rows as feature arrays and labels; every line read kept."""
    return _rows(spark, tables_dir)


SCAN_LABELLED_CSV_SQL = f"WITH {PARSED_EXAMPLES_SQL} SELECT dataset, split, path, line_no, features, label FROM rows"


def labelled_csv_audit(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every distinct unusable line with the first reason that applies and its read count.

    The lines are stored as a quarantine table (under the checkpoint folder unless
    ``output`` is given) and the stored table is returned.
    """
    out = output or work_path(spark, "labelled_csv_quarantine")
    return persist_to(_audit(_lines(spark, tables_dir), dataset_dims(spark, tables_dir)), out)


LABELLED_CSV_AUDIT_SQL = f"""WITH {PARSED_EXAMPLES_SQL}
SELECT any_value(dataset) AS dataset, any_value(split) AS split, path, line_no, any_value(line) AS line,
       any_value(reason) AS reason, count(*)::BIGINT AS occurrences
FROM pc WHERE reason IS NOT NULL GROUP BY path, line_no"""


def model_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every saved coefficient file against its dataset's feature count."""
    return _models(spark, tables_dir).select("model_path", "dataset", "lam", "n_values", "status")


MODEL_LINE_AUDIT_SQL = f"WITH {PARSED_MODELS_SQL} SELECT model_path, dataset, lam, n_values, status FROM models"


def model_roundtrip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Coefficients of every ok model, and the same values after a CSV-line write and read.

    Each model is written as one CSV line file (values in shortest round-trip form)
    under ``output``, read back and matched by model and position.
    """
    ok = _models(spark, tables_dir).where(F.col("status") == "ok").select("model_path", "beta")
    out = output or work_path(spark, "model_roundtrip")
    keyed = ok.select(F.sha2("model_path", 256).alias("model"), "model_path", "beta")
    write_model_line(keyed.select("model", "beta"), out, mode="errorifexists")
    restored = read_model_line(spark, out).select(
        "model", F.posexplode("beta").alias("feature_idx", "restored")
    )
    values = keyed.select("model", "model_path", F.posexplode("beta").alias("feature_idx", "value"))
    return values.join(restored, ["model", "feature_idx"], "left").select(
        "model_path", F.col("feature_idx").cast("int"), "value", "restored"
    )


MODEL_ROUNDTRIP_SQL = f"""WITH {PARSED_MODELS_SQL}
SELECT model_path, (i - 1)::INTEGER AS feature_idx, beta[i] AS value, beta[i] AS restored
FROM okm, range(1, len(beta) + 1) t(i)"""

# ---------------------------------------------------------------- per-row scoring


def _scored(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    rows = _distinct_rows(spark, tables_dir, split)
    return reg.add_predictions(rows.join(F.broadcast(_serving_models(spark, tables_dir)), "dataset"))


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's prediction for every distinct labelled row of both splits."""
    return _scored(spark, tables_dir).select("dataset", "path", "line_no", "label", "prediction")


PREDICT_SQL = f"""WITH {PARSED_EXAMPLES_SQL}, {PARSED_MODELS_SQL.replace(_DIMS_SQL + ",", "")}
SELECT dataset, path, line_no, label, {_DOT} AS prediction FROM drows JOIN serving USING (dataset)"""


def squared_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row squared error of the saved model."""
    return _scored(spark, tables_dir).select("dataset", "path", "line_no", "squared_error")


SQUARED_ERROR_SQL = f"""WITH {PARSED_EXAMPLES_SQL}, {PARSED_MODELS_SQL.replace(_DIMS_SQL + ",", "")}
SELECT dataset, path, line_no, pow(label - {_DOT}, 2) AS squared_error FROM drows JOIN serving USING (dataset)"""


def row_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row gradient ``-2 r x`` of the squared error at the saved model."""
    return _scored(spark, tables_dir).select("dataset", "path", "line_no", reg.row_gradient().alias("gradient"))


ROW_GRADIENT_SQL = f"""WITH {PARSED_EXAMPLES_SQL}, {PARSED_MODELS_SQL.replace(_DIMS_SQL + ",", "")}
SELECT dataset, path, line_no, list_transform(features, lambda v: -2 * (label - {_DOT}) * v) AS gradient
FROM drows JOIN serving USING (dataset)"""


def mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test mean squared error of each dataset's saved model, every test row read counted."""
    scored = reg.add_predictions(_rows(spark, tables_dir, "test").join(F.broadcast(_serving_models(spark, tables_dir)), "dataset"))
    return reg.mean_squared_error(scored, ["dataset"])


MSE_SQL = f"""WITH {PARSED_EXAMPLES_SQL}, {PARSED_MODELS_SQL.replace(_DIMS_SQL + ",", "")}
SELECT dataset, count(*)::BIGINT AS n_rows, avg(pow(label - {_DOT}, 2)) AS mse
FROM rows JOIN serving USING (dataset) WHERE split = 'test' GROUP BY dataset"""


def test_predictions_sink(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store prediction and residual of every distinct test row, partitioned by dataset."""
    scored = _scored(spark, tables_dir, "test").select("dataset", "path", "line_no", "label", "prediction", "residual")
    out = output or work_path(spark, "test_predictions")
    stored = persist_to(scored, out, partition_by=["dataset"])
    return stored.select("dataset", "path", "line_no", "label", "prediction", "residual")


TEST_PREDICTIONS_SINK_SQL = f"""WITH {PARSED_EXAMPLES_SQL}, {PARSED_MODELS_SQL.replace(_DIMS_SQL + ",", "")}
SELECT dataset, path, line_no, label, {_DOT} AS prediction, label - {_DOT} AS residual
FROM drows JOIN serving USING (dataset) WHERE split = 'test'"""


def model_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of every saved model on its own dataset; null scores for models that do not parse."""
    models = _models(spark, tables_dir)
    ok = models.where(F.col("status") == "ok").select("model_path", "dataset", "beta")
    scored = reg.add_predictions(_rows(spark, tables_dir, "test").join(F.broadcast(ok), "dataset"))
    scores = reg.mean_squared_error(scored, ["model_path"]).withColumnRenamed("mse", "test_mse")
    return models.join(scores, "model_path", "left").select(
        "model_path", "dataset", "lam", "status", "n_rows", "test_mse"
    )


MODEL_SCOREBOARD_SQL = f"""WITH {PARSED_EXAMPLES_SQL}, {PARSED_MODELS_SQL.replace(_DIMS_SQL + ",", "")},
s AS (SELECT model_path, count(*)::BIGINT AS n_rows, avg(pow(label - {_DOT}, 2)) AS test_mse
      FROM rows JOIN okm USING (dataset) WHERE split = 'test' GROUP BY model_path)
SELECT model_path, dataset, lam, status, n_rows, test_mse FROM models LEFT JOIN s USING (model_path)"""


def model_error_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each saved model's test error can be trusted: a 95 % interval from resampled test rows."""
    ok = _models(spark, tables_dir).where(F.col("status") == "ok").select("model_path", "dataset", "beta")
    scored = reg.add_predictions(_rows(spark, tables_dir, "test").join(F.broadcast(ok), "dataset"))
    found = mean_intervals(scored, "model_path", "squared_error")
    return found.select("model_path", "n_rows", F.col("mean").alias("test_mse"), "lower", "upper")


# ---------------------------------------------------------------- objective, gradient, line search


def _train_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train rows joined with every penalised model of their dataset, with residuals.

    The models, one line each, go to the rows. There are few datasets, so rows shuffled by theirs would end in a few tasks.
    """
    rows = _rows(spark, tables_dir, "train")
    models = _penalised_models(spark, tables_dir).withColumn("penalty", F.col("lam") * _penalty())
    return reg.add_predictions(rows.join(F.broadcast(models), "dataset"))


def _penalty(beta: str = "beta") -> F.Column:
    return F.aggregate(F.col(beta), F.lit(0.0), lambda acc, v: acc + v * v)


def ridge_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mean(r^2) + lam |beta|^2`` of every penalised saved model on its training split."""
    agg = _train_scored(spark, tables_dir).groupBy("model_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("squared_error").alias("mse"),
        F.first("penalty").alias("penalty"),
    )
    return agg.select("model_path", "n_rows", (F.col("mse") + F.col("penalty")).alias("objective"))


RIDGE_OBJECTIVE_SQL = f"""WITH {PARSED_EXAMPLES_SQL}, {PARSED_MODELS_SQL.replace(_DIMS_SQL + ",", "")}
SELECT model_path, count(*)::BIGINT AS n_rows,
       avg(pow(label - {_DOT}, 2)) + any_value(lam) * list_sum(list_transform(any_value(beta), lambda b: b * b)) AS objective
FROM rows JOIN okm USING (dataset) WHERE split = 'train' AND lam IS NOT NULL GROUP BY model_path"""


def _gradients(scored: DataFrame) -> DataFrame:
    """``(model_path, lam, beta, n_rows, mse, gradient ARRAY)`` for scored rows.

    The data term is the mean of the per-row gradient vectors, combined map-side
    as one ``d``-vector buffer per model and task.
    """
    agg = scored.groupBy("model_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("squared_error").alias("mse"),
        F.first("lam").alias("lam"),
        F.first("beta").alias("beta"),
        Summarizer.mean(array_to_vector(reg.row_gradient())).alias("_g"),
    )
    data_grad = vector_to_array("_g")
    grad = F.zip_with(data_grad, F.col("beta"), lambda gd, b: gd + F.lit(2.0) * F.col("lam") * b)
    return agg.select("model_path", "lam", "beta", "n_rows", "mse", grad.alias("gradient"))


def ridge_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient of the ridge objective at every penalised saved model, one row per coefficient."""
    g = _gradients(_train_scored(spark, tables_dir))
    return g.select("model_path", F.posexplode("gradient").alias("feature_idx", "gradient")).select(
        "model_path", F.col("feature_idx").cast("int"), "gradient"
    )


RIDGE_GRADIENT_SQL = f"""WITH {PARSED_EXAMPLES_SQL}, {PARSED_MODELS_SQL.replace(_DIMS_SQL + ",", "")},
sr AS (SELECT model_path, lam, beta, features, label - {_DOT} AS r FROM rows JOIN okm USING (dataset)
       WHERE split = 'train' AND lam IS NOT NULL)
SELECT model_path, (i - 1)::INTEGER AS feature_idx, avg(-2 * r * features[i]) + 2 * any_value(lam) * any_value(beta)[i] AS gradient
FROM sr, range(1, len(features) + 1) t(i) GROUP BY model_path, i"""


def gradient_check(spark: SparkSession, tables_dir: str, delta: float = 1e-4) -> DataFrame:
    """Analytic gradient next to a forward difference of the objective, per model and coefficient.

    The forward difference ``(F(beta + delta e_i) - F(beta)) / delta`` of all ``d``
    coefficients comes from the same single scan: per row, the change of the
    squared residual when coefficient ``i`` moves by ``delta``, averaged as one
    vector; the penalty changes by ``lam (2 beta_i + delta)``.
    """
    scored = _train_scored(spark, tables_dir)
    r = F.col("residual")
    moved = F.transform("features", lambda v: ((r - F.lit(delta) * v) * (r - F.lit(delta) * v) - r * r) / F.lit(delta))
    agg = scored.groupBy("model_path").agg(
        F.first("lam").alias("lam"),
        F.first("beta").alias("beta"),
        Summarizer.mean(array_to_vector(reg.row_gradient())).alias("_g"),
        Summarizer.mean(array_to_vector(moved)).alias("_fd"),
    )
    lam = F.col("lam")
    grad = F.zip_with(vector_to_array("_g"), F.col("beta"), lambda gd, b: gd + F.lit(2.0) * lam * b)
    fd = F.zip_with(vector_to_array("_fd"), F.col("beta"), lambda fv, b: fv + lam * (F.lit(2.0) * b + F.lit(delta)))
    both = agg.select("model_path", F.arrays_zip(grad.alias("gradient"), fd.alias("forward_difference")).alias("z"))
    out = both.select("model_path", F.posexplode("z").alias("feature_idx", "p"))
    return out.select(
        "model_path",
        F.col("feature_idx").cast("int"),
        F.col("p.gradient").alias("gradient"),
        F.col("p.forward_difference").alias("forward_difference"),
        (F.col("p.forward_difference") - F.col("p.gradient")).alias("difference"),
    )


GRADIENT_CHECK_SQL = f"""WITH {PARSED_EXAMPLES_SQL}, {PARSED_MODELS_SQL.replace(_DIMS_SQL + ",", "")},
sr AS (SELECT model_path, lam, beta, features, label - {_DOT} AS r FROM rows JOIN okm USING (dataset)
       WHERE split = 'train' AND lam IS NOT NULL),
g AS (SELECT model_path, i, avg(-2 * r * features[i]) + 2 * any_value(lam) * any_value(beta)[i] AS gradient,
             avg(features[i] * features[i]) AS xx, any_value(lam) AS lam
      FROM sr, range(1, len(features) + 1) t(i) GROUP BY model_path, i)
SELECT model_path, (i - 1)::INTEGER AS feature_idx, gradient, gradient + 1e-4 * (xx + lam) AS forward_difference,
       1e-4 * (xx + lam) AS difference FROM g"""



def line_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backtracking step from every penalised saved model along its negative gradient.

    Two aggregates over the rows: the gradient ``g`` at each model, then the
    three means that fix the objective along the whole line,
    ``F(beta - t g) = mean(r^2) + 2 t mean(r x.g) + t^2 mean((x.g)^2) + lam |beta - t g|^2``.
    The sufficient-decrease test then reads ``t c <= (1 - a) |g|^2`` with the curvature ``c``,
    which gives the first passing ``j`` of ``t = 0.6**j`` directly, however steep the model.
    """
    scored = _train_scored(spark, tables_dir)
    grads = _gradients(scored).select("model_path", "lam", "beta", "mse", "gradient")
    rows = _rows(spark, tables_dir, "train").select("dataset", "features", "label")
    models = _penalised_models(spark, tables_dir).select("model_path", "dataset").join(grads, "model_path")
    along = rows.join(F.broadcast(models), "dataset").select(
        "model_path",
        (F.col("label") - reg.dot("features", "beta")).alias("r"),
        reg.dot("features", "gradient").alias("xg"),
    )
    line = along.groupBy("model_path").agg(
        F.avg(F.col("r") * F.col("xg")).alias("r_xg"), F.avg(F.col("xg") * F.col("xg")).alias("xg_xg")
    )
    norm = F.aggregate("gradient", F.lit(0.0), lambda acc, v: acc + v * v)
    bends = line.join(grads, "model_path").withColumn("curvature", F.col("xg_xg") + F.col("lam") * norm)
    bound = F.lit(1.0 - reg.ARMIJO_A) * norm
    shrinks = F.ceil(F.ln(bound / F.col("curvature")) / F.lit(math.log(reg.SHRINK_B)))
    first_step = F.when((norm == 0) | (F.col("curvature") <= bound), F.lit(0)).otherwise(shrinks)
    # The logarithm may be off by a rounding error, so the steps beside it are tried too.
    steps = F.explode(F.sequence(F.greatest(first_step - 1, F.lit(0)), first_step + 1)).alias("j")
    ladder = bends.select("*", steps).withColumn("t", F.pow(F.lit(reg.SHRINK_B), F.col("j")))
    lam, t = F.col("lam"), F.col("t")
    moved = F.zip_with("beta", "gradient", lambda b, g: b - t * g)
    gg = F.aggregate("gradient", F.lit(0.0), lambda acc, v: acc + v * v)
    mse_after = F.col("mse") + F.lit(2.0) * t * F.col("r_xg") + t * t * F.col("xg_xg")
    judged = ladder.select(
        "model_path",
        "j",
        "t",
        (F.col("mse") + lam * _penalty()).alias("objective_before"),
        (mse_after + lam * F.aggregate(moved, F.lit(0.0), lambda acc, v: acc + v * v)).alias("objective_after"),
        gg.alias("grad_norm_sq"),
        "curvature",
    )
    passing = F.col("t") * F.col("curvature") <= F.lit(1.0 - reg.ARMIJO_A) * F.col("grad_norm_sq")
    first = Window.partitionBy("model_path").orderBy("j")
    chosen = judged.where(passing | (F.col("grad_norm_sq") == 0)).withColumn("_n", F.row_number().over(first)).where("_n = 1")
    return chosen.select(
        "model_path", F.col("j").cast("int"), "t", "objective_before", "objective_after", "grad_norm_sq"
    )


LINE_SEARCH_SQL = f"""WITH {PARSED_EXAMPLES_SQL}, {PARSED_MODELS_SQL.replace(_DIMS_SQL + ",", "")},
sr AS (SELECT model_path, lam, beta, features, label - {_DOT} AS r FROM rows JOIN okm USING (dataset)
       WHERE split = 'train' AND lam IS NOT NULL),
gi AS (SELECT model_path, i, avg(-2 * r * features[i]) + 2 * any_value(lam) * any_value(beta)[i] AS g
       FROM sr, range(1, len(features) + 1) t(i) GROUP BY model_path, i),
g AS (SELECT model_path, list(g ORDER BY i) AS grad FROM gi GROUP BY model_path),
b AS (SELECT model_path, any_value(lam) AS lam, any_value(beta) AS beta, avg(r * r) AS mse FROM sr GROUP BY model_path),
tr AS (SELECT sr.model_path, j, pow(0.6, j) AS t,
              avg(pow(sr.r + pow(0.6, j) * list_sum(list_transform(list_zip(sr.features, g.grad), lambda p: p[1] * p[2])), 2)) AS mse_after
       FROM sr JOIN g USING (model_path), range(0, 81) s(j) GROUP BY sr.model_path, j),
jd AS (SELECT tr.model_path, j, t, b.mse + b.lam * list_sum(list_transform(b.beta, lambda v: v * v)) AS objective_before,
              mse_after + b.lam * list_sum(list_transform(list_zip(b.beta, g.grad), lambda p: pow(p[1] - t * p[2], 2))) AS objective_after,
              list_sum(list_transform(g.grad, lambda v: v * v)) AS grad_norm_sq
       FROM tr JOIN b USING (model_path) JOIN g USING (model_path))
SELECT model_path, j::INTEGER AS j, t, objective_before, objective_after, grad_norm_sq FROM (
  SELECT *, row_number() OVER (PARTITION BY model_path ORDER BY j) AS n FROM jd
  WHERE objective_after <= objective_before - 0.2 * t * grad_norm_sq OR grad_norm_sq = 0) WHERE n = 1"""

# ---------------------------------------------------------------- second moments and training


def _moments(spark: SparkSession, tables_dir: str, split: str | None = "train") -> DataFrame:
    keys = ["dataset"] if split is not None else ["dataset", "split"]
    return reg.second_moments(_rows(spark, tables_dir, split), keys)


def gram_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean outer product of ``(features, label)`` per dataset and split, in long form."""
    return reg.moments_long(_moments(spark, tables_dir, None), ["dataset", "split"])


GRAM_STATISTICS_SQL = f"""WITH {PARSED_EXAMPLES_SQL},
z AS (SELECT dataset, split, list_append(features, label) AS z FROM rows),
n AS (SELECT dataset, split, count(*)::BIGINT AS n_rows FROM rows GROUP BY ALL)
SELECT dataset, split, (i - 1)::INTEGER AS row_idx, (j - 1)::INTEGER AS col_idx, any_value(n.n_rows) AS n_rows, avg(z[i] * z[j]) AS value
FROM z JOIN n USING (dataset, split), range(1, len(z) + 1) a(i), range(1, len(z) + 1) b(j)
GROUP BY dataset, split, i, j"""


def _dataset_moments(spark: SparkSession, tables_dir: str, dataset: str) -> reg.Moments:
    rows = _rows(spark, tables_dir, "train", dataset)
    got = reg.collect_moments(reg.second_moments(rows, ["dataset"]), "dataset")
    if dataset not in got:
        raise ValueError(f"no valid training row for dataset {dataset!r}")
    return got[dataset]


def _train(spark, tables_dir, dataset, lam, max_iter, eps, method: str = "moments") -> reg.TrainResult:
    """Train on one dataset's rows: from second moments (one pass), or by row scans per update.

    ``method="scan"`` keeps no ``d x d`` matrix; the parsed rows are persisted for
    the run and released after it.
    """
    if method == "moments":
        return reg.train_on_moments(_dataset_moments(spark, tables_dir, dataset), lam, max_iter, eps)
    if method != "scan":
        raise ValueError(f"unknown training method {method!r}; expected 'moments' or 'scan'")
    rows = _rows(spark, tables_dir, "train", dataset).select("features", "label").persist()
    try:
        if rows.isEmpty():
            raise ValueError(f"no valid training row for dataset {dataset!r}")
        return reg.train_by_scan(rows, lam, max_iter, eps)
    finally:
        rows.unpersist()


def ridge_train(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "sensors",
    lam: float = 0.0,
    max_iter: int = 100,
    eps: float = 0.01,
    method: str = "moments",
) -> DataFrame:
    """Coefficients of ridge gradient descent with backtracking on one dataset's training split."""
    res = _train(spark, tables_dir, dataset, lam, max_iter, eps, method)
    return reg.coefficient_frame(spark, res.beta)


def _trace_frame(spark: SparkSession, res: reg.TrainResult) -> DataFrame:
    rows = [(s.iteration, s.t, s.objective, s.grad_norm, s.converged, s.elapsed_seconds) for s in res.trace]
    return spark.createDataFrame(
        rows, "iteration int, t double, objective double, grad_norm double, converged boolean, elapsed_seconds double"
    )


def ridge_train_trace(
    spark: SparkSession, tables_dir: str, dataset: str = "sensors", lam: float = 0.0, max_iter: int = 100, eps: float = 0.01
) -> DataFrame:
    """One row per update of a training run: step, objective and gradient norm after it."""
    return _trace_frame(spark, _train(spark, tables_dir, dataset, lam, max_iter, eps))


def _test_mse(spark: SparkSession, tables_dir: str, fitted: DataFrame, dataset: str | None = None) -> DataFrame:
    """``(dataset, lam, n_test, test_mse)`` of fitted ``(dataset, lam, beta)`` models on the test rows, all or one dataset's."""
    rows = _rows(spark, tables_dir, "test", dataset)
    scored = reg.add_predictions(rows.join(F.broadcast(fitted), "dataset"))
    return scored.groupBy("dataset", "lam").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg("squared_error").alias("test_mse")
    )


def _fitted_frame(spark: SparkSession, fits: list[tuple[str, float, reg.TrainResult]]) -> DataFrame:
    rows = [(ds, float(lam), [float(v) for v in r.beta], r.iterations, r.converged, r.objective) for ds, lam, r in fits]
    return spark.createDataFrame(
        rows, "dataset string, lam double, beta array<double>, iterations int, converged boolean, train_objective double"
    )


def ridge_holdout_mse(
    spark: SparkSession, tables_dir: str, dataset: str = "sensors", lam: float = 0.0, max_iter: int = 100, eps: float = 0.01
) -> DataFrame:
    """Train from zero coefficients, then the test mean squared error of the trained model."""
    res = _train(spark, tables_dir, dataset, lam, max_iter, eps)
    fitted = _fitted_frame(spark, [(dataset, lam, res)])
    scores = _test_mse(spark, tables_dir, fitted.select("dataset", "lam", "beta"), dataset)
    return fitted.join(scores, ["dataset", "lam"], "left").select(
        "dataset", "lam", "iterations", "converged", "train_objective", "test_mse"
    )


def ridge_train_by_dataset(
    spark: SparkSession, tables_dir: str, lam: float = 0.0, max_iter: int = 100, eps: float = 0.01
) -> DataFrame:
    """One ridge model per dataset from a single pass over all training rows."""
    moments = reg.collect_moments(_moments(spark, tables_dir, "train"), "dataset")
    rows = []
    for ds in sorted(moments):
        r = reg.train_on_moments(moments[ds], lam, max_iter, eps)
        rows += [(ds, i, float(v), r.iterations, r.converged) for i, v in enumerate(r.beta)]
    return spark.createDataFrame(
        rows, "dataset string, feature_idx int, value double, iterations int, converged boolean"
    )


DEFAULT_LAMBDAS = (0.0, 0.001, 0.01, 0.1, 1.0)


def ridge_lambda_sweep(
    spark: SparkSession,
    tables_dir: str,
    grid: Sequence[float] = DEFAULT_LAMBDAS,
    max_iter: int = 100,
    eps: float = 0.01,
) -> DataFrame:
    """Train every dataset at every lambda of ``grid`` and mark the lowest test error per dataset.

    Training reads the rows once (second moments); all fitted models are then
    scored in one scan of the test rows. Ties go to the smaller lambda.
    """
    moments = reg.collect_moments(_moments(spark, tables_dir, "train"), "dataset")
    fits = [(ds, float(lam), reg.train_on_moments(moments[ds], float(lam), max_iter, eps)) for ds in sorted(moments) for lam in grid]
    fitted = _fitted_frame(spark, fits)
    scores = _test_mse(spark, tables_dir, fitted.select("dataset", "lam", "beta"))
    out = fitted.join(scores, ["dataset", "lam"], "left")
    w = Window.partitionBy("dataset").orderBy(F.col("test_mse").asc_nulls_last(), F.col("lam").asc())
    return out.withColumn("best", F.row_number().over(w) == 1).select(
        "dataset", "lam", "iterations", "converged", "train_objective", "test_mse", "best"
    )


def ridge_exact_solution(spark: SparkSession, tables_dir: str, lam: float = 0.1) -> DataFrame:
    """The exact ridge optimum per dataset and the objective there."""
    moments = reg.collect_moments(_moments(spark, tables_dir, "train"), "dataset")
    rows = []
    for ds in sorted(moments):
        beta = reg.exact_solution(moments[ds], lam)
        obj = moments[ds].objective(beta, lam)
        rows += [(ds, i, float(v), obj) for i, v in enumerate(beta)]
    return spark.createDataFrame(rows, "dataset string, feature_idx int, value double, objective double")


def ridge_fit(spark: SparkSession, tables_dir: str, lam: float = 0.1) -> DataFrame:
    """A ridge model per dataset at the optimum, solved from the second moments."""
    return ridge_exact_solution(spark, tables_dir, lam).select("dataset", "feature_idx", "value")


# ---------------------------------------------------------------- checkpointed training


class TrainingCheckpoint:
    """Coefficients and update count after every update, as small files in a shared folder.

    Each update writes ``update-<k>.json`` (values in shortest round-trip form, so
    a resumed run continues from exactly the same point). The latest file wins.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def save(self, k: int, beta: np.ndarray, converged: bool = False) -> None:
        body = json.dumps({"iterations": k, "beta": [repr(float(v)) for v in beta], "converged": converged})
        write_small_file(self.spark, f"{self.folder}/update-{k:09d}.json", body)

    def latest(self) -> tuple[int, np.ndarray, bool] | None:
        if not path_exists(self.spark, self.folder):
            return None
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.getPath().getName().startswith("update-"))
        if not names:
            return None
        state = json.loads(read_small_file(self.spark, f"{self.folder}/{names[-1]}"))
        return int(state["iterations"]), np.array([float(v) for v in state["beta"]]), bool(state["converged"])


def train_with_checkpoints(
    moments: reg.Moments,
    checkpoint: TrainingCheckpoint,
    lam: float,
    max_iter: int,
    eps: float,
    stop_after: int | None = None,
) -> reg.TrainResult:
    """Train from the latest checkpoint (or from zero), saving one after every update.

    ``stop_after`` ends this session after that many updates in total, as an
    interrupted run would; the next call resumes from the saved state.
    """
    state = checkpoint.latest()
    start, beta0, done = (0, np.zeros(moments.d), False) if state is None else state
    if done:
        budget = start
    else:
        budget = max_iter if stop_after is None else min(max_iter, stop_after)

    def save(k: int, beta: np.ndarray) -> None:
        g = moments.gradient(beta, lam)
        checkpoint.save(k, beta, bool(np.linalg.norm(g) < eps))

    return reg.train_on_moments(moments, lam, budget, eps, beta0, start, save)


def ridge_train_resume(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "sensors",
    lam: float = 0.0,
    max_iter: int = 100,
    eps: float = 0.01,
    stop_after: int = 5,
    folder: str | None = None,
) -> DataFrame:
    """Run training that stops after ``stop_after`` updates, then resume it from its checkpoint."""
    moments = _dataset_moments(spark, tables_dir, dataset)
    ckpt = TrainingCheckpoint(spark, folder or work_path(spark, f"ridge_train_resume-{dataset}"))
    train_with_checkpoints(moments, ckpt, lam, max_iter, eps, stop_after=stop_after)
    res = train_with_checkpoints(moments, ckpt, lam, max_iter, eps)
    extra = {"iterations": res.iterations, "converged": res.converged}
    coef = reg.coefficient_frame(spark, res.beta, extra)
    return coef.select(F.lit(dataset).alias("dataset"), "feature_idx", "value", "iterations", "converged")


# ---------------------------------------------------------------- train and test entry points


def _quarantine(lines: DataFrame, dims: Mapping[str, int], folder: str) -> DataFrame:
    """Write the unusable lines with path, line number and reason; return the stored table."""
    return persist_to(_audit(lines, dims), folder)


def _model_line(beta: np.ndarray) -> str:
    return ",".join(repr(float(v)) for v in beta) + "\n"


def ridge_train_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "sensors",
    lam: float = 0.0,
    max_iter: int = 100,
    eps: float = 0.01,
    parts: int | None = None,
    model_path: str | None = None,
    run_folder: str | None = None,
) -> DataFrame:
    """Training entry point: validate, train, record progress and save the coefficients.

    Writes under ``run_folder`` (a folder without results of an earlier run; by default a new one
    under the checkpoint folder): ``quarantine/`` (unusable lines), ``trace/`` (one row per update) and
    the model line file at ``model_path`` (default ``run_folder/beta``), overwriting
    it. ``parts`` spreads the lines over that many tasks before they are parsed, for files
    that cannot be split; by default they stay as they are read. It never changes the result.
    """
    run = (run_folder or work_path(spark, f"ridge_train_job-{dataset}")).rstrip("/")
    lines = _lines(spark, tables_dir).where((F.col("split") == "train") & (F.col("dataset") == dataset))
    if parts:
        lines = lines.repartition(int(parts))
    dims = dataset_dims(spark, tables_dir, dataset)
    return _train_and_save(lines, dims, dataset, lam, max_iter, eps, model_path or f"{run}/beta", run)


def _train_and_save(
    lines: DataFrame, dims: Mapping[str, int], dataset: str, lam: float, max_iter: int, eps: float, model_path: str, run: str
) -> DataFrame:
    spark = lines.sparkSession
    _quarantine(lines, dims, f"{run}/quarantine")
    rows = _scan(lines, dims)
    got = reg.collect_moments(reg.second_moments(rows, ["dataset"]), "dataset")
    if dataset not in got:
        raise ValueError(f"no valid training row for dataset {dataset!r}")
    res = reg.train_on_moments(got[dataset], lam, max_iter, eps)
    _trace_frame(spark, res).write.parquet(f"{run}/trace")
    write_small_file(spark, model_path, _model_line(res.beta))
    extra = {"iterations": res.iterations, "grad_norm": float(res.grad_norm), "converged": res.converged}
    return reg.coefficient_frame(spark, res.beta, extra)


def _score_test(spark: SparkSession, tables_dir: str, dataset: str, beta: Sequence[float], run: str) -> tuple[int, float]:
    lines = _lines(spark, tables_dir).where((F.col("split") == "test") & (F.col("dataset") == dataset))
    return _score_lines(lines, dataset_dims(spark, tables_dir, dataset), dataset, beta, run)


def _score_lines(lines: DataFrame, dims: Mapping[str, int], dataset: str, beta: Sequence[float], run: str) -> tuple[int, float]:
    _quarantine(lines, dims, f"{run}/quarantine-test")
    rows = _scan(lines, dims).withColumn("beta", reg.literal_beta(np.asarray(beta)))
    n, m = reg.add_predictions(rows).agg(F.count(F.lit(1)), F.avg("squared_error")).first()
    if not n:
        raise ValueError(f"no valid test row for dataset {dataset!r}")
    return int(n), float(m)


def ridge_test_job(
    spark: SparkSession, tables_dir: str, model_path: str = "models/sensors/lam=0.1/beta", run_folder: str | None = None
) -> DataFrame:
    """Testing entry point: one saved model's mean squared error on its dataset's test files."""
    run = (run_folder or work_path(spark, "ridge_test_job")).rstrip("/")
    found = _models(spark, tables_dir).where(F.col("model_path") == model_path).collect()
    if not found:
        raise ValueError(f"unknown model {model_path!r}")
    m = found[0]
    if m["status"] != "ok":
        raise ValueError(f"model {model_path!r} cannot be used: {m['status']}")
    n, value = _score_test(spark, tables_dir, m["dataset"], m["beta"], run)
    return spark.createDataFrame([(model_path, n, value)], "model_path string, n_rows bigint, mse double")


def ridge_test_model_file(
    spark: SparkSession, tables_dir: str, dataset: str, model_file: str, run_folder: str | None = None
) -> DataFrame:
    """The testing half alone: score a saved model line file on a dataset's test files.

    Returns ``(dataset, model_file, n_rows, mse)``; unusable test lines are
    quarantined under ``run_folder``.
    """
    run = (run_folder or work_path(spark, f"ridge_test_model_file-{dataset}")).rstrip("/")
    text = read_small_file(spark, model_file).strip()
    if not text:
        raise ValueError(f"model file {model_file!r} is empty")
    beta = np.array([float(v) for v in text.split(",")])
    needed = dataset_dims(spark, tables_dir, dataset).get(dataset)
    if beta.size != needed:
        raise ValueError(f"model file {model_file!r} has {beta.size} coefficients, dataset {dataset!r} needs {needed}")
    n, value = _score_test(spark, tables_dir, dataset, beta, run)
    return spark.createDataFrame(
        [(dataset, model_file, n, value)], "dataset string, model_file string, n_rows bigint, mse double"
    )


def ridge_train_test_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "sensors",
    lam: float = 0.0,
    max_iter: int = 100,
    eps: float = 0.01,
    parts: int | None = None,
    run_folder: str | None = None,
) -> DataFrame:
    """Train, save the model line, reload it and score the test files in one run."""
    run = (run_folder or work_path(spark, f"ridge_train_test_job-{dataset}")).rstrip("/")
    model_file = f"{run}/beta"
    coef = ridge_train_job(spark, tables_dir, dataset, lam, max_iter, eps, parts, model_file, run)
    summary = coef.select("iterations", "converged").first()
    scored = ridge_test_model_file(spark, tables_dir, dataset, model_file, run).first()
    beta = np.array([float(v) for v in read_small_file(spark, model_file).strip().split(",")])
    moments = _dataset_moments(spark, tables_dir, dataset)
    value = scored["mse"]
    return spark.createDataFrame(
        [(dataset, float(lam), int(summary["iterations"]), bool(summary["converged"]), moments.objective(beta, lam), value)],
        "dataset string, lam double, iterations int, converged boolean, train_objective double, test_mse double",
    )


# ---------------------------------------------------------------- CSV files outside the stored tables


def _file_lines(spark: SparkSession, paths: Sequence[str] | str, split: str) -> DataFrame:
    """The lines of real CSV files, in the shape of the stored listing, as one dataset named ``files``."""
    names = F.lit("files").alias("dataset"), F.lit(split).alias("split")
    return numbered_lines(spark, paths).select(*names, "path", "line_no", "line")


def train_on_files(
    spark: SparkSession,
    paths: Sequence[str] | str,
    model_path: str,
    lam: float = 0.0,
    max_iter: int = 100,
    eps: float = 0.01,
    run_folder: str | None = None,
) -> DataFrame:
    """Trains on CSV files or folders and saves the coefficients as one line at ``model_path``.

    The feature count is learned from the lines. Unusable lines and the trace of the training go to
    ``run_folder``. Returns the coefficients as ``ridge_train_job`` does.
    """
    lines = _file_lines(spark, paths, "train")
    run = (run_folder or work_path(spark, "train_on_files")).rstrip("/")
    return _train_and_save(lines, feature_counts(lines, {}), "files", lam, max_iter, eps, model_path, run)


def error_on_files(
    spark: SparkSession, paths: Sequence[str] | str, model_path: str, run_folder: str | None = None
) -> tuple[int, float]:
    """The number of usable lines of CSV files and the mean squared error of a saved model on them.

    A line is usable if it has one number for each coefficient and the label.
    """
    beta = [float(v) for v in read_small_file(spark, model_path).strip().split(",")]
    run = (run_folder or work_path(spark, "error_on_files")).rstrip("/")
    return _score_lines(_file_lines(spark, paths, "test"), {"files": len(beta)}, "files", beta, run)


# ---------------------------------------------------------------- cross-validation


def fold_of(k: int) -> F.Column:
    """Fold ``0..k-1`` of a labelled line, by a hash of its file and line number.

    Repeated reads of one line share a fold, so no line is both trained on and
    validated against.
    """
    return F.pmod(F.xxhash64("path", "line_no"), F.lit(k)).cast("int")


def ridge_cross_validation(
    spark: SparkSession,
    tables_dir: str,
    grid: Sequence[float] = DEFAULT_LAMBDAS,
    k: int = 5,
    max_iter: int = 100,
    eps: float = 0.01,
) -> DataFrame:
    """k-fold cross-validated error of ridge training per dataset and lambda, and the best lambda.

    One pass gets the second moments of every (dataset, fold) of the training
    split. For each fold, training uses the moments of the other folds combined
    (weighted by row counts) and the validation error is evaluated on the fold's
    own moments, so no row is read again. ``valid_mse`` is the mean over folds
    of the per-fold error; ``best`` marks the lowest, ties to the smaller lambda.
    """
    rows = _rows(spark, tables_dir, "train").withColumn("fold", fold_of(k))
    flat = reg.second_moments(rows, ["dataset", "fold"]).collect()
    per: dict[str, dict[int, reg.Moments]] = {}
    for r in flat:
        per.setdefault(r["dataset"], {})[r["fold"]] = reg.Moments.from_flat(r["moments"], r["n_rows"])
    out = []
    for ds in sorted(per):
        folds = per[ds]
        for lam in grid:
            errors = []
            for f in sorted(folds):
                rest = [m for g, m in folds.items() if g != f]
                if not rest:
                    continue
                fit = reg.train_on_moments(reg.combine(rest), float(lam), max_iter, eps)
                errors.append(reg.mean_squared_error_of(folds[f], fit.beta))
            if errors:
                out.append((ds, float(lam), len(errors), float(np.mean(errors))))
    scored = spark.createDataFrame(out, "dataset string, lam double, folds int, valid_mse double")
    w = Window.partitionBy("dataset").orderBy(F.col("valid_mse").asc(), F.col("lam").asc())
    return scored.withColumn("best", F.row_number().over(w) == 1)
