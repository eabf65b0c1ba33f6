"""Ridge models of all dataset folders at once.

There may be any number of datasets. Each is trained where its second moments are, so the work grows
with the cluster and not with a loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.operators import regression as reg
from lexridge.plans.common import persist_to, table
from lexridge.session import path_exists, work_path
from lexridge.sources.labelled import labelled_csv_audit, numeric_rows
from lexridge.sources.models import read_model_line, write_model_line
from lexridge.sources.text import numbered_lines


def folder_lines(spark: SparkSession, train: str, test: str) -> DataFrame:
    """The lines of CSV files in dataset folders below two folders, ``<train>/<dataset>/...`` and ``<test>/<dataset>/...``."""
    # Paths are percent-encoded, but a plus sign in them is a plus sign.
    name = F.url_decode(F.replace(F.element_at(F.split("path", "/"), -2), F.lit("+"), F.lit("%2B"))).alias("dataset")
    of_split = [
        numbered_lines(spark, f"{folder.rstrip('/')}/*").select(
            name, F.lit(split).alias("split"), "path", "line_no", "line"
        )
        for split, folder in (("train", train), ("test", test))
    ]
    return of_split[0].unionByName(of_split[1])


def train_folders(lines: DataFrame, run: str, lam: float = 0.0, max_iter: int = 100, eps: float = 0.01) -> DataFrame:
    """Trains, saves, reloads and tests one model per dataset of ``lines`` (dataset, split, path, line_no, line).

    The feature count of a dataset is the one that most of its numeric training lines have, the larger one on
    a tie. It is found in the pass that sums up the second moments: these are kept for each width, and the most
    frequent one is trained on. Under ``run``, which must be a new folder, the job leaves ``quarantine`` (lines
    without d + 1 numbers), ``moments`` and ``models`` (one CSV line per dataset).

    Returns, for every dataset with a usable training line, n_features, n_train, n_test, iterations, converged
    and test_mse, which is null without test lines. Repeated lines count each time.
    """
    spark = lines.sparkSession
    if path_exists(spark, run):
        raise FileExistsError(f"output folder already exists: {run}")
    rows = numeric_rows(lines).withColumn("d", F.size("numbers") - 1)
    rows = rows.withColumns({"features": F.expr("slice(numbers, 1, d)"), "label": F.element_at("numbers", -1)})
    by_width = reg.second_moments(rows.where("split = 'train'"), ["dataset", "d"])
    commonest = F.max_by(F.struct("d", "n_rows", "moments"), F.struct("n_rows", "d")).alias("own")
    moments = persist_to(by_width.groupBy("dataset").agg(commonest).select("dataset", "own.*"), f"{run}/moments")
    persist_to(labelled_csv_audit(lines, moments.select("dataset", "d")), f"{run}/quarantine")

    fitted = persist_to(reg.fit_each(moments, "dataset", lambda own: reg.train_on_moments(own, lam, max_iter, eps)), f"{run}/fits")
    write_model_line(fitted.where("beta is not null").select(F.col("dataset").alias("model"), "beta"), f"{run}/models", "errorifexists")
    models = read_model_line(spark, f"{run}/models").withColumnRenamed("model", "dataset")
    test = rows.where("split = 'test'").join(moments.select("dataset", "d"), ["dataset", "d"])
    errors = reg.add_predictions(test.join(models, "dataset")).groupBy("dataset").agg(F.avg("squared_error").alias("test_mse"))
    counts = test.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_test"))
    return fitted.join(counts, "dataset", "left").join(errors, "dataset", "left").select(
        "dataset", "n_features", F.col("n_rows").alias("n_train"), F.coalesce("n_test", F.lit(0)).alias("n_test"),
        "iterations", "converged", "test_mse",
    )


def ridge_folder_job(
    spark: SparkSession, tables_dir: str, lam: float = 0.0, max_iter: int = 100, eps: float = 0.01, run_folder: str | None = None
) -> DataFrame:
    """Trains and tests a model for every dataset of the stored CSV lines; see :func:`train_folders`."""
    run = (run_folder or work_path(spark, "ridge_folder_job")).rstrip("/")
    return train_folders(table(spark, tables_dir, "example_lines"), run, lam, max_iter, eps)
