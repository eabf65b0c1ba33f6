"""Ridge models that follow a stream of labelled CSV lines.

The exact optimum depends on the rows only through their second moments, and these add up. Each
micro-batch stores the moments of its own rows and its unusable lines under its id, so one that is repeated
after a failure replaces what it wrote before, and no row is ever read again. The current models are solved
from the sum of all batches, each dataset where its moments are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.operators import regression as reg
from lexridge.session import path_exists
from lexridge.sources.labelled import labelled_csv_audit, scan_labelled_csv
from lexridge.sources.models import write_model_line
from lexridge.streaming.jobs import run_available

MOMENTS = "dataset string, n_rows long, moments array<double>"


def follow_examples(lines: DataFrame, dims: Mapping[str, int], folder: str, lam: float = 0.1) -> None:
    """Takes in the lines of a stream (dataset, split, path, line_no, line) that are new since the last call.

    Under ``folder``: ``moments`` and ``quarantine`` with one part per micro-batch, ``models`` with the models after
    each micro-batch, one CSV line per dataset, and the stream's ``checkpoint``. A restart goes on where
    the stream stopped.
    """
    root = folder.rstrip("/")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id:012d}"
        batch = batch.persist()
        try:
            labelled_csv_audit(batch, dims).write.mode("overwrite").parquet(f"{root}/quarantine/{part}")
            reg.second_moments(scan_labelled_csv(batch, dims), ["dataset"]).write.mode("overwrite").parquet(f"{root}/moments/{part}")
        finally:
            batch.unpersist()
        models = current_models(batch.sparkSession, root, lam).select(F.col("dataset").alias("model"), "beta")
        write_model_line(models, f"{root}/models/{part}")

    run_available(lines, f"{root}/checkpoint", take_in, mode="append")


def current_models(spark: SparkSession, folder: str, lam: float = 0.1) -> DataFrame:
    """The exact ridge optimum of every dataset over all rows so far: dataset, n_rows and beta.

    A dataset without a usable row has no model, nor has one whose numbers are too large to solve for.
    """
    path = f"{folder.rstrip('/')}/moments"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "dataset string, n_rows long, beta array<double>")
    parts = spark.read.schema(MOMENTS).parquet(path)
    # The mean over all rows is the mean over the batches, weighted by their rows.
    mean = Summarizer.mean(array_to_vector("moments"), F.col("n_rows").cast("double"))
    moments = parts.groupBy("dataset").agg(F.sum("n_rows").alias("n_rows"), mean.alias("mean")).select(
        "dataset", "n_rows", vector_to_array("mean").alias("moments")
    )
    solved = reg.fit_each(moments, "dataset", lambda own: reg.exact_solution(own, lam))
    return solved.where("beta is not null").select("dataset", "n_rows", "beta")
