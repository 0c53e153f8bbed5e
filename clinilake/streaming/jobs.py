"""Streaming jobs over a folder of ``<name>.parquet`` tables: the raw table is
read as a file stream, and state, checkpoints and output go to a fresh folder
under the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.warehouse import stored_cdm
from ..sources import storage
from ..sources.tables import table_path
from . import pipelines


def _run_dir(spark: SparkSession, name: str) -> str:
    return storage.new_generation(f"{storage.work_dir(spark)}/streams/{name}")


def observations_stream_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    path = table_path(data_dir, "observations")
    run = _run_dir(spark, "measurement")
    schema = spark.read.parquet(path).schema
    return pipelines.stream_measurements(spark, path, schema, cdm["stg_person"],
                                         cdm["stg_visit"], f"{run}/measurement",
                                         f"{run}/checkpoint")


def condition_prevalence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    path = table_path(data_dir, "conditions")
    run = _run_dir(spark, "prevalence")
    schema = spark.read.parquet(path).schema
    pipelines.stream_condition_pairs(spark, path, schema, cdm["stg_person"],
                                     f"{run}/state", f"{run}/checkpoint")
    return pipelines.prevalence_from_pairs(spark, f"{run}/state")
