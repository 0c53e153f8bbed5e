"""An idempotent append sink for ``foreachBatch``.

Each micro-batch is written into its own fresh folder and then published by a
marker named after the batch id.  A batch replayed after a restart finds its
marker and writes nothing, so the stored table gets every batch exactly once,
and nothing is ever deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import storage

MARKERS = "_batches"


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> bool:
    """Store one micro-batch; False when the batch was already stored."""
    spark = df.sparkSession
    marker = f"{table_dir}/{MARKERS}/{batch_id:012d}"
    if storage.exists(spark, marker):
        return False
    folder = storage.new_generation(f"{table_dir}/data").rsplit("/", 1)[1]
    df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{table_dir}/data/{folder}")
    storage.write_marker(spark, marker, folder)
    return True


def committed_folders(spark: SparkSession, table_dir: str) -> list[str]:
    return [f"{table_dir}/data/{storage.read_marker(spark, f'{table_dir}/{MARKERS}/{m}')}"
            for m in storage.list_files(spark, f"{table_dir}/{MARKERS}")]


def read_appended(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The stored table: every committed batch."""
    folders = committed_folders(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
