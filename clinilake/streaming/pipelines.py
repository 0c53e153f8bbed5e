"""The streaming pipelines.

* :func:`append_csv_exports` - headed CSV files landing in a folder are appended
  to a bronze table; the file source records every file it has read in the
  query checkpoint, so each file is read exactly once, across restarts too.
* :func:`stream_measurements` - observation files become measurement rows per
  micro-batch, joined to the static person and visit staging tables, with no
  watermark: late rows are kept, repeats too.  Ids are the batch number in the
  high bits and a dense number inside the batch, so they are distinct and
  positive without coordination.
* :func:`stream_condition_pairs` - the distinct (code, person) and (code, label)
  pairs seen so far are kept as stored state; the prevalence per label is a
  join of the two, exact at any point in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cdm as cdm_ops
from ..operators.keys import with_dense_id
from ..sources import storage
from ..sources.bronze import CSV_OPTIONS, QUOTED_EMPTY, text_value
from .sink import append_batch, read_appended

BATCH_ID_SHIFT = 40
#: Files that one batch takes together, so that the static tables are joined once for many.
FILES_PER_BATCH = 64

MEASUREMENT_SCHEMA = T.StructType([
    T.StructField("measurement_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("measurement_concept_id", T.IntegerType()),
    T.StructField("measurement_date", T.DateType()),
    T.StructField("measurement_type_concept_id", T.IntegerType()),
    T.StructField("value_as_number", T.DoubleType()),
    T.StructField("unit_source_value", T.StringType()),
    T.StructField("measurement_source_value", T.StringType()),
    T.StructField("visit_occurrence_id", T.LongType()),
])
CODE_PERSON_SCHEMA = T.StructType([T.StructField("code", T.StringType()),
                                   T.StructField("person_id", T.LongType())])
CODE_LABEL_SCHEMA = T.StructType([T.StructField("code", T.StringType()),
                                  T.StructField("description", T.StringType())])


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger",
                                                    max_files_per_trigger)
    if fmt == "csv":
        reader = reader.options(**{k: v for k, v in CSV_OPTIONS.items()
                                   if k != "inferSchema"}).option("enforceSchema", "false")
        reader = reader.option("emptyValue", QUOTED_EMPTY)
    if not _is_dir(spark, path):
        # A single file: watch its folder for files of that name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader, path = reader.option("pathGlobFilter", name), folder
    return reader.format(fmt).load(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def append_csv_exports(spark: SparkSession, landing_dir: str, columns: list[str],
                       table_dir: str, checkpoint: str) -> DataFrame:
    """Append every CSV file of ``landing_dir`` not yet read to the bronze table at
    ``table_dir`` (a Parquet file sink); return the bronze table."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    stream = file_stream(spark, landing_dir, schema, "csv", max_files_per_trigger=16)
    stream = stream.select(*[text_value(F.col(c)).alias(c) for c in columns])
    _run(stream.writeStream.format("parquet").option("path", table_dir), checkpoint)
    return spark.read.schema(schema).parquet(table_dir)


def stream_measurements(spark: SparkSession, observations_path: str, schema: T.StructType,
                        stg_person: DataFrame, stg_visit: DataFrame, table_dir: str,
                        checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Turn streamed observations into measurement rows appended to ``table_dir``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        linked = cdm_ops.linked_measurements(batch, stg_person, stg_visit)
        out = with_dense_id(linked, "_local_id").select(
            ((F.lit(batch_id + 1).cast("long") * F.lit(1 << BATCH_ID_SHIFT))
             + F.col("_local_id")).alias("measurement_id"), *linked.columns)
        append_batch(out, table_dir, batch_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        with storage.scratch(spark):
            append(batch, batch_id)

    stream = file_stream(spark, observations_path, schema,
                         max_files_per_trigger=max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(process), checkpoint)
    return read_appended(spark, table_dir, MEASUREMENT_SCHEMA)


def stream_condition_pairs(spark: SparkSession, conditions_path: str, schema: T.StructType,
                           stg_person: DataFrame, state_dir: str, checkpoint: str,
                           max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Keep the distinct (code, person_id) and (code, description) pairs of the
    streamed conditions in ``state_dir``."""
    persons = stg_person.select(F.col("person_source_value").alias("patient"), "person_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        pairs = (batch.select("patient", "code").join(persons, "patient")
                 .select("code", "person_id").distinct())
        seen = read_appended(spark, f"{state_dir}/code_person", CODE_PERSON_SCHEMA)
        append_batch(pairs.join(seen, ["code", "person_id"], "left_anti"),
                     f"{state_dir}/code_person", batch_id)
        labels = batch.select("code", "description").distinct()
        seen_labels = read_appended(spark, f"{state_dir}/code_label", CODE_LABEL_SCHEMA)
        new_labels = labels.join(seen_labels, (labels["code"] == seen_labels["code"])
                                 & labels["description"].eqNullSafe(seen_labels["description"]),
                                 "left_anti")
        append_batch(new_labels, f"{state_dir}/code_label", batch_id)

    stream = file_stream(spark, conditions_path, schema,
                         max_files_per_trigger=max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(process), checkpoint)


def prevalence_from_pairs(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct persons per label from the stored pairs (no cut, no rank)."""
    persons = read_appended(spark, f"{state_dir}/code_person", CODE_PERSON_SCHEMA)
    labels = read_appended(spark, f"{state_dir}/code_label", CODE_LABEL_SCHEMA)
    return (labels.join(persons, "code").groupBy("description")
            .agg(F.count_distinct("person_id").alias("patient_count")))
