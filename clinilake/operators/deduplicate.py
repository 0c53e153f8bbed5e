"""Removing repeated rows and repeated ids from the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import digest
from ..sources import storage

#: Tables with one row per id, and the others, of which equal rows are removed.
TABLES = {"patients": "id", "encounters": "id", "conditions": None, "medications": None, "procedures": None, "observations": None}
REPORT_SCHEMA = "table_name string, n_in bigint, n_kept bigint, n_removed bigint"
RUN = 4096


def counted_rows(table: DataFrame, id_col: str | None) -> DataFrame:
    """Each different row with ``_n``, how often it came, and ``_keep``, whether one of them stays.

    Digests show which rows are repeated; only those are grouped by their texts, as most
    rows come once and would fill a task's memory.  Of different rows with one id the
    first in text order stays; a NULL id is none, so rows without one are not compared."""
    columns = [F.col(f"`{c}`") for c in table.columns]
    keyed = table.withColumn("_digest", digest(*columns))
    path = storage.scratch_folder(table.sparkSession, "repeated")  # stored, so that joins know if it is small
    keyed.groupBy("_digest").count().where("count > 1").select("_digest").write.parquet(path)
    repeated = table.sparkSession.read.parquet(path)
    once = keyed.join(repeated, "_digest", "left_anti").select(*columns, F.lit(1).cast("long").alias("_n"))
    rows = once.unionByName(keyed.join(repeated, "_digest", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")))
    if id_col is None:
        return rows.withColumn("_keep", F.lit(True))
    first = F.row_number().over(Window.partitionBy(id_col).orderBy(*(F.col(f"`{c}`") for c in table.columns)))
    named = rows.where(F.col(id_col).isNotNull()).withColumn("_keep", first == 1)
    return named.unionByName(rows.where(F.col(id_col).isNull()).withColumn("_keep", F.lit(True)))


def removed_rows(counted: DataFrame) -> DataFrame:
    """The rows that don't stay, each as often as it came."""
    rows = counted.withColumn("_n", F.col("_n") - F.col("_keep").cast("int")).where("_n > 0")
    # Two steps, so that no array grows with the number of copies of a row.
    runs = rows.withColumn("_run", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / RUN))))
    copies = runs.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(F.lit(RUN), F.col("_n") - F.col("_run") * RUN))))
    return copies.drop("_n", "_keep", "_run", "_copy")


def deduplicate(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> tuple[str, DataFrame]:
    """Store cleaned tables as ``<name>.parquet`` and what was removed as ``quarantine/<name>.parquet``.

    Returns the folder, which other jobs can read as raw tables, and the report
    (table_name, n_in, n_kept, n_removed)."""
    def fill(generation: str) -> list[tuple]:
        report = []
        for name, id_col in TABLES.items():
            path = storage.scratch_folder(spark, "counted")
            counted_rows(raw[name], id_col).write.parquet(path)
            counted = spark.read.parquet(path)
            counted.where("_keep").drop("_n", "_keep").write.parquet(f"{generation}/{name}.parquet")
            removed_rows(counted).write.parquet(f"{generation}/quarantine/{name}.parquet")
            n_in = counted.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
            report.append((name, n_in, *(spark.read.parquet(f"{generation}/{f}{name}.parquet").count() for f in ("", "quarantine/"))))
        return report

    generation, report = storage.publish(spark, root, fill, lambda _: "")
    return generation, spark.createDataFrame(report, REPORT_SCHEMA)
