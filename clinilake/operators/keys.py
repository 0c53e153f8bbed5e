"""Dense surrogate keys: number every row of a table 1..N.

A global ``row_number()`` window moves the whole table into one task, and
``monotonically_increasing_id`` is unique but not dense.  Instead the rows are
sorted by range and written once; a row's number is the rows in the files before
its own plus its place in the file.  Range sorting by the whole key spreads a
frequent first key over many files, and the stored table keeps the numbers the
same however often it is read and whatever executors are lost meanwhile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources import storage
from ..sources.tables import ROW_IDENTITY


def with_dense_id(df: DataFrame, id_col: str, order: Sequence[str] | None = None,
                  tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add ``id_col`` holding each row's 1-based position.

    ``order`` lists columns sorted ascending, text by code point, NULLs last;
    ``tiebreak`` columns follow it and split groups of equal keys.  Without
    ``order`` rows are numbered as they lie.  Every row is kept, and every column but the
    hidden row identity, which only splits ties.
    Callers that store the result do so in a ``storage.scratch`` block, which removes
    the copy that the rows are read from.
    """
    spark = df.sparkSession
    path = storage.scratch_folder(spark, "numbered")
    placed = df
    if order:
        keys = [F.asc_nulls_last(k) for k in dict.fromkeys([*order, *tiebreak]) if k in df.columns]
        placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = placed.drop(*ROW_IDENTITY)
    placed.write.options(maxRecordsPerFile=0, compression="zstd").parquet(path)

    rows = (spark.read.schema(placed.schema).parquet(path)
            .select("*", F.col("_metadata.file_name").alias("_file"),
                    F.col("_metadata.row_index").alias("_place")))
    # One row per file; a file's name carries the number of the task that wrote it.
    task = F.regexp_extract("_file", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy(task, "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (rows.join(F.broadcast(files), "_file")
            .withColumn(id_col, F.col("_before") + F.col("_place") + 1)
            .select(*placed.columns, id_col))
