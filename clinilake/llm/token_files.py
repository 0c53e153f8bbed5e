"""Stores token ids of texts as ORC files and reads them back.

Rows lie in ascending id order, so the row indexes and the Bloom filters on the id
let a reader skip stripes, and stripes are read in parallel.  Ids are integers of a
list column, which ORC run-length encodes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.llm.tokens import encoder

END_OF_TEXT = 0
_BATCH_TOKENS = 1 << 20


def write_tokens(docs: DataFrame, vocabulary: str, path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write (id, token_ids) of every row to ``path``, an end token behind each text.

    A NULL text is an empty one.  Rows with a NULL id come first, rows that share
    an id lie next to each other; other columns are left out.
    """
    rows = docs.select(id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)

        def table(ids: list, found: list[np.ndarray]) -> pa.RecordBatch:
            bounds = np.zeros(len(found) + 1, dtype=np.int32)
            np.cumsum([len(x) for x in found], out=bounds[1:])
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found)))
            return pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), lists],
                                              names=[id_col, "token_ids"])

        for batch in batches:
            ids, found, held = [], [], 0
            for row, text in zip(*batch.columns, strict=True):
                ids.append(row.as_py())
                found.append(np.array([*encode(text.as_py() or ""), END_OF_TEXT], dtype=np.int32))
                held += len(found[-1])
                if held >= _BATCH_TOKENS:
                    yield table(ids, found)
                    ids, found, held = [], [], 0
            if ids:
                yield table(ids, found)

    (rows.repartitionByRange(id_col).sortWithinPartitions(id_col)
     .mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, token_ids array<int>")
     .write.option("orc.bloom.filter.columns", id_col).option("orc.row.index.stride", 1000)
     .option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, token_ids) rows as ``write_tokens`` stored them."""
    return spark.read.orc(path).select(id_col, "token_ids")


def token_positions(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) per stored row; ``start`` counts the tokens of all rows before it.

    Only lengths and checksums are shuffled.  The totals that are added up in one
    task are one row per file.
    """
    stored = read_tokens(spark, path, id_col).select(id_col, "token_ids", F.input_file_name().alias("file"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                names=[id_col, "file", "n_tokens", "ids_crc32"])

    rows = stored.mapInArrow(run, f"`{id_col}` {stored.schema[id_col].dataType.simpleString()}, file string, "
                                  "n_tokens long, ids_crc32 long")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.min(id_col).alias("_first"), F.sum("n_tokens").alias("_all"))
    files = files.select("file", F.coalesce(F.sum("_all").over(before(Window.orderBy("_first", "file"))), F.lit(0)).alias("_before"))
    in_file = before(Window.partitionBy("file").orderBy(id_col, "ids_crc32", "n_tokens"))
    return (rows.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
            .join(files, "file").select(id_col, (F.col("_before") + F.col("_inside")).alias("start"), "n_tokens", "ids_crc32"))
