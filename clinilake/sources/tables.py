"""Reading raw (bronze) tables stored as Parquet.

Column names are lower-cased, because exports arrive with headers in any case.
Two hidden row-identity columns are added: a hash of the file a row comes from
and its index inside that file.  They are free when unused (column pruning drops
them from the scan) and give every raw row a stable identity for dense keys and
for spreading repeated rows.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import exists

#: What Spark raises for a table that is absent or damaged.
UNREADABLE = (PySparkException, Py4JJavaError)
SOURCE_FILE = "_src_file"
SOURCE_ROW = "_src_row"
ROW_IDENTITY = (SOURCE_FILE, SOURCE_ROW)

# The raw tables the CDM build reads, with the columns it needs.
CDM_SOURCE_COLUMNS = {
    "patients": ["id", "birthdate", "deathdate", "gender", "race", "ethnicity"],
    "encounters": ["id", "patient", "start", "stop", "encounterclass"],
    "conditions": ["patient", "encounter", "start", "stop", "code", "description"],
    "medications": ["patient", "encounter", "start", "stop", "code"],
    "procedures": ["patient", "encounter", "start", "code"],
    "observations": ["patient", "encounter", "date", "code", "description", "value",
                     "units", "type"],
}
CDM_SOURCES = tuple(CDM_SOURCE_COLUMNS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def opened(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table; None, with a warning, if it is absent or damaged."""
    try:
        return spark.read.parquet(path)
    except UNREADABLE as error:
        logging.getLogger("clinilake.tables").warning("cannot open %s: %s", path, error)
        return None


def read_parquet_table(spark: SparkSession, path: str, identity: bool = True) -> DataFrame:
    """A stored table with lower-case names and, optionally, row identity columns."""
    raw = spark.read.parquet(path)
    cols = [F.col(f"`{c}`").alias(c.lower()) for c in raw.columns]
    if identity:
        cols += [F.xxhash64(F.col("_metadata.file_path")).alias(SOURCE_FILE),
                 F.col("_metadata.row_index").alias(SOURCE_ROW)]
    return raw.select(*cols)


def read_raw(spark: SparkSession, folder: str, name: str, identity: bool = True) -> DataFrame:
    """The raw table ``name`` of a folder of ``<name>.parquet`` tables."""
    return read_parquet_table(spark, table_path(folder, name), identity)


def read_raw_tables(spark: SparkSession, folder: str, names=CDM_SOURCES, identity: bool = True,
                    optional: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The raw tables by name; one of ``optional`` that the folder lacks has no rows."""
    def read(name: str) -> DataFrame:
        if name in optional and not exists(spark, table_path(folder, name)):
            columns = [f"{c} string" for c in CDM_SOURCE_COLUMNS[name]] + [f"{c} bigint" for c in ROW_IDENTITY if identity]
            return spark.createDataFrame([], ", ".join(columns))
        return read_raw(spark, folder, name, identity)

    return {n: read(n) for n in names}


def data_columns(df: DataFrame) -> list[str]:
    """The columns of a raw table without the hidden identity columns."""
    return [c for c in df.columns if c not in ROW_IDENTITY]


def identity_columns(df: DataFrame) -> list[str]:
    return [c for c in ROW_IDENTITY if c in df.columns]
