"""Reading CDM tables: from a stored warehouse folder, or from a relational
database over JDBC, split into parallel range reads on a numeric key.

Table names are checked against a strict identifier pattern before they reach
a path or a query, so a name can never smuggle in a path or SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from . import storage

SAFE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def safe_name(name: str) -> str:
    if not isinstance(name, str) or not SAFE_NAME.match(name):
        raise ValueError(f"unsafe table name: {name!r}")
    return name


def read_cdm_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """A table of the newest committed warehouse generation; fails when none exists."""
    generation = storage.current_generation(spark, warehouse_dir)
    if generation is None:
        raise FileNotFoundError(f"no committed warehouse under {warehouse_dir}")
    return spark.read.parquet(f"{generation}/omop/{safe_name(name)}")


def read_jdbc_table(spark: SparkSession, url: str, name: str, key: str,
                    num_partitions: int = 64, properties: dict | None = None,
                    schema: str | None = None) -> DataFrame:
    """A database table read in ``num_partitions`` parallel ranges of ``key``.

    The key's bounds come from one aggregate query pushed to the database."""
    props = dict(properties or {})
    table = safe_name(name) if schema is None else f"{safe_name(schema)}.{safe_name(name)}"
    column = safe_name(key)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi "
                                  f"FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1,
                           numPartitions=max(1, num_partitions), properties=props)
