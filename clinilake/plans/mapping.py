"""Applying a concept map to the five domain tables and keeping the result.

A run starts from the tables that the last one stored, at first from the built
warehouse, so mapped concepts stay mapped and the same map never updates a row
twice.  The rewritten tables (only concept columns change) and the typed map are
stored in a new generation; :func:`mapped_cdm` reads them beside the other tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..operators import vocabulary
from ..sources import storage
from .warehouse import store, stored_cdm, warehouse_for

REPORT_SCHEMA = "table_name string, n_updated bigint, unmapped_pct double"


def mapped_root(spark: SparkSession, data_dir: str) -> str:
    """The folder of the mapped tables inside the stored warehouse that they were made from."""
    stored_cdm(spark, data_dir)
    return f"{storage.current_generation(spark, warehouse_for(spark, data_dir))}/mapped"


def apply_and_store(spark: SparkSession, tables: dict[str, DataFrame], stcm: DataFrame,
                    root: str, vocabulary_id: str = vocabulary.DEFAULT_VOCABULARY
                    ) -> DataFrame:
    """Map the tables last stored under ``root``, or ``tables`` if there are none yet."""
    tables = open_mapped(spark, root) or tables

    def fill(generation: str) -> list[tuple]:
        store(stcm, f"{generation}/vocabulary/source_to_concept_map", sort_by=None)
        stored_map = spark.read.parquet(f"{generation}/vocabulary/source_to_concept_map")

        def apply_one(table: str) -> tuple[str, int, float]:
            path = f"{generation}/omop/{table}"
            store(vocabulary.apply_concept_map(tables[table], table, stored_map, vocabulary_id), path)
            # Concepts only ever leave 0, so two scans of one column tell how many did.
            before = vocabulary.coverage(tables[table], table).first()
            after = vocabulary.coverage(spark.read.parquet(path), table).first()
            return table, before["n_unmapped"] - after["n_unmapped"], after["unmapped_pct"]

        with ThreadPoolExecutor(max_workers=len(vocabulary.DOMAIN_NAMES)) as pool:
            return list(pool.map(apply_one, vocabulary.DOMAIN_NAMES))

    _, rows = storage.publish(spark, root, fill, lambda _: "")
    return spark.createDataFrame([*rows, ("total", sum(r[1] for r in rows), None)], REPORT_SCHEMA)


def open_mapped(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    generation = storage.current_generation(spark, root)
    if generation is None:
        return None
    return {t: spark.read.parquet(f"{generation}/omop/{t}") for t in vocabulary.DOMAIN_NAMES}


def mapped_cdm(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored warehouse with its domain tables as the last map run left them."""
    return stored_cdm(spark, data_dir) | (open_mapped(spark, mapped_root(spark, data_dir)) or {})
