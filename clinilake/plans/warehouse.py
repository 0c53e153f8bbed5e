"""Building, storing and opening the CDM warehouse.

A build reads the six raw tables once, stores staging first (so persons and
visits are numbered exactly once per build and every mart reads the same ids),
then stores the nine CDM tables and the verdict of their constraints, then switches
readers over.  A refresh also applies the reviewed concept map while the tables are
stored, so all later readers see mapped concepts.  Each table is
written sorted by ``person_id`` within its files, so per-person lookups skip row
groups by their statistics.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdm as cdm_ops
from ..operators import quality, vocabulary
from ..operators.cohort import code_labels
from ..sources import storage
from ..sources.tables import CDM_SOURCES, opened, read_raw_tables, table_path

#: Raise it when a build would store other tables or values than before.
BUILD_VERSION = "4"
REPORT_SCHEMA = "table_name string, n_rows bigint"
REFRESH_SCHEMA = f"{REPORT_SCHEMA}, n_mapped bigint, n_unmapped bigint"
STAGING_TABLES = ("stg_person", "stg_visit")


def store(df: DataFrame, path: str, sort_by: str | None = "person_id") -> None:
    writer = df.sortWithinPartitions(sort_by) if sort_by and sort_by in df.columns else df
    writer.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def build_into(spark: SparkSession, raw: dict[str, DataFrame], generation: str, parallel_tables: int = 4,
               finish: Callable[[str, DataFrame], DataFrame] = lambda name, table: table) -> list[tuple[str, int]]:
    """Store staging, code labels and the nine CDM tables under ``generation``; (CDM table, rows).

    ``finish`` gets each CDM table by name before it is stored."""
    store(cdm_ops.stg_person(raw["patients"]), f"{generation}/staging/stg_person")
    store(cdm_ops.stg_visit(raw["encounters"], spark.read.parquet(f"{generation}/staging/stg_person")), f"{generation}/staging/stg_visit")
    return store_marts(spark, raw, generation, parallel_tables, finish)


def store_marts(spark: SparkSession, raw: dict[str, DataFrame], generation: str, parallel_tables: int = 4,
                finish: Callable[[str, DataFrame], DataFrame] = lambda name, table: table) -> list[tuple[str, int]]:
    """Store code labels and the nine CDM tables beside the staging of ``generation``; (CDM table, rows)."""
    sp, sv = (spark.read.parquet(f"{generation}/staging/{name}") for name in STAGING_TABLES)
    marts = cdm_ops.Cdm(raw, stg_person_df=sp, stg_visit_df=sv)

    def build_one(name: str) -> tuple[str, int]:
        path = f"{generation}/omop/{name}"
        store(finish(name, marts.table(name)), path)
        return name, spark.read.parquet(path).count()

    # The marts depend only on the stored staging, so they are independent Spark
    # jobs; submitting them together keeps the cluster busy while small tables
    # finish and large ones are still shuffling.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        labels = pool.submit(store, code_labels(raw["conditions"], raw["observations"]), f"{generation}/staging/code_labels")
        counts = dict(pool.map(build_one, cdm_ops.CDM_TABLES))
        labels.result()
    return [(name, counts[name]) for name in cdm_ops.CDM_TABLES]


def open_generation(spark: SparkSession, generation: str, skip_unreadable: bool = False) -> dict[str, DataFrame]:
    """Its tables by name; ``skip_unreadable`` leaves out those that cannot be opened."""
    paths = {name: f"{generation}/omop/{name}" for name in cdm_ops.CDM_TABLES}
    paths |= {name: f"{generation}/staging/{name}" for name in (*STAGING_TABLES, "code_labels")}
    if skip_unreadable:
        return {name: df for name, path in paths.items() if (df := opened(spark, path)) is not None}
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def check_constraints(spark: SparkSession, generation: str) -> str:
    """Run the declared constraints on a stored generation and keep their verdicts with it.

    Readers find one row per constraint in ``constraints`` and the outcome in ``_GATE``."""
    quality.dq_constraint_suite(spark, open_generation(spark, generation)).write.parquet(f"{generation}/constraints")
    failed = spark.read.parquet(f"{generation}/constraints").where(~F.col("passed")).orderBy("test_type", "table_name", "column_name").collect()
    verdict = ("passed" if not failed else "failed: " + ", ".join(
        f"{r.test_type}({r.table_name}.{r.column_name})={r.n_failures}" for r in failed))
    storage.write_marker(spark, f"{generation}/_GATE", verdict)
    if failed:
        logging.getLogger("clinilake.warehouse").warning("warehouse build gate %s", verdict)
    return verdict


def build_warehouse(spark: SparkSession, raw: dict[str, DataFrame], warehouse_dir: str, note: str = ""
                    ) -> tuple[str, list[tuple[str, int]]]:
    """Build the warehouse anew and replace the last one; (generation, counts)."""
    def fill(generation: str) -> list[tuple[str, int]]:
        counts = build_into(spark, raw, generation)
        check_constraints(spark, generation)
        return counts

    return storage.publish(spark, warehouse_dir, fill, lambda _: note)


def refresh_warehouse(spark: SparkSession, raw: dict[str, DataFrame], stcm: DataFrame, warehouse_dir: str, note: str = "") -> DataFrame:
    """Build the warehouse anew with the concept map applied, check it, and replace the last one.

    Returns (table_name, n_rows, n_mapped, n_unmapped), the last two NULL for tables
    without mapped concepts.  The quality report is stored as ``quality/report`` and
    ``quality/report.json``; failed checks don't stop the refresh."""
    def fill(generation: str) -> list[tuple]:
        store(stcm, f"{generation}/vocabulary/source_to_concept_map", sort_by=None)
        reviewed = spark.read.parquet(f"{generation}/vocabulary/source_to_concept_map")
        mapped = lambda name, table: vocabulary.apply_concept_map(table, name, reviewed) if name in vocabulary.DOMAIN_NAMES else table
        counts = build_into(spark, raw, generation, finish=mapped)
        check_constraints(spark, generation)
        tables = open_generation(spark, generation, skip_unreadable=True)
        report = quality.quality_report(spark, tables, raw.get("medications"))
        report.coalesce(1).write.parquet(f"{generation}/quality/report")
        storage.write_marker(spark, f"{generation}/quality/report.json", quality.report_json(spark.read.parquet(f"{generation}/quality/report")))
        unmapped = {r.table_name: r.n_unmapped for r in vocabulary.concept_map_coverage(open_generation(spark, generation)).collect()}
        return [(name, n, n - unmapped[name] if name in unmapped else None, unmapped.get(name)) for name, n in counts]

    _, rows = storage.publish(spark, warehouse_dir, fill, lambda _: note)
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def as_built(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables before any concept map was applied: a build leaves all clinical concepts at 0."""
    return tables | {t: tables[t].withColumn(vocabulary.domain_columns(t)[1], cdm_ops.unmapped()) for t in vocabulary.DOMAIN_NAMES if t in tables}


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    generation = storage.current_generation(spark, warehouse_dir)
    if generation is None:
        raise FileNotFoundError(f"no committed CDM warehouse under {warehouse_dir}")
    return open_generation(spark, generation)


def warehouse_for(spark: SparkSession, data_dir: str) -> str:
    """The warehouse folder that belongs to one folder of raw tables and to this
    version of the build."""
    paths = [table_path(data_dir, n) for n in CDM_SOURCES]
    signature = storage.input_signature(spark, paths)
    return f"{storage.work_dir(spark)}/warehouse/{signature}-{BUILD_VERSION}"


def stored_cdm(spark: SparkSession, data_dir: str, skip_unreadable: bool = False) -> dict[str, DataFrame]:
    """The CDM built from ``data_dir``, built and stored on first use.

    The warehouse folder is keyed by a fingerprint of the raw files, so a changed
    input gets a fresh build and an unchanged one is never rebuilt.  An export
    without medications gives an empty drug_exposure."""
    root = warehouse_for(spark, data_dir)
    generation = storage.current_generation(spark, root)
    if generation is None:
        generation, _ = build_warehouse(spark, read_raw_tables(spark, data_dir, optional=("medications",)), root,
                                        note=data_dir)
    return open_generation(spark, generation, skip_unreadable)
