"""Adding a new delivery of exports to a stored warehouse.

Persons and visits that the warehouse has keep their ids, because saved cohorts refer to
them.  Events are linked anew from all deliveries: a diagnosis that was dropped for an
unknown patient appears once the patient arrives, and one without a visit gets it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdm as cdm_ops
from ..sources import storage
from .warehouse import check_constraints, open_warehouse, store, store_marts


def _numbered_on(known: DataFrame, added: DataFrame, id_col: str) -> DataFrame:
    """``known``, and ``added`` with its ids moved behind the highest one."""
    highest = known.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    return known.withColumn("added", F.lit(False)).unionByName(
        added.withColumns({id_col: F.col(id_col) + F.lit(highest), "added": F.lit(True)}))


def add_delivery(spark: SparkSession, earlier: dict[str, DataFrame], delivery: dict[str, DataFrame], warehouse_dir: str, note: str = "") -> DataFrame:
    """Replace the warehouse by one that also holds ``delivery``; ``earlier`` has the raw
    tables it was built from.

    Returns (table_name, id, source_id, added) of all persons and visits.  Readers keep
    the old warehouse until the new one is complete.  Clinical concepts are unmapped, as
    after any build."""
    old = open_warehouse(spark, warehouse_dir)

    def fill(generation: str) -> None:
        new_persons = cdm_ops.stg_person(delivery["patients"])
        store(_numbered_on(old["stg_person"], new_persons, "person_id"), f"{generation}/staging/stg_person")
        persons = spark.read.parquet(f"{generation}/staging/stg_person")
        # Stored apart, the few added persons are known to be few, and all earlier encounters
        # need not be shuffled to find theirs.
        added = storage.scratch_folder(spark, "added_persons")
        store(persons.where("added"), added)
        # A visit is new if its encounter is, or if its person is.
        pairs = cdm_ops.visits_of(delivery["encounters"], persons).unionByName(
            cdm_ops.visits_of(earlier["encounters"], spark.read.parquet(added)))
        store(_numbered_on(old["stg_visit"], cdm_ops.keyed_visits(pairs), "visit_occurrence_id"), f"{generation}/staging/stg_visit")
        store_marts(spark, {name: earlier[name].unionByName(delivery[name]) for name in earlier}, generation)
        check_constraints(spark, generation)

    generation, _ = storage.publish(spark, warehouse_dir, fill, lambda _: note)
    persons, visits = (spark.read.parquet(f"{generation}/staging/{name}") for name in ("stg_person", "stg_visit"))
    return persons.select(F.lit("person").alias("table_name"), F.col("person_id").alias("id"), F.col("person_source_value").alias("source_id"), "added").unionByName(
        visits.select(F.lit("visit_occurrence").alias("table_name"), F.col("visit_occurrence_id").alias("id"), F.col("visit_source_id").alias("source_id"), "added"))
