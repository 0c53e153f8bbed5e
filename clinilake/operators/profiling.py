"""Profiles of the raw exports and of what the build does to them: required
columns, repeated rows and ids, rows dropped or kept without a visit, links to
another person's visit, and values that could not be read as numbers.

Each profile is a handful of aggregates per table (map-side combined), with
anti and semi joins against the id columns of persons and visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import digest
from ..sources.tables import CDM_SOURCE_COLUMNS, data_columns
from .cdm import DOMAINS

EVENT_SOURCES = ("encounters", "conditions", "medications", "procedures", "observations")
OUTPUT_TABLES = {
    "encounters": ("visit_occurrence",),
    "conditions": ("condition_occurrence",),
    "medications": ("drug_exposure",),
    "procedures": ("procedure_occurrence",),
    "observations": ("measurement", "observation"),
}


def bronze_schema_check(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Per required (table, column): present ignoring case, and whether it is text."""
    rows = []
    for table, columns in CDM_SOURCE_COLUMNS.items():
        df = tables.get(table)
        fields = {} if df is None else {f.name.lower(): f for f in df.schema.fields}
        for column in columns:
            field = fields.get(column)
            rows.append((table, column, field is not None,
                         None if field is None else isinstance(field.dataType, T.StringType)))
    return spark.createDataFrame(rows, "table_name string, column_name string, "
                                       "present boolean, is_text boolean")


def bronze_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated ids per raw table.

    Rows are told apart by their digests, so a task holds 32 bytes a row, not its texts."""
    rows = []
    for table in CDM_SOURCE_COLUMNS:
        df = tables[table].select(*data_columns(tables[table]))
        copies = df.groupBy(digest(*(F.col(f"`{c}`") for c in df.columns)).alias("row")).count()
        n_distinct, n_rows = copies.agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
        n_ids = None
        if table in ("patients", "encounters"):
            n_ids = df.groupBy("id").count().where(F.col("count") > 1).count()
        rows.append((table, n_rows, n_distinct, n_rows - n_distinct, n_ids))
    return tables["patients"].sparkSession.createDataFrame(
        rows, "table_name string, n_rows bigint, n_distinct_rows bigint, "
              "n_repeated_rows bigint, n_repeated_ids bigint")


def dropped_event_counts(raw: dict[str, DataFrame], cdm: dict[str, DataFrame]) -> DataFrame:
    """Per event source: rows in, rows of unknown patients, of excluded types, with a
    NULL or unknown encounter, and rows out (fan-out included)."""
    patients = raw["patients"].select(F.col("id").alias("patient")).distinct()
    encounters = raw["encounters"].select(F.col("id").alias("encounter")).distinct()
    out = None
    for table in EVENT_SOURCES:
        df = raw[table]
        known = df.join(patients, "patient", "left_semi").select(F.lit(1).alias("k"))
        unknown_patient = df.count() - known.count()
        counts = df.agg(
            F.count(F.lit(1)).alias("n_source_rows"),
            (F.count_if(F.col("type").isNull()) if table == "observations"
             else F.lit(0)).cast("long").alias("n_excluded_type"),
            (F.count_if(F.col("encounter").isNull()) if table != "encounters"
             else F.lit(None)).cast("long").alias("n_null_encounter")).first()
        if table == "encounters":
            n_unknown_encounter = None
        else:
            n_unknown_encounter = (df.select("encounter").where(F.col("encounter").isNotNull())
                                   .join(encounters, "encounter", "left_anti").count())
        n_out = sum(cdm[t].count() for t in OUTPUT_TABLES[table])
        one = (table, counts["n_source_rows"], unknown_patient, counts["n_excluded_type"],
               counts["n_null_encounter"], n_unknown_encounter, n_out)
        out = [one] if out is None else out + [one]
    return raw["patients"].sparkSession.createDataFrame(
        out, "table_name string, n_source_rows bigint, n_unknown_patient bigint, "
             "n_excluded_type bigint, n_null_encounter bigint, n_unknown_encounter bigint, "
             "n_output_rows bigint")


def event_visit_person_mismatch(cdm: dict[str, DataFrame]) -> DataFrame:
    """Per domain table: rows with a visit, and those whose visit has another person."""
    visits = cdm["visit_occurrence"].select("visit_occurrence_id",
                                            F.col("person_id").alias("_visit_person"))
    out = None
    for table, *_ in DOMAINS:
        linked = (cdm[table].select("person_id", "visit_occurrence_id")
                  .where(F.col("visit_occurrence_id").isNotNull())
                  .join(visits, "visit_occurrence_id", "left"))
        one = linked.agg(
            F.count(F.lit(1)).alias("n_with_visit"),
            F.count_if(F.col("_visit_person").isNotNull()
                       & (F.col("_visit_person") != F.col("person_id"))).alias("n_mismatched")
        ).select(F.lit(table).alias("table_name"), "n_with_visit", "n_mismatched")
        out = one if out is None else out.unionByName(one)
    return out


def measurement_unparsed_values(measurement_with_text: DataFrame) -> DataFrame:
    """Value texts the build could not read as numbers, per code, with frequency."""
    return (measurement_with_text
            .where(F.col("value_text").isNotNull() & F.col("value_as_number").isNull())
            .groupBy("measurement_source_value", "value_text")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("person_id").alias("n_persons")))
