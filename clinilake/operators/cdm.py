"""Source -> OMOP CDM transformations.

Staging keys patients and encounters; the marts publish the nine CDM tables.
Nothing is deduplicated: a patient id exported twice becomes two persons and
every event of that patient pairs with both, as the declared constraints then
report.  An event of an unknown patient is dropped; one with an unknown or NULL
encounter stays with a NULL visit.  Clinical concepts stay 0 until a concept
map is applied (see :mod:`clinilake.operators.vocabulary`).

Joins are plain equi-joins: Catalyst and adaptive execution pick broadcast or
sort-merge from the measured sizes, and adaptive skew handling splits a patient
that owns a large share of the events.  Rows with a NULL encounter bypass the
visit join, so they never pile up in the single partition of the NULL key.  Rows
are cut down to what the CDM keeps before a join moves them, and joined on short keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.concepts import (EHR_TYPE_CONCEPT, ethnicity_concept, gender_concept,
                                  race_concept, visit_concept)
from ..functions.dates import blank_to_null, date_of_prefix, date_text
from ..functions.numbers import lenient_double
from ..functions.text import compact_key
from ..sources.tables import identity_columns
from .keys import with_dense_id


def ehr_type() -> Column:
    """The EHR record-type concept, as an int column."""
    return F.lit(EHR_TYPE_CONCEPT).cast("int")


def unmapped() -> Column:
    """Concept 0: not mapped to a standard concept yet."""
    return F.lit(0).cast("int")


CDM_TABLES = ("person", "death", "visit_occurrence", "observation_period",
              "condition_occurrence", "drug_exposure", "procedure_occurrence",
              "measurement", "observation")

# Domain tables: (table, id column, concept column, source value column).
DOMAINS = (
    ("condition_occurrence", "condition_occurrence_id", "condition_concept_id",
     "condition_source_value"),
    ("drug_exposure", "drug_exposure_id", "drug_concept_id", "drug_source_value"),
    ("measurement", "measurement_id", "measurement_concept_id", "measurement_source_value"),
    ("procedure_occurrence", "procedure_occurrence_id", "procedure_concept_id",
     "procedure_source_value"),
    ("observation", "observation_id", "observation_concept_id", "observation_source_value"),
)


def stg_person(patients: DataFrame) -> DataFrame:
    """Key each patient row by its rank of id (text order), type its dates and map
    gender, race and ethnicity to concepts."""
    keyed = with_dense_id(
        patients.select("id", "birthdate", "deathdate", "gender", "race", "ethnicity",
                        *identity_columns(patients)),
        "person_id", order=["id"], tiebreak=identity_columns(patients))
    return keyed.select(
        "person_id",
        F.col("id").alias("person_source_value"),
        F.col("birthdate").cast("date").alias("birth_date"),
        blank_to_null(F.col("deathdate")).cast("date").alias("death_date"),
        F.col("gender").alias("gender_source_value"),
        gender_concept(F.col("gender")).alias("gender_concept_id"),
        F.col("race").alias("race_source_value"),
        race_concept(F.col("race")).alias("race_concept_id"),
        F.col("ethnicity").alias("ethnicity_source_value"),
        ethnicity_concept(F.col("ethnicity")).alias("ethnicity_concept_id"),
    )


def _persons(stg_person: DataFrame) -> DataFrame:
    return stg_person.select(compact_key(F.col("person_source_value")).alias("_patient"), "person_id")


def _day_texts(*columns: str) -> list[Column]:
    """Timestamps cut down to their days.  They are still text, so that a malformed date
    is an error only in rows that the CDM keeps."""
    return [date_text(F.col(c)).alias(c) for c in columns]


def visits_of(encounters: DataFrame, stg_person: DataFrame) -> DataFrame:
    """Each encounter with every person of its patient; those of unknown patients drop out."""
    return (encounters.where(F.col("patient").isNotNull())
            .select("id", compact_key(F.col("patient")).alias("_patient"), *_day_texts("start", "stop"), "encounterclass",
                              *identity_columns(encounters))
            .join(_persons(stg_person), "_patient").drop("_patient"))


def stg_visit(encounters: DataFrame, stg_person: DataFrame) -> DataFrame:
    """Pair encounters with their persons and key and type the pairs."""
    return keyed_visits(visits_of(encounters, stg_person))


def keyed_visits(paired: DataFrame) -> DataFrame:
    """Key pairs of encounter and person by encounter id, type the dates and map the
    class to a visit concept."""
    start = date_of_prefix(F.col("start"))
    visits = paired.select(
        F.col("id").alias("visit_source_id"),
        "person_id",
        start.alias("visit_start_date"),
        F.coalesce(date_of_prefix(blank_to_null(F.col("stop"))), start).alias("visit_end_date"),
        F.col("encounterclass").alias("visit_source_value"),
        *identity_columns(paired))
    keyed = with_dense_id(visits, "visit_occurrence_id", order=["visit_source_id"],
                          tiebreak=identity_columns(paired) + ["person_id"])
    return keyed.select(
        "visit_occurrence_id", "visit_source_id", "person_id", "visit_start_date", "visit_end_date", "visit_source_value",
        visit_concept(F.col("visit_source_value")).alias("visit_concept_id"),
        ehr_type().alias("visit_type_concept_id"),
    )


def person(stg_person: DataFrame) -> DataFrame:
    """The CDM person table: birth date split into parts and a midnight timestamp."""
    return stg_person.select(
        "person_id", "gender_concept_id",
        F.year("birth_date").cast("long").alias("year_of_birth"),
        F.month("birth_date").cast("long").alias("month_of_birth"),
        F.dayofmonth("birth_date").cast("long").alias("day_of_birth"),
        F.col("birth_date").cast("timestamp_ntz").alias("birth_datetime"),
        "race_concept_id", "ethnicity_concept_id", "person_source_value",
        "gender_source_value", "race_source_value", "ethnicity_source_value",
    )


def death(stg_person: DataFrame) -> DataFrame:
    """One row per person with a death date, kept even when it precedes birth."""
    return (stg_person.where(F.col("death_date").isNotNull())
            .select("person_id", "death_date", ehr_type().alias("death_type_concept_id")))


def visit_occurrence(stg_visit: DataFrame) -> DataFrame:
    return stg_visit.select("visit_occurrence_id", "person_id", "visit_concept_id",
                            "visit_start_date", "visit_end_date", "visit_type_concept_id",
                            "visit_source_value")


def observation_period(stg_visit: DataFrame) -> DataFrame:
    """Per person with visits: earliest visit start to latest visit end."""
    spans = (stg_visit.groupBy("person_id")
             .agg(F.min("visit_start_date").alias("observation_period_start_date"),
                  F.max("visit_end_date").alias("observation_period_end_date")))
    keyed = with_dense_id(spans, "observation_period_id", order=["person_id"])
    return keyed.select("observation_period_id", "person_id",
                        "observation_period_start_date", "observation_period_end_date",
                        ehr_type().alias("period_type_concept_id"))


def link_events(events: DataFrame, stg_person: DataFrame, stg_visit: DataFrame) -> DataFrame:
    """Pair event rows with every person of their patient and every visit of their
    encounter, whose ids replace ``patient`` and ``encounter``.  Unknown patients drop
    out; a NULL or unknown encounter leaves ``visit_occurrence_id`` NULL.  Repeats fan out."""
    persons = _persons(stg_person)
    visits = stg_visit.select(compact_key(F.col("visit_source_id")).alias("_encounter"),
                              "visit_occurrence_id")
    keyed = events.where(F.col("patient").isNotNull()).withColumns({"_patient": compact_key(F.col("patient")), "_encounter": compact_key(F.col("encounter"))})
    with_encounter = (keyed.where(F.col("encounter").isNotNull()).drop("patient", "encounter")
                      .join(persons, "_patient")
                      .join(visits, "_encounter", "left")
                      .drop("_patient", "_encounter"))
    without_encounter = (keyed.where(F.col("encounter").isNull()).drop("patient", "encounter", "_encounter")
                         .join(persons, "_patient")
                         .drop("_patient")
                         .withColumn("visit_occurrence_id", F.lit(None).cast("long")))
    return with_encounter.unionByName(without_encounter)


def _numbered(rows: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with ``id_col`` in front.  They are stored to be numbered, so they should
    hold no more than the finished table does."""
    return with_dense_id(rows, id_col).select(id_col, *rows.columns)


def condition_occurrence(conditions: DataFrame, stg_person: DataFrame, stg_visit: DataFrame) -> DataFrame:
    src = conditions.select("patient", "encounter", *_day_texts("start", "stop"), "code")
    return _numbered(link_events(src, stg_person, stg_visit).select(
        "person_id",
        unmapped().alias("condition_concept_id"),
        date_of_prefix(F.col("start")).alias("condition_start_date"),
        date_of_prefix(blank_to_null(F.col("stop"))).alias("condition_end_date"),
        ehr_type().alias("condition_type_concept_id"),
        F.col("code").alias("condition_source_value"),
        unmapped().alias("condition_source_concept_id"),
        "visit_occurrence_id",
    ), "condition_occurrence_id")


def drug_exposure(medications: DataFrame, stg_person: DataFrame, stg_visit: DataFrame) -> DataFrame:
    src = medications.select("patient", "encounter", *_day_texts("start", "stop"), "code")
    start = date_of_prefix(F.col("start"))
    return _numbered(link_events(src, stg_person, stg_visit).select(
        "person_id",
        unmapped().alias("drug_concept_id"),
        start.alias("drug_exposure_start_date"),
        F.coalesce(date_of_prefix(blank_to_null(F.col("stop"))), start)
        .alias("drug_exposure_end_date"),
        ehr_type().alias("drug_type_concept_id"),
        F.col("code").alias("drug_source_value"),
        "visit_occurrence_id",
    ), "drug_exposure_id")


def procedure_occurrence(procedures: DataFrame, stg_person: DataFrame, stg_visit: DataFrame) -> DataFrame:
    src = procedures.select("patient", "encounter", *_day_texts("start"), "code")
    return _numbered(link_events(src, stg_person, stg_visit).select(
        "person_id",
        unmapped().alias("procedure_concept_id"),
        date_of_prefix(F.col("start")).alias("procedure_date"),
        ehr_type().alias("procedure_type_concept_id"),
        F.col("code").alias("procedure_source_value"),
        "visit_occurrence_id",
    ), "procedure_occurrence_id")


def numeric_observations(observations: DataFrame) -> DataFrame:
    """Observation rows whose type, lower-cased, is exactly 'numeric'."""
    return observations.where(F.lower(F.col("type")) == "numeric")


def text_observations(observations: DataFrame) -> DataFrame:
    """Observation rows with a type other than 'numeric'; NULL types reach neither."""
    return observations.where(F.col("type").isNotNull()
                              & (F.lower(F.col("type")) != "numeric"))


def linked_measurements(observations: DataFrame, stg_person: DataFrame, stg_visit: DataFrame, keep_value_text: bool = False
                        ) -> DataFrame:
    """Numeric observations as measurements that have no id yet."""
    extra = [F.col("value").alias("value_text")] if keep_value_text else []
    src = numeric_observations(observations).select(
        "patient", "encounter", *_day_texts("date"), "code", lenient_double(F.col("value")).alias("value_as_number"), "units", *extra)
    return link_events(src, stg_person, stg_visit).select(
        "person_id",
        unmapped().alias("measurement_concept_id"),
        date_of_prefix(F.col("date")).alias("measurement_date"),
        ehr_type().alias("measurement_type_concept_id"),
        "value_as_number",
        F.col("units").alias("unit_source_value"),
        F.col("code").alias("measurement_source_value"),
        "visit_occurrence_id",
        *(["value_text"] if keep_value_text else []),
    )


def measurement(observations: DataFrame, stg_person: DataFrame, stg_visit: DataFrame, keep_value_text: bool = False
                ) -> DataFrame:
    """Numeric observations as measurements; an unreadable value becomes NULL and
    the row stays.  ``keep_value_text`` adds the raw text as ``value_text``."""
    return _numbered(linked_measurements(observations, stg_person, stg_visit, keep_value_text), "measurement_id")


def observation(observations: DataFrame, stg_person: DataFrame, stg_visit: DataFrame) -> DataFrame:
    """Non-numeric observations, with the value kept as text."""
    src = text_observations(observations).select("patient", "encounter", *_day_texts("date"), "code", "value", "units")
    return _numbered(link_events(src, stg_person, stg_visit).select(
        "person_id",
        unmapped().alias("observation_concept_id"),
        date_of_prefix(F.col("date")).alias("observation_date"),
        ehr_type().alias("observation_type_concept_id"),
        F.col("value").alias("value_as_string"),
        F.col("units").alias("unit_source_value"),
        F.col("code").alias("observation_source_value"),
        "visit_occurrence_id",
    ), "observation_id")


class Cdm:
    """Lazily built CDM tables over one set of raw tables.

    Staging is built once per instance and shared by every mart, so a job that
    needs several tables numbers persons and visits only once.  With
    ``checkpoint`` the staging tables are written to the session's reliable
    checkpoint folder when first built, which cuts their lineage: later jobs read
    them back instead of recomputing the keys, and a lost executor costs a
    re-read, not a rebuild."""

    def __init__(self, raw: dict[str, DataFrame],
                 stg_person_df: DataFrame | None = None,
                 stg_visit_df: DataFrame | None = None, checkpoint: bool = False):
        self.raw = raw
        self.checkpoint = checkpoint
        self._stg_person = stg_person_df
        self._stg_visit = stg_visit_df
        self._tables: dict[str, DataFrame] = {}

    @property
    def stg_person(self) -> DataFrame:
        if self._stg_person is None:
            self._stg_person = self._cut(stg_person(self.raw["patients"]))
        return self._stg_person

    def _cut(self, df: DataFrame) -> DataFrame:
        if not self.checkpoint:
            return df
        sc = df.sparkSession.sparkContext
        if not sc.getCheckpointDir():
            from ..sources.storage import work_dir
            sc.setCheckpointDir(f"{work_dir(df.sparkSession)}/checkpoints")
        return df.checkpoint(eager=True)

    @property
    def stg_visit(self) -> DataFrame:
        if self._stg_visit is None:
            self._stg_visit = self._cut(stg_visit(self.raw["encounters"], self.stg_person))
        return self._stg_visit

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def _build(self, name: str) -> DataFrame:
        r = self.raw
        if name == "person":
            return person(self.stg_person)
        if name == "death":
            return death(self.stg_person)
        if name == "visit_occurrence":
            return visit_occurrence(self.stg_visit)
        if name == "observation_period":
            return observation_period(self.stg_visit)
        if name == "condition_occurrence":
            return condition_occurrence(r["conditions"], self.stg_person, self.stg_visit)
        if name == "drug_exposure":
            return drug_exposure(r["medications"], self.stg_person, self.stg_visit)
        if name == "procedure_occurrence":
            return procedure_occurrence(r["procedures"], self.stg_person, self.stg_visit)
        if name == "measurement":
            return measurement(r["observations"], self.stg_person, self.stg_visit)
        if name == "observation":
            return observation(r["observations"], self.stg_person, self.stg_visit)
        raise KeyError(name)
