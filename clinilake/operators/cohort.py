"""Governed cohort analytics: fixed, parameterized questions answered with
aggregates only.  Terms are values (``lit``), never SQL text.

Labels come from the raw exports: the distinct (code, description) pairs of the
conditions and observations tables.  Label tables are small (one row per code
and label), so adaptive execution broadcasts them at run time after measuring
them; nothing here forces a broadcast of data whose size is not known.
Distinct-person counts are two-phase aggregates (map-side de-duplication of
(group, person) pairs, then a partial count), so a label or a patient holding a
large share of the rows never gathers in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.concepts import gender_group
from ..functions.text import label_matches

DEFAULT_TOP_N = 10


def clamp(value: int | None, lo: int, hi: int, default: int) -> int:
    value = default if value is None else int(value)
    return max(lo, min(hi, value))


def code_labels(conditions: DataFrame, observations: DataFrame) -> DataFrame:
    """Distinct (source, code, description) of the raw conditions and observations."""
    def labels(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "code", "description").distinct()
    return labels(conditions, "conditions").unionByName(labels(observations, "observations"))


def labels_of(labels: DataFrame, source: str) -> DataFrame:
    return labels.where(F.col("source") == source).select("code", "description")


def total_patients(person: DataFrame) -> DataFrame:
    return person.agg(F.count(F.lit(1)).alias("total_patients"))


def _labelled_conditions(condition_occurrence: DataFrame, condition_labels: DataFrame
                         ) -> DataFrame:
    return condition_occurrence.select("person_id", "condition_source_value").join(
        condition_labels.select(F.col("code").alias("condition_source_value"),
                                "description"),
        "condition_source_value")


def prevalence_counts(condition_occurrence: DataFrame, condition_labels: DataFrame
                      ) -> DataFrame:
    """Distinct persons per condition label, every label (a NULL label included)."""
    return (_labelled_conditions(condition_occurrence, condition_labels)
            .groupBy("description")
            .agg(F.count_distinct("person_id").alias("patient_count")))


def _ranked(counts: DataFrame, top_n: int) -> DataFrame:
    order = [F.desc("patient_count"), F.asc_nulls_last("description")]
    top = counts.orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "description", "patient_count")


def condition_prevalence(condition_occurrence: DataFrame, condition_labels: DataFrame,
                         top_n: int | None = DEFAULT_TOP_N) -> DataFrame:
    """The top N (clamped to 1..100) condition labels by distinct persons."""
    n = clamp(top_n, 1, 100, DEFAULT_TOP_N)
    return _ranked(prevalence_counts(condition_occurrence, condition_labels), n)


def condition_prevalence_page(condition_occurrence: DataFrame, condition_labels: DataFrame,
                              top_n: int | None = DEFAULT_TOP_N, offset: int | None = 0,
                              limit: int | None = 100) -> DataFrame:
    """Rows offset+1 .. offset+limit of the top-N list, with the list's length."""
    off = max(0, 0 if offset is None else int(offset))
    lim = clamp(limit, 1, 1000, 100)
    listed = condition_prevalence(condition_occurrence, condition_labels, top_n)
    with_total = listed.withColumn("total", F.count(F.lit(1)).over(Window.partitionBy()))
    return (with_total.where((F.col("rank") > off) & (F.col("rank") <= off + lim))
            .select("rank", "description", "patient_count", F.col("total").cast("long")))


def condition_prevalence_approx(condition_occurrence: DataFrame, condition_labels: DataFrame,
                                top_n: int | None = DEFAULT_TOP_N,
                                rsd: float = 0.004) -> DataFrame:
    """Top N labels by HyperLogLog++ distinct-person estimates (mergeable sketches,
    fixed memory per label), for warehouses where exact distinct counts are slow."""
    n = clamp(top_n, 1, 100, DEFAULT_TOP_N)
    counts = (_labelled_conditions(condition_occurrence, condition_labels)
              .groupBy("description")
              .agg(F.approx_count_distinct("person_id", rsd).cast("double")
                   .alias("patient_count")))
    return counts.orderBy(F.desc("patient_count"), F.asc_nulls_last("description")).limit(n)


def matching_codes(labels: DataFrame, term: Column | str) -> DataFrame:
    term_col = F.lit(term) if isinstance(term, str) else term
    return labels.where(label_matches(F.col("description"), term_col))


def cohort_persons(condition_occurrence: DataFrame, condition_labels: DataFrame,
                   term: str) -> DataFrame:
    """Distinct persons with a condition whose label contains the term."""
    codes = matching_codes(condition_labels, term).select(
        F.col("code").alias("condition_source_value"))
    return (condition_occurrence.select("person_id", "condition_source_value")
            .join(codes, "condition_source_value", "left_semi")
            .select("person_id").distinct())


def condition_cohort(condition_occurrence: DataFrame, condition_labels: DataFrame,
                     term: str) -> DataFrame:
    persons = cohort_persons(condition_occurrence, condition_labels, term)
    return persons.agg(F.count(F.lit(1)).alias("patient_count")).select(
        F.lit(term).alias("term"), "patient_count")


def condition_cohort_approx(condition_occurrence: DataFrame, condition_labels: DataFrame,
                            term: str, rsd: float = 0.004) -> DataFrame:
    codes = matching_codes(condition_labels, term).select(
        F.col("code").alias("condition_source_value"))
    hits = (condition_occurrence.select("person_id", "condition_source_value")
            .join(codes, "condition_source_value", "left_semi"))
    return hits.agg(F.approx_count_distinct("person_id", rsd).cast("double")
                    .alias("patient_count")).select(F.lit(term).alias("term"), "patient_count")


def cohort_by_gender(condition_occurrence: DataFrame, condition_labels: DataFrame,
                     person: DataFrame, term: str) -> DataFrame:
    persons = cohort_persons(condition_occurrence, condition_labels, term)
    return (persons.join(person.select("person_id", "gender_concept_id"), "person_id")
            .groupBy(gender_group(F.col("gender_concept_id")).alias("gender"))
            .agg(F.count_distinct("person_id").alias("n_persons")))


def condition_prevalence_by_gender(condition_occurrence: DataFrame,
                                   condition_labels: DataFrame,
                                   person: DataFrame) -> DataFrame:
    genders = person.select("person_id",
                            gender_group(F.col("gender_concept_id")).alias("gender"))
    return (_labelled_conditions(condition_occurrence, condition_labels)
            .join(genders, "person_id")
            .groupBy("description", "gender")
            .agg(F.count_distinct("person_id").alias("n_persons")))


def _value_summary(rows: DataFrame) -> list[Column]:
    valued = F.col("value_as_number")
    return [F.count(valued).alias("n"),
            F.round(F.avg(valued), 2).alias("mean"),
            F.min(valued).alias("min"),
            F.max(valued).alias("max"),
            F.min(F.when(valued.isNotNull(), F.col("unit_source_value"))).alias("unit")]


def _matched_measurements(measurement: DataFrame, observation_labels: DataFrame,
                          term: str) -> DataFrame:
    codes = matching_codes(observation_labels, term).select(
        F.col("code").alias("measurement_source_value"))
    # An inner join, not a semi join: a code with two matching labels counts twice.
    return (measurement.select("person_id", "measurement_source_value", "value_as_number",
                               "unit_source_value")
            .where(F.col("value_as_number").isNotNull())
            .join(codes, "measurement_source_value"))


def measurement_summary(measurement: DataFrame, observation_labels: DataFrame,
                        term: str) -> DataFrame:
    rows = _matched_measurements(measurement, observation_labels, term)
    return rows.agg(*_value_summary(rows)).select(F.lit(term).alias("term"), "*")


def cohort_measurement_summary(condition_occurrence: DataFrame, condition_labels: DataFrame,
                               measurement: DataFrame, observation_labels: DataFrame,
                               condition_term: str, measurement_term: str) -> DataFrame:
    persons = cohort_persons(condition_occurrence, condition_labels, condition_term)
    rows = (_matched_measurements(measurement, observation_labels, measurement_term)
            .join(persons, "person_id", "left_semi"))
    return rows.agg(*_value_summary(rows)).select(
        F.lit(condition_term).alias("condition_term"),
        F.lit(measurement_term).alias("measurement_term"), "*")


def measurement_summary_all_labels(measurement: DataFrame,
                                   observation_labels: DataFrame) -> DataFrame:
    """The measurement summary of every observation label whose code is measured.
    Aggregating per code first keeps the join to labels tiny."""
    rows = measurement.select("measurement_source_value", "value_as_number",
                              "unit_source_value")
    per_code = rows.groupBy(F.col("measurement_source_value").alias("code")).agg(
        *_value_summary(rows))
    return observation_labels.join(per_code, "code").select(
        "code", "description", "n", "mean", "min", "max", "unit")
