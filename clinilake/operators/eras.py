"""Continuous eras of repeated diagnoses and prescriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_DAYS = 30


def covered_days(condition_occurrence: DataFrame, drug_exposure: DataFrame) -> DataFrame:
    """(person_id, domain, source_code, start, end): the days of each row, a missing or
    earlier end being the start."""
    def spans(table: DataFrame, domain: str) -> DataFrame:
        start, end = F.col(f"{domain}_start_date"), F.col(f"{domain}_end_date")
        return table.select("person_id", F.lit(domain).alias("domain"), F.col(f"{domain}_source_value").alias("source_code"),
                            start.alias("start"), F.greatest(start, end).alias("end"))

    drugs = drug_exposure.select("person_id", *(F.col(f"drug_exposure_{x}_date").alias(f"drug_{x}_date") for x in ("start", "end")), "drug_source_value")
    return spans(condition_occurrence, "condition").unionByName(spans(drugs, "drug"))


def clinical_eras(condition_occurrence: DataFrame, drug_exposure: DataFrame, gap_days: int = DEFAULT_GAP_DAYS) -> DataFrame:
    """One row per era: a row joins the current era if it starts at most ``gap_days``
    after the latest end in it.  ``gap_days`` of the result counts uncovered days."""
    key = ["person_id", "domain", "source_code"]
    # Rows that start on one day are one step, so repeats are combined before they move.
    days = (covered_days(condition_occurrence, drug_exposure).groupBy(*key, "start")
            .agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy(*key).orderBy("start")
    latest = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.date_diff("start", "latest")
    opens = F.col("start").isNotNull() & (F.col("latest").isNull() | (apart > gap_days))
    steps = (days.withColumn("latest", latest).withColumn("opens", opens)
             .withColumn("gap", F.when(~F.col("opens"), F.greatest(apart - 1, F.lit(0))).otherwise(0))
             .withColumn("era", F.sum(F.col("opens").cast("int")).over(in_order)))
    return (steps.groupBy(*key, "era")
            .agg(F.min("start").alias("era_start"), F.max("end").alias("era_end"),
                 F.sum("n").alias("n_occurrences"), F.coalesce(F.sum("gap"), F.lit(0)).cast("long").alias("gap_days"))
            .drop("era"))
