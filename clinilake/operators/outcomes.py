"""What happens to persons around a diagnosis: survival, drugs and diagnoses that follow
one another, and how many of a cohort meet further criteria.

Each person's rows are reduced to first dates or flags before they meet other rows, so
repeated diagnoses and prescriptions change nothing and long histories stay cheap."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cohort import matching_codes
from .studies import WINDOW_DAYS, dated_events


# --------------------------------------------------------------------- survival

def condition_survival(condition_occurrence: DataFrame, death: DataFrame, observation_period: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per source code: a row for day 0 and for each day on which somebody died.

    A person's time runs from the first diagnosis to death, else to the end of
    observation.  Persons with neither date, or with one before the diagnosis, don't count."""
    onset = (condition_occurrence.groupBy(F.col("condition_source_value").alias("source_code"), "person_id")
             .agg(F.min("condition_start_date").alias("onset")))
    died = death.groupBy("person_id").agg(F.min("death_date").alias("died"))
    seen = observation_period.groupBy("person_id").agg(F.max("observation_period_end_date").alias("seen"))
    last = died.join(seen, "person_id", "full")
    day = F.date_diff(F.coalesce("died", "seen"), "onset")
    times = onset.join(last, "person_id").select("source_code", day.alias("day"), F.col("died").isNotNull().cast("long").alias("dead")).where("day >= 0")
    # Every person also brings an empty row for day 0, which a code has even if nobody's time ends there.
    rows = times.select("source_code", F.inline(F.array(
        F.struct("day", F.lit(1).cast("long").alias("n"), "dead"),
        F.struct(F.lit(0).alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("dead")))))
    # From here on a code has one row per day at most, however many persons have it.
    days = rows.groupBy("source_code", "day").agg(F.sum("n").alias("n"), F.sum("dead").alias("n_deaths"))
    code = Window.partitionBy("source_code")
    at_risk = days.withColumn("n_at_risk", F.sum("n").over(code.orderBy(F.desc("day"))))
    alive = 1 - F.col("n_deaths") / F.col("n_at_risk")
    return (at_risk.where("day = 0 or n_deaths > 0")
            .withColumn("survival", F.product(alive).over(code.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
            .select("source_code", "day", "n_at_risk", "n_deaths", "survival"))


# -------------------------------------------------------------------- sequences

def drug_event_sequences(drug_exposure: DataFrame, condition_occurrence: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Persons whose first prescription of a drug came up to ``days`` before their first
    diagnosis of a condition, and those with the opposite order, per drug and condition.

    A ratio far above 1 hints at a side effect.  First dates on one day count for neither order."""
    def first(table: DataFrame, code: str, start: str, name: str) -> DataFrame:
        return table.groupBy("person_id", F.col(code).alias(f"{name}_code")).agg(F.min(start).alias(name))

    drugs = first(drug_exposure, "drug_source_value", "drug_exposure_start_date", "drug")
    conditions = first(condition_occurrence, "condition_source_value", "condition_start_date", "condition")
    later = F.date_diff("condition", "drug")
    pairs = drugs.join(conditions, "person_id").where((later != 0) & F.abs(later).between(1, days))
    counts = pairs.groupBy("drug_code", "condition_code").agg(
        F.count_if(later > 0).alias("n_drug_first"), F.count_if(later < 0).alias("n_condition_first"))
    return counts.withColumn("ratio", F.try_divide(F.col("n_drug_first").cast("double"), F.col("n_condition_first")))


# -------------------------------------------------------------------- attrition

class Criterion(NamedTuple):
    """An event that a person must have (or must not have) from ``first_day`` to ``last_day``,
    counted from the index date, both included."""
    wanted: bool
    domain: str
    term: str
    first_day: int
    last_day: int

    def __str__(self) -> str:
        return f"{'a' if self.wanted else 'no'} {self.domain} '{self.term}' on days {self.first_day} to {self.last_day}"


DEFAULT_CRITERIA = (Criterion(False, "condition", "fracture", -365, -1),
                    Criterion(True, "procedure", "mammography", -365, 365),
                    Criterion(True, "drug", "acetaminophen", 0, 365))


def _first_failed(criteria: Sequence[Criterion], met: Sequence[Column]) -> Column:
    failed = [F.when(F.coalesce(m, F.lit(False)) != c.wanted, i) for i, (c, m) in enumerate(zip(criteria, met, strict=True), 1)]
    return F.coalesce(*failed, F.lit(None)).cast("int")


def cohort_attrition(cdm: dict[str, DataFrame], labels: dict[str, DataFrame], cohort: DataFrame,
                     criteria: Sequence[Criterion] = DEFAULT_CRITERIA) -> DataFrame:
    """(person_id, index_date, failed_criterion): the number of the first criterion that
    each person of ``cohort`` (person_id, index_date) doesn't meet, NULL if they meet all.

    ``labels`` has the (code, description) pairs of each domain.  All criteria are
    checked in one pass over the events."""
    if not criteria:
        return cohort.select("person_id", "index_date", F.lit(None).cast("int").alias("failed_criterion"))
    chosen = reduce(DataFrame.unionByName, (
        matching_codes(labels[c.domain], c.term).select(
            F.lit(c.domain).alias("domain"), F.col("code").alias("source_code"), F.lit(i).alias("criterion"),
            F.lit(c.first_day).alias("first_day"), F.lit(c.last_day).alias("last_day")).distinct()
        for i, c in enumerate(criteria)))
    since = F.date_diff("date", "index_date")
    found = (dated_events(cdm).join(chosen, ["domain", "source_code"]).join(cohort, "person_id")
             .where(since.between(F.col("first_day"), F.col("last_day")))
             .groupBy("person_id").agg(*(F.bool_or(F.col("criterion") == i).alias(f"met_{i}") for i in range(len(criteria)))))
    return cohort.join(found, "person_id", "left").select(
        "person_id", "index_date", _first_failed(criteria, [F.col(f"met_{i}") for i in range(len(criteria))]).alias("failed_criterion"))


def persons_left(attrition: DataFrame, criteria: Sequence[Criterion] = DEFAULT_CRITERIA) -> DataFrame:
    """(criterion, description, n_persons): the persons left after each criterion, from the whole cohort (0) on."""
    failed = F.col("failed_criterion")
    steps = [F.struct(F.lit(i).alias("criterion"), F.lit(text).alias("description"),
                      F.count_if(failed.isNull() | (failed > i)).alias("n_persons"))
             for i, text in enumerate(["whole cohort", *map(str, criteria)])]
    return attrition.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
