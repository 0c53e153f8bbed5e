"""Clinical events without identities, for use outside the clinic.

Persons get pseudonyms that can't be computed without a secret, dates become days since
a person's first event, and attributes are coarsened until nobody is one of few."""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import storage
from .studies import EVENTS

DEFAULT_K = 11
#: Attributes of a released person, the first to be given up last.
ATTRIBUTES = ("gender_concept_id", "birth_decade", "race_concept_id", "ethnicity_concept_id")


def released_events(cdm: dict[str, DataFrame]) -> DataFrame:
    """(person_id, domain, source_code, date, value_as_number) of all events that are released."""
    events = (*EVENTS, ("measurement", "measurement", "measurement_date"))
    return reduce(DataFrame.unionByName, (
        cdm[table].select("person_id", F.lit(domain).alias("domain"), F.col(f"{domain}_source_value").alias("source_code"), F.col(date).alias("date"),
                          (F.col("value_as_number") if domain == "measurement" else F.lit(None).cast("double")).alias("value_as_number"))
        for domain, table, date in events))


def with_pseudonym(persons: DataFrame, secret: bytes) -> DataFrame:
    """``persons`` with the keyed hash of their source value; the secret stays out of plans and logs."""
    @F.pandas_udf("string")
    def pseudonym(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(secret, v.encode(), hashlib.sha256).hexdigest())

    return persons.withColumn("pseudonym", pseudonym("person_source_value"))


def hidden_in_groups(persons: DataFrame, k: int) -> DataFrame:
    """The persons who share their attributes with at least ``k`` - 1 others.

    Persons in smaller groups give up one attribute after the other, which becomes NULL,
    until their group is large enough.  Those left at the end are withheld.  Equal
    source values are one person."""
    spark, left, released = persons.sparkSession, persons, []
    for width in range(len(ATTRIBUTES), -1, -1):
        known = [F.col(a) if i < width else F.lit(None).cast("int").alias(a) for i, a in enumerate(ATTRIBUTES)]
        left = left.withColumn("shared", F.struct(*known))
        large = left.groupBy("shared").agg(F.count_distinct("person_source_value").alias("n")).where(F.col("n") >= k).select("shared")
        path = storage.scratch_folder(spark, "groups")  # a row per combination of attributes, read by all later steps
        large.write.parquet(path)
        large = spark.read.schema(large.schema).parquet(path)
        released.append(left.join(large, "shared", "left_semi"))
        left = left.join(large, "shared", "left_anti")
    return reduce(DataFrame.unionByName, released).select("person_id", "person_source_value", "shared.*")


def research_release(cdm: dict[str, DataFrame], secret: bytes, k: int = DEFAULT_K) -> DataFrame:
    """One row per event of the persons who can be released; repeated events stay.

    Persons without a source value are withheld."""
    events = released_events(cdm)
    first = events.groupBy("person_id").agg(F.min("date").alias("first"))
    decade = (F.floor(F.col("year_of_birth") / 10) * 10).cast("int")
    persons = (cdm["person"].where("person_source_value is not null").join(first, "person_id", "left_semi")
               .select("person_id", "person_source_value", decade.alias("birth_decade"), *(a for a in ATTRIBUTES if a != "birth_decade")))
    hidden = with_pseudonym(hidden_in_groups(persons, k), secret).join(first, "person_id")
    return events.join(hidden, "person_id").select(
        "pseudonym", *ATTRIBUTES, "domain", "source_code", F.date_diff("date", "first").alias("day"), "value_as_number")
