"""Quality checks on a built warehouse, each after one piece of damage made here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinilake.functions.text import digest
from clinilake.operators.cdm import CDM_TABLES, Cdm

from .fixtures import raw_tables


@pytest.fixture(scope="module")
def raw(spark):
    return raw_tables(spark)


@pytest.fixture(scope="module")
def tables(raw):
    cdm = Cdm(raw)
    return {name: cdm[name].cache() for name in CDM_TABLES}


def damage(df, column, value):
    """One row of the table with another value in a column, the others as they are."""
    key = df.columns[0]
    first = df.agg(F.min(key)).first()[0]
    return df.withColumn(column, F.when(F.col(key) == first, F.lit(value)).otherwise(F.col(column))
                         .cast(df.schema[column].dataType))


def test_rows_have_digests_of_one_size(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None), ("a", ""), (None, "a"), ("-", "x" * 999), ("ab", "c")], "a string, b string")
    digests = [bytes(r[0]) for r in rows.select(digest("a", "b")).collect()]
    assert len(set(digests)) == 6 and digests[0] == digests[-1] and {len(d) for d in digests} == {32}
