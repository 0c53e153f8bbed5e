"""Standard concept lookups for demographic and visit values.

Matching ignores case but not blanks; NULL and unknown values take the default."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type concept for records that come from an electronic health record (EHR).
EHR_TYPE_CONCEPT = 32817

# Gender codes (upper-cased source value -> OMOP concept): male, female.
GENDER_CONCEPTS = {"M": 8507, "F": 8532}
# Race labels (lower-cased) -> OMOP concept.
RACE_CONCEPTS = {"white": 8527, "black": 8516, "asian": 8515, "native": 8657, "hawaiian": 8557}
# Ethnicity labels (lower-cased) -> OMOP concept.
ETHNICITY_CONCEPTS = {"hispanic": 38003563, "nonhispanic": 38003564}
# Encounter classes (lower-cased) -> visit concept; anything else is outpatient.
VISIT_CONCEPTS = {"inpatient": 9201, "emergency": 9203, "urgentcare": 9203}
OUTPATIENT_VISIT_CONCEPT = 9202

MALE_CONCEPT = 8507
FEMALE_CONCEPT = 8532
INPATIENT_CONCEPT = 9201
EMERGENCY_CONCEPT = 9203


def _lookup(key: Column, table: dict, default: int) -> Column:
    expr = None
    for value, concept in table.items():
        expr = (F.when(key == value, concept) if expr is None
                else expr.when(key == value, concept))
    return expr.otherwise(default).cast("int")


def gender_concept(c: Column) -> Column:
    return _lookup(F.upper(c), GENDER_CONCEPTS, 0)


def race_concept(c: Column) -> Column:
    return _lookup(F.lower(c), RACE_CONCEPTS, 0)


def ethnicity_concept(c: Column) -> Column:
    return _lookup(F.lower(c), ETHNICITY_CONCEPTS, 0)


def visit_concept(c: Column) -> Column:
    return _lookup(F.lower(c), VISIT_CONCEPTS, OUTPATIENT_VISIT_CONCEPT)


def gender_group(concept: Column) -> Column:
    """'male', 'female' or 'unknown' for a gender concept id."""
    return (F.when(concept == MALE_CONCEPT, "male")
            .when(concept == FEMALE_CONCEPT, "female")
            .otherwise("unknown"))
