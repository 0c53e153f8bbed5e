import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from clinilake.functions.text import compact_key
from clinilake.operators.cdm import Cdm, link_events

from .fixtures import raw_tables


@pytest.fixture(scope="module")
def cdm(spark):
    return Cdm(raw_tables(spark))


def test_stg_person_keys_by_text_and_maps_concepts(cdm):
    rows = {r.person_id: r for r in cdm.stg_person.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    by_id = sorted((r.person_source_value, r.person_id) for r in rows.values())
    # Text order: p10 < p2 < p2 < p3 < p9.
    assert [s for s, _ in by_id] == ["p10", "p2", "p2", "p3", "p9"]
    assert rows[1].person_source_value == "p10" and rows[5].person_source_value == "p9"
    assert (rows[1].gender_concept_id, rows[1].race_concept_id,
            rows[1].ethnicity_concept_id) == (8507, 8527, 38003563)
    assert (rows[5].gender_concept_id, rows[5].race_concept_id) == (8532, 8515)
    assert rows[5].death_date is None
    assert rows[2].gender_concept_id == 0 and rows[2].race_concept_id == 0
    assert rows[4].gender_concept_id == 0 and rows[4].race_concept_id == 8657


def test_person_and_death(cdm):
    person = {r.person_id: r for r in cdm["person"].collect()}
    assert (person[1].year_of_birth, person[1].month_of_birth, person[1].day_of_birth) == (
        1980, 1, 15)
    assert person[1].birth_datetime == dt.datetime(1980, 1, 15)
    deaths = cdm["death"].collect()
    assert sorted(r.person_id for r in deaths) == [2, 3, 4]
    assert {r.death_type_concept_id for r in deaths} == {32817}


def test_stg_visit_links_keys_and_defaults(cdm):
    visits = cdm.stg_visit.collect()
    # e4 names an unknown patient; e5 fans out to both p2 rows; e6 was sent twice.
    assert sorted(r.visit_source_id for r in visits) == ["e1", "e2", "e3", "e5", "e5",
                                                         "e6", "e6"]
    assert sorted(r.visit_occurrence_id for r in visits) == list(range(1, 8))
    v = {r.visit_source_id: r for r in visits}
    assert v["e1"].visit_start_date == dt.date(2020, 1, 1)
    assert v["e1"].visit_concept_id == 9201
    assert v["e2"].visit_end_date == v["e2"].visit_start_date
    assert v["e3"].visit_end_date == dt.date(2020, 3, 1) and v["e3"].visit_concept_id == 9203
    assert v["e6"].visit_concept_id == 9202
    assert v["e1"].visit_occurrence_id == 1


def test_observation_period(cdm):
    periods = {r.person_id: r for r in cdm["observation_period"].collect()}
    assert sorted(periods) == [1, 2, 3, 5]
    assert periods[1].observation_period_start_date == dt.date(2020, 1, 1)
    assert periods[1].observation_period_end_date == dt.date(2021, 6, 1)
    assert periods[2].observation_period_end_date < periods[2].observation_period_start_date
    assert sorted(r.observation_period_id for r in periods.values()) == [1, 2, 3, 4]


def test_condition_occurrence_links(cdm):
    rows = cdm["condition_occurrence"].collect()
    assert sorted(r.condition_occurrence_id for r in rows) == list(range(1, len(rows) + 1))
    # ghost dropped; p2's row fans out to two persons; e404 leaves the visit NULL.
    assert len(rows) == 6
    p2 = [r for r in rows if r.condition_source_value == "300"]
    assert len(p2) == 2 and all(r.visit_occurrence_id is None for r in p2)
    hyp = [r for r in rows if r.condition_source_value == "200"][0]
    assert hyp.visit_occurrence_id is None and hyp.condition_end_date == dt.date(2020, 1, 1)
    blank = [r for r in rows if r.condition_start_date == dt.date(2020, 2, 2)][0]
    assert blank.condition_end_date is None
    assert {r.condition_concept_id for r in rows} == {0}


def test_drug_exposure_closes_open_end(cdm):
    rows = {r.drug_source_value + str(r.person_id): r for r in cdm["drug_exposure"].collect()}
    same_day = [r for r in rows.values() if r.person_id == 1][0]
    assert same_day.drug_exposure_end_date == same_day.drug_exposure_start_date
    open_end = [r for r in rows.values() if r.drug_source_value == "m2"][0]
    assert open_end.drug_exposure_end_date == open_end.drug_exposure_start_date
    assert len(rows) == 4


def test_measurement_reads_values_leniently(cdm):
    rows = cdm["measurement"].collect()
    values = sorted((r.measurement_source_value, r.value_as_number) for r in rows
                    if r.value_as_number is not None and not math.isnan(r.value_as_number))
    # 'Numeric' is numeric once lower-cased, ' numeric' is not; '12,5' and '1d' are
    # unreadable; ' 98.6 ' reads with its blanks.
    assert values == [("29463-7", -3.0), ("8302-2", 98.6), ("8302-2", 180.0)]
    assert len([r for r in rows if r.value_as_number is None]) == 2
    nan_rows = [r for r in rows if r.value_as_number is not None
                and math.isnan(r.value_as_number)]
    # p2 is exported twice and so is its visit e5: the row pairs 2 x 2 times.
    assert len(nan_rows) == 4
    assert sorted(r.measurement_id for r in rows) == list(range(1, len(rows) + 1))


def test_observation_takes_other_types(cdm):
    rows = cdm["observation"].collect()
    types = sorted(r.value_as_string for r in rows)
    # ' numeric' and 'text' qualify; 'Numeric' and NULL types do not.
    assert types == ["1e3", "Never"]
    assert cdm["observation"].where(F.col("observation_concept_id") != 0).count() == 0


def test_rows_are_numbered_without_the_texts_they_were_linked_by(spark):
    tables = Cdm(raw_tables(spark))
    for name in ("condition_occurrence", "drug_exposure", "procedure_occurrence", "measurement", "observation"):
        stored = spark.read.parquet(*tables[name].inputFiles())
        assert set(stored.columns) == set(tables[name].columns) - {tables[name].columns[0]}


def test_short_join_keys_tell_all_texts_apart(spark):
    uuid = "0f0e0d0c-0b0a-4908-8706-050403020100"  # made up, like all texts here
    texts = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), bytes.fromhex(uuid.replace("-", "")[:14]).decode(), "", "\0", "p1", "p1\0"]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", compact_key(F.col("t")).alias("k")).collect()
    assert len({bytes(r.k) for r in rows}) == len(rows)
    assert len(next(r.k for r in rows if r.t == uuid)) == 16


def test_linked_events_hold_ids_instead_of_texts(spark, cdm):
    linked = link_events(raw_tables(spark)["conditions"], cdm.stg_person, cdm.stg_visit)
    assert sorted(linked.columns) == ["code", "description", "person_id", "start", "stop", "visit_occurrence_id"]
