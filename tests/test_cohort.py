import math

import pytest

from clinilake.operators import cohort
from clinilake.operators.cdm import Cdm

from .fixtures import raw_tables


@pytest.fixture(scope="module")
def ctx(spark):
    raw = raw_tables(spark)
    cdm = Cdm(raw)
    labels = cohort.code_labels(raw["conditions"], raw["observations"])
    return cdm, labels


def test_code_labels_keep_each_pair(ctx):
    _, labels = ctx
    rows = {(r.source, r.code, r.description) for r in labels.collect()}
    assert ("observations", "8302-2", "Body Height") in rows
    assert ("observations", "8302-2", "Body height standing") in rows
    assert labels.count() == len(rows)


def test_prevalence_ranks_labels_by_distinct_persons(ctx):
    cdm, labels = ctx
    top = cohort.condition_prevalence(cdm["condition_occurrence"],
                                      cohort.labels_of(labels, "conditions"), top_n=0)
    rows = top.collect()
    assert len(rows) == 1 and rows[0].rank == 1
    # p10 and p9 have the diabetes label; ghost's row was dropped.
    assert rows[0].description == "Diabetes mellitus type 2" and rows[0].patient_count == 2
    page = cohort.condition_prevalence_page(cdm["condition_occurrence"],
                                            cohort.labels_of(labels, "conditions"),
                                            top_n=10, offset=1, limit=2).collect()
    assert [r.rank for r in page] == [2, 3] and {r.total for r in page} == {4}
    assert cohort.condition_prevalence_page(cdm["condition_occurrence"],
                                            cohort.labels_of(labels, "conditions"),
                                            offset=50).count() == 0


@pytest.mark.parametrize("term, expected", [
    ("diabetes", 3), ("DIABETES", 3), ("ménière", 2), ("50%", 1), ("of_time", 1),
    ("of\\time", 0), ("nothing", 0), ("", 5)])
def test_condition_cohort_terms(ctx, term, expected):
    cdm, labels = ctx
    out = cohort.condition_cohort(cdm["condition_occurrence"],
                                  cohort.labels_of(labels, "conditions"), term).first()
    assert out.term == term and out.patient_count == expected


def test_cohort_by_gender_adds_up(ctx):
    cdm, labels = ctx
    cond = cohort.labels_of(labels, "conditions")
    split = {r.gender: r.n_persons for r in cohort.cohort_by_gender(
        cdm["condition_occurrence"], cond, cdm["person"], "diabetes").collect()}
    assert split == {"male": 1, "female": 1, "unknown": 1}
    total = cohort.condition_cohort(cdm["condition_occurrence"], cond, "diabetes").first()
    assert sum(split.values()) == total.patient_count


def test_measurement_summary_counts_two_labels_twice(ctx):
    cdm, labels = ctx
    obs = cohort.labels_of(labels, "observations")
    height = cohort.measurement_summary(cdm["measurement"], obs, "body h").first()
    # Code 8302-2 has two matching labels, so each of its two valued rows counts twice.
    assert height.n == 4 and height.min == 98.6 and height.max == 180.0
    assert height.mean == round((98.6 + 180.0) / 2, 2) and height.unit == "cm"
    weight = cohort.measurement_summary(cdm["measurement"], obs, "weight").first()
    # NaN counts: four fan-out rows of the NaN value plus the -3 row.
    assert weight.n == 5 and math.isnan(weight.mean) and math.isnan(weight.max)
    none = cohort.measurement_summary(cdm["measurement"], obs, "zzz").first()
    assert none.n == 0 and none.mean is None and none.unit is None


def test_prevalence_by_gender_sums_to_prevalence(ctx):
    cdm, labels = ctx
    cond = cohort.labels_of(labels, "conditions")
    split = cohort.condition_prevalence_by_gender(cdm["condition_occurrence"], cond,
                                                  cdm["person"]).collect()
    counts = {r.description: r.patient_count for r in cohort.prevalence_counts(
        cdm["condition_occurrence"], cond).collect()}
    for description, n in counts.items():
        assert sum(r.n_persons for r in split if r.description == description) == n


def test_approximate_counts_are_close(ctx):
    cdm, labels = ctx
    cond = cohort.labels_of(labels, "conditions")
    approx = cohort.condition_cohort_approx(cdm["condition_occurrence"], cond,
                                            "diabetes").first()
    assert abs(approx.patient_count - 3) <= 0.06
    assert cohort.condition_cohort_approx(cdm["condition_occurrence"], cond,
                                          "zzz").first().patient_count == 0
