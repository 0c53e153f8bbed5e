"""Survival, sequences, attrition and the research release against plain Python, on rows made up here."""

import datetime as dt
import hashlib
import hmac
import random
from collections import Counter, defaultdict

import pytest

from clinilake.operators import outcomes, release
from clinilake.operators.outcomes import Criterion

DAY = dt.date(2020, 1, 1)
after = lambda n: DAY + dt.timedelta(days=n)
CONDITION = "person_id long, condition_source_value string, condition_start_date date"
DRUG = "person_id long, drug_source_value string, drug_exposure_start_date date"
PROCEDURE = "person_id long, procedure_source_value string, procedure_date date"


def first_dates(rows):
    first = {}
    for person, code, day in rows:
        first[person, code] = min(first.get((person, code), day), day)
    return first


def test_survival(spark):
    draw = random.Random(4)
    rows = [(draw.randint(0, 80), draw.choice(["x", "y", None]), after(draw.randint(0, 60))) for _ in range(200)] + [(90, "all die", DAY), (91, "no dates", DAY), (92, "ended before", DAY)]
    died = {p: after(draw.randint(20, 90)) for p in range(0, 80, 3)} | {90: DAY}
    seen = {p: after(draw.randint(20, 90)) for p in range(0, 78)} | {92: after(-1)}
    times = defaultdict(list)
    for (p, code), onset in first_dates(rows).items():
        end = died.get(p, seen.get(p))
        if end and end >= onset:
            times[code].append(((end - onset).days, p in died))
    expected = {}
    for code, ends in times.items():
        alive = 1.0
        for day in sorted({0} | {t for t, dead in ends if dead}):
            n, deaths = sum(t >= day for t, _ in ends), ends.count((day, True))
            alive *= 1 - deaths / n
            expected[code, day] = (n, deaths, pytest.approx(alive))
    found = outcomes.condition_survival(
        spark.createDataFrame(rows + rows[:50], CONDITION), spark.createDataFrame(list(died.items()), "person_id long, death_date date"),
        spark.createDataFrame(list(seen.items()), "person_id long, observation_period_end_date date")).collect()
    assert len(found) == len(expected) and {(r.source_code, r.day): tuple(r)[2:] for r in found} == expected
    assert expected["all die", 0] == (1, 1, 0.0) and "no dates" not in times and "ended before" not in times


def test_sequences(spark):
    draw = random.Random(5)
    drugs, ills = ([(draw.randint(0, 20), draw.choice(codes), after(draw.randint(0, 40))) for _ in range(120)] for codes in ("abc", "xyz"))
    edges = [(50, after(0), after(9)), (51, after(0), after(10)), (52, after(9), after(0)), (53, after(3), after(3))]
    drugs += [(p, "edge", d) for p, d, _ in edges]
    ills += [(p, "edge", c) for p, _, c in edges]
    expected = defaultdict(lambda: [0, 0])
    for (p, drug), a in first_dates(drugs).items():
        for (q, ill), b in first_dates(ills).items():
            if p == q and 1 <= abs((b - a).days) <= 9:
                expected[drug, ill][b < a] += 1
    found = outcomes.drug_event_sequences(spark.createDataFrame(drugs + drugs[:9], DRUG), spark.createDataFrame(ills, CONDITION), days=9).collect()
    assert {(r.drug_code, r.condition_code): [r.n_drug_first, r.n_condition_first] for r in found} == expected
    assert expected["edge", "edge"] == [1, 1]
    assert all(r.ratio == (r.n_drug_first / r.n_condition_first if r.n_condition_first else None) for r in found)


def test_attrition(spark):
    cdm = {"condition_occurrence": spark.createDataFrame([(1, "f", after(-1)), (2, "f", after(0)), (3, "f", after(-9)), (3, "f", after(-9))], CONDITION),
           "drug_exposure": spark.createDataFrame([(2, "m", after(5)), (2, "m", after(5)), (3, "m", after(6)), (4, "f", after(1))], DRUG),
           "procedure_occurrence": spark.createDataFrame([(2, "m", after(0))], PROCEDURE)}
    pairs = spark.createDataFrame([("f", "Old FRACTURE"), ("f", "fracture"), ("m", "Pill 5 mg"), ("n", None)], "code string, description string")
    cohort = spark.createDataFrame([(p, DAY) for p in (1, 2, 3, 4)], "person_id long, index_date date")
    labels = dict.fromkeys(("condition", "drug", "procedure"), pairs)
    criteria = [Criterion(False, "condition", "Fracture", -8, -1), Criterion(True, "drug", "pill", 0, 5)]
    found = outcomes.cohort_attrition(cdm, labels, cohort, criteria)
    assert {r.person_id: r.failed_criterion for r in found.collect()} == {1: 1, 2: None, 3: 2, 4: 2}
    assert [tuple(r) for r in outcomes.persons_left(found, criteria).collect()] == [
        (0, "whole cohort", 4), (1, "no condition 'Fracture' on days -8 to -1", 3), (2, "a drug 'pill' on days 0 to 5", 1)]
    assert outcomes.cohort_attrition(cdm, labels, cohort, []).where("failed_criterion is null").count() == 4
    assert outcomes.cohort_attrition(cdm, labels, cohort.limit(0)).count() == 0


def test_release(spark):
    draw = random.Random(6)
    persons = [(i, f"p{i // 2 if i < 20 else i}", draw.choice([8507, 8507, 8532]), draw.choice([1979, 1970, 1985]), draw.choice([1, 1, 1, 2, 3]), draw.choice([5, 5, 6]))
               for i in range(70)] + [(99, None, 8507, 1979, 1, 5)]
    # Equal source values have equal attributes, as a repeated export has.
    of = {}
    persons = [(i, v, *of.setdefault(v, tuple(rest))) for i, v, *rest in persons]
    ills = [(i, "x", after(draw.randint(0, 50))) for i, *_ in persons if i % 9 for _ in range(2)]
    cdm = {"person": spark.createDataFrame(persons, "person_id long, person_source_value string, gender_concept_id int, year_of_birth long, race_concept_id int, ethnicity_concept_id int"),
           "condition_occurrence": spark.createDataFrame(ills + ills[:1], CONDITION), "drug_exposure": spark.createDataFrame([], DRUG),
           "procedure_occurrence": spark.createDataFrame([], PROCEDURE),
           "measurement": spark.createDataFrame([(1, "w", after(60), 7.5)], "person_id long, measurement_source_value string, measurement_date date, value_as_number double")}

    left = {i: (v, (g, y // 10 * 10, r, e)) for i, v, g, y, r, e in persons if i % 9 and v}
    shown = {}
    for width in range(4, -1, -1):
        cut = {i: a[:width] + (None,) * (4 - width) for i, (_, a) in left.items()}
        size = Counter(a for _, a in {(left[i][0], a) for i, a in cut.items()})
        shown |= {i: (left[i][0], a) for i, a in cut.items() if size[a] >= 6}
        left = {i: x for i, x in left.items() if i not in shown}
    name = lambda v: hmac.new(b"made up", v.encode(), hashlib.sha256).hexdigest()
    first = first_dates([(i, 0, day) for i, _, day in ills])
    expected = Counter((name(shown[i][0]), *shown[i][1], "condition", "x", (day - first[i, 0]).days, None) for i, _, day in ills + ills[:1] if i in shown)
    expected[(name(shown[1][0]), *shown[1][1], "measurement", "w", (after(60) - first[1, 0]).days, 7.5)] += 1
    assert Counter(map(tuple, release.research_release(cdm, b"made up", k=6).collect())) == expected
    assert len({a.count(None) for _, a in shown.values()}) > 2
    assert release.research_release(cdm, b"made up", k=1000).count() == 0
