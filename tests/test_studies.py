"""Eras, incidence, matched controls, characterization, pathways, deduplication and
suggestions on rows made up here, against plain Python where results need arithmetic."""

import datetime as dt
import random
from collections import Counter

import pytest

from clinilake.operators import deduplicate, eras, suggestions

DAY = dt.date(2020, 1, 1)
after = lambda n: DAY + dt.timedelta(days=n)
CONDITION = "person_id long, condition_source_value string, condition_start_date date, condition_end_date date"
DRUG = "person_id long, drug_source_value string, drug_exposure_start_date date, drug_exposure_end_date date"


def test_eras(spark):
    # One chain of repeated, nested and touching rows, with gaps of 4 and 29 days; the next era starts 31 days after it.
    rows = [(1, "a", after(0), after(9)), (1, "a", after(0), after(9)), (1, "a", after(2), after(3)), (1, "a", after(10), None),
            (1, "a", after(15), after(12)), (1, "a", after(45), after(50)), (1, "a", after(81), after(81)), (1, "A", after(3), after(4)),
            (2, None, after(3), after(4)), (2, None, after(4), after(40)), (2, None, after(70), after(70))]
    drugs = [(1, "a", after(0), after(1))]
    draw = random.Random(1)
    found = eras.clinical_eras(spark.createDataFrame(draw.sample(rows, len(rows)), CONDITION).repartition(3), spark.createDataFrame(drugs, DRUG))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        (1, "condition", "a", after(0), after(50), 6, 33), (1, "condition", "a", after(81), after(81), 1, 0), (1, "condition", "A", after(3), after(4), 1, 0),
        (2, "condition", None, after(3), after(70), 3, 29), (1, "drug", "a", after(0), after(1), 1, 0)], key=repr)


@pytest.fixture
def cdm(spark):
    """Person 1 is diagnosed on day 0, with events on the edges of both windows; person 2 has none."""
    conditions = [(1, "ill", after(0), None), (1, "ill", after(30), None), (2, "ill", after(5), None), (1, "old", after(-1), None), (1, "older", after(-365), None),
                  (1, "oldest", after(-366), None), (1, "late", after(365), None), (1, "later", after(366), None), (3, "other", after(0), None)]
    drugs = [(1, "first", after(0), None), (1, "first", after(0), None), (1, "second", after(9), None), (1, "with second", after(9), None),
             (1, "first", after(12), None), (1, "third", after(20), None), (1, "before", after(-3), None), (3, "other", after(1), None)]
    return {"condition_occurrence": spark.createDataFrame(conditions, CONDITION), "drug_exposure": spark.createDataFrame(drugs, DRUG),
            "procedure_occurrence": spark.createDataFrame([(2, "cut", after(5))], "person_id long, procedure_source_value string, procedure_date date")}


def test_deduplication_accounts_for_every_row(spark, scratch, monkeypatch):
    monkeypatch.setattr(deduplicate, "RUN", 3)
    patients = [("p1", "a"), ("p1", "a"), ("p1", "b"), ("p2", None), ("p2", None), (None, "x"), (None, "y"), (None, "y")]
    events = [("p1", None)] * 11 + [("p1", ""), (None, None)]
    table = lambda rows: spark.createDataFrame(rows, "id string, note string").repartition(3)
    raw = {name: table(patients if id_col else events) for name, id_col in deduplicate.TABLES.items()}
    folder, report = deduplicate.deduplicate(spark, raw, f"{scratch}/cleaned")
    assert {r.table_name: tuple(r)[1:] for r in report.collect()} == {n: (8, 4, 4) if i else (13, 3, 10) for n, i in deduplicate.TABLES.items()}
    for name, rows in (("patients", patients), ("conditions", events)):
        kept, removed = (list(map(tuple, spark.read.parquet(f"{folder}/{f}{name}.parquet").collect())) for f in ("", "quarantine/"))
        assert Counter(kept + removed) == Counter(rows) and len(set(kept)) == len(kept)
    again = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in raw}
    assert deduplicate.deduplicate(spark, again, f"{scratch}/again")[1].where("n_removed > 0").count() == 0


REVIEWS = "review_id long, reviewed_on date, source_code_description string, target_concept_id long"


def test_suggestions_rest_on_earlier_reviews(spark):
    old, new = dt.date(2024, 12, 31), dt.date(2025, 1, 1)
    rows = [(1, old, "fracture of femur", 10), (2, old, "femur fracture, left", 10), (3, old, "Diabetes mellitus", 20), (4, old, "diabetes type 2", 20),
            (5, old, None, 10), (6, old, "asthma", None), (7, new, " DIABETES mellitus ", 20), (8, new, "diabetis melitus", 20),
            (9, new, "fractured femurs", 10), (10, new, "zzz", 10), (11, new, "???", 20), (12, new, "asthmatic", None)]
    found = {r.review_id: r for r in suggestions.suggestion_accuracy(spark.createDataFrame(rows, REVIEWS)).collect()}
    assert sorted(found) == [8, 9, 10, 11]
    assert found[8].suggested[0] == 20 and found[8].hit_1 and found[9].suggested[0] == 10 and found[9].hit_5
    assert found[10].suggested == found[11].suggested == [] and not found[10].hit_1 and not found[11].hit_5
    turned = [(i, d, t, c if d == old else 99) for i, d, t, c in rows if i != 12]
    assert {r.review_id: r.suggested for r in suggestions.suggestion_accuracy(spark.createDataFrame(turned, REVIEWS)).collect()} == {i: r.suggested for i, r in found.items()}
    untaught = suggestions.suggestion_accuracy(spark.createDataFrame([r for r in rows if r[1] == new], REVIEWS)).collect()
    assert len(untaught) == 5 and not any(r.suggested or r.hit_1 or r.hit_5 for r in untaught)
