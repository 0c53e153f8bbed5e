"""Adding a second delivery to a warehouse, and loading FHIR bundles, on rows made up here."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinilake.plans import increment, warehouse
from clinilake.sources import storage

from .fixtures import raw_tables

IDS = {"person_id", "visit_occurrence_id", "observation_period_id"}


def split(raw):
    """p2 (exported twice) and p9 arrive later, as do some visits of known persons."""
    late = {"patients": "id in ('p2', 'p9')", "encounters": "id in ('e1', 'e5')", "conditions": "code = '200'",
            "medications": "code = 'm2'", "procedures": "false", "observations": "code = '8867-4'"}
    return {n: t.where(f"not ({late[n]})") for n, t in raw.items()}, {n: t.where(late[n]) for n, t in raw.items()}


def contents(tables):
    """The rows of the nine tables with source ids in place of numbers."""
    persons = {r.person_id: r.person_source_value for r in tables["stg_person"].collect()}
    visits = {r.visit_occurrence_id: r.visit_source_id for r in tables["stg_visit"].collect()}
    found = {}
    for name in warehouse.cdm_ops.CDM_TABLES:
        rows = (r.asDict() for r in tables[name].collect())
        found[name] = Counter(repr([persons[r["person_id"]], visits.get(r.get("visit_occurrence_id")),
                                    *(v for c, v in r.items() if c not in IDS and c != f"{name}_id")]) for r in rows)
    return found


def test_second_delivery(spark, scratch):
    raw = raw_tables(spark)
    first, second = split(raw)
    warehouse.build_warehouse(spark, first, f"{scratch}/grown")
    before = {(r.person_id, r.person_source_value) for r in warehouse.open_warehouse(spark, f"{scratch}/grown")["stg_person"].collect()}
    found = increment.add_delivery(spark, first, second, f"{scratch}/grown").collect()
    warehouse.build_warehouse(spark, raw, f"{scratch}/whole")
    grown = contents(warehouse.open_warehouse(spark, f"{scratch}/grown"))
    assert grown == contents(warehouse.open_warehouse(spark, f"{scratch}/whole"))

    persons = [r for r in found if r.table_name == "person"]
    assert {(r.id, r.source_id) for r in persons if not r.added} == before
    assert [(r.id, r.source_id) for r in sorted(persons) if r.added] == [(3, "p2"), (4, "p2"), (5, "p9")]
    assert sorted(r.id for r in found if r.table_name == "visit_occurrence") == list(range(1, 8))

    nothing = {n: t.limit(0) for n, t in raw.items()}
    again = increment.add_delivery(spark, raw, nothing, f"{scratch}/grown").collect()
    assert {tuple(r)[:3] for r in again} == {tuple(r)[:3] for r in found} and not any(r.added for r in again)
    assert contents(warehouse.open_warehouse(spark, f"{scratch}/grown")) == grown


def test_earlier_encounters_stay_in_place_when_few_persons_are_added(spark, scratch, monkeypatch):
    raw = raw_tables(spark)
    first, second = split(raw)
    many = spark.range(20_000).select(F.sha1(F.col("id").cast("string")).alias("id"), F.lit("1980-01-01").alias("birthdate"))
    first["patients"] = first["patients"].unionByName(many, allowMissingColumns=True)
    warehouse.build_warehouse(spark, first, f"{scratch}/grown")
    plans, visits_of = [], increment.cdm_ops.visits_of

    def watched(encounters, persons):
        pairs = visits_of(encounters, persons)
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return pairs

    monkeypatch.setattr(increment.cdm_ops, "visits_of", watched)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        increment.add_delivery(spark, first, second, f"{scratch}/grown")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    of_delivery, of_earlier = plans
    assert "SortMergeJoin" in of_delivery and "SortMergeJoin" not in of_earlier and "BroadcastHashJoin" in of_earlier


def test_stopped_delivery_leaves_the_old_warehouse(spark, scratch, monkeypatch):
    first, second = split(raw_tables(spark))
    generation, _ = warehouse.build_warehouse(spark, first, f"{scratch}/grown")
    monkeypatch.setattr(increment, "check_constraints", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        increment.add_delivery(spark, first, second, f"{scratch}/grown")
    assert storage.current_generation(spark, f"{scratch}/grown") == generation and not storage.leftovers(spark, f"{scratch}/grown")
    assert warehouse.open_warehouse(spark, f"{scratch}/grown")["person"].count() == 2


def entry(url, kind, subject=None, **fields):
    return {"fullUrl": url, "resource": {"resourceType": kind, **({"subject": {"reference": subject}} if subject else {}), **fields}}


def coded(code):
    return {"code": {"coding": [{"code": code}]}}
