import os
import shutil

from clinilake.operators.cdm import Cdm
from clinilake.operators import cohort
from clinilake.streaming import pipelines

from .fixtures import OBSERVATIONS, CONDITIONS, SCHEMAS, raw_tables


def _write_parts(spark, rows, schema, folder, n_parts):
    for i in range(n_parts):
        part = rows[i::n_parts]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"_staged-{i}"))
        staged = os.path.join(folder, f"_staged-{i}")
        name = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        os.makedirs(os.path.join(folder, "in"), exist_ok=True)
        shutil.copy(os.path.join(staged, name), os.path.join(folder, "in", f"part-{i}.parquet"))


def test_stream_measurements_resume_without_loss_or_repeat(spark, scratch):
    raw = raw_tables(spark)
    cdm = Cdm(raw)
    expected = sorted((r.person_id, r.measurement_source_value, str(r.value_as_number),
                       r.visit_occurrence_id) for r in cdm["measurement"].collect())
    schema = raw["observations"].schema
    rows = list(OBSERVATIONS)
    _write_parts(spark, rows[:5], SCHEMAS["observations"], f"{scratch}/a", 2)
    source = f"{scratch}/landing"
    os.makedirs(source)
    for name in os.listdir(f"{scratch}/a/in"):
        shutil.copy(f"{scratch}/a/in/{name}", f"{source}/a-{name}")
    args = (spark, source, schema, cdm.stg_person, cdm.stg_visit, f"{scratch}/table",
            f"{scratch}/ckpt")
    first = pipelines.stream_measurements(*args).count()
    assert first > 0
    # Restart after more files landed: only the new files are processed.
    _write_parts(spark, rows[5:], SCHEMAS["observations"], f"{scratch}/b", 2)
    for name in os.listdir(f"{scratch}/b/in"):
        shutil.copy(f"{scratch}/b/in/{name}", f"{source}/b-{name}")
    out = pipelines.stream_measurements(*args)
    got = sorted((r.person_id, r.measurement_source_value, str(r.value_as_number),
                  r.visit_occurrence_id) for r in out.collect())
    assert got == expected
    ids = [r.measurement_id for r in out.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > 0
    # A third run with nothing new adds nothing.
    assert pipelines.stream_measurements(*args).count() == len(expected)


def test_stream_prevalence_matches_batch(spark, scratch):
    raw = raw_tables(spark)
    cdm = Cdm(raw)
    labels = cohort.labels_of(cohort.code_labels(raw["conditions"], raw["observations"]),
                              "conditions")
    expected = {r.description: r.patient_count for r in cohort.prevalence_counts(
        cdm["condition_occurrence"], labels).collect()}
    _write_parts(spark, list(CONDITIONS), SCHEMAS["conditions"], scratch, 3)
    pipelines.stream_condition_pairs(spark, f"{scratch}/in", raw["conditions"].schema,
                                     cdm.stg_person, f"{scratch}/state", f"{scratch}/ckpt")
    pipelines.stream_condition_pairs(spark, f"{scratch}/in", raw["conditions"].schema,
                                     cdm.stg_person, f"{scratch}/state", f"{scratch}/ckpt")
    got = {r.description: r.patient_count
           for r in pipelines.prevalence_from_pairs(spark, f"{scratch}/state").collect()}
    assert got == expected
