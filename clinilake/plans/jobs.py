"""Ready-to-run jobs: each takes a session and a folder of raw tables stored as
``<name>.parquet`` and returns a DataFrame.

Transform jobs (staging and the CDM tables) compute from the raw tables.
Analytic jobs (cohorts, quality, vocabulary, FHIR) read the CDM warehouse built
from that folder, as a data team would query its stored warehouse: it is built
and stored on first use under the session's shared work folder and reused while
the raw files are unchanged.  Parameters take the defaults of the underlying
operators; call the operators directly for other values.
"""

from __future__ import annotations

import logging
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdm as cdm_ops
from ..operators import cohort, eras, fhir, outcomes, profiling, quality, release, studies, suggestions, vocabulary
from ..operators.deduplicate import deduplicate
from ..operators.keys import with_dense_id
from ..sources import storage
from ..sources.stcm import stcm_invalid_rows, stcm_typed
from ..sources.tables import CDM_SOURCES, opened, read_raw, read_raw_tables, table_path
from .mapping import apply_and_store, mapped_cdm, mapped_root
from .warehouse import REPORT_SCHEMA, as_built, build_warehouse, refresh_warehouse, stored_cdm, warehouse_for

DEFAULT_CONDITION_TERM = "neoplasm"
DEFAULT_MEASUREMENT_TERM = "Body Height"
DEFAULT_COHORT_MEASUREMENT_TERM = "Body Weight"


def _cdm(spark: SparkSession, data_dir: str) -> cdm_ops.Cdm:
    return cdm_ops.Cdm(read_raw_tables(spark, data_dir), checkpoint=True)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.code_labels(read_raw(spark, data_dir, "conditions"),
                              read_raw(spark, data_dir, "observations"))


def _stcm(spark: SparkSession, data_dir: str) -> DataFrame:
    return stcm_typed(read_raw(spark, data_dir, "source_to_concept_map", identity=False))


# ------------------------------------------------------------------ transforms

def stg_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdm(spark, data_dir).stg_person


def stg_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdm(spark, data_dir).stg_visit


def omop_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdm(spark, data_dir)["person"]


def omop_death(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdm(spark, data_dir)["death"]


def omop_visit_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdm(spark, data_dir)["visit_occurrence"]


def omop_observation_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdm(spark, data_dir)["observation_period"]


def omop_condition_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdm(spark, data_dir)["condition_occurrence"]


def omop_drug_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdm(spark, data_dir)["drug_exposure"]


def omop_procedure_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdm(spark, data_dir)["procedure_occurrence"]


def omop_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdm(spark, data_dir)["measurement"]


def omop_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdm(spark, data_dir)["observation"]


OBSERVATION_ORDER = ["patient", "date", "code", "value", "encounter", "description", "units",
                     "type", "category"]


def observation_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw observation numbered 1..N in (patient, date, code, ...) order."""
    obs = read_raw(spark, data_dir, "observations")
    keyed = with_dense_id(obs, "row_id", order=OBSERVATION_ORDER,
                          tiebreak=["_src_file", "_src_row"])
    return keyed.select("row_id", "date", "patient", "encounter", "category", "code",
                        "description", "value", "units", "type")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a new warehouse generation, then gate it on the constraints.

    Returns (table_name, n_rows).  The verdicts of the thirty constraints are stored
    with the tables, and a failed build is logged; :func:`build_and_gate` returns them
    to callers that stop a pipeline on failure."""
    report, _ = build_and_gate(spark, data_dir)
    return report


def build_and_gate(spark: SparkSession, data_dir: str, raise_on_failure: bool = False):
    """(counts report, constraint suite) of a new warehouse build."""
    generation, counts = build_warehouse(spark, read_raw_tables(spark, data_dir),
                                         warehouse_for(spark, data_dir), note=data_dir)
    verdict = storage.read_marker(spark, f"{generation}/_GATE")
    if raise_on_failure and verdict != "passed":
        raise quality.ConstraintViolation(verdict)
    return spark.createDataFrame(counts, REPORT_SCHEMA), spark.read.parquet(f"{generation}/constraints")


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the warehouse by one built anew with the concept map applied; jobs that
    ask for the tables as built see its concepts at 0."""
    return refresh_warehouse(spark, read_raw_tables(spark, data_dir), _stcm(spark, data_dir),
                             warehouse_for(spark, data_dir), note=data_dir)


def warehouse_scan(spark: SparkSession, data_dir: str, table: str = "person") -> DataFrame:
    """A table of the stored warehouse built from ``data_dir``."""
    from ..sources.warehouse_scan import read_cdm_table
    stored_cdm(spark, data_dir)
    return read_cdm_table(spark, warehouse_for(spark, data_dir), table)


# -------------------------------------------------------------------- cohorts

def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels(spark, data_dir)


def total_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.total_patients(stored_cdm(spark, data_dir)["person"])


def _condition_inputs(spark: SparkSession, data_dir: str):
    cdm = stored_cdm(spark, data_dir)
    return cdm, cohort.labels_of(cdm["code_labels"], "conditions")


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm, labels = _condition_inputs(spark, data_dir)
    return cohort.condition_prevalence(cdm["condition_occurrence"], labels)


def condition_prevalence_page(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm, labels = _condition_inputs(spark, data_dir)
    return cohort.condition_prevalence_page(cdm["condition_occurrence"], labels)


def condition_prevalence_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm, labels = _condition_inputs(spark, data_dir)
    return cohort.condition_prevalence_approx(cdm["condition_occurrence"], labels)


def condition_cohort(spark: SparkSession, data_dir: str,
                     term: str = DEFAULT_CONDITION_TERM) -> DataFrame:
    cdm, labels = _condition_inputs(spark, data_dir)
    return cohort.condition_cohort(cdm["condition_occurrence"], labels, term)


def condition_cohort_approx(spark: SparkSession, data_dir: str,
                            term: str = DEFAULT_CONDITION_TERM) -> DataFrame:
    cdm, labels = _condition_inputs(spark, data_dir)
    return cohort.condition_cohort_approx(cdm["condition_occurrence"], labels, term)


def cohort_by_gender(spark: SparkSession, data_dir: str,
                     term: str = DEFAULT_CONDITION_TERM) -> DataFrame:
    cdm, labels = _condition_inputs(spark, data_dir)
    return cohort.cohort_by_gender(cdm["condition_occurrence"], labels, cdm["person"], term)


def condition_prevalence_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm, labels = _condition_inputs(spark, data_dir)
    return cohort.condition_prevalence_by_gender(cdm["condition_occurrence"], labels,
                                                 cdm["person"])


def measurement_summary(spark: SparkSession, data_dir: str,
                        term: str = DEFAULT_MEASUREMENT_TERM) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    labels = cohort.labels_of(cdm["code_labels"], "observations")
    return cohort.measurement_summary(cdm["measurement"], labels, term)


def cohort_measurement_summary(spark: SparkSession, data_dir: str,
                               condition_term: str = DEFAULT_CONDITION_TERM,
                               measurement_term: str = DEFAULT_COHORT_MEASUREMENT_TERM
                               ) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    labels = cdm["code_labels"]
    return cohort.cohort_measurement_summary(
        cdm["condition_occurrence"], cohort.labels_of(labels, "conditions"),
        cdm["measurement"], cohort.labels_of(labels, "observations"),
        condition_term, measurement_term)


def measurement_summary_all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    labels = cohort.labels_of(cdm["code_labels"], "observations")
    return cohort.measurement_summary_all_labels(cdm["measurement"], labels)


def cohort_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.requests import answer_requests
    cdm = stored_cdm(spark, data_dir)
    requests = read_raw(spark, data_dir, "cohort_requests", identity=False)
    return answer_requests(requests, cdm, cdm["code_labels"])


# -------------------------------------------------------------------- studies

def _cohort(spark: SparkSession, data_dir: str, term: str):
    """The CDM, and the persons of a condition cohort with their first matching diagnosis."""
    cdm, labels = _condition_inputs(spark, data_dir)
    return cdm, studies.index_dates(cdm["condition_occurrence"], labels, term)


def clinical_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    return eras.clinical_eras(cdm["condition_occurrence"], cdm["drug_exposure"])


def condition_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    return studies.condition_incidence(cdm["condition_occurrence"], cdm["observation_period"])


def matched_controls(spark: SparkSession, data_dir: str, term: str = studies.DEFAULT_TERM) -> DataFrame:
    cdm, cohort_df = _cohort(spark, data_dir, term)
    return studies.matched_controls(cdm["person"], cohort_df)


def cohort_characterization(spark: SparkSession, data_dir: str, term: str = studies.DEFAULT_TERM) -> DataFrame:
    return studies.cohort_characterization(*_cohort(spark, data_dir, term))


def treatment_pathways(spark: SparkSession, data_dir: str, term: str = studies.DEFAULT_TERM) -> DataFrame:
    cdm, cohort_df = _cohort(spark, data_dir, term)
    return studies.treatment_pathways(cdm["drug_exposure"], cohort_df)


def condition_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    return outcomes.condition_survival(cdm["condition_occurrence"], cdm["death"], cdm["observation_period"])


def drug_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    return outcomes.drug_event_sequences(cdm["drug_exposure"], cdm["condition_occurrence"])


def cohort_attrition(spark: SparkSession, data_dir: str, term: str = studies.DEFAULT_TERM,
                     criteria: Sequence[outcomes.Criterion] = outcomes.DEFAULT_CRITERIA) -> DataFrame:
    """The cohort with the first criterion that each person fails.

    The persons left after each criterion are logged and stored beside it as ``steps``."""
    def fill(generation: str) -> dict:
        cdm, cohort_df = _cohort(spark, data_dir, term)
        labels = {domain: read_raw(spark, data_dir, table, identity=False).select("code", "description").distinct()
                  for domain, table in (("condition", "conditions"), ("drug", "medications"), ("procedure", "procedures"))}
        outcomes.cohort_attrition(cdm, labels, cohort_df, criteria).write.parquet(f"{generation}/persons")
        outcomes.persons_left(spark.read.parquet(f"{generation}/persons"), criteria).write.parquet(f"{generation}/steps")
        return {r.description: r.n_persons for r in spark.read.parquet(f"{generation}/steps").orderBy("criterion").collect()}

    generation, left = storage.publish(spark, f"{storage.work_dir(spark)}/studies/attrition", fill)
    logging.getLogger("clinilake.studies").info("persons left: %s", left)
    return spark.read.parquet(f"{generation}/persons")


def research_release(spark: SparkSession, data_dir: str, k: int = release.DEFAULT_K) -> DataFrame:
    """Events without identities.  Releases under one ``clinilake.release.secret`` share
    their pseudonyms; without that setting each release has its own."""
    secret = spark.conf.get("clinilake.release.secret", None)
    return release.research_release(stored_cdm(spark, data_dir), secret.encode() if secret else secrets.token_bytes(32), k)


# -------------------------------------------------------------------- quality

def _quality_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored tables that can be opened; checks report the others."""
    return stored_cdm(spark, data_dir, skip_unreadable=True)


def _medications(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return opened(spark, table_path(data_dir, "medications"))


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_not_null(spark, stored_cdm(spark, data_dir))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_unique(spark, stored_cdm(spark, data_dir))


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_accepted_values(spark, stored_cdm(spark, data_dir))


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_relationships(spark, stored_cdm(spark, data_dir))


def dq_constraint_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_constraint_suite(spark, stored_cdm(spark, data_dir))


def dq_schema_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_schema_contracts(spark, _quality_tables(spark, data_dir))


def _one_check(spark: SparkSession, row: tuple) -> DataFrame:
    return quality.check_frame(spark, [row])


def dq_death_after_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stored_cdm(spark, data_dir)
    return _one_check(spark, quality.death_after_birth(t["person"], t["death"]))


def dq_visit_end_after_start(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stored_cdm(spark, data_dir)
    return _one_check(spark, quality.visit_end_after_start(t["visit_occurrence"]))


def dq_condition_end_after_start(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stored_cdm(spark, data_dir)
    return _one_check(spark, quality.condition_end_after_start(t["condition_occurrence"]))


def dq_drug_end_after_start(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stored_cdm(spark, data_dir)
    counts = quality.drug_end_after_start_counts(t["drug_exposure"], _medications(spark, data_dir))
    name, table, passed, n, details = quality.drug_intervals_verdict(*counts)
    return spark.createDataFrame(
        [(name, table, passed, n, *counts[1:], details)],
        "name string, table_name string, passed boolean, n_violations bigint, "
        "n_source bigint, n_introduced bigint, details array<string>")


def dq_measurement_positive_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stored_cdm(spark, data_dir)
    return _one_check(spark, quality.measurement_positive_value(t["measurement"]))


def dq_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_check(spark, quality.mapping_coverage(_quality_tables(spark, data_dir)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven checks in order; the JSON document of the report is written to
    ``quality/report-*.json`` under the work folder."""
    report = quality.quality_report(spark, _quality_tables(spark, data_dir), _medications(spark, data_dir))
    out = storage.new_generation(f"{storage.work_dir(spark)}/quality")
    storage.write_marker(spark, f"{out}/report.json", quality.report_json(report))
    return report


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_summary(quality_report(spark, data_dir))


# ------------------------------------------------------------------ profiling

def bronze_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns of the six raw tables; an unreadable table has none."""
    tables = {}
    for name in CDM_SOURCES:
        try:
            tables[name] = read_raw(spark, data_dir, name, identity=False)
        except Exception:
            tables[name] = None
    return profiling.bronze_schema_check(spark, tables)


def bronze_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.bronze_duplicate_rows(read_raw_tables(spark, data_dir, identity=False))


def bronze_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw tables without repeated rows and ids, with a quarantine of the removed rows."""
    root = f"{storage.work_dir(spark)}/cleaned/{storage.input_signature(spark, [table_path(data_dir, n) for n in CDM_SOURCES])}"
    return deduplicate(spark, read_raw_tables(spark, data_dir, identity=False), root)[1]


def dropped_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dropped_event_counts(read_raw_tables(spark, data_dir, identity=False),
                                          stored_cdm(spark, data_dir))


def event_visit_person_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.event_visit_person_mismatch(stored_cdm(spark, data_dir))


def measurement_unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    raw = read_raw_tables(spark, data_dir)
    with_text = cdm_ops.measurement(raw["observations"], cdm["stg_person"], cdm["stg_visit"],
                                    keep_value_text=True)
    return profiling.measurement_unparsed_values(with_text)


# ----------------------------------------------------------------- vocabulary

def _domains(spark: SparkSession, data_dir: str, mapped: bool = False) -> dict[str, DataFrame]:
    cdm = (mapped_cdm if mapped else stored_cdm)(spark, data_dir)
    return {t: cdm[t] for t in vocabulary.DOMAIN_NAMES}


def _stcm_root(spark: SparkSession) -> str:
    return f"{storage.work_dir(spark)}/vocabulary/source_to_concept_map"


def stcm_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the concept-map export into a new stored generation (replacing the
    current map for readers) with its quarantine beside it; return the stored map."""
    from ..sources.stcm import load_map
    generation, _ = load_map(spark, read_raw(spark, data_dir, "source_to_concept_map",
                                             identity=False), _stcm_root(spark))
    return spark.read.parquet(f"{generation}/map")


def stcm_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined rows of a fresh concept-map load, as stored apart from it."""
    from ..sources.stcm import load_map
    generation, _ = load_map(spark, read_raw(spark, data_dir, "source_to_concept_map",
                                             identity=False), _stcm_root(spark))
    return spark.read.parquet(f"{generation}/quarantine")


def unmapped_codes(spark: SparkSession, data_dir: str, mapped: bool = False) -> DataFrame:
    """Unmapped codes per domain, also written as one headed CSV for review."""
    codes = vocabulary.unmapped_codes(_domains(spark, data_dir, mapped))
    out = storage.new_generation(f"{storage.work_dir(spark)}/vocabulary/unmapped_codes")
    vocabulary.write_review_csv(codes, out)
    return codes


def apply_concept_map(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    return vocabulary.apply_concept_map(cdm["condition_occurrence"], "condition_occurrence",
                                        _stcm(spark, data_dir))


def concept_map_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.concept_map_update_counts(as_built(_domains(spark, data_dir)),
                                                _stcm(spark, data_dir))


def concept_map_coverage(spark: SparkSession, data_dir: str, mapped: bool = False) -> DataFrame:
    return vocabulary.concept_map_coverage(_domains(spark, data_dir, mapped))


def concept_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.concept_map_conflicts(_stcm(spark, data_dir))


def unmapped_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.unmapped_code_frequency(_domains(spark, data_dir))


def mapped_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    cdm = stored_cdm(spark, data_dir)
    mapped = vocabulary.apply_concept_map(cdm["condition_occurrence"], "condition_occurrence",
                                          _stcm(spark, data_dir))
    return vocabulary.mapped_condition_prevalence(mapped)


def concept_map_feedback_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.feedback_rounds(as_built(_domains(spark, data_dir)), _stcm(spark, data_dir))


def concept_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested standard concepts for the unmapped codes of the stored warehouse."""
    raw = read_raw_tables(spark, data_dir, names=("conditions", "medications", "procedures",
                                                  "observations"), identity=False)
    unmapped = vocabulary.unmapped_labels(_domains(spark, data_dir), raw)
    return vocabulary.suggest_concepts(unmapped, _stcm(spark, data_dir))


def concept_suggestion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How suggestions learned from earlier reviews fare on later ones.

    The shares of hits are logged and stand in the commit marker of the stored result."""
    def fill(generation: str) -> dict:
        reviews = spark.read.parquet(table_path(data_dir, "concept_reviews"))
        suggestions.suggestion_accuracy(reviews).write.parquet(f"{generation}/reviews")
        return suggestions.hit_shares(spark.read.parquet(f"{generation}/reviews")).first().asDict()

    generation, shares = storage.publish(spark, f"{storage.work_dir(spark)}/vocabulary/suggestion_accuracy", fill)
    logging.getLogger("clinilake.vocabulary").info("suggestions: %s", shares)
    return spark.read.parquet(f"{generation}/reviews")


def concept_map_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the map to the five domain tables as the last run left them, store them
    anew, and report updates and remaining unmapped share.  Jobs that take ``mapped``
    read the result."""
    return apply_and_store(spark, stored_cdm(spark, data_dir), _stcm(spark, data_dir),
                           mapped_root(spark, data_dir))


# ----------------------------------------------------------------------- FHIR

def _export(spark: SparkSession, data_dir: str, cohort_df: DataFrame | None = None,
            max_observations: int | None = fhir.DEFAULT_MAX_OBSERVATIONS):
    cdm = stored_cdm(spark, data_dir)
    chosen = fhir.export_cohort(cdm["person"]) if cohort_df is None else cohort_df
    resources = fhir.build_export(cdm["person"], cdm["visit_occurrence"],
                                  cdm["condition_occurrence"], cdm["measurement"], chosen,
                                  max_observations)
    return cdm, chosen, resources


def fhir_export_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir.export_cohort(stored_cdm(spark, data_dir)["person"])


def fhir_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir.with_json(_export(spark, data_dir)[2]["Patient"])


def fhir_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir.with_json(_export(spark, data_dir)[2]["Encounter"])


def fhir_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir.with_json(_export(spark, data_dir)[2]["Condition"])


def fhir_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhir.with_json(_export(spark, data_dir)[2]["Observation"])


def fhir_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = fhir.validated(_export(spark, data_dir)[2])
    return checked.select("resource_type", "source_id", "valid", "errors")


def fhir_bundle_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    _, chosen, resources = _export(spark, data_dir)
    return fhir.export_bundles(resources, chosen)[1]


def fhir_transaction_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    _, chosen, resources = _export(spark, data_dir)
    return fhir.export_bundles(resources, chosen)[0]


def fhir_resource_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, chosen, resources = _export(spark, data_dir)
    return fhir.resource_counts(fhir.export_bundles(resources, chosen)[1])


def fhir_bundle_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first persons as bundles, write them as JSON lines, and return
    (bundle_id, n_entries, json)."""
    from ..sources.fhir_sink import write_bundles
    import logging
    _, chosen, resources = _export(spark, data_dir)
    bundles, entries = fhir.export_bundles(resources, chosen)
    out = storage.new_generation(f"{storage.work_dir(spark)}/fhir-export")
    write_bundles(bundles, out)
    counts = fhir.resource_counts(entries)
    counts.write.mode("errorifexists").parquet(f"{out}/resource_counts")
    logging.getLogger("clinilake.fhir").info(
        "exported %s", {r.resource_type: r.n for r in
                        spark.read.parquet(f"{out}/resource_counts").collect()})
    return spark.read.parquet(f"{out}/bundles").select("bundle_id", "n_entries", "json")


def cohort_fhir_export(spark: SparkSession, data_dir: str,
                       term: str = DEFAULT_CONDITION_TERM) -> DataFrame:
    from ..sources.fhir_sink import write_bundles
    cdm, labels = _condition_inputs(spark, data_dir)
    persons = cohort.cohort_persons(cdm["condition_occurrence"], labels, term)
    chosen = fhir.cohort_from_persons(persons)
    _, _, resources = _export(spark, data_dir, chosen)
    bundles, _ = fhir.export_bundles(resources, chosen)
    out = storage.new_generation(f"{storage.work_dir(spark)}/fhir-export")
    write_bundles(bundles, out)
    return spark.read.parquet(f"{out}/bundles").select("bundle_id", "n_patients",
                                                       "n_entries", "json")
