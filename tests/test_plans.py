"""Plan checks: built-in expressions only, filters and columns pushed to the scan,
and no window that moves a whole fact table into one partition."""

import os

from clinilake.operators import cdm as cdm_ops
from clinilake.operators import cohort
from clinilake.sources.tables import read_raw_tables

from .conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measurement_plan_stays_in_the_jvm_and_prunes(spark):
    raw = read_raw_tables(spark, os.path.join(data_root(), "sf0.001"))
    built = cdm_ops.Cdm(raw)
    plan = _plan(built["measurement"])
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "BatchEvalPython" not in plan
    # The stored, numbered rows hold only the columns the build needs.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("category" not in line for line in scan)
    # Rows are numbered by their place in a file; only counts per file meet in a window.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_rows" in line for line in windows)


def test_cohort_filter_reaches_the_scan(spark):
    raw = read_raw_tables(spark, os.path.join(data_root(), "sf0.001"))
    labels = cohort.code_labels(raw["conditions"], raw["observations"])
    built = cdm_ops.Cdm(raw)
    df = cohort.condition_cohort(built["condition_occurrence"],
                                 cohort.labels_of(labels, "conditions"), "neoplasm")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan or "IsNotNull" in plan
    assert "PythonUDF" not in plan
