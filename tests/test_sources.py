import os

import pytest

from clinilake.sources import bronze, storage

# Made-up rows with the awkward CSV cases: commas, doubled quotes, line breaks,
# NULL next to the empty string, Unicode and leading blanks.
ROWS = [("a,b", 'say "hi"', "line1\nline2"), (None, "", " é "), ("x", None, "")]


def test_csv_round_trip_keeps_nulls_and_empty_strings(spark, scratch):
    df = spark.createDataFrame(ROWS, "Col_A string, col_b string, COL_C string")
    bronze.write_csv_export(df, f"{scratch}/out")
    back = bronze.bronze_csv_scan(spark, f"{scratch}/out")
    assert back.columns == ["col_a", "col_b", "col_c"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_header_only_file(spark, scratch):
    path = os.path.join(scratch, "h.csv")
    with open(path, "w") as f:
        f.write("ID,BirthDate\n")
    df = bronze.bronze_csv_scan(spark, path)
    assert df.columns == ["id", "birthdate"] and df.count() == 0


def test_bronze_load_reports_and_skips(spark, scratch):
    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    with open(os.path.join(exports, "patients.csv"), "w") as f:
        f.write("Id,birthDate\np1,1980-01-01\np2,1990-02-02\n")
    with open(os.path.join(exports, "conditions.csv"), "w") as f:
        f.write("START,STOP,CODE\n2020-01-01,,123\n")
    generation, report = bronze.bronze_load(spark, exports, f"{scratch}/bronze")
    rows = {r.table_name: r for r in report.collect()}
    assert len(rows) == len(bronze.KNOWN_TABLES)
    assert rows["patients"].n_rows == 2 and rows["conditions"].n_rows == 1
    assert rows["encounters"].status == "skipped" and rows["encounters"].n_rows is None
    assert bronze.load_total(report) == 3
    tables = bronze.open_bronze(spark, f"{scratch}/bronze")
    assert sorted(tables) == ["conditions", "patients"]
    cond = tables["conditions"].collect()[0]
    assert cond.stop is None and cond.code == "123"
    os.remove(os.path.join(exports, "conditions.csv"))
    bronze.bronze_load(spark, exports, f"{scratch}/bronze")
    assert sorted(bronze.open_bronze(spark, f"{scratch}/bronze")) == ["patients"]


def test_missing_export_folder_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        bronze.bronze_load(spark, os.path.join(scratch, "nope"), f"{scratch}/bronze")
    assert storage.current_generation(spark, f"{scratch}/bronze") is None


def test_warehouse_scan_rejects_unsafe_names(spark, scratch):
    from clinilake.sources.warehouse_scan import read_cdm_table, safe_name
    for bad in ("../etc", "person; DROP TABLE x", "", "a/b"):
        with pytest.raises(ValueError):
            safe_name(bad)
    with pytest.raises(FileNotFoundError):
        read_cdm_table(spark, f"{scratch}/none", "person")


def test_large_export_has_many_files(spark, scratch):
    rows = [(str(i), None if i % 3 else "", "two\nlines") for i in range(50)]
    bronze.write_csv_export(spark.createDataFrame(rows, "a string, b string, c string").repartition(2), f"{scratch}/out", rows_per_file=10)
    back = bronze.bronze_csv_scan(spark, f"{scratch}/out")
    assert len(back.inputFiles()) >= 5
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
