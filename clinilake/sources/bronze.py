"""The bronze layer: raw CSV exports kept as all-text tables.

A CSV export is read with its header, every value as the text written: no
trimming, no typing.  An unquoted empty field is NULL and a quoted empty field
is the empty string; quoted fields may hold commas, line breaks and doubled
quotes.  Header names are lower-cased, because exports differ in case.

A load writes one Parquet table per present export into a new generation of the
bronze layer and publishes it atomically (see :mod:`clinilake.sources.storage`),
so a table whose file has gone is no longer part of the layer, and a load
stopped halfway is invisible.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import storage
from .tables import read_parquet_table

# Every export name the loader knows, in load order.  The first six feed the CDM.
KNOWN_TABLES = (
    "patients", "encounters", "conditions", "medications", "observations", "procedures",
    "immunizations", "allergies", "careplans", "devices", "imaging_studies", "supplies",
    "organizations", "providers", "payers", "payer_transitions", "claims",
    "claims_transactions",
)

CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "inferSchema": "false", "mode": "FAILFAST",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# The CSV parser reports a quoted empty field as this marker, so it can be told
# apart from an unquoted empty field (NULL) and turned back into ''.
QUOTED_EMPTY = "\u0000quoted-empty\u0000"
ROWS_PER_FILE = 1_000_000

LOAD_REPORT = T.StructType([T.StructField("table_name", T.StringType()),
                            T.StructField("status", T.StringType()),
                            T.StructField("n_rows", T.LongType())])


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the export goes on in the next line, which leaves a line with an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def bronze_csv_scan(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """One CSV export, a headed file or a folder of them, as a table of text columns named in lower case.

    Large files are read by many tasks, unless fields with line breaks tie their lines together."""
    df = (spark.read.options(**CSV_OPTIONS | {"multiLine": str(has_line_breaks(spark, path)).lower()}).option("sep", sep)
          .option("emptyValue", QUOTED_EMPTY).csv(path))
    return df.select(*[text_value(F.col(f"`{c}`")).alias(c.lower()) for c in df.columns])


def text_value(c):
    """A parsed CSV field as text, with the quoted-empty marker back to ''."""
    return F.when(c == QUOTED_EMPTY, F.lit("")).otherwise(c.cast("string"))


def csv_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def write_csv_export(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a raw table as a headed CSV export that :func:`bronze_csv_scan` reads
    back exactly: NULL as an unquoted empty field, '' as a quoted one.

    The export is a folder of headed files with at most ``rows_per_file`` rows each, so no
    task writes or reads the whole table, even if fields with line breaks tie a file together."""
    (df.write.mode("errorifexists")
     .options(maxRecordsPerFile=str(rows_per_file), header="true", quote='"', escape='"', quoteAll="false",
              emptyValue='""', ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false")
     .csv(path))


def export_path(csv_dir: str, name: str) -> str:
    return f"{csv_dir.rstrip('/')}/{name}.csv"


def bronze_load(spark: SparkSession, csv_dir: str, bronze_root: str
                ) -> tuple[str, DataFrame]:
    """Load every known export of ``csv_dir`` as the new bronze layer, replacing the last one.

    Returns the generation and the report (table_name, status, n_rows); absent
    exports are 'skipped' with NULL rows.  The total is logged and stands in the commit
    marker.  A missing export folder is an error."""
    if not storage.exists(spark, csv_dir):
        raise FileNotFoundError(f"export folder not found: {csv_dir}")

    def fill(generation: str) -> list[tuple]:
        report = []
        for name in KNOWN_TABLES:
            source, target = export_path(csv_dir, name), f"{generation}/{name}"
            if not storage.exists(spark, source):
                report.append((name, "skipped", None))
                continue
            bronze_csv_scan(spark, source).write.mode("errorifexists").parquet(target)
            report.append((name, "loaded", spark.read.parquet(target).count()))
        return report

    total = lambda report: sum(n or 0 for _, _, n in report)
    generation, report = storage.publish(spark, bronze_root, fill, lambda report: f"{total(report)} rows")
    logging.getLogger("clinilake.bronze").info("loaded %d rows in total", total(report))
    return generation, spark.createDataFrame(report, LOAD_REPORT)


def load_total(report: DataFrame) -> int:
    return int(report.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0])


def open_bronze(spark: SparkSession, bronze_root: str) -> dict[str, DataFrame]:
    """The tables of the current bronze generation, with row identity."""
    generation = storage.current_generation(spark, bronze_root)
    if generation is None:
        raise FileNotFoundError(f"no committed bronze layer under {bronze_root}")
    return {name: read_parquet_table(spark, f"{generation}/{name}")
            for name, _ in storage.list_dirs(spark, generation)}
