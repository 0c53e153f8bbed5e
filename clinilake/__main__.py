"""Command line: ``python -m clinilake <command> <folder of raw tables>``.

Commands: ``build`` (store the CDM warehouse and gate it on the declared
constraints; exit 1 when a constraint fails), ``quality`` (print the quality
report as JSON; exit 1 when a check fails), ``map`` (apply the concept map to
the stored domain tables), ``fhir`` (export FHIR bundles as JSON lines)."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinilake")
    parser.add_argument("command", choices=["build", "quality", "map", "fhir"])
    parser.add_argument("data_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"clinilake-{args.command}").getOrCreate()
    from .operators import quality
    from .plans import jobs
    if args.command == "build":
        report, suite = jobs.build_and_gate(spark, args.data_dir)
        report.show(truncate=False)
        return 0 if suite.where("NOT passed").isEmpty() else 1
    if args.command == "quality":
        report = jobs.quality_report(spark, args.data_dir)
        print(quality.report_json(report))
        return 0 if report.where("NOT passed").isEmpty() else 1
    if args.command == "map":
        jobs.concept_map_apply(spark, args.data_dir).show(truncate=False)
        return 0
    jobs.fhir_bundle_export(spark, args.data_dir).select("bundle_id", "n_entries").show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
