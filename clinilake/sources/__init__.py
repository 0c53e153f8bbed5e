"""Sources and sinks: raw CSV exports, the bronze layer, stored Parquet tables,
the concept-map export and FHIR bundle delivery."""
