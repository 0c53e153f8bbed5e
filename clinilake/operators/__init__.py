"""DataFrame-to-DataFrame operators: keys, CDM transforms, vocabulary mapping,
cohort analytics, data quality, profiling and FHIR resources."""
