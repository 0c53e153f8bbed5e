"""clinilake: a Spark-native clinical data warehouse.

It loads raw patient-record exports (all-text CSV tables), builds the OMOP
Common Data Model tables from them, maps source codes to standard concepts,
checks data quality, answers governed cohort questions with aggregates only and
exports HL7 FHIR R4B transaction bundles.  Every step is a DataFrame job, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
