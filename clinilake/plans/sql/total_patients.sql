-- Persons in the warehouse: one per exported patient row.
SELECT CAST(count(*) AS BIGINT) AS total_patients FROM patients
