-- Top ten condition labels by distinct persons, ties broken by label.
WITH persons AS (
    SELECT row_number() OVER (ORDER BY id) AS person_id, id AS person_source_value,
           CASE upper(gender) WHEN 'M' THEN 8507 WHEN 'F' THEN 8532 ELSE 0 END
               AS gender_concept_id
    FROM patients),
visits AS (
    SELECT e.id AS visit_source_id, p.person_id
    FROM encounters e JOIN persons p ON e.patient = p.person_source_value),
condition_occurrence AS (
    SELECT p.person_id, x.code
    FROM conditions x
    JOIN persons p ON x.patient = p.person_source_value
    LEFT JOIN visits v ON x.encounter = v.visit_source_id),
cond_labels AS (SELECT DISTINCT code, description FROM conditions),
obs_labels AS (SELECT DISTINCT code, description FROM observations),
counts AS (
    SELECT l.description, count(DISTINCT co.person_id) AS patient_count
    FROM condition_occurrence co JOIN cond_labels l ON co.code = l.code
    GROUP BY l.description)
SELECT CAST(row_number() OVER (ORDER BY patient_count DESC, description NULLS LAST) AS INTEGER)
           AS rank,
       description, CAST(patient_count AS BIGINT) AS patient_count
FROM counts
ORDER BY patient_count DESC, description NULLS LAST
LIMIT 10
