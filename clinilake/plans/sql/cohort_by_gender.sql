-- The 'neoplasm' cohort split by gender group.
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
cohort AS (
    SELECT DISTINCT co.person_id FROM condition_occurrence co
    WHERE co.code IN (SELECT code FROM cond_labels
                      WHERE lower(description) LIKE '%' || lower('neoplasm') || '%'))
SELECT CASE p.gender_concept_id WHEN 8507 THEN 'male' WHEN 8532 THEN 'female' ELSE 'unknown' END AS gender, CAST(count(DISTINCT c.person_id) AS BIGINT) AS n_persons
FROM cohort c JOIN persons p ON c.person_id = p.person_id
GROUP BY 1
