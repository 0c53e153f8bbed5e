-- 'Body Weight' measurements of the persons of the 'neoplasm' cohort.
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
measurement AS (
    SELECT p.person_id, x.code, CASE WHEN regexp_matches(x.value, '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$') THEN TRY_CAST(trim(x.value) AS DOUBLE) END AS value_as_number, x.units
    FROM (SELECT * FROM observations WHERE lower(type) = 'numeric') x
    JOIN persons p ON x.patient = p.person_source_value
    LEFT JOIN visits v ON x.encounter = v.visit_source_id),
cond_labels AS (SELECT DISTINCT code, description FROM conditions),
obs_labels AS (SELECT DISTINCT code, description FROM observations),
cohort AS (
    SELECT DISTINCT co.person_id FROM condition_occurrence co
    WHERE co.code IN (SELECT code FROM cond_labels
                      WHERE lower(description) LIKE '%' || lower('neoplasm') || '%'))
SELECT 'neoplasm' AS condition_term, 'Body Weight' AS measurement_term, CAST(count(m.value_as_number) AS BIGINT) AS n,
       round(avg(m.value_as_number), 2) AS mean,
       min(m.value_as_number) AS min, max(m.value_as_number) AS max,
       min(m.units) FILTER (WHERE m.value_as_number IS NOT NULL) AS unit
FROM measurement m
JOIN obs_labels l ON m.code = l.code
WHERE lower(l.description) LIKE '%' || lower('Body Weight') || '%'
  AND m.value_as_number IS NOT NULL
  AND m.person_id IN (SELECT person_id FROM cohort)
