-- Reversed drug intervals, those already in the raw source, and the excess.
WITH persons AS (
    SELECT row_number() OVER (ORDER BY id) AS person_id, id AS person_source_value,
           CASE upper(gender) WHEN 'M' THEN 8507 WHEN 'F' THEN 8532 ELSE 0 END
               AS gender_concept_id
    FROM patients),
visits AS (
    SELECT e.id AS visit_source_id, p.person_id
    FROM encounters e JOIN persons p ON e.patient = p.person_source_value),
drug_exposure AS (
    SELECT p.person_id, x.code, CAST(substr(x.start, 1, 10) AS DATE) AS s, coalesce(CAST(substr(nullif(x.stop, ''), 1, 10) AS DATE), CAST(substr(x.start, 1, 10) AS DATE)) AS e
    FROM medications x
    JOIN persons p ON x.patient = p.person_source_value
    LEFT JOIN visits v ON x.encounter = v.visit_source_id),
counts AS (
    SELECT (SELECT count(*) FROM drug_exposure WHERE e < s) AS n_out,
           (SELECT count(*) FROM medications
            WHERE stop IS NOT NULL AND stop <> '' AND stop < start) AS n_source)
SELECT 'drug_end_after_start' AS name, 'drug_exposure' AS table_name,
       n_out <= n_source AS passed, CAST(n_out AS BIGINT) AS n_violations,
       CAST(n_source AS BIGINT) AS n_source,
       CAST(greatest(0, n_out - n_source) AS BIGINT) AS n_introduced,
       ['Reversed intervals: ' || n_out || ' drug exposures, ' || n_source
        || ' raw prescriptions, so ' || greatest(0, n_out - n_source) || ' come from the build.']
           AS details
FROM counts
