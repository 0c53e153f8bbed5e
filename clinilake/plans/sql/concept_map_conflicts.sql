-- Source codes with several distinct active targets in the concept map.
WITH active AS (
    SELECT source_code, CAST(target_concept_id AS INTEGER) AS target
    FROM source_to_concept_map
    WHERE source_vocabulary_id = 'ICD10_FR' AND invalid_reason IS NULL
      AND regexp_matches(target_concept_id, '^[+-]?[0-9]+$'))
SELECT source_code, CAST(count(DISTINCT target) AS BIGINT) AS n_targets,
       list_sort(list(DISTINCT target)) AS targets
FROM active GROUP BY source_code HAVING count(DISTINCT target) > 1
