-- Rows, distinct rows and repeated ids per raw table.
SELECT 'patients' AS table_name, CAST((SELECT count(*) FROM patients) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM patients) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT)
           AS n_repeated_rows,
       CAST((SELECT count(*) FROM (SELECT id FROM patients GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS n_repeated_ids
UNION ALL
SELECT 'encounters' AS table_name, CAST((SELECT count(*) FROM encounters) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM encounters) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) AS BIGINT)
           AS n_repeated_rows,
       CAST((SELECT count(*) FROM (SELECT id FROM encounters GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS n_repeated_ids
UNION ALL
SELECT 'conditions' AS table_name, CAST((SELECT count(*) FROM conditions) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM conditions)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM conditions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM conditions)) AS BIGINT)
           AS n_repeated_rows,
       CAST(NULL AS BIGINT) AS n_repeated_ids
UNION ALL
SELECT 'medications' AS table_name, CAST((SELECT count(*) FROM medications) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM medications)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM medications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medications)) AS BIGINT)
           AS n_repeated_rows,
       CAST(NULL AS BIGINT) AS n_repeated_ids
UNION ALL
SELECT 'procedures' AS table_name, CAST((SELECT count(*) FROM procedures) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM procedures)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM procedures) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures)) AS BIGINT)
           AS n_repeated_rows,
       CAST(NULL AS BIGINT) AS n_repeated_ids
UNION ALL
SELECT 'observations' AS table_name, CAST((SELECT count(*) FROM observations) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM observations)) AS BIGINT) AS n_distinct_rows,
       CAST((SELECT count(*) FROM observations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observations)) AS BIGINT)
           AS n_repeated_rows,
       CAST(NULL AS BIGINT) AS n_repeated_ids
