-- Distinct (source, code, description) of the raw conditions and observations.
SELECT DISTINCT 'conditions' AS source, code, description FROM conditions
UNION ALL
SELECT DISTINCT 'observations' AS source, code, description FROM observations
