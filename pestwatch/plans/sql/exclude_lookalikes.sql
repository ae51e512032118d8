WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
ca_list AS (
    SELECT DISTINCT r.taxon.id AS taxon_id
    FROM (SELECT unnest(results[1].project_observation_rules) AS r FROM project_responses WHERE project_id = 71863)
    WHERE r.taxon.id IS NOT NULL AND r.taxon.id <> 0
),
names AS (SELECT DISTINCT name FROM species_roles WHERE list_name = 'non_invasive' AND name IS NOT NULL)
SELECT id, taxon.name AS name FROM latest
WHERE taxon.id IN (SELECT taxon_id FROM ca_list)
  AND (taxon.name IS NULL OR NOT EXISTS (SELECT 1 FROM names WHERE contains(taxon.name, names.name)))
