WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
ca_list AS (
    SELECT DISTINCT r.taxon.id AS taxon_id
    FROM (SELECT unnest(results[1].project_observation_rules) AS r FROM project_responses WHERE project_id = 71863)
    WHERE r.taxon.id IS NOT NULL AND r.taxon.id <> 0
)
SELECT id, taxon.id AS taxon_id,
       CASE WHEN taxon.id IN (SELECT taxon_id FROM ca_list) THEN 'self' ELSE 'ancestor' END AS matched_by
FROM latest
WHERE taxon IS NOT NULL AND (taxon.id IN (SELECT taxon_id FROM ca_list)
   OR EXISTS (SELECT 1 FROM ca_list c WHERE list_contains(taxon.ancestor_ids, c.taxon_id)))
