WITH RECURSIVE ca_list AS (
    SELECT DISTINCT r.taxon.id AS taxon_id
    FROM (SELECT unnest(results[1].project_observation_rules) AS r FROM project_responses WHERE project_id = 71863)
    WHERE r.taxon.id IS NOT NULL AND r.taxon.id <> 0
),
walk(root_id, taxon_id, depth) AS (
    SELECT taxon_id, taxon_id, 0 FROM ca_list
    UNION
    SELECT w.root_id, t.taxon_id, w.depth + 1 FROM walk w JOIN taxa t ON t.parent_id = w.taxon_id
)
SELECT root_id, taxon_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY root_id, taxon_id
