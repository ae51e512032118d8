WITH ca_list AS (
    SELECT DISTINCT r.taxon.id AS taxon_id
    FROM (SELECT unnest(results[1].project_observation_rules) AS r FROM project_responses WHERE project_id = 71863)
    WHERE r.taxon.id IS NOT NULL AND r.taxon.id <> 0
),
alike_ids AS (
    SELECT DISTINCT CAST(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS taxon_id
    FROM species_roles
    WHERE list_name = 'non_invasive' AND regexp_matches(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
),
rows AS (
    SELECT *, 0 AS priority FROM observations WHERE taxon.id IN (SELECT taxon_id FROM ca_list)
    UNION ALL
    SELECT *, 1 AS priority FROM observations WHERE taxon.id IN (SELECT taxon_id FROM alike_ids)
)
SELECT id, CAST(priority AS INTEGER) AS priority, request_id, page, position, quality_grade FROM rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY priority, fetched_at, request_id, page, position) = 1
