WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
names AS (SELECT DISTINCT lower(trim(name)) AS n FROM species_roles WHERE name IS NOT NULL)
SELECT id, taxon.id AS taxon_id, min(n) AS matched_name
FROM latest JOIN names ON lower(trim(taxon.name)) = n OR lower(trim(taxon.preferred_common_name)) = n
GROUP BY id, taxon.id
