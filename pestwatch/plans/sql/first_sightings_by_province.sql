WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
ca_list AS (
    SELECT DISTINCT r.taxon.id AS taxon_id
    FROM (SELECT unnest(results[1].project_observation_rules) AS r FROM project_responses WHERE project_id = 71863)
    WHERE r.taxon.id IS NOT NULL AND r.taxon.id <> 0
),
us_list AS (
    SELECT DISTINCT CAST(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS taxon_id
    FROM species_roles
    WHERE list_name = 'us_watchlist' AND regexp_matches(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
),
pts AS (
    SELECT *,
        coalesce(created_at, created_at_details.date) AS posted_at,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[1] END AS lon,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[2] END AS lat
    FROM latest
    WHERE taxon.id IN (SELECT taxon_id FROM ca_list UNION SELECT taxon_id FROM us_list)
      AND coalesce(created_at, created_at_details.date) IS NOT NULL
),
pl AS (
    SELECT place_id,
        list_min(list_transform(boundary, lambda p: p[1])) AS x0,
        list_max(list_transform(boundary, lambda p: p[1])) AS x1,
        list_min(list_transform(boundary, lambda p: p[2])) AS y0,
        list_max(list_transform(boundary, lambda p: p[2])) AS y1,
        coalesce(state, '') AS province,
        coalesce(lower(trim(country_code)), '') AS country
    FROM places
),
geo AS (
    SELECT o.id, p.province, p.country
    FROM pts o JOIN pl p ON o.lon BETWEEN p.x0 AND p.x1 AND o.lat BETWEEN p.y0 AND p.y1
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY (p.x1 - p.x0) * (p.y1 - p.y0), p.place_id) = 1
)
SELECT pts.taxon.id AS taxon_id, geo.country, geo.province, min(pts.posted_at) AS first_posted_at,
    arg_min(pts.id, (pts.posted_at, pts.id)) AS first_id, count(*) AS n_obs
FROM pts JOIN geo ON pts.id = geo.id
WHERE geo.country IN ('ca', 'us')
GROUP BY 1, 2, 3
