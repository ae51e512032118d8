WITH ca_list AS (
    SELECT DISTINCT r.taxon.id AS taxon_id
    FROM (SELECT unnest(results[1].project_observation_rules) AS r FROM project_responses WHERE project_id = 71863)
    WHERE r.taxon.id IS NOT NULL AND r.taxon.id <> 0
),
latest AS (
    SELECT * FROM observations
    WHERE CAST(timezone('UTC', coalesce(created_at, created_at_details.date)) AS DATE) = DATE '2024-04-15'
      AND taxon.id IN (SELECT taxon_id FROM ca_list)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, request_id, page, position) = 1
),
pts AS (
    SELECT *,
        coalesce(created_at, created_at_details.date) AS posted_at,
        CAST(timezone('UTC', coalesce(created_at, created_at_details.date)) AS DATE) AS posted_day,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[1] END AS lon,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[2] END AS lat
    FROM latest
),
pl AS (
    SELECT place_id,
        list_min(list_transform(boundary, lambda p: p[1])) AS x0,
        list_max(list_transform(boundary, lambda p: p[1])) AS x1,
        list_min(list_transform(boundary, lambda p: p[2])) AS y0,
        list_max(list_transform(boundary, lambda p: p[2])) AS y1,
        coalesce(nullif(city, ''), nullif(town, ''), nullif(village, ''), nullif(municipality, ''),
                 nullif(county, ''), nullif(state_district, ''), '') AS city,
        coalesce(state, '') AS province,
        coalesce(lower(trim(country_code)), '') AS country
    FROM places
),
geo AS (
    SELECT o.id, p.place_id, p.city, p.province, p.country
    FROM pts o JOIN pl p ON o.lon BETWEEN p.x0 AND p.x1 AND o.lat BETWEEN p.y0 AND p.y1
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY (p.x1 - p.x0) * (p.y1 - p.y0), p.place_id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY geo.province, pts.id) - 1 AS INTEGER) AS row_no, pts.id,
    CASE WHEN taxon IS NULL THEN '' ELSE taxon.preferred_common_name END AS name,
    CASE WHEN taxon IS NULL THEN '' ELSE taxon.name END AS name_alt,
    geo.city, geo.province, uri, replace(photos[1].url, 'square', 'large') AS first_image
FROM pts JOIN geo ON pts.id = geo.id WHERE geo.country IN ('ca', 'us')
